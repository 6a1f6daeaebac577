"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Covering LSH (Pagh, 2016) has no false negatives: if two fingerprints differ in at most ``radius``
bits, at least one mask excludes all of those bits and puts both in the same bucket.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
)

from nightporter.llm.arrays import places
from nightporter.llm.batches import with_computed_columns
from nightporter.llm.components import union_components
from nightporter.llm.shipping import ensure_package_shipped
from nightporter.operators.graphs import connected_components
from nightporter.operators.joins import skew_join
from nightporter.sources.scratch import materialize

_BITS = 64
_HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(votes > len(hashes) // 2).view("<i8")[0])


def build_covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Build ``2 ** (radius + 1) - 1`` signed masks; for any ``radius`` bits, one excludes them all.

    Each bit is assigned a binary vector of length ``radius + 1``. The mask for a vector ``v``
    contains the bits whose vectors have an odd dot product with ``v``. For any ``radius`` vectors,
    there is a non-zero ``v`` orthogonal to all of them.
    """
    vectors = np.arange(1, 2 ** (radius + 1))
    rng = np.random.default_rng(seed)
    bit_vectors = rng.permutation(np.resize(rng.permutation(vectors), _BITS))
    parity = np.bitwise_count(vectors[:, None] & bit_vectors) & 1
    return np.packbits(parity, axis=1).view("<i8").ravel().tolist()


def _find_spanning_links(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Return edges with the same connectivity as all same-bucket pairs within ``radius``.

    At most one edge is emitted per fingerprint.
    """
    members = buckets.flatten().to_numpy()
    nodes, node_ids = np.unique(members, return_inverse=True)
    bucket_positions = places(buckets.value_lengths().to_numpy())
    roots = np.arange(len(nodes))
    indices = np.arange(len(members))
    for lag in range(1, bucket_positions.max(initial=0) + 1):
        indices = indices[bucket_positions[indices] >= lag]
        distances = np.bitwise_count(
            (members[indices] ^ members[indices - lag]).view(np.uint64)
        )
        matches = indices[distances <= radius]
        roots = union_components(roots, node_ids[matches], node_ids[matches - lag])
    is_child = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_child], "neighbour": nodes[roots][is_child]}
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_size: int = 512
) -> DataFrame:
    """Build a sparse similarity graph over distinct ``fingerprint`` values and return its edges.

    The connected components match those of all pairs within Hamming distance ``radius``.

    A bucket with more than ``bucket_size`` members is split by ORing its mask with each mask of
    another covering family. This preserves the no-false-negative guarantee and roughly halves the
    bits in which members can differ, so all buckets are small after a few levels, regardless of
    data skew.
    """
    if bucket_size < 2**radius:
        raise ValueError(
            "no mask splits 2 ** radius fingerprints that are all within the radius"
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_find_spanning_links(batch["members"], radius) for batch in batches)

    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    bounded = []
    for level in count():
        masks = [
            col("mask").bitwiseOR(mask) for mask in build_covering_masks(radius, level)
        ]
        keyed = pending.select("fingerprint", explode(array(*masks)).alias("mask"))
        if level:
            keyed = keyed.distinct()
        keyed = keyed.withColumn("key", expr("fingerprint & mask"))
        bucket_counts = keyed.groupBy("mask", "key").count().filter("count > 1")
        keyed = materialize(skew_join(keyed, bucket_counts, ["mask", "key"]))
        bounded.append(
            keyed.filter(col("count") <= bucket_size).withColumn("level", lit(level))
        )
        pending = keyed.filter(col("count") > bucket_size)
        if pending.isEmpty():
            break
    buckets = reduce(DataFrame.union, bounded).groupBy("level", "mask", "key")
    members = buckets.agg(collect_list("fingerprint").alias("members")).select(
        "members"
    )
    return ensure_package_shipped(members).mapInArrow(
        verify_candidates, "node long, neighbour long"
    )


def _compute_fingerprints(df: DataFrame, shingle_words: int) -> DataFrame:
    def hash_batch(texts: pa.Array) -> dict:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {"fingerprint": [fingerprint(text, shingle_words) for text in encoded]}

    return materialize(
        with_computed_columns(df, hash_batch, "fingerprint long").drop("text")
    )


def _find_group_representatives(df: DataFrame, id_col: str, radius: int) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to its ``leader``, the minimum ``id_col``."""
    distinct = df.groupBy("fingerprint").agg(
        F.min(id_col).alias("least"), F.count("*").alias("n")
    )
    distinct = materialize(distinct)
    labels = connected_components(link_fingerprints(distinct, radius)).toDF(
        "fingerprint", "label"
    )
    labelled = skew_join(distinct, labels, ["fingerprint"], "left")
    duplicates = labelled.filter("n > 1 OR label IS NOT NULL")
    duplicates = materialize(
        duplicates.withColumn("label", coalesce("label", "fingerprint"))
    )
    representatives = duplicates.groupBy("label").agg(F.min("least").alias("leader"))
    return skew_join(duplicates, representatives, ["label"]).select(
        "fingerprint", "leader"
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Fingerprints are linked if they differ in at most ``radius`` bits, and each connected component
    is identified by its minimum ``doc_id``. Null and empty texts have fingerprint zero and are
    linked like any other. Rows with a null id are linked too; a component with only null ids has a
    null ``component_id``. Duplicate rows are preserved and other columns are ignored.
    """
    df = _compute_fingerprints(documents.select("doc_id", "text"), shingle_words)
    grouped = skew_join(
        df, _find_group_representatives(df, "doc_id", radius), ["fingerprint"], "left"
    )
    return grouped.selectExpr(
        "doc_id", "fingerprint", "coalesce(leader, doc_id) component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each near-duplicate group, unchanged.

    Groups are defined as in ``find_near_duplicate_groups``. Null ids sort last. Ties are broken by
    a hash of the text; if that also ties, an arbitrary one of the tied rows is kept.
    """
    row_key = expr(
        "struct(doc_id IS NULL, coalesce(doc_id, 0), xxhash64(text)) identity"
    )
    df = _compute_fingerprints(documents.select(row_key, "text"), shingle_words)
    candidates = skew_join(
        df, _find_group_representatives(df, "identity", radius), ["fingerprint"]
    )
    candidates = candidates.groupBy(
        "identity", expr("identity = leader AS leads")
    ).count()
    dup_keys = materialize(
        candidates.filter("NOT leads OR count > 1").select("identity", "leads")
    )

    keyed = documents.select(row_key, struct("*").alias("document"))
    deduplicated = skew_join(keyed, dup_keys, ["identity"], "left_anti")
    if not (tied_keys := dup_keys.filter("leads")).isEmpty():
        tied_rows = skew_join(keyed, tied_keys, ["identity"], "left_semi")
        deduplicated = deduplicated.union(tied_rows.dropDuplicates(["identity"]))
    return deduplicated.select("document.*")
