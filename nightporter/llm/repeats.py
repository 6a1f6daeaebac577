"""Exact substring deduplication, using a sparse suffix array built by distributed merge sort.

1. Tasks sort the suffixes of their documents into runs (see ``suffix_runs``).
2. Each run is partitioned into buckets by suffix seed, front-coded and shuffled.
3. A loser tree merges each bucket's runs, producing its part of the suffix array and the longest
   common prefix (LCP) lengths. Repeated windows are derived from these.

Hashes are only used to partition suffixes; windows are compared byte for byte. Suffixes are
deduplicated within each run, so a heavily duplicated text is shuffled once per run. A skewed seed,
one that occurs in many distinct contexts, is spread across all buckets by hashing each window.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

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
    desc,
    length,
    lit,
    struct,
    xxhash64,
)

from nightporter.llm.batches import ddl_to_arrow_schema, slice_batches
from nightporter.llm.shipping import ensure_package_shipped
from nightporter.llm.spans import SPANS_TYPE, merge_spans, remove_bytes
from nightporter.llm.suffix_runs import (
    SEED_BYTES,
    Excerpt,
    Run,
    front_code,
    merge_runs,
    pick_suffixes,
    sort_rows,
    sort_run,
)
from nightporter.operators.joins import shuffle_width, skew_join
from nightporter.sources.scratch import materialize, shuffles_released

# A shuffled row holds either a front-coded run or a span that is already known to be a repeat.
_ROW_SCHEMA = "bucket int, entries binary, tails binary, doc long, variant long, start long, end long"
_SPAN_COLUMNS = ("doc", "variant", "start", "end")
_EXCERPT_BYTES = 1 << 16
_SAMPLE_FRACTION = 1 / 64


def _build_spans(
    entries: np.ndarray, near: np.ndarray, far: np.ndarray, window: int
) -> np.ndarray:
    """Build ``_SPAN_COLUMNS`` rows for the windows ``near`` to ``far`` bytes before each suffix."""
    start = entries["start"].astype(np.int64)
    spans = np.stack(
        [entries["doc"], entries["variant"], start - far, start - near + window], 1
    )
    spans = spans[np.lexsort(spans.T[::-1])]
    is_break = np.ones(len(spans) + 1, bool)
    is_break[1:-1] = (spans[1:, :2] != spans[:-1, :2]).any(axis=1) | (
        spans[1:, 2] > spans[:-1, 3]
    )
    return np.column_stack([spans[is_break[:-1], :3], spans[is_break[1:], 3]])


def _corpus_ranks(entries: np.ndarray) -> np.ndarray:
    """Dense-rank suffixes by corpus position. Duplicate rows share a rank."""
    positions = np.stack([entries["start"], entries["variant"], entries["doc"]])
    order = np.lexsort(positions)
    ranks = np.zeros(len(entries), np.int64)
    ranks[order[1:]] = np.cumsum(
        (positions[:, order[1:]] != positions[:, order[:-1]]).any(axis=0)
    )
    return ranks


def _has_earlier_occurrence(groups: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    unique_groups, group_indices = np.unique(groups, return_inverse=True)
    min_ranks = np.full(len(unique_groups), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, group_indices, ranks)
    return ranks > min_ranks[group_indices]


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    """Return each row's maximum LCP with any other row. In a sorted run, neighbours suffice."""
    return np.maximum(lcp, np.append(lcp[1:], 0))


def _deduplicate_suffixes(run: Run, window: int) -> tuple[Run, np.ndarray]:
    """Keep the earliest of the suffixes covering identical windows and return the rest as spans."""
    entries = run.entries
    matches_prev = entries["shared"] == run.keys.shape[1]
    matches_prev[1:] &= (np.diff(entries["near"]) == 0) & (np.diff(entries["far"]) == 0)
    is_unique = ~matches_prev & np.append(~matches_prev[1:], True)
    rows = np.flatnonzero(~is_unique)
    groups = np.cumsum(~matches_prev)[rows]
    ranks = _corpus_ranks(entries.take(rows))
    earliest_rows = rows[np.lexsort((ranks, groups))][~matches_prev[rows]]
    duplicates = entries.take(rows[_has_earlier_occurrence(groups, ranks)])
    retained = np.sort(np.append(np.flatnonzero(is_unique), earliest_rows))
    return run.take(retained), _build_spans(
        duplicates, duplicates["near"], duplicates["far"], window
    )


def _find_repeated_windows(run: Run, window: int) -> np.ndarray:
    """Return the spans of windows in a sorted run that duplicate a window of an earlier suffix.

    Two suffixes share the window at a given offset if they match backwards for that many bytes and
    forwards for the rest of the window.
    """
    max_lcp = _max_neighbour_lcp(run.entries["shared"])
    keys, entries = run.take(np.flatnonzero(max_lcp + run.entries["far"] >= window))
    back_order, back_lcp = sort_rows(
        np.hstack([keys[:, :SEED_BYTES], keys[:, window:]])
    )
    back_rank = np.argsort(back_order)
    forward_lcp = entries["shared"].copy()
    min_offset = np.maximum(entries["near"], window - _max_neighbour_lcp(forward_lcp))
    max_offset = np.minimum(
        entries["far"], _max_neighbour_lcp(back_lcp)[back_rank] - SEED_BYTES
    )

    ranks = _corpus_ranks(entries)
    near = np.full(len(entries), window)
    far = np.full(len(entries), -1)
    for offset in range(window - SEED_BYTES + 1):
        rows = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        forward_groups = np.cumsum(forward_lcp < window - offset)[rows]
        back_groups = np.cumsum(back_lcp < SEED_BYTES + offset)[back_rank[rows]]
        rows = rows[
            _has_earlier_occurrence(forward_groups << 32 | back_groups, ranks[rows])
        ]
        near[rows], far[rows] = np.minimum(near[rows], offset), offset
    has_repeat = far >= 0
    return _build_spans(entries[has_repeat], near[has_repeat], far[has_repeat], window)


@dataclass(frozen=True)
class _MergeSort:
    """Executor-side steps of a merge sort that partitions each run ``fan_out`` ways per level."""

    window: int
    run_suffixes: int
    fan_out: int
    levels: int
    crowded: np.ndarray
    schema: pa.Schema

    @property
    def buckets(self) -> int:
        return self.fan_out**self.levels

    def _excerpts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[list[Excerpt]]:
        """Yield batches of excerpts, splitting long texts so each window is in exactly one."""
        for batch in slice_batches(batches, _EXCERPT_BYTES):
            excerpts = []
            for doc, variant, text in zip(*batch.to_pydict().values()):
                for offset in range(0, len(text) - self.window + 1, _EXCERPT_BYTES):
                    if offset:
                        yield excerpts
                        excerpts = []
                    end = offset + _EXCERPT_BYTES + self.window - 1
                    excerpts.append(Excerpt(doc, variant, offset, text[offset:end]))
            if excerpts:
                yield excerpts

    def _sorted_runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Run]:
        parts, n_suffixes = [], 0
        for excerpts in self._excerpts(batches):
            parts.append(pick_suffixes(excerpts, self.window, self.crowded))
            n_suffixes += len(parts[-1].entries)
            if n_suffixes >= self.run_suffixes:
                run, parts, n_suffixes = sort_run(parts), [], 0
                yield run
        if parts:
            yield sort_run(parts)

    def _rows(self, **columns) -> pa.RecordBatch:
        nulls = pa.nulls(len(columns["bucket"]))
        return pa.record_batch(
            dict.fromkeys(self.schema.names, nulls) | columns, self.schema
        )

    def _span_rows(self, spans: np.ndarray) -> pa.RecordBatch:
        arbitrary_buckets = spans.sum(axis=1) % self.buckets
        return self._rows(bucket=arbitrary_buckets, **dict(zip(_SPAN_COLUMNS, spans.T)))

    def _split(self, run: Run, bucket: int, level: int) -> list[pa.RecordBatch]:
        """Partition a run by shifting the next digit of each suffix's hash into its bucket id."""
        run, spans = _deduplicate_suffixes(run, self.window)
        hashes = run.seeds()
        is_single = run.entries["single"]
        hashes[is_single] = np.fromiter(
            map(xxhash.xxh64_intdigest, run.keys[is_single]), np.uint64
        )
        digits = (
            (hashes >> np.uint64(16)).view(np.int64)
            // self.fan_out**level
            % self.fan_out
        )
        order = np.argsort(digits, kind="stable")
        unique_digits, starts = np.unique(digits[order], return_index=True)
        entries, tails = zip(
            *(front_code(run.take(rows)) for rows in np.split(order, starts[1:]))
        )
        bucket_ids = (bucket * self.fan_out + unique_digits) % self.buckets
        return [
            self._rows(bucket=bucket_ids, entries=entries, tails=tails),
            self._span_rows(spans),
        ]

    def surroundings(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for run in self._sorted_runs(batches):
            keys = np.fromiter(map(xxhash.xxh64_intdigest, run.keys), np.uint64)
            yield pa.record_batch(
                {"seed": run.seeds().view(np.int64), "key": keys.view(np.int64)}
            )

    def first_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in self._sorted_runs(batches):
            yield from self._split(
                run, xxhash.xxh32_intdigest(run.entries.tobytes()), level=0
            )

    def merge(self, rows: pa.Table, level: int) -> pa.Table:
        """Merge a bucket's runs, then repartition them or, at the last level, find the repeats."""
        is_run = rows["tails"].is_valid().to_numpy()
        results = rows.filter(~is_run).cast(self.schema).to_batches()
        if is_run.any():
            encoded = (
                rows[name].drop_null().to_pylist() for name in ("entries", "tails")
            )
            run = merge_runs(list(zip(*encoded)), self.window)
            if level < self.levels:
                results += self._split(run, rows["bucket"][0].as_py(), level)
            else:
                run, spans = _deduplicate_suffixes(run, self.window)
                results += map(
                    self._span_rows, (spans, _find_repeated_windows(run, self.window))
                )
        return pa.Table.from_batches(results, self.schema)


def _find_skewed_seeds(
    texts: DataFrame, sorter: _MergeSort, limit: int = 10_000
) -> np.ndarray:
    """Find seeds estimated to fill over half a bucket. They affect load balance, not results."""
    sample = texts.sample(_SAMPLE_FRACTION, seed=0)
    contexts = sample.mapInArrow(sorter.surroundings, "seed long, key long")
    counts = contexts.distinct().groupBy("seed").count()
    skewed = counts.filter(col("count") > sorter.run_suffixes * _SAMPLE_FRACTION / 2)
    seeds = [row.seed for row in skewed.orderBy(desc("count")).take(limit)]
    return np.array(seeds, np.int64).view(np.uint64)


def _find_repeated_spans(
    texts: DataFrame, window: int, run_suffixes: int, fan_out: int
) -> DataFrame:
    """Return the merged ``spans`` for each ``doc`` and ``variant`` that contains repeats."""
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    estimated_suffixes = 2 * total_bytes / (window - SEED_BYTES + 2)
    n_buckets = max(math.ceil(estimated_suffixes / run_suffixes), shuffle_width(texts))
    levels = max(1, math.ceil(math.log(n_buckets, fan_out)))
    sorter = _MergeSort(
        window,
        run_suffixes,
        fan_out=math.ceil(n_buckets ** (1 / levels)),
        levels=levels,
        crowded=np.empty(0, np.uint64),
        schema=ddl_to_arrow_schema(_ROW_SCHEMA),
    )
    sorter = replace(sorter, crowded=_find_skewed_seeds(texts, sorter))

    def shuffle_and_merge(df: DataFrame, level: int) -> DataFrame:
        shuffled = df.repartitionById(
            min(sorter.buckets, 4 * shuffle_width(df)), col("bucket")
        )
        return shuffled.groupBy("bucket").applyInArrow(
            lambda group: sorter.merge(group, level), _ROW_SCHEMA
        )

    rows = texts.mapInArrow(sorter.first_runs, _ROW_SCHEMA)
    for level in range(1, levels + 1):
        rows = shuffle_and_merge(rows, level)
    spans = merge_spans(collect_list(struct("start", "end")))
    return (
        rows.select(*_SPAN_COLUMNS).groupBy("doc", "variant").agg(spans.alias("spans"))
    )


def remove_repeats(
    documents: DataFrame,
    window: int = 100,
    run_suffixes: int = 150_000,
    fan_out: int = 8192,
) -> DataFrame:
    """Remove every substring of ``window`` bytes that has an earlier occurrence in the corpus.

    Occurrences are ordered by integer ``doc_id``, then by start offset. Substrings are matched
    against the original input and never cross document boundaries. Adds ``spans``, the maximal
    byte ranges removed from the UTF-8 text, and ``kept``, the remaining bytes. A span may split a
    multi-byte character.

    Null ids sort last. Different texts with the same id are ordered by hash. Rows with the same id
    and text are treated as one document and all receive the same result.

    Each task holds about ``run_suffixes`` suffixes. A run is split at most ``fan_out`` ways to keep
    front coding effective; a corpus that needs more buckets is shuffled in multiple levels. The
    input is scanned four times, and a retried task must see its rows in the same order, so it
    should be read directly from files.
    """
    if not SEED_BYTES < window <= 4096:
        raise ValueError(f"window must be from {SEED_BYTES + 1} to 4096 bytes")
    doc_key = coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc")
    data = coalesce(col("text").cast("binary"), lit(b""))
    # The hash adds eight incompressible shuffle bytes per suffix, so skip it if ids are unique.
    ids_are_unique = documents.groupBy(doc_key).count().filter("count > 1").isEmpty()
    variant = lit(0).cast("long") if ids_are_unique else xxhash64(data)
    join_keys = [doc_key, variant.alias("variant")]

    texts = ensure_package_shipped(documents).select(*join_keys, data.alias("text"))
    with shuffles_released(documents.sparkSession):
        repeated_spans = materialize(
            _find_repeated_spans(texts, window, run_suffixes, fan_out)
        )
    keyed = documents.drop("spans", "kept").select(
        *join_keys, struct("*").alias("document")
    )
    joined = skew_join(keyed, repeated_spans, ["doc", "variant"], "left")
    spans = coalesce("spans", array().cast(SPANS_TYPE)).alias("spans")
    return joined.select("document.*", spans).withColumn(
        "kept", remove_bytes(data, col("spans"))
    )
