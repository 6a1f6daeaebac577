"""Tokenize texts once and store them in *pieces* of a few megabytes each.

A piece is one dictionary-encoded row: its distinct words and each token's index into them. Words
are hash-partitioned into *buckets*, whose number grows with the corpus. A bucket is also one row,
with its distinct words and their positions in the pieces' vocabularies. Data is shuffled as one row
per (piece, bucket) pair, since the overhead of one row per word would far exceed the actual work.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import ArrayType, StructType

from nightporter.llm.arrays import (
    NON_BLANK,
    Words,
    sliding_uint64,
    index_in,
    hash_pair,
    owners,
    to_utf8_buffer,
)
from nightporter.llm.batches import Columns, ddl_to_arrow_schema, map_slices
from nightporter.sources.scratch import materialize

_PIECE_COLUMNS = ["piece", "is_counted", "words", "tokens"]
_BUCKET_PARTS_SCHEMA = (
    "bucket long, piece long, words binary, places binary, counts binary"
)
_BUCKETS_SCHEMA = "bucket long, words binary, counts binary, places binary"
_BUCKET_WORDS = 250_000


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize and compress arrays of non-negative integers."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array.astype(np.min_scalar_type(array.max(initial=0))))
    return zstandard.compress(buffer.getvalue(), 1)


def decompress_arrays(data: bytes) -> Iterator[np.ndarray]:
    buffer = io.BytesIO(decompressed := zstandard.decompress(data))
    while buffer.tell() < len(decompressed):
        yield np.load(buffer).astype(np.int64)


def _sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    return np.append(0, np.cumsum(sizes)).astype(np.int32)


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive runs of ``values``, of the given ``sizes``, into one binary value each."""
    buffers = [
        None,
        pa.py_buffer(_sizes_to_offsets(sizes * values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _from_binary_array(runs: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(runs.to_pylist()), kind)


def join_words(words: pa.Array, sizes: Iterable[int]) -> pa.Array:
    """Join each run of words with spaces. Every run must have at least one word."""
    return pc.binary_join(
        pa.ListArray.from_arrays(_sizes_to_offsets(sizes), words.cast(pa.binary())),
        b" ",
    )


def split(runs: Iterable[bytes]) -> pa.Array:
    """Split the runs produced by :func:`join_words` into a flat array of words."""
    text = b" ".join([b"", *runs, b""])
    space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
    buffers = map(
        pa.py_buffer,
        (space_offsets - np.arange(len(space_offsets)), text.replace(b" ", b"")),
    )
    return pa.LargeStringArray.from_buffers(len(space_offsets) - 1, *buffers)


def compress_words(words: pa.Array) -> bytes:
    return zstandard.compress(join_words(words, [len(words)])[0].as_py(), 1)


def decompress_words(data: bytes) -> pa.Array:
    return split([zstandard.decompress(data)]).cast(pa.string())


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 32-bit hash of each word, reading all its bytes in 8-byte chunks."""
    data, offsets = to_utf8_buffer(words)
    chunk_counts = (np.diff(offsets) + 7) >> 3
    word_indices = owners(chunk_counts)
    chunk_offsets = _sizes_to_offsets(chunk_counts)
    starts = (offsets - 8 * chunk_offsets.astype(np.int64))[word_indices] + np.arange(
        0, 8 * len(word_indices), 8
    )
    remaining_bytes = (offsets[1:][word_indices] - starts).view(np.uint64)
    excess_bits = 64 - 8 * np.minimum(remaining_bytes, 8)
    chunk_hashes = hash_pair(
        sliding_uint64(data)[starts] << excess_bits >> excess_bits, remaining_bytes
    )
    prefix_sums = np.cumulative_sum(
        hash_pair(chunk_hashes, remaining_bytes), include_initial=True
    )
    return (np.diff(prefix_sums[chunk_offsets]) >> 32).view(np.int64)


def _partition_by_bucket(
    words: pa.Array, n_buckets: int, **columns: np.ndarray
) -> Columns:
    """Hash-partition the words and their associated values into one row per non-empty bucket."""
    bucket_ids = (hash_words(words) * n_buckets >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    sizes = np.bincount(bucket_ids)
    non_empty = np.flatnonzero(sizes)
    packed_columns = {
        name: to_binary_array(values[order], sizes[non_empty])
        for name, values in columns.items()
    }
    return {
        "bucket": non_empty,
        "words": join_words(words.take(order), sizes[non_empty]),
        **packed_columns,
    }


@dataclass(frozen=True)
class TokenizedPiece:
    """A piece's distinct ``words`` (end token last), token ``ids`` and token count per text."""

    number: int
    is_counted: bool
    words: pa.Array
    ids: np.ndarray
    sizes: np.ndarray


def iter_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenizedPiece]:
    for batch in batches:
        for row in batch.select(_PIECE_COLUMNS).to_pylist():
            words = decompress_words(row["words"])
            yield TokenizedPiece(
                row["piece"],
                row["is_counted"],
                words,
                *decompress_arrays(row["tokens"]),
            )
    pa.default_memory_pool().release_unused()


def map_pieces(
    pieces: DataFrame, func: Callable[[TokenizedPiece], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each piece, producing any number of rows per piece."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in iter_pieces(batches):
            yield pa.RecordBatch.from_pydict(func(piece), arrow_schema)

    return pieces.select(*_PIECE_COLUMNS).mapInArrow(map_partition, schema)


def _build_pieces(documents: DataFrame, end: str) -> DataFrame:
    """Tokenize the texts into pieces, collecting every other column into an array per piece."""
    schema = StructType.fromDDL("n_words long, words binary, tokens binary")
    passthrough_schema = documents.drop("text").schema
    for field in passthrough_schema:
        schema.add(field.name, ArrayType(field.dataType))

    def build_piece(batch: pa.RecordBatch) -> Columns:
        words = Words.of(pc.ascii_lower(batch["text"]), NON_BLANK)
        vocab, ids = words.encoded()
        return {
            "n_words": [len(vocab) + 1],
            "words": [compress_words(pa.concat_arrays([vocab, pa.array([end])]))],
            "tokens": [
                compress_arrays(
                    np.insert(ids, words.firsts[1:], len(vocab)), words.per_text + 1
                )
            ],
        } | {
            name: pa.ListArray.from_arrays([0, len(batch)], batch[name])
            for name in passthrough_schema.names
        }

    return map_slices(documents, build_piece, schema.toDDL())


def _build_buckets(pieces: DataFrame, n_buckets: int) -> DataFrame:
    def partition_piece(piece: TokenizedPiece) -> Columns:
        counts = np.bincount(piece.ids).astype(np.int32) * piece.is_counted
        positions = np.arange(len(counts), dtype=np.int32)
        parts = _partition_by_bucket(
            piece.words, n_buckets, places=positions, counts=counts
        )
        return {**parts, "piece": np.full(len(parts["bucket"]), piece.number)}

    def merge_bucket_parts(parts: pa.Table) -> pa.Table:
        words = split(parts["words"].to_pylist()).dictionary_encode()
        word_ids = words.indices.to_numpy()
        positions = _from_binary_array(parts["places"], np.int32)
        sizes = pc.binary_length(parts["places"]).to_numpy() // positions.itemsize
        counts = np.bincount(
            word_ids, _from_binary_array(parts["counts"], np.int32)
        ).astype(np.int64)
        bucket = {
            "bucket": parts["bucket"][0].as_py(),
            "words": compress_words(words.dictionary),
            "counts": compress_arrays(counts),
            "places": compress_arrays(
                parts["piece"].to_numpy(), sizes, positions, word_ids
            ),
        }
        return pa.Table.from_pylist([bucket])

    return (
        map_pieces(pieces, partition_piece, _BUCKET_PARTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_bucket_parts, _BUCKETS_SCHEMA)
    )


@dataclass(frozen=True)
class Tokens:
    """A tokenized corpus, stored as ``pieces`` of texts and hash ``buckets`` of their words."""

    pieces: DataFrame
    buckets: DataFrame
    n_buckets: int

    @classmethod
    def of(
        cls, documents: DataFrame, end: str, is_counted: Column, n_entries: int = 0
    ) -> "Tokens":
        """Lowercase A-Z, split each text on ASCII whitespace and append the ``end`` token.

        ``is_counted`` selects the rows included in word counts and must not be null. The buckets
        are sized for ``n_entries`` lookup entries in addition to the corpus's own words.
        """
        counted_pieces, uncounted_pieces = (
            _build_pieces(documents.filter(is_counted == flag), end).withColumn(
                "is_counted", lit(flag)
            )
            for flag in (True, False)
        )
        pieces = counted_pieces.union(uncounted_pieces).withColumn(
            "piece", monotonically_increasing_id()
        )
        pieces = materialize(pieces)
        (n_words,) = pieces.agg(F.sum("n_words")).first()
        n_buckets = ((n_words or 0) + n_entries) // _BUCKET_WORDS + 1
        return cls(pieces, materialize(_build_buckets(pieces, n_buckets)), n_buckets)

    @property
    def counted(self) -> DataFrame:
        """The pieces built from the rows selected by ``is_counted``."""
        return self.pieces.filter("is_counted").select(*_PIECE_COLUMNS)

    def counts(self) -> DataFrame:
        """Return each ``word`` in the counted rows with its ``count``."""

        def decode_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                words, (counts,) = decompress_words(row["words"]), decompress_arrays(
                    row["counts"]
                )
                yield pa.record_batch({"word": words, "count": counts}).filter(
                    counts > 0
                )

        return self.buckets.select("words", "counts").mapInArrow(
            decode_counts, "word string, count long"
        )

    def numbered(
        self, entries: DataFrame, fallback: Callable[[pa.Array], np.ndarray]
    ) -> DataFrame:
        """Look up an integer for every word of every piece.

        A word maps to its ``number`` in ``entries``, or to the result of ``fallback`` if missing.
        Each output row holds the ``numbers`` for some vocabulary positions (``places``) of a ``piece``.
        """
        n_buckets = self.n_buckets
        schema = "piece long, places binary, numbers binary"
        arrow_schema = ddl_to_arrow_schema(schema)

        def partition_entries(batch: pa.RecordBatch) -> Columns:
            return _partition_by_bucket(
                batch["text"], n_buckets, numbers=batch["number"].to_numpy()
            )

        def look_up_words(bucket: pa.Table, bucket_entries: pa.Table) -> pa.Table:
            if not len(bucket):
                return arrow_schema.empty_table()
            words = decompress_words(bucket["words"][0].as_py())
            entry_indices = index_in(
                words, split(bucket_entries["words"].to_pylist()), missing=-1
            )
            word_values = np.append(
                _from_binary_array(bucket_entries["numbers"], np.int64), 0
            )[entry_indices]
            word_values[entry_indices < 0] = fallback(words.filter(entry_indices < 0))
            piece_ids, sizes, positions, word_ids = decompress_arrays(
                bucket["places"][0].as_py()
            )
            packed_columns = [
                to_binary_array(values, sizes)
                for values in (positions.astype(np.int32), word_values[word_ids])
            ]
            return pa.table([piece_ids, *packed_columns], schema=arrow_schema)

        entries = entries.selectExpr("word text", "bigint(number) number")
        partitioned_entries = map_slices(
            entries, partition_entries, "bucket long, words binary, numbers binary"
        )
        cogrouped = (
            self.buckets.drop("counts")
            .groupBy("bucket")
            .cogroup(partitioned_entries.groupBy("bucket"))
        )
        return cogrouped.applyInArrow(look_up_words, schema)

    def per_text(
        self, lookups_df: DataFrame, func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Return one row per text, with its passthrough columns and those computed by ``func``.

        ``func`` receives the values looked up for a piece's words, then its ``ids`` and ``sizes``.
        """
        passthrough_schema = self.pieces.drop("n_words", *_PIECE_COLUMNS).schema
        output_schema = StructType.fromDDL(schema)
        for field in passthrough_schema:
            output_schema.add(field.name, field.dataType.elementType)
        arrow_schema = ddl_to_arrow_schema(output_schema.toDDL())

        def expand_piece(piece: pa.Table, lookups: pa.Table) -> pa.Table:
            positions = _from_binary_array(lookups["places"], np.int32)
            word_values = np.empty(len(positions), np.int64)
            word_values[positions] = _from_binary_array(lookups["numbers"], np.int64)
            computed = func(word_values, *decompress_arrays(piece["tokens"][0].as_py()))
            passthrough = {
                name: pc.list_flatten(piece[name]) for name in passthrough_schema.names
            }
            return pa.Table.from_pydict({**computed, **passthrough}, arrow_schema)

        cogrouped = (
            self.pieces.drop("words")
            .groupBy("piece")
            .cogroup(lookups_df.groupBy("piece"))
        )
        return cogrouped.applyInArrow(expand_piece, output_schema)
