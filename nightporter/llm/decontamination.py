"""Detect and remove benchmark contamination in a training corpus.

Each task builds a word-level FM-index for every corpus shard it reads and searches it for all word
windows (n-grams) of the benchmark items. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    expr,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from nightporter.llm.arrays import (
    ALPHANUMERIC,
    Words,
    index_in,
    build_list_array,
    owners,
    places,
    build_struct_array,
)
from nightporter.llm.batches import text_or_empty, with_computed_columns
from nightporter.llm.fm_index import FMIndex
from nightporter.llm.spans import SPANS_TYPE, merge_spans, replace_spans
from nightporter.sources.scratch import materialize

_HITS_SCHEMA = (
    f"n_words long, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}, item_ids array<string>"
)
_TEXT_END, _FIRST_WORD = 1, 2


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), ALPHANUMERIC)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


@dataclass(frozen=True)
class _Windows:
    """Deduplicated word windows for a block of benchmark items.

    Each window is a row of indices into ``vocabulary``, padded with -1. The items containing window
    ``w`` are ``items[bounds[w]:bounds[w + 1]]``, stored as indices into ``item_ids``.
    """

    vocabulary: pa.Array
    windows: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, width: int) -> "_Windows":
        words = _words(block["text"].combine_chunks())
        vocabulary, word_ids = words.encoded()
        window_counts = np.where(
            words.per_text > 0, np.maximum(words.per_text - width + 1, 1), 0
        )
        item_idx = owners(window_counts)
        positions = (words.firsts[item_idx] + places(window_counts))[
            :, None
        ] + np.arange(width)
        is_within_item = positions < words.firsts[item_idx + 1, None]
        all_windows = np.where(
            is_within_item, word_ids.take(positions, mode="clip"), -1
        )
        windows, window_idx = np.unique(all_windows, axis=0, return_inverse=True)
        window_idx, item_idx = _distinct_pairs(window_idx.ravel(), item_idx)
        bounds = np.searchsorted(window_idx, np.arange(len(windows) + 1))
        return cls(
            vocabulary, windows, bounds, item_idx, block["item_id"].combine_chunks()
        )

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and start position of every match, sorted by position.

        Positions are word offsets that also count one separator after each text.
        """
        vocabulary, word_ids = words.encoded()
        index = FMIndex(np.insert(word_ids + _FIRST_WORD, words.firsts[1:], _TEXT_END))
        local_ids = index_in(self.vocabulary, vocabulary, missing=-1)
        phrases = np.append(np.where(local_ids < 0, -1, local_ids + _FIRST_WORD), 0)[
            self.windows
        ]
        candidates = np.flatnonzero((phrases >= 0).all(axis=1))
        phrase_idx, starts = index.occurrences(phrases[candidates])
        order = np.argsort(starts)
        return candidates[phrase_idx[order]], starts[order]

    def _item_lists(
        self, text_idx: np.ndarray, window_idx: np.ndarray, n_texts: int
    ) -> pa.Array:
        text_idx, window_idx = _distinct_pairs(text_idx, window_idx)
        item_counts = np.diff(self.bounds)[window_idx]
        item_idx = self.items[
            np.repeat(self.bounds[window_idx], item_counts) + places(item_counts)
        ]
        text_idx, item_idx = _distinct_pairs(np.repeat(text_idx, item_counts), item_idx)
        return build_list_array(text_idx, self.item_ids.take(item_idx), n_texts)

    def search(self, shard: pa.Array) -> dict:
        """Compute the ``_HITS_SCHEMA`` columns for each text in a shard."""
        words = _words(shard)
        window_idx, starts = self._occurrences(words)
        text_offsets = words.firsts + np.arange(len(words.firsts))
        text_idx = np.searchsorted(text_offsets, starts, side="right") - 1
        item_ids = self._item_lists(text_idx, window_idx, len(shard))

        max_ends = np.maximum.accumulate(
            starts + (self.windows >= 0).sum(axis=1)[window_idx]
        )
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > max_ends[:-1]
        text_idx = text_idx[is_gap[:-1]]
        span_starts = starts[is_gap[:-1]] - text_offsets[text_idx]
        span_ends = max_ends[is_gap[1:]] - text_offsets[text_idx]

        word_starts = np.append(words.starts, len(words.data))
        byte_bounds = word_starts[
            words.firsts[text_idx] + np.stack([span_starts, span_ends])
        ]
        char_starts, char_ends = words.code_points(
            text_idx, np.minimum(byte_bounds, words.offsets[text_idx + 1])
        )
        return {
            "n_words": words.per_text,
            "word_spans": build_list_array(
                text_idx,
                build_struct_array(start=span_starts, end=span_ends),
                len(shard),
            ),
            "spans": build_list_array(
                text_idx,
                build_struct_array(start=char_starts, end=char_ends),
                len(shard),
            ),
            "item_ids": item_ids,
        }


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into one or more blocks of about ``block_bytes``."""
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty()
    ).distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_idx in range(n_blocks):
        yield items_df.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_idx
        ).toArrow()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag document words covered by a window of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case.
    A window is ``window_words`` consecutive words of an item, or the whole item if shorter. Adds:

    - ``n_words`` and ``n_hit``: the total and flagged word counts;
    - ``word_spans`` and ``spans``: the maximal flagged spans as word and code point offsets
      respectively, each extending to the start of the next word;
    - ``item_ids``: the distinct IDs of the matched items, as sorted strings;
    - ``clean_text``: the text with the spans removed.

    Items with no words never match. Items with a null ID flag words but are not listed. Items are
    sent to the tasks in blocks of about ``block_bytes``; each block requires one corpus scan.
    """
    hit_cols = ["n_words", "word_spans", "spans", "item_ids"]
    base_df = documents.drop(*hit_cols, "n_hit", "clean_text")
    hits_df = base_df.select(struct("*").alias("document"), col("text"))
    for block_idx, block in enumerate(_split_benchmark(benchmark, block_bytes)):
        search = _Windows.of(block, window_words).search
        if block_idx:
            prev_df = materialize(
                hits_df.select("document", struct(*hit_cols).alias("earlier"))
            )
            hits_df = with_computed_columns(
                prev_df.select("*", "document.text"), search, _HITS_SCHEMA, shard_bytes
            )
            combined = {name: concat(f"earlier.{name}", name) for name in hit_cols[1:]}
            hits_df = hits_df.withColumns(
                combined | {name: merge_spans(combined[name]) for name in hit_cols[1:3]}
            )
        else:
            hits_df = with_computed_columns(hits_df, search, _HITS_SCHEMA, shard_bytes)
    return hits_df.select("document.*", *hit_cols).withColumns(
        {
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "n_hit": expr(
                "aggregate(word_spans, 0L, (n, span) -> n + span.end - span.start)"
            ),
            "clean_text": replace_spans(col("text"), col("spans")),
        }
    )
