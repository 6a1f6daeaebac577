"""Quality filters based on repetition counts and histogram distances from language profiles.

The character class distribution detects excessive symbols and all-caps text. The distribution of a
language's common words detects keyword lists, menus and incoherent text. Both are compared using
the Jensen-Shannon distance, which is 0 for equal histograms and 1 for disjoint ones.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from nightporter.llm.arrays import (
    NON_BLANK,
    Words,
    byte_class,
    index_in,
    owners,
    translate,
)
from nightporter.llm.batches import map_slices, with_computed_columns
from nightporter.sources.scratch import materialize

CHAR_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "blank",
    "break",
    "punctuation",
    "symbol",
)
# Character class for each Unicode general category or category group. The rest are symbols.
_UNICODE_CATEGORY_TO_CLASS = {
    "Lu": "upper",
    "Ll": "lower",
    "Lt": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
    "Zs": "blank",
    "Z": "break",
}
# Characters counted as symbols, although Unicode classifies some of them as punctuation.
_SYMBOLS = "#*$%&|<>"
_SYMBOL_BYTES = byte_class(f"[{_SYMBOLS}]".encode())
_WORD_STRIP_CHARS = ".,;:!?\"'()"
_RESULTS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean,
    nearest_lang string, char_distance double, word_distance double
"""


@cache
def _build_char_class_table() -> np.ndarray:
    categories = list(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    category_to_class = {
        name: CHAR_CLASSES.index(
            _UNICODE_CATEGORY_TO_CLASS.get(name)
            or _UNICODE_CATEGORY_TO_CLASS.get(name[0], "symbol")
        )
        for name in set(categories)
    }
    table = np.fromiter(map(category_to_class.get, categories), np.uint8)
    for chars, name in (("\t", "blank"), ("\n\v\f\r", "break"), (_SYMBOLS, "symbol")):
        table[list(chars.encode())] = CHAR_CLASSES.index(name)
    return table


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


class _TextStats:
    """Statistics for a batch of texts, tokenized once for all metrics.

    ``classes`` counts each text's characters by class. ``plain`` is the normalized vocabulary
    (lowercased, surrounding punctuation stripped), and ``plain_ids`` is each word's index into it.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        self.words = Words.of(texts, NON_BLANK)
        self.text_of_word = owners(self.words.per_text)
        vocab, self._ids = self.words.encoded()
        normalized = pc.ascii_trim(
            pc.utf8_lower(vocab), _WORD_STRIP_CHARS
        ).dictionary_encode()
        self.plain, self.plain_ids = (
            normalized.dictionary,
            normalized.indices.to_numpy()[self._ids],
        )

        code_points = np.frombuffer(
            self.words.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes_by_text = np.split(
            _build_char_class_table()[code_points],
            np.cumsum(pc.utf8_length(texts))[:-1],
        )
        self.classes = np.array(
            [
                np.bincount(class_ids, minlength=len(CHAR_CLASSES))
                for class_ids in classes_by_text
            ]
        )

    def _repeated_words(self) -> np.ndarray:
        ids = self._ids.astype(np.int64)
        text_indices = self.text_of_word
        starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
        vocab_size = ids.max(initial=0) + 1
        _, suffix_ids = np.unique(
            ids[starts + 1] * vocab_size + ids[starts + 2], return_inverse=True
        )
        trigram_keys = (text_indices[starts] * vocab_size + ids[starts]) * len(
            starts
        ) + suffix_ids
        _, trigram_ids, counts = np.unique(
            trigram_keys, return_inverse=True, return_counts=True
        )
        is_repeated = np.zeros(len(ids), bool)
        is_repeated[starts[counts[trigram_ids] > 1, None] + np.arange(3)] = True
        return np.bincount(text_indices[is_repeated], minlength=len(self.texts))

    def _per_text(self, byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), self.words.offsets))

    def counts(self) -> dict:
        encoded = self.texts.cast(pa.large_binary()).to_pylist()
        return {
            "n_words": self.words.per_text,
            "word_chars": self.classes.sum(axis=1) - self._per_text(~self.words.inside),
            "n_symbols": self._per_text(
                translate(self.words.data, _SYMBOL_BYTES).view(bool)
            ),
            "n_dup_lines": list(map(_count_duplicate_lines, encoded)),
            "n_repeat_words": self._repeated_words(),
        }

    def word_counts(self, common_words: pa.Array) -> np.ndarray:
        """Count each of ``common_words`` per text, with a final bin for all other words."""
        n_bins = len(common_words) + 1
        bins = index_in(self.plain, common_words, missing=len(common_words))
        flat_indices = self.text_of_word * n_bins + bins[self.plain_ids]
        return np.bincount(flat_indices, minlength=len(self.texts) * n_bins).reshape(
            -1, n_bins
        )


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's distance from the ``reference`` distribution, or 1 for an all-zero row."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    totals = counts.sum(axis=1)
    observed = counts / np.maximum(totals, 1)[:, None]
    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.where(totals > 0, np.sqrt(divergence.clip(0, 1)), 1)


@dataclass(frozen=True)
class DistanceThreshold:
    """The maximum ``distance`` for a long text. Texts under ``min_length`` units are exempt."""

    distance: float
    min_length: int

    def strain(self, distance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the ratio of each distance to its threshold, which is relaxed for short texts.

        Sampling noise gives n units in k bins a divergence of about (k - 1) / (8 n ln 2).
        """
        length = counts.sum(axis=1)
        sampling_noise = (counts.shape[1] - 1) / (8 * np.maximum(length, 1) * np.log(2))
        return (
            (length >= self.min_length)
            * distance
            / np.sqrt(self.distance**2 + 2 * sampling_noise)
        )


@dataclass(frozen=True)
class LanguageProfile:
    """Distributions of character classes and common words, with a final bin for all other words."""

    characters: np.ndarray
    common_words: pa.Array
    words: np.ndarray


Profiles = dict[str, LanguageProfile]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and the settings for building language profiles.

    A text fails the base rules if it has under ``min_words`` words, or over half of them are in
    repeated trigrams. A profile holds a language's ``common_words`` most frequent words and needs
    ``min_profile_words`` words of text. Exceeding ``max_languages`` languages raises an error.
    """

    min_words: int = 50
    characters: DistanceThreshold = DistanceThreshold(distance=0.2, min_length=200)
    words: DistanceThreshold = DistanceThreshold(distance=0.2, min_length=50)
    common_words: int = 16
    min_profile_words: int = 1000
    max_languages: int = 1000

    def _verdicts(self, stats: _TextStats, profiles: Profiles) -> dict:
        counts, n_texts = stats.counts(), len(stats.texts)
        n_words = counts["n_words"]
        class_counts = stats.classes
        base_failed = (n_words < self.min_words) | (
            2 * counts["n_repeat_words"] > n_words
        )
        scores = np.zeros((max(1, len(profiles)), 3, n_texts))
        for profile_scores, profile in zip(scores, profiles.values()):
            word_counts = stats.word_counts(profile.common_words)
            char_distance = jensen_shannon(class_counts, profile.characters)
            word_distance = jensen_shannon(word_counts, profile.words)
            ratios = self.characters.strain(
                char_distance, class_counts
            ), self.words.strain(word_distance, word_counts)
            profile_scores[:] = char_distance, word_distance, np.maximum(*ratios)
        nearest = scores[:, :2].sum(axis=1).argmin(axis=0)
        char_distance, word_distance, max_ratio = scores[
            nearest, :, np.arange(n_texts)
        ].T
        langs = pa.array(profiles, pa.string())
        null_mask = (n_words == 0) | (not profiles)
        return counts | {
            "base_failed": base_failed,
            "kept": ~base_failed & (max_ratio <= 1),
            "nearest_lang": langs.take(pa.array(nearest, mask=null_mask)),
            "char_distance": pa.array(char_distance, mask=null_mask),
            "word_distance": pa.array(word_distance, mask=null_mask),
        }

    def _tallies(self, prev_profiles: Profiles, batch: pa.RecordBatch) -> dict:
        """Compute per-language word counts and totals over the texts that pass the rules.

        Totals are indexed by ``slot``: one per character class, then the total word count.
        """
        stats = _TextStats(batch["text"])
        langs = batch["lang"].dictionary_encode()
        lang_ids = langs.indices.to_numpy()
        is_kept = self._verdicts(stats, prev_profiles)["kept"]
        text_indices = stats.text_of_word
        lang_word_keys = (
            lang_ids[text_indices].astype(np.int64) << 32 | stats.plain_ids
        )[is_kept[text_indices]]
        lang_word_keys, counts = np.unique(lang_word_keys, return_counts=True)

        text_totals = np.column_stack([stats.classes, stats.words.per_text])
        lang_totals = np.zeros((len(langs.dictionary), text_totals.shape[1]), np.int64)
        np.add.at(lang_totals, lang_ids[is_kept], text_totals[is_kept])
        slot_lang_ids, slots = np.indices(lang_totals.shape).reshape(2, -1)
        words = stats.plain.take(lang_word_keys % 2**32)
        return {
            "lang": langs.dictionary.take(
                np.append(lang_word_keys >> 32, slot_lang_ids)
            ),
            "word": pa.concat_arrays([words, pa.nulls(len(slots), words.type)]),
            "slot": np.append(np.full(len(lang_word_keys), -1), slots),
            "count": np.append(counts, lang_totals),
        }

    def _refined(self, labelled_df: DataFrame, prev_profiles: Profiles) -> Profiles:
        schema = "lang string, word string, slot long, count long"
        counts_df = map_slices(
            labelled_df, partial(self._tallies, prev_profiles), schema
        )
        counts_df = counts_df.groupBy("lang", "word", "slot").agg(
            F.sum("count").alias("count")
        )
        rank_window = Window.partitionBy("lang", "slot").orderBy(desc("count"), "word")
        ranked_df = counts_df.withColumn("rank", row_number().over(rank_window))
        top_df = materialize(ranked_df.where(col("rank") <= self.common_words))
        if top_df.where("slot = 0").count() > self.max_languages:
            raise ValueError(f"lang has more than {self.max_languages} values")

        profiles = {}
        for lang, rows in (
            top_df.toArrow().to_pandas().sort_values(["slot", "rank"]).groupby("lang")
        ):
            top_words = rows[rows["slot"] < 0]
            *class_counts, n_words = rows["count"][rows["slot"] >= 0]
            if n_words >= max(1, self.min_profile_words):
                word_counts = np.append(
                    top_words["count"], n_words - top_words["count"].sum()
                )
                class_freqs = np.array(class_counts) / sum(class_counts)
                profiles[lang] = LanguageProfile(
                    class_freqs, pa.array(top_words["word"]), word_counts / n_words
                )
        return prev_profiles | profiles

    def profiles(self, documents: DataFrame, passes: int = 2) -> Profiles:
        """Build a profile for each ``lang`` from the whole corpus.

        The first pass uses every text that meets the base rules, including low-quality ones. Later
        passes use only the texts accepted by the previous profiles. A trusted corpus needs one pass.
        """
        labelled_df = documents.select(col("lang").cast("string"), "text").dropna()
        profiles = {}
        for _ in range(passes):
            profiles = self._refined(labelled_df, profiles)
        return profiles

    def judge(self, documents: DataFrame, profiles: Profiles) -> DataFrame:
        """Add quality metrics and a ``kept`` flag to each text. Words are split on ASCII whitespace.

        - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (of ``#*$%&|<>``);
        - ``n_dup_lines``, the non-blank lines that duplicate an earlier one;
        - ``n_repeat_words``, the words in any repeated trigram, and ``base_failed``;
        - ``nearest_lang``, and the ``char_distance`` and ``word_distance`` from its profile.

        A text is kept if it passes the base rules and both distances are within their thresholds.
        The last three columns are null for a text without words. Without profiles they are always
        null, and only the base rules apply. Ties between languages resolve to the first.
        """

        def evaluate_texts(texts: pa.Array) -> dict:
            return self._verdicts(_TextStats(texts), profiles)

        return with_computed_columns(documents, evaluate_texts, _RESULTS_SCHEMA)
