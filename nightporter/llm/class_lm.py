"""A class-based n-gram language model (Brown et al., 1992).

    P(word | history) = P(class of word | classes of history) * P(word | its class)

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text.
Classes are learned by exchange clustering, which assigns each word based on its own neighbours. It
is initialised from a coarse clustering of *units*: each frequent word is its own unit, and other
words are grouped by suffix. The final model classifies only out-of-vocabulary words by suffix.

The vocabulary grows with the corpus, so it remains a DataFrame. Only the most frequent words are
sent to tasks; the counts and classes of the rest are joined to the texts through a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    desc,
    lit,
    log10,
    right,
)

from nightporter.llm.arrays import index_in, owners, to_utf8_buffer
from nightporter.llm.batches import compute_histogram, map_slices
from nightporter.llm.exchange import exchange_classes
from nightporter.llm.pieces import Tokens, to_binary_array, iter_pieces
from nightporter.llm.word_classes import (
    CELL_COUNTS_SCHEMA,
    HubWords,
    to_sparse_counts,
    place_words,
    sum_sparse_counts,
)
from nightporter.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    shuffles_released,
)

END_TOKEN = ""
_SUFFIX_LENGTH = 3
# Additive smoothing, applied to every word and to one unknown word per class.
_PSEUDO_COUNT = 0.5
_PATH_COLUMNS = ["n_tokens", "path"]
_TOKEN_BATCH_SIZE = 1 << 18


def _encode_ngrams(
    token_ids: np.ndarray, end_id: int, lengths: np.ndarray, base: int, n: int
) -> np.ndarray:
    """Encode the n-gram ending at each token as digits in ``base``, left-padded with ``end_id``."""
    digits = ngrams = token_ids.astype(np.int64)
    for lag in range(1, n):
        digits = np.roll(digits, 1)
        digits[np.cumsum(lengths) - lengths] = end_id
        ngrams = ngrams + digits * base**lag
    return ngrams


def _collect_top_words(word_counts: DataFrame, limit: int) -> pa.Table:
    return word_counts.orderBy(desc("count"), "word").limit(limit).toArrow()


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Return smoothed P(class | history), using the next lower-order distribution as the prior."""
    num_classes = counts.shape[-1]
    prior = _smooth_counts(counts.sum(axis=0)) if counts.ndim > 1 else 1 / num_classes
    prior_weight = num_classes * 4 ** (counts.ndim - 1)
    return (counts + prior_weight * prior) / (
        counts.sum(axis=-1, keepdims=True) + prior_weight
    )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` and their ``counts``. The top ``own_units`` each form a unit."""

    words: pa.Array
    counts: np.ndarray
    own_units: int
    endings: pa.Array

    @classmethod
    def of(cls, vocabulary: DataFrame, max_words: int, max_suffixes: int) -> "Lexicon":
        top_words = _collect_top_words(vocabulary, max_words)
        suffix_counts = vocabulary.groupBy(
            right("word", lit(_SUFFIX_LENGTH)).alias("word")
        ).count()
        return cls(
            top_words["word"].combine_chunks(),
            top_words["count"].to_numpy(),
            len(top_words),
            _collect_top_words(suffix_counts, max_suffixes)["word"].combine_chunks(),
        )

    @property
    def units(self) -> int:
        return self.own_units + len(self.endings) + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's rank and unit ID. Missing words get the lexicon size as their rank."""
        ranks = index_in(words, self.words, missing=len(self.words))
        suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH)
        suffix_unit_ids = self.own_units + index_in(
            suffixes, self.endings, missing=len(self.endings)
        )
        return ranks, np.where(ranks < self.own_units, ranks, suffix_unit_ids)

    def count_bigrams(self, pieces: DataFrame) -> np.ndarray:
        """Return the matrix of unit bigram counts across all texts."""

        def encode_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for piece in iter_pieces(batches):
                unit_ids = self.look_up(piece.words)[1]
                yield _encode_ngrams(
                    unit_ids[piece.ids], unit_ids[-1], piece.sizes, self.units, 2
                )

        return compute_histogram(pieces, encode_bigrams, self.units**2).reshape(
            self.units, self.units
        )


@dataclass(frozen=True)
class ClassTables:
    """Fixed-size word class lookup tables that are sent to each task.

    ``class_of`` maps lexicon words to classes; ``unseen_class`` classifies unseen words by unit.
    """

    lexicon: Lexicon
    classes: int
    class_of: np.ndarray
    unseen_class: np.ndarray

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Pack each word's count and class into one integer, treating non-lexicon words as unseen."""
        ranks, unit_ids = self.lexicon.look_up(words)
        counts = np.append(self.lexicon.counts, 0)[ranks]
        class_ids = np.where(
            counts > 0, np.append(self.class_of, 0)[ranks], self.unseen_class[unit_ids]
        )
        return counts * self.classes + class_ids

    def _paths_of(
        self, word_codes: np.ndarray, token_ids: np.ndarray, lengths: np.ndarray
    ) -> dict:
        (counts, class_ids), starts = (
            np.divmod(word_codes, self.classes),
            np.cumsum(lengths) - lengths,
        )
        return {
            "n_tokens": lengths,
            "path": to_binary_array(
                class_ids.astype(np.min_scalar_type(self.classes))[token_ids], lengths
            ),
            "count_logs": np.add.reduceat(
                np.log10(counts + _PSEUDO_COUNT)[token_ids], starts
            ),
            "n_known": np.add.reduceat((counts > 0)[token_ids], starts, dtype=np.int64),
        }

    def paths(self, tokens: Tokens, vocabulary: DataFrame) -> DataFrame:
        """Return each text's class sequence (``path``) and aggregated token statistics."""
        if len(self.lexicon.counts):
            vocabulary = vocabulary.filter(
                col("count") <= int(self.lexicon.counts.min())
            )
        word_code = col("count") * self.classes + col("word_class")
        encoded = tokens.numbered(
            vocabulary.withColumn("number", word_code), self._numbers
        )
        schema = "n_tokens long, path binary, count_logs double, n_known long"
        return tokens.per_text(encoded, self._paths_of, schema)

    def ngrams(
        self, batch: pa.RecordBatch, n: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sequence lengths and encoded class n-grams for each chunk of a ``paths`` batch."""
        chunk_ids = np.cumsum(batch["n_tokens"].to_numpy()) // _TOKEN_BATCH_SIZE
        _, starts, row_counts = np.unique(
            chunk_ids, return_index=True, return_counts=True
        )
        for chunk in map(batch.slice, starts.tolist(), row_counts.tolist()):
            lengths = chunk["n_tokens"].to_numpy()
            class_ids = to_utf8_buffer(chunk["path"])[0].view(
                np.min_scalar_type(self.classes)
            )
            yield lengths, _encode_ngrams(
                class_ids, int(class_ids[-1]), lengths, self.classes, n
            )

    def count_ngrams(self, class_sequences: DataFrame, n: int) -> np.ndarray:
        """Return class n-gram counts as an ``n``-dimensional array."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.classes**n, np.int64)
            for batch in batches:
                for _, ngrams in self.ngrams(batch, n):
                    np.add.at(counts, ngrams, 1)
            yield pa.record_batch(to_sparse_counts(counts))

        partial_counts = class_sequences.select(*_PATH_COLUMNS).mapInArrow(
            count_partition, CELL_COUNTS_SCHEMA
        )
        return sum_sparse_counts(partial_counts, *[self.classes] * n)


def _count_class_members(
    vocabulary: DataFrame, lexicon: Lexicon, classes: int
) -> np.ndarray:
    """Count the distinct words for each (unit, class) pair."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        unit_ids = lexicon.look_up(batch["text"])[1].astype(np.int64)
        return to_sparse_counts(
            np.bincount(unit_ids * classes + batch["word_class"].to_numpy())
        )

    words = vocabulary.select(col("word").alias("text"), "word_class")
    return sum_sparse_counts(
        map_slices(words, count_batch, CELL_COUNTS_SCHEMA), lexicon.units, classes
    )


@dataclass(frozen=True)
class ClassLanguageModel:
    """A fitted model. ``vocabulary`` has ``word``, ``count`` and ``word_class`` per distinct token.

    ``transitions`` holds P(class | history), and ``class_mass`` holds the denominators that
    normalise smoothed word counts to P(word | class). ``corpus`` stores the class sequences of the
    documents passed to :meth:`fit`, so scoring them needs no second vocabulary lookup.
    """

    vocabulary: DataFrame
    tables: ClassTables
    transitions: np.ndarray
    class_mass: np.ndarray
    train_tokens: int
    distinct_tokens: int
    corpus: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        classes: int = 48,
        order: int = 3,
        word_units: int = 1536,
        ending_units: int = 1024,
        lexicon_words: int = 200_000,
        sweeps: int = 6,
        block_tokens: int = 500_000,
        held_out: Column | None = None,
    ) -> "ClassLanguageModel":
        """Fit the model from counts of words, unit bigrams, word bigrams and class n-grams.

        The initial clustering stores one count per pair of units, and scoring stores
        ``classes ** order`` probabilities. ``lexicon_words`` trades memory against shuffle size and
        does not affect scores. Each task clusters words covering about ``block_tokens`` tokens at
        a time. Rows where ``held_out`` is true are excluded from training.
        """
        is_training = lit(True) if held_out is None else ~held_out.eqNullSafe(True)
        id_columns = ["doc_id"] if "doc_id" in documents.columns else []
        texts = documents.select(*id_columns, "text", is_training.alias("is_training"))
        with shuffles_released(documents.sparkSession):
            tokens = Tokens.of(texts, END_TOKEN, col("is_training"))
            training_df = tokens.counted
            word_counts = materialize(tokens.counts())
            unit_lexicon = Lexicon.of(word_counts, word_units, ending_units)
            bigrams = unit_lexicon.count_bigrams(training_df)
            num_word_units = unit_lexicon.own_units
            initial_classes = exchange_classes(bigrams, classes, sweeps)
            assign_classes = partial(
                place_words,
                training_df,
                lambda words: initial_classes[unit_lexicon.look_up(words)[1]],
                HubWords(
                    unit_lexicon.words,
                    unit_lexicon.counts,
                    bigrams[:num_word_units, :num_word_units],
                ),
                classes,
                sweeps,
                blocks=max(1, math.ceil(bigrams[num_word_units:].sum() / block_tokens)),
            )
            vocabulary = materialize_and_clean_up(
                documents.sparkSession, assign_classes
            )

            # Drop empty classes. Unseen words get the most common class for their suffix.
            member_counts = _count_class_members(vocabulary, unit_lexicon, classes)
            used_classes = np.flatnonzero(member_counts.any(axis=0)).tolist() or [0]
            member_counts = member_counts[:, used_classes]
            reindexed_class = array_position(lit(used_classes), col("word_class")) - 1
            vocabulary = vocabulary.withColumn("word_class", reindexed_class)
            class_votes = np.where(
                member_counts.any(axis=1, keepdims=True),
                member_counts,
                member_counts.sum(axis=0),
            )
            top_words = _collect_top_words(vocabulary, max(lexicon_words, word_units))
            words = top_words["word"].combine_chunks()
            counts = top_words["count"].to_numpy()
            lexicon = Lexicon(words, counts, num_word_units, unit_lexicon.endings)
            tables = ClassTables(
                lexicon,
                len(used_classes),
                top_words["word_class"].to_numpy(),
                class_votes.argmax(1),
            )

            corpus = materialize(tables.paths(tokens, vocabulary))
            ngram_counts = tables.count_ngrams(corpus.filter("is_training"), order)

        tokens_per_class = ngram_counts.reshape(-1, len(ngram_counts)).sum(axis=0)
        class_mass = tokens_per_class + _PSEUDO_COUNT * (member_counts.sum(axis=0) + 1)
        token_totals = int(tokens_per_class.sum()), int(member_counts.sum())
        return cls(
            vocabulary,
            tables,
            _smooth_counts(ngram_counts),
            class_mass,
            *token_totals,
            corpus,
        )

    def score(self, documents: DataFrame | None = None) -> DataFrame:
        """Return each row's ``doc_id`` and the likelihood of its text. Other columns are ignored.

        ``n_tokens`` counts all tokens and ``n_known`` counts those seen in training. ``score`` is
        the text's log10 probability, ``perplexity`` is its per-token perplexity, and ``base_score``
        is its log10 probability under a smoothed unigram baseline. A null or empty text is a single
        end token. Rows with null or duplicate IDs are scored independently. If ``documents`` is
        omitted, the documents passed to :meth:`fit` are scored, including held-out rows.
        """
        tables, order = self.tables, self.transitions.ndim
        log_weights = np.log10(self.transitions / self.class_mass).ravel()

        @arrow_udf("double")
        def sum_class_log_weights(
            n_tokens: pa.Array, class_sequences: pa.Array
        ) -> pa.Array:
            chunks = tables.ngrams(
                pa.record_batch([n_tokens, class_sequences], _PATH_COLUMNS), order
            )
            sums = [
                np.bincount(owners(lengths), log_weights[ngrams])
                for lengths, ngrams in chunks
            ]
            return pa.array(np.concatenate([[], *sums]))

        df = self.corpus
        if documents is not None:
            texts = documents.select("doc_id", "text")
            tokens = Tokens.of(texts, END_TOKEN, lit(False), self.distinct_tokens)
            df = tables.paths(tokens, self.vocabulary)
        df = df.withColumn("class_logs", sum_class_log_weights(*_PATH_COLUMNS))

        token_count = col("n_tokens")
        log_count_sum = col("count_logs")
        unigram_mass = self.train_tokens + _PSEUDO_COUNT * (self.distinct_tokens + 1)
        score = log_count_sum + col("class_logs")
        return df.select(
            "doc_id",
            "n_tokens",
            "n_known",
            (log_count_sum - token_count * log10(lit(unigram_mass))).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10.0, -score / token_count).alias("perplexity"),
        )
