"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split, left to right, into the longest phrases found in a language's reference
text. The fewer bits needed to encode these phrases, the closer the text is to that language.
"""

import pickle
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nightporter.llm.arrays import owners, translate, to_utf8_buffer
from nightporter.llm.batches import text_or_empty, with_computed_columns
from nightporter.llm.sampling import SampleLimits, sample_labelled_texts
from nightporter.llm.shipping import ensure_package_shipped

# Parsing is vectorized across thousands of blocks. Phrases never cross a block boundary.
BLOCK_BYTES = 256
_PADDING, _UNSEEN = 0, 1
_LETTER_TABLE = bytes(
    b if b > 0x7F or chr(b).isalpha() else ord(" ") for b in range(256)
)


def normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of ASCII non-letters into a single space.

    Returns the bytes and offsets in the same format as ``to_utf8_buffer``.
    """
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    data = translate(data, _LETTER_TABLE)
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == ord(" ")) & (data[:-1] == ord(" "))
    is_extra_space[offsets] = False
    return data[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def build_suffix_automaton(text: Sequence[int]) -> list[dict[int, int]]:
    """Return each state's transitions in the suffix automaton of ``text``. The start state is 0."""
    transitions = [{}]
    suffix_link = [-1]
    max_len = [0]
    last = 0

    def add_state(state_transitions: dict[int, int], link: int, length: int) -> int:
        transitions.append(state_transitions)
        suffix_link.append(link)
        max_len.append(length)
        return len(transitions) - 1

    for symbol in text:
        state = last
        last = add_state({}, 0, max_len[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][symbol]
        if max_len[target] > max_len[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_link[target], max_len[state] + 1
            )
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions


@dataclass(frozen=True)
class Parser:
    """A suffix automaton stored as a complete transition table.

    A missing transition on symbol ``s`` falls back to row ``s``, which represents a new phrase
    starting with that symbol. The automaton's states are stored after these fallback rows.
    """

    symbols: bytes
    table: np.ndarray
    phrase_bits: float

    @classmethod
    def of(cls, reference: np.ndarray) -> "Parser":
        alphabet, encoded = np.unique(reference, return_inverse=True)
        n_symbols = len(alphabet) + 2
        symbols = np.full(256, _UNSEEN, np.uint8)
        symbols[0], symbols[alphabet] = _PADDING, np.arange(2, n_symbols)
        transitions = build_suffix_automaton((encoded + 2).tolist())
        n_rows = n_symbols + len(transitions)
        table = np.tile(
            np.arange(n_symbols, dtype=np.min_scalar_type(n_rows)), (n_rows, 1)
        )
        for state, state_transitions in enumerate(transitions, n_symbols):
            for symbol, target in state_transitions.items():
                table[state, symbol] = n_symbols + target
        table[:, _PADDING] = n_symbols
        for symbol, target in transitions[0].items():
            table[symbol] = table[n_symbols + target]
        # A phrase is encoded as an offset into the reference, or as a literal byte if unmatched.
        return cls(symbols.tobytes(), table, float(np.log2(len(reference) + 256)))

    def phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of bytes. Columns may be zero-padded."""
        n_symbols = self.table.shape[1]
        transitions = self.table.ravel()
        state, count = np.zeros((2, blocks.shape[1]), np.int32)
        for symbol in translate(blocks, self.symbols).reshape(blocks.shape):
            state = transitions.take(state * np.intp(n_symbols) + symbol)
            count += state < n_symbols
        return count


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one parser per language."""

    parsers: dict[str, Parser]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        reference_bytes: int = 32_000,
        sample_limits: SampleLimits = SampleLimits(texts=100, bytes=8 << 20),
    ) -> "LanguageIdentifier":
        """Fit on a sample of the texts that contain a letter and have a ``lang`` label.

        Each sampled text contributes an equal share of its language's reference, or its full content
        if shorter. A parser uses at most eight bytes per reference byte per distinct byte value.
        """

        def build_parser(group: pa.Table) -> pa.Table:
            data, offsets = normalize_letters(group["text"].combine_chunks().sort())
            parts, remaining_bytes = [], reference_bytes
            for text in sorted(np.split(data, offsets[1:-1]), key=len):
                size = min(len(text), remaining_bytes // (len(group) - len(parts)))
                parts.append(text[(len(text) - size) // 2 :][:size])
                remaining_bytes -= size
            parser = pickle.dumps(Parser.of(np.concatenate(parts)))
            return pa.table(
                {"lang": group["label"][:1].cast(pa.string()), "parser": [parser]}
            )

        sample_df = sample_labelled_texts(
            documents.filter(r"text RLIKE '\\p{L}'"), "lang", sample_limits
        )
        by_language = (
            ensure_package_shipped(sample_df)
            .select("label", text_or_empty())
            .groupBy("label")
        )
        rows = sorted(
            by_language.applyInArrow(
                build_parser, "lang string, parser binary"
            ).collect()
        )
        return cls({lang: pickle.loads(parser) for lang, parser in rows})

    def _predict(self, texts: pa.Array) -> dict:
        data, offsets = normalize_letters(texts)
        sizes = np.diff(offsets)
        padded = np.insert(data, np.repeat(offsets[1:], -sizes % BLOCK_BYTES), 0)
        blocks = padded.reshape(-1, BLOCK_BYTES).T.copy()
        text_idx = owners(-(-sizes // BLOCK_BYTES))
        bits = np.zeros((max(1, len(self.parsers)), len(texts)))
        for lang_bits, parser in zip(bits, self.parsers.values()):
            lang_bits += parser.phrase_bits * np.bincount(
                text_idx, parser.phrases(blocks), len(lang_bits)
            )
        min_bits = bits.min(axis=0)
        has_prediction = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.parsers
        )
        labels = pa.array([*self.parsers, "und"])
        return {
            "lang_pred": labels.take(
                np.where(has_prediction, bits.argmin(axis=0), len(self.parsers))
            ),
            "score": has_prediction / np.exp2(min_bits - bits).sum(axis=0),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(sizes, 1), mask=~has_prediction
            ),
        }

    def predict(self, documents: DataFrame) -> DataFrame:
        """Predict the language that encodes each text in the fewest bits, breaking ties by name.

        Adds ``lang_pred`` (the language), ``score`` (its normalized probability, derived from the
        code lengths) and ``bits_per_byte`` (the estimated cross-entropy). These are ``und``, 0 and
        null if the text has no letters or the model has no fitted languages.
        """
        schema = "lang_pred string, score double, bits_per_byte double"
        return with_computed_columns(documents, self._predict, schema)
