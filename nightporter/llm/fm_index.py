"""An FM-index (Ferragina and Manzini, 2000) over integer sequences, with batched phrase search."""

import numpy as np

from nightporter.llm.arrays import owners, places


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with a unique 0 sentinel.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_len = min(63 // symbol_bits, size)
    key = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        key <<= symbol_bits
        key[: size - offset] |= symbols[offset:]
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        by_key = np.argsort(key)
        suffixes, key = suffixes[by_key], key[by_key]
        order[slots] = suffixes
        is_boundary = np.concatenate([[True], key[1:] != key[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        key = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return order


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = np.append(
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        )
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(self._words[word_idx] & mask)


class WaveletTree:
    """A pointerless wavelet tree that stores a sequence as one bit vector per level.

    Levels partition the symbols by bit, least significant first, so the leaves are in sorted order.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(_RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols in the sequence, plus equal symbols before each position.

        If ``symbols`` is omitted, each query uses the symbol stored at its position.
        """
        for bit, level in enumerate(self._levels):
            is_set = level.at(positions) if symbols is None else symbols >> bit & 1
            ranks = level.rank(positions)
            positions = np.where(is_set, level.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A phrase index over a text of positive integers.

    Stores the Burrows-Wheeler transform instead of the original text.
    """

    def __init__(self, text: np.ndarray, sample_interval: int = 8) -> None:
        text = np.append(text, 0).astype(np.int32)
        starts = suffix_array(text)
        is_sampled = starts % sample_interval == 0
        self._size = len(text)
        self._transform = WaveletTree(text[starts - 1])
        self._sampled = _RankBitVector(is_sampled)
        self._samples = starts[is_sampled]

    def _backward_search(self, phrases: np.ndarray) -> np.ndarray:
        """Return the suffix array range of the suffixes that start with each phrase."""
        ranges = np.tile([0, self._size], (len(phrases), 1))
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((symbols > 0) & (ranges[:, 0] < ranges[:, 1]))
            ranges[active] = self._transform.sorted_rank(
                ranges[active], symbols[active, None]
            )
        return ranges

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text offsets by following the LF mapping to a sampled row."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return starts

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start offset of every match.

        Each phrase is a zero-padded row of one or more symbols, all of which must occur in the text.
        """
        lo, hi = self._backward_search(phrases).T
        phrase_idx = owners(hi - lo)
        return phrase_idx, self._locate(lo[phrase_idx] + places(hi - lo))
