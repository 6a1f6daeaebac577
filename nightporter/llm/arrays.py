"""Vectorised helpers for text batches: byte buffers, tokenisation and per-text result lists."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table mapping bytes that match ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_BLANK = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus all non-ASCII bytes.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a uint64, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=(1,))


def hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute an element-wise 64-bit hash of two uint64 arrays."""
    hashes = first * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes += second
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


def owners(group_sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(group_sizes)), group_sizes)


def places(group_sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, given the sizes of contiguous groups."""
    return np.arange(group_sizes.sum()) - np.repeat(
        np.cumsum(group_sizes) - group_sizes, group_sizes
    )


def index_in(values: pa.Array, value_set: pa.Array, missing: int) -> np.ndarray:
    return (
        pc.index_in(values, value_set.cast(values.type)).fill_null(missing).to_numpy()
    )


def build_list_array(
    parent_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be non-decreasing."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised into words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte offset ``offsets[t]`` and
    word index ``firsts[t]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        """Tokenise texts into maximal runs of the bytes in ``word_bytes``, a ``byte_class`` table."""
        data, offsets = to_utf8_buffer(texts)
        is_word_byte = translate(data, word_bytes).view(bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, offsets, is_word_byte, starts, ends, np.searchsorted(starts, offsets)
        )

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.firsts)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the dictionary and each word's index into it."""
        word_offsets = np.append(0, np.cumsum(self.ends - self.starts)).astype(np.int32)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(self.data[self.inside])
        words = pa.StringArray.from_buffers(
            len(self.starts), *buffers
        ).dictionary_encode()
        return words.dictionary, words.indices.to_numpy()

    def code_points(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given texts."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.offsets[text_indices]
        continuation_counts = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, text_starts)
        return byte_offsets - text_starts - continuation_counts
