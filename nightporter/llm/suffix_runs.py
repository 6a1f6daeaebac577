"""Select, sort, front-code and merge runs of suffixes within a task.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* (minimizer)
is the position within it whose next 16 bytes, the *seed*, have the lowest hash. Identical windows
have their anchors at the same offset, and neighbouring windows usually share an anchor, so sorting
only the suffixes that start at anchors is enough to group all identical windows.

A suffix's *key* is its first ``window`` bytes, followed by the preceding bytes in reverse order.
Bytes outside the windows that the suffix represents are zeroed.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from nightporter.llm.arrays import sliding_uint64, hash_pair, owners, places

SEED_BYTES = 16

# A suffix represents the windows that begin `near` to `far` bytes before its `start`. If `single`
# is set, it represents one window and starts at that window rather than at an anchor. `shared` is
# the longest common prefix (LCP) length of its key and the previous key in a sorted run.
_ENTRY_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("near", "<i2"),
        ("far", "<i2"),
        ("shared", "<i2"),
        ("single", "?"),
    ]
)
_POSITION_MASK = np.uint64(2**24 - 1)


class Excerpt(NamedTuple):
    """A document chunk that starts at ``offset`` and is at least one window long."""

    doc: int
    variant: int
    offset: int
    data: bytes


class Run(NamedTuple):
    """A sequence of suffixes, stored as parallel ``keys`` and ``entries`` arrays."""

    keys: np.ndarray
    entries: np.ndarray

    def take(self, indices: np.ndarray) -> "Run":
        """Select rows of a sorted run by ascending ``indices`` and recompute their LCP lengths."""
        entries = self.entries.take(indices)
        if len(indices) > 1:
            lcps = self.entries["shared"][: indices[-1] + 1]
            entries["shared"][1:] = np.minimum.reduceat(lcps, indices[:-1] + 1)
        entries["shared"][:1] = 0
        return Run(self.keys.take(indices, axis=0), entries)

    def seeds(self) -> np.ndarray:
        return hash_pair(*self.keys[:, :SEED_BYTES].copy().view("<u8").T)


def _find_minimizers(seeds: np.ndarray, seeds_per_window: int) -> np.ndarray:
    """Return the position of the leftmost minimum seed hash in each sliding window."""
    minima = seeds & ~_POSITION_MASK | np.arange(len(seeds), dtype=np.uint64)
    covered = 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).view(np.int64)


def _padded_rows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    return rows * np.tri(width + 1, width, -1, np.uint8)[sizes]


def pick_suffixes(
    excerpts: Sequence[Excerpt], window: int, hot_seeds: np.ndarray
) -> Run:
    """Return unsorted suffixes that represent every window of the excerpts exactly once.

    Each window whose seed is in ``hot_seeds`` gets its own ``single`` suffix.
    """
    docs, variants, offsets, texts = zip(*excerpts)
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    uint64s = sliding_uint64(data)[: len(data) - 7].copy()
    seeds = hash_pair(uint64s[:-8], uint64s[8:])
    anchors = _find_minimizers(seeds, window - SEED_BYTES + 1)
    anchors[(bounds[1:-1, None] - np.arange(1, window)).ravel()] = -1

    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    last = np.append(first[1:], len(anchors)) - 1
    first, last = first[in_bounds := anchors[first] >= 0], last[in_bounds]
    single = np.isin(seeds[anchors[first]], hot_seeds)
    suffix_counts = np.where(single, last - first + 1, 1)
    group = owners(suffix_counts)
    single = single[group]
    first = first[group] + places(suffix_counts)
    last = np.where(single, first, last[group])
    start = np.where(single, first, anchors[first])

    excerpt = np.searchsorted(bounds, start, side="right") - 1
    entries = np.zeros(len(start), _ENTRY_DTYPE)
    entries["doc"], entries["variant"] = (
        np.array(docs)[excerpt],
        np.array(variants)[excerpt],
    )
    entries["start"] = start + (np.array(offsets) - bounds[:-1])[excerpt]
    entries["near"], entries["far"], entries["single"] = (
        start - last,
        start - first,
        single,
    )
    forward = _padded_rows(data, start, window - entries["near"], window)
    backward = _padded_rows(
        data[::-1], len(data) - start, entries["far"], window - SEED_BYTES
    )
    return Run(np.hstack([forward, backward]), entries)


def sort_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of byte rows and each sorted row's LCP length with the previous one."""
    width = rows.shape[1]
    order = np.argsort(
        np.ascontiguousarray(rows).view(f"S{width}").ravel(), kind="stable"
    )
    lcps = np.zeros(len(rows), np.int16)
    for start in range(0, len(rows), 4096):
        block = rows.take(order[start : start + 4097], axis=0)
        mismatches = np.ones((len(block) - 1, width + 1), bool)
        np.not_equal(block[1:], block[:-1], out=mismatches[:, :width])
        lcps[start + 1 : start + 4097] = mismatches.argmax(axis=1)
    return order, lcps


def sort_run(runs: Sequence[Run]) -> Run:
    keys = np.concatenate([run.keys for run in runs])
    order, lcps = sort_rows(keys)
    entries = np.concatenate([run.entries for run in runs]).take(order)
    entries["shared"] = lcps
    return Run(keys.take(order, axis=0), entries)


def front_code(run: Run) -> tuple[bytes, bytes]:
    """Encode a sorted run as compressed entries and key tails, omitting common prefixes."""
    tails = run.keys[
        np.arange(run.keys.shape[1], dtype=np.int16) >= run.entries["shared"][:, None]
    ]
    byte_planes = run.entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T
    return zstandard.compress(byte_planes.tobytes()), zstandard.compress(
        tails.tobytes()
    )


def _decode_entries(data: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        _ENTRY_DTYPE.itemsize, -1
    )
    return byte_planes.T.copy().view(_ENTRY_DTYPE).ravel()


def _decode_keys(
    entries: np.ndarray, data: bytes, width: int
) -> Iterator[tuple[bytes, int]]:
    tails = zstandard.decompress(data)
    key = b""
    start = 0
    for lcp in entries["shared"].tolist():
        end = start + width - lcp
        key, start = key[:lcp] + tails[start:end], end
        yield key, lcp


def loser_tree_merge(
    runs: Sequence[Iterator[tuple[bytes, int]]], width: int
) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs of (key, LCP with the previous key), yielding (run index, key, LCP).

    Uses an LCP-aware loser tree (after Bingmann, Eberle and Sanders, 2017): each node stores the
    loser of its comparison and that loser's LCP length with the winner. Along the path of the last
    emitted key, all LCPs are relative to that key. The candidate with the longer LCP sorts first,
    so bytes are compared only on a tie, and only after the common prefix. An exhausted run has an
    LCP of -1 and always loses.
    """
    num_runs, sentinel = len(runs), (b"", -1)
    heads = [b""] * num_runs
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs
    pending_runs = iter(range(num_runs))
    winner = next(pending_runs, None)
    while winner is not None:
        heads[winner], lcp = next(runs[winner], sentinel)
        node = (num_runs + winner) >> 1
        while node:
            other, other_lcp = losers[node], loser_lcps[node]
            if other is None:
                losers[node], loser_lcps[node] = winner, lcp
                winner = next(pending_runs)
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], winner, lcp = (
                    winner,
                    lcp,
                    other,
                    other_lcp,
                )
            elif other_lcp == lcp and 0 <= lcp < width:
                key, other_key = heads[winner], heads[other]
                if key[other_lcp] == other_key[other_lcp]:
                    diff_bits = int.from_bytes(key[lcp:]) ^ int.from_bytes(
                        other_key[lcp:]
                    )
                    loser_lcps[node] = other_lcp = (
                        width - (diff_bits.bit_length() + 7) // 8
                    )
                if other_lcp < width and other_key[other_lcp] < key[other_lcp]:
                    losers[node], winner = winner, other
            node >>= 1
        else:
            if lcp < 0:
                return
            yield winner, heads[winner], lcp


def merge_runs(encoded_runs: Sequence[tuple[bytes, bytes]], window: int) -> Run:
    """Merge one or more front-coded runs into a single sorted run."""
    width = 2 * window - SEED_BYTES
    entries = [_decode_entries(encoded_entries) for encoded_entries, _ in encoded_runs]
    runs = [
        _decode_keys(rows, tails, width)
        for rows, (_, tails) in zip(entries, encoded_runs)
    ]
    run_ids, keys, lcps = [], bytearray(), []
    for run_id, key, lcp in loser_tree_merge(runs, width):
        run_ids.append(run_id)
        lcps.append(lcp)
        keys += key
    merged = np.empty(len(run_ids), _ENTRY_DTYPE)
    merged[np.argsort(run_ids, kind="stable")] = np.concatenate(entries)
    merged["shared"] = lcps
    return Run(np.frombuffer(keys, np.uint8).reshape(-1, width), merged)
