"""Distributed exchange clustering of a full vocabulary (Uszkoreit and Brants, 2008).

Words are hash-partitioned into *blocks*, whose number grows with the corpus. Each block stores the
bigram counts of its words, reassigns the words using the class bigram totals, and sends their
classes to the blocks that have them as neighbours. The most frequent words, the *hubs*, have too
many neighbours for a single block. Their neighbour counts are aggregated by class across all
blocks, and they are reassigned sequentially.

Blocks communicate through message tables with the columns ``block`` (the recipient), ``kind``,
``sender`` and ``data`` (the payload).
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightporter.llm.arrays import index_in, owners
from nightporter.llm.batches import Columns, ddl_to_arrow_schema
from nightporter.llm.exchange import find_best_classes, improve_classes, log_likelihood
from nightporter.llm.pieces import (
    TokenizedPiece,
    hash_words,
    join_words,
    map_pieces,
    compress_arrays,
    compress_words,
    split,
    decompress_arrays,
    decompress_words,
)
from nightporter.sources.scratch import materialize

CELL_COUNTS_SCHEMA = "cell long, count long"
_MESSAGE_SCHEMA = "block int, kind string, sender int, data binary"
_VOCABULARY_SCHEMA = "word string, count long, word_class int"
_WORD_BATCH_SIZE = 2048

Inbox = dict[str, dict[int, bytes]]
Turn = tuple[int, int]


def to_sparse_counts(counts: np.ndarray) -> Columns:
    """Return the non-zero cells of a flat array as ``CELL_COUNTS_SCHEMA`` columns."""
    cells = np.flatnonzero(counts)
    return {"cell": cells, "count": counts[cells].astype(np.int64)}


def sum_sparse_counts(cell_counts: DataFrame, *shape: int) -> np.ndarray:
    """Sum ``CELL_COUNTS_SCHEMA`` rows into a dense array of the given shape."""
    sums = cell_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    dense = np.zeros(math.prod(shape), np.int64)
    dense[sums["cell"].to_numpy()] = sums["count"].to_numpy()
    return dense.reshape(shape)


def _assign_blocks(words: pa.Array, hubs: pa.Array, blocks: int) -> np.ndarray:
    """Return the block ID of each word, or -1 for a hub."""
    return np.where(
        index_in(words, hubs, missing=-1) < 0, hash_words(words) * blocks >> 32, -1
    )


def _build_message_columns(
    sender: int, messages: Iterable[tuple[int, str, bytes]]
) -> Columns:
    block, kind, data = zip(*messages)
    return {"block": block, "kind": kind, "sender": [sender] * len(block), "data": data}


def _filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.filter(col("kind").isin(*kinds))


def _apply_per_block(
    func: Callable[[int, Inbox], Columns], schema: str, *tables: DataFrame
) -> DataFrame:
    """Apply ``func`` to each block's messages, grouped by kind and ordered by sender."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_block(messages: pa.Table) -> pa.Table:
        inbox = defaultdict(dict)
        for row in sorted(messages.to_pylist(), key=lambda row: row["sender"]):
            inbox[row["kind"]][row["sender"]] = row["data"]
        result = pa.Table.from_pydict(
            func(messages["block"][0].as_py(), inbox), arrow_schema
        )
        pa.default_memory_pool().release_unused()
        return result

    return (
        reduce(DataFrame.union, tables)
        .groupBy("block")
        .applyInArrow(process_block, schema)
    )


@dataclass(frozen=True)
class _BlockWorker:
    """Per-block clustering steps. Local word IDs list the hubs first, then other words by block."""

    hubs: pa.Array
    blocks: int
    classes: int

    def contexts(self, piece: TokenizedPiece) -> Columns:
        """Return each block's tokens as space-separated (token, next, previous) triples.

        Every text ends with the same token, so the last token can wrap around to precede the first.
        """
        vocab, ids = piece.words, piece.ids
        block_ids = _assign_blocks(vocab, self.hubs, self.blocks)[ids]
        pos = np.flatnonzero(block_ids >= 0)
        pos = pos[np.argsort(block_ids[pos] * len(vocab) + ids[pos])]
        triples = np.column_stack(
            [ids[pos], ids.take(pos + 1, mode="wrap"), ids[pos - 1]]
        )
        block, sizes = np.unique(block_ids[pos], return_counts=True)
        words = join_words(vocab.take(triples.ravel()), 3 * sizes)
        return {
            "block": block,
            "piece": np.full(len(block), piece.number),
            "triples": words,
        }

    def build(self, contexts: pa.Table) -> pa.Table:
        """Build a block's ``words``, ``counts`` and ``bigrams``, and its class requests (``wants``)."""
        block = contexts["block"][0].as_py()
        sorted_chunks = sorted(
            zip(contexts["piece"].to_pylist(), contexts["triples"].to_pylist())
        )
        encoded = split(chunk for _, chunk in sorted_chunks).dictionary_encode()
        vocab = encoded.dictionary
        triples = encoded.indices.to_numpy().reshape(-1, 3)
        block_ids = _assign_blocks(vocab, self.hubs, self.blocks)
        non_hubs = np.argsort(block_ids, kind="stable")[
            np.count_nonzero(block_ids < 0) :
        ]
        n_words = len(self.hubs) + len(non_hubs)
        local_ids = index_in(vocab, self.hubs, missing=-1).copy()
        local_ids[non_hubs] = np.arange(len(self.hubs), n_words)

        own_ids = local_ids[block_ids == block]
        word_idx = (np.cumsum(block_ids == block) - 1)[triples[:, 0]]
        keys = [
            (2 * word_idx + side) * n_words + local_ids[triples[:, 1 + side]]
            for side in (0, 1)
        ]
        is_other_word = [triples[:, 1 + side] != triples[:, 0] for side in (0, 1)]
        keys, counts = np.unique(
            np.concatenate(keys)[np.concatenate(is_other_word)], return_counts=True
        )
        rows = keys // n_words
        sizes = np.bincount(rows, minlength=2 * len(own_ids))
        self_counts = np.bincount(word_idx[~is_other_word[0]], minlength=len(own_ids))
        messages = [
            (
                block,
                "bigrams",
                compress_arrays(
                    own_ids, self_counts, sizes, keys - rows * n_words, counts
                ),
            ),
            (block, "words", compress_words(vocab.filter(block_ids == block))),
            (block, "counts", compress_arrays(np.bincount(word_idx))),
        ]
        targets, request_sizes = np.unique(block_ids[non_hubs], return_counts=True)
        for target, request in zip(
            targets.tolist(),
            join_words(vocab.take(non_hubs), request_sizes).to_pylist(),
        ):
            messages.append((target, "wants", zstandard.compress(request, 1)))
        pa.default_memory_pool().release_unused()
        return pa.Table.from_pydict(_build_message_columns(block, messages))

    def routes(self, block: int, inbox: Inbox) -> bytes:
        """Build the routing table that lists which of this block's words each block requested."""
        requests = [zstandard.decompress(data) for data in inbox["wants"].values()]
        return compress_arrays(
            np.array(list(inbox["wants"])),
            np.array([words.count(b" ") + 1 for words in requests]),
            index_in(
                split(requests), decompress_words(inbox["words"][block]), missing=-1
            ),
        )

    def told(
        self, routes: bytes, word_classes: np.ndarray
    ) -> list[tuple[int, str, bytes]]:
        receivers, sizes, words = decompress_arrays(routes)
        classes = word_classes.astype(np.min_scalar_type(self.classes))[words]
        parts = np.split(classes, np.cumsum(sizes)[:-1])
        return [
            (receiver, "classes", part.tobytes())
            for receiver, part in zip(receivers.tolist(), parts)
        ]

    def _heard(self, *payloads: bytes) -> np.ndarray:
        return np.frombuffer(
            b"".join(payloads), np.min_scalar_type(self.classes)
        ).astype(np.int64)

    def _bigrams(self, block: int, inbox: Inbox) -> list[np.ndarray]:
        """Decode a block's bigrams: two adjacency lists per word, successors then predecessors.

        ``sizes`` holds the list lengths. A word is excluded from its own lists; ``self_counts``
        holds how often it follows itself.
        """
        return list(decompress_arrays(inbox["bigrams"][block]))

    def count(self, block: int, inbox: Inbox) -> Columns:
        """Count a block's bigrams by direction, word class, and neighbouring hub or class."""
        own_ids, self_counts, sizes, neighbours, counts = self._bigrams(block, inbox)
        n_hubs = len(self.hubs)
        received_classes = self._heard(*inbox["classes"].values())
        row_offsets = (
            received_classes[own_ids - n_hubs, None] + [0, self.classes]
        ).ravel() * (n_hubs + self.classes)
        word_columns = np.append(np.arange(n_hubs), n_hubs + received_classes)
        cells = np.zeros(2 * self.classes * (n_hubs + self.classes), np.int64)
        np.add.at(
            cells, np.repeat(row_offsets, sizes) + word_columns[neighbours], counts
        )
        np.add.at(cells, row_offsets[::2] + word_columns[own_ids], self_counts)
        return to_sparse_counts(cells)

    def move(
        self,
        block: int,
        inbox: Inbox,
        hub_classes: np.ndarray,
        totals: np.ndarray,
        turn: Turn,
    ) -> Columns:
        """Assign each word in one subset to its best class; ``turn`` is (subset, n_subsets)."""
        own_ids, self_counts, sizes, neighbours, counts = self._bigrams(block, inbox)
        word_classes = np.append(hub_classes, self._heard(*inbox["classes"].values()))
        best = word_classes[own_ids]
        offsets = np.append(0, np.cumsum(sizes))[::2]
        subset, n_subsets = turn
        is_active = (
            np.arange(len(own_ids)) * self.blocks + block
        ) % n_subsets == subset
        for start in range(0, len(own_ids), _WORD_BATCH_SIZE):
            end = min(start + _WORD_BATCH_SIZE, len(own_ids))
            rows = owners(sizes[2 * start : 2 * end])
            pairs = slice(offsets[start], offsets[end])
            cells = rows * self.classes + word_classes[neighbours[pairs]]
            shape = end - start, 2, self.classes
            context_counts = np.bincount(
                cells, counts[pairs], math.prod(shape)
            ).reshape(shape)
            active = start + np.flatnonzero(is_active[start:end])
            next_counts = context_counts[active - start, 0]
            prev_counts = context_counts[active - start, 1]
            best[active] = find_best_classes(
                totals, best[active], next_counts, prev_counts, self_counts[active]
            )
        moves_message = (
            block,
            "moves",
            b"%d" % np.count_nonzero(best != word_classes[own_ids]),
        )
        return _build_message_columns(
            block, [*self.told(inbox["routes"][block], best), moves_message]
        )

    def vocabulary(self, block: int, inbox: Inbox) -> Columns:
        return {
            "word": decompress_words(inbox["words"][block]),
            "count": next(decompress_arrays(inbox["counts"][block])),
            "word_class": self._heard(inbox["classes"][block]),
        }


@dataclass(frozen=True)
class HubWords:
    """The most frequent ``words``, their ``counts`` and the ``bigrams`` among them."""

    words: pa.Array
    counts: np.ndarray
    bigrams: np.ndarray


def place_words(
    pieces: DataFrame,
    init_classes: Callable[[pa.Array], np.ndarray],
    hubs: HubWords,
    classes: int,
    sweeps: int,
    blocks: int,
) -> DataFrame:
    """Cluster words by their bigrams and return each ``word``, its ``count`` and ``word_class``.

    ``init_classes`` provides the initial assignment. Each sweep proposes the best move for every
    word. Moves that improve the likelihood individually may lower it when combined; they are then
    rolled back and retried in halves, so the likelihood never decreases. The search stops after
    ``sweeps`` sweeps, or earlier if a sweep moves no word.
    """
    worker = _BlockWorker(hubs.words, blocks, classes)
    n_hubs = len(hubs.words)
    arrow_schema = ddl_to_arrow_schema(_MESSAGE_SCHEMA)

    def build_block(block_contexts: pa.Table) -> pa.Table:
        return worker.build(block_contexts).cast(arrow_schema)

    def init_block(block: int, inbox: Inbox) -> Columns:
        routes = worker.routes(block, inbox)
        word_classes = init_classes(decompress_words(inbox["words"][block]))
        return _build_message_columns(
            block, [(block, "routes", routes), *worker.told(routes, word_classes)]
        )

    contexts = map_pieces(
        pieces, worker.contexts, "block int, piece long, triples binary"
    )
    block_data = materialize(
        contexts.groupBy("block").applyInArrow(build_block, _MESSAGE_SCHEMA)
    )
    initial_state = materialize(
        _apply_per_block(
            init_block, _MESSAGE_SCHEMA, _filter_by_kind(block_data, "words", "wants")
        )
    )
    bigrams = _filter_by_kind(block_data, "bigrams")
    routes = _filter_by_kind(initial_state, "routes")

    def count_bigrams(assignments: DataFrame) -> np.ndarray:
        """Count bigrams between units: one per hub, plus one per class for all non-hub words."""
        cells = _apply_per_block(worker.count, CELL_COUNTS_SCHEMA, bigrams, assignments)
        next_counts, prev_counts = sum_sparse_counts(
            cells, 2, classes, n_hubs + classes
        )
        return np.vstack(
            [np.hstack([hubs.bigrams, prev_counts[:, :n_hubs].T]), next_counts]
        )

    def propose_moves(
        assignments: DataFrame, counts: np.ndarray, unit_classes: np.ndarray, turn: Turn
    ) -> DataFrame:
        membership = np.eye(classes)[unit_classes]
        state = unit_classes[:n_hubs], membership.T @ counts @ membership, turn

        def reassign_words(block: int, inbox: Inbox) -> Columns:
            return worker.move(block, inbox, *state)

        return materialize(
            _apply_per_block(
                reassign_words, _MESSAGE_SCHEMA, bigrams, routes, assignments
            )
        )

    assignments = _filter_by_kind(initial_state, "classes")
    counts, unit_classes = count_bigrams(assignments), np.append(
        init_classes(hubs.words), np.arange(classes)
    )
    for _ in range(sweeps):
        initial_likelihood = log_likelihood(counts, unit_classes)
        pending_turns = [(0, 1)]
        while pending_turns:
            subset, n_subsets = turn = pending_turns.pop()
            proposed = propose_moves(assignments, counts, unit_classes, turn)
            (n_moves,) = (
                _filter_by_kind(proposed, "moves")
                .selectExpr("sum(bigint(string(data)))")
                .first()
            )
            if not n_moves:
                continue
            current_likelihood = log_likelihood(counts, unit_classes)
            proposed_counts = count_bigrams(proposed)
            if log_likelihood(proposed_counts, unit_classes) > current_likelihood:
                assignments, counts = proposed, proposed_counts
            elif n_moves > 1:
                pending_turns += [
                    (subset + n_subsets, 2 * n_subsets),
                    (subset, 2 * n_subsets),
                ]
        unit_classes = improve_classes(
            counts, unit_classes, np.arange(n_hubs), classes, sweeps=1
        )
        if log_likelihood(counts, unit_classes) <= initial_likelihood:
            break

    non_hub_vocab = _apply_per_block(
        worker.vocabulary,
        _VOCABULARY_SCHEMA,
        _filter_by_kind(block_data, "words", "counts"),
        assignments,
    )
    hub_vocab = {
        "word": hubs.words,
        "count": hubs.counts,
        "word_class": unit_classes[:n_hubs],
    }
    hub_vocab = pieces.sparkSession.createDataFrame(
        pa.table(hub_vocab, ddl_to_arrow_schema(_VOCABULARY_SCHEMA))
    )
    return non_hub_vocab.union(hub_vocab)
