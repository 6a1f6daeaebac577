"""Exchange clustering (Kneser and Ney, 1993) of the tokens in a bigram count matrix."""

import numpy as np
import pyarrow as pa


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _count_class_bigrams(
    bigrams: np.ndarray, labels: np.ndarray, n_classes: int
) -> np.ndarray:
    class_bigrams = np.zeros((n_classes, n_classes))
    for label, row in zip(labels, bigrams):
        class_bigrams[label] += np.bincount(labels, row, n_classes)
    return class_bigrams


def log_likelihood(bigrams: np.ndarray, labels: np.ndarray) -> float:
    """Return the corpus log-likelihood under a class bigram model, up to a constant."""
    class_bigrams = _count_class_bigrams(bigrams, labels, labels.max() + 1)
    return _n_log_n(class_bigrams).sum() - sum(
        _n_log_n(class_bigrams.sum(axis)).sum() for axis in (0, 1)
    )


def _compute_likelihood_gains(
    class_bigrams: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Compute the log-likelihood gain from adding an unassigned token to each class.

    ``outgoing`` and ``incoming`` count the token's successors and predecessors by class.
    ``self_loops`` is the number of times it follows itself.
    """

    def delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
        return _n_log_n(counts + increments) - _n_log_n(counts)

    diagonal = class_bigrams.diagonal()
    return (
        delta(class_bigrams, outgoing).sum(axis=1)
        + delta(class_bigrams.T, incoming).sum(axis=1)
        + delta(diagonal, outgoing + incoming + self_loops)
        - delta(diagonal, outgoing)
        - delta(diagonal, incoming)
        - delta(class_bigrams.sum(axis=1) + incoming, outgoing.sum() + self_loops)
        - delta(class_bigrams.sum(axis=0) + outgoing, incoming.sum() + self_loops)
    )


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique integers and the inverse indices, without sorting."""
    encoded = pa.array(values.astype(np.int64)).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _sum_row_segments(
    table: np.ndarray, rows: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum the selected ``rows`` by segment. Each iteration adds the n-th row of every segment."""
    longest_first = np.argsort(-sizes)
    starts = (np.cumsum(sizes) - sizes)[longest_first]
    sums = np.zeros((len(sizes), table.shape[1]))
    for n, n_active in enumerate(len(sizes) - np.cumsum(np.bincount(sizes))[:-1]):
        sums[:n_active] += table.take(rows[starts[:n_active] + n], axis=0)
    return sums.take(np.argsort(longest_first), axis=0)


def find_best_classes(
    class_bigrams: np.ndarray,
    labels: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the class that maximizes the likelihood for each word, holding all other words fixed.

    ``class_bigrams`` includes the words under their current ``labels``. ``outgoing`` and
    ``incoming`` have one row per word, counting its successors and predecessors by class, excluding
    the word itself. ``self_loops`` is the number of times each word follows itself.
    """

    def delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
        return _n_log_n(counts + increments) - _n_log_n(counts)

    def interaction(
        cells: np.ndarray, first: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        return delta(cells + first, second) - delta(cells, second)

    def find_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flat, row and column indices of the true cells in ``mask``."""
        flat_idx = np.flatnonzero(mask)
        row_idx = flat_idx // mask.shape[1]
        return flat_idx, row_idx, flat_idx - row_idx * mask.shape[1]

    # A word adds to its class's row and column, and to their marginals, which have negative weight.
    n_classes = len(class_bigrams)
    words = np.arange(len(labels))
    table = np.column_stack(
        [
            class_bigrams,
            class_bigrams.T,
            class_bigrams.sum(axis=1),
            class_bigrams.sum(axis=0),
        ]
    )
    marginals = [
        counts @ np.ones(n_classes) + self_loops for counts in (outgoing, incoming)
    ]
    word_counts = np.column_stack([outgoing, incoming, *marginals])
    weights = np.repeat([1.0, -1], [2 * n_classes, 2])
    flat_idx, word_idx, col_idx = find_nonzero(is_nonzero := word_counts > 0)
    increments = word_counts.take(flat_idx)
    current = labels[word_idx]

    # Most words are adjacent to few classes, and equal increments in a column give equal deltas.
    unique_keys, key_idx = _unique_with_inverse(increments * len(weights) + col_idx)
    key_increments, key_cols = np.divmod(unique_keys, len(weights))
    deltas = weights[key_cols, None] * delta(table.T[key_cols], key_increments[:, None])
    gains = _sum_row_segments(
        deltas, key_idx, np.bincount(word_idx, minlength=len(labels))
    )
    # The cells of a word's current class already include its counts.
    cells = table.take(current * len(weights) + col_idx)
    stay_deltas = delta(cells - increments, increments)
    gains[words, labels] = np.bincount(
        word_idx, weights[col_idx] * stay_deltas, len(labels)
    )

    # A cell shared by the target and current classes both loses and gains bigrams.
    for offset, opposite in ((0, incoming), (n_classes, outgoing)):
        target = col_idx - offset
        reverse_counts = opposite[words, labels][word_idx]
        shared = np.flatnonzero(
            (reverse_counts > 0)
            & (target != current)
            & (0 <= target)
            & (target < n_classes)
        )
        move_deltas = delta(
            cells[shared] + reverse_counts[shared] - increments[shared],
            increments[shared],
        )
        gains[word_idx[shared], target[shared]] += stay_deltas[shared] - move_deltas

    # Within a class, outgoing, incoming and self-loop counts all share one diagonal cell.
    is_bidirectional = (
        is_nonzero[:, :n_classes] & is_nonzero[:, n_classes : 2 * n_classes]
    )
    flat_idx, word_idx, target = find_nonzero(
        is_bidirectional | (self_loops > 0)[:, None]
    )
    sign = np.where(target == labels[word_idx], -1, 1)
    diagonal = class_bigrams.diagonal()[target]
    out_counts = sign * outgoing.take(flat_idx)
    in_counts = sign * incoming.take(flat_idx)
    self_loop_deltas = delta(
        diagonal + out_counts + in_counts, sign * self_loops[word_idx]
    )
    gains[word_idx, target] += sign * (
        interaction(diagonal, out_counts, in_counts) + self_loop_deltas
    )
    best = gains.argmax(axis=1)
    tolerance = max(1e-6, 1e-15 * _n_log_n(class_bigrams.sum()))
    return np.where(gains[words, best] > gains[words, labels] + tolerance, best, labels)


def exchange_classes(bigrams: np.ndarray, n_classes: int, sweeps: int) -> np.ndarray:
    """Cluster tokens by greedily moving each to the class with the highest likelihood gain.

    The most frequent tokens start in singleton classes and the rest in the last class. No move
    lowers the likelihood. Stops after ``sweeps`` passes over all tokens, or a pass with no moves.
    """
    frequency = bigrams.sum(axis=1) + bigrams.sum(axis=0)
    by_frequency = np.argsort(-frequency, kind="stable")
    initial_labels = np.minimum(np.argsort(by_frequency), n_classes - 1)
    observed_tokens = by_frequency[: np.count_nonzero(frequency)]
    return improve_classes(bigrams, initial_labels, observed_tokens, n_classes, sweeps)


def improve_classes(
    bigrams: np.ndarray,
    initial_labels: np.ndarray,
    tokens: np.ndarray,
    n_classes: int,
    sweeps: int,
) -> np.ndarray:
    """Return the class labels after reassigning ``tokens`` in order, holding all others fixed."""
    labels = initial_labels.copy()
    class_bigrams = _count_class_bigrams(bigrams, labels, n_classes)

    def reassign(token: int) -> bool:
        old_label = labels[token]
        self_loops = bigrams[token, token]
        outgoing = np.bincount(labels, bigrams[token], n_classes)
        incoming = np.bincount(labels, bigrams[:, token], n_classes)
        outgoing[old_label] -= self_loops
        incoming[old_label] -= self_loops

        def update_counts(label: int, sign: int) -> None:
            class_bigrams[label] += sign * outgoing
            class_bigrams[:, label] += sign * incoming
            class_bigrams[label, label] += sign * self_loops

        update_counts(old_label, -1)
        gains = _compute_likelihood_gains(class_bigrams, outgoing, incoming, self_loops)
        labels[token] = (
            gains.argmax() if gains.max() > gains[old_label] + 1e-6 else old_label
        )
        update_counts(labels[token], 1)
        return labels[token] != old_label

    for _ in range(sweeps):
        if not sum(map(reassign, tokens)):
            break
    return labels
