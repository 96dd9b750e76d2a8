"""Subword segmentation lattices for a batch of words, with forward-backward path sums in log space."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np


class PieceTrie:
    """A byte trie of subword pieces. An arc is encoded as source node * 256 + byte, and arc i leads to node i + 1."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self.arcs = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the child node for each node and byte, or 0 if there is no such arc."""
        arc_keys = nodes << 8 | symbols
        arc_index = np.minimum(np.searchsorted(self.arcs, arc_keys), len(self.arcs) - 1)
        return np.where(self.arcs[arc_index] == arc_keys, arc_index + 1, 0)


def _compute_log_path_sums(
    initial_states: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    depth: np.ndarray,
):
    """Return, for each state, the log of the total weight of all paths to it from its word's initial state.

    Edges from states of equal depth all have distinct targets, so each depth is vectorized across all words.
    """
    log_sums = np.full(len(depth), -np.inf)
    log_sums[initial_states] = 0
    levels = depth.astype(np.min_scalar_type(depth.max()))[sources]
    order = np.argsort(levels, kind="stable")
    sources = sources[order]
    targets = targets[order]
    weights = weights[order]
    for start, stop in pairwise([0, *np.cumsum(np.bincount(levels)).tolist()]):
        next_states = targets[start:stop]
        log_sums[next_states] = np.logaddexp(
            log_sums[next_states], log_sums[sources[start:stop]] + weights[start:stop]
        )
    return log_sums


class Lattice:
    """A lattice with a state at each byte boundary of each word, and an edge for each span that matches a piece."""

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]):
        state_counts = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.last = np.cumsum(state_counts) - 1
        self.first = self.last - state_counts + 1
        # Add a padding byte at each word's final state, which has no outgoing edges.
        symbols = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        self.done = np.arange(len(symbols)) - np.repeat(self.first, state_counts)
        self.left = np.repeat(self.last, state_counts) - np.arange(len(symbols))

        edges = []
        start = stop = np.flatnonzero(self.left)
        node = np.zeros_like(start)
        while len(start):
            node = trie.step(node, symbols[stop])
            stop = stop + 1
            piece = trie.piece_at[node]
            matched = np.flatnonzero(piece >= 0)
            active = np.flatnonzero((node > 0) & (self.left[stop] > 0))
            edges.append((start[matched], stop[matched], piece[matched]))
            start = start[active]
            stop = stop[active]
            node = node[active]
        self.start, self.stop, self.piece = map(
            np.concatenate, zip(*edges, strict=True)
        )

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log probability, summed over all its segmentations with the forward algorithm."""
        return _compute_log_path_sums(
            self.first, self.start, self.stop, log_weights[self.piece], self.done
        )[self.last]

    def expected_uses(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by `word_counts`."""
        weights = log_weights[self.piece]
        forward = _compute_log_path_sums(
            self.first, self.start, self.stop, weights, self.done
        )
        backward = _compute_log_path_sums(
            self.last, self.stop, self.start, weights, self.left
        )
        backward += np.repeat(
            np.log(word_counts) - forward[self.last], self.last - self.first + 1
        )
        return np.bincount(
            self.piece,
            np.exp(forward[self.start] + weights + backward[self.stop]),
            len(log_weights),
        )
