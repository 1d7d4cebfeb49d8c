"""Batched word segmentation lattices with the forward-backward algorithm in log space.

Nodes are byte boundaries within a word, and edges are the vocabulary pieces that span them (Kudo, "Subword
Regularization", ACL 2018). Computation is vectorized across words, one byte position at a time.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowforest.llm.vocabulary import WORD_START
from flowforest.llm.words import offsets_and_bytes


class PieceTrie:
    """An array-backed trie of vocabulary pieces. A node's child for a byte is stored at ``base[node] + byte``."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        self._piece = np.full(len(prefixes), -1, np.int32)
        self._piece[[node_by_prefix[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )
        self._parent = np.array(
            [-1, *(node_by_prefix[prefix[:-1]] for prefix in prefixes[1:])], np.int32
        )
        parents = self._parent[1:]
        last_bytes = np.array([prefix[-1] for prefix in prefixes[1:]])
        # Each node reserves slots from its min to its max child byte. Lookups outside that range fail the parent check.
        min_byte = np.full(len(prefixes), 256)
        max_byte = np.full(len(prefixes), -1)
        np.minimum.at(min_byte, parents, last_bytes)
        np.maximum.at(max_byte, parents, last_bytes)
        slot_counts = np.maximum(max_byte - min_byte + 1, 0)
        self._base = (256 + np.cumsum(slot_counts) - slot_counts - min_byte).astype(
            np.int32
        )
        self._child = np.zeros(slot_counts.sum() + 512, np.int32)
        self._child[self._base[parents] + last_bytes] = np.arange(1, len(prefixes))

    def matches(
        self, data: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and piece ids of all matches in ``data``. Its last byte must not be in any piece."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            children = self._child[self._base[nodes] + data[starts + length]]
            active = np.flatnonzero(self._parent[children] == nodes)
            starts = starts[active]
            nodes = children[active]
            length = length + 1
            terminal = np.flatnonzero(self._piece[nodes] >= 0)
            yield starts[terminal], starts[terminal] + length, self._piece[
                nodes[terminal]
            ]


class Lattice:
    """All segmentations of a non-empty batch of ``words``, each weighted by the product of its piece weights."""

    def __init__(self, words: pa.StringArray, trie: PieceTrie, log_weights: np.ndarray):
        offsets, data = offsets_and_bytes(
            pc.binary_join_element_wise(WORD_START.decode(), words, "\n", "")
        )
        self._first = offsets[:-1]
        self._last = offsets[1:] - 1
        self._word_of = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        starts, ends, piece_ids = map(
            np.concatenate,
            zip(*trie.matches(np.frombuffer(data, np.uint8)), strict=True),
        )
        depths = starts - self._first[self._word_of[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._starts = starts[order]
        self._ends = ends[order]
        self._pieces = piece_ids[order]
        self._levels = np.append(0, np.cumsum(np.bincount(depths)))
        self._weights = log_weights[self._pieces]
        self._n_pieces = len(log_weights)

    def log_marginals(self) -> np.ndarray:
        """Return the log of each word's total weight over all of its segmentations."""
        return self._forward()[self._last]

    def expected_pieces(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``word_counts``."""
        forward = self._forward()
        reversed_levels = (
            slice(low, high) for high, low in pairwise(self._levels[::-1])
        )
        backward = self._sweep(self._last, self._ends, self._starts, reversed_levels)
        word_ids = self._word_of[self._starts]
        posteriors = np.exp(
            forward[self._starts]
            + self._weights
            + backward[self._ends]
            - forward[self._last][word_ids]
        )
        return np.bincount(
            self._pieces, posteriors * word_counts[word_ids], self._n_pieces
        )

    def _forward(self) -> np.ndarray:
        return self._sweep(
            self._first,
            self._starts,
            self._ends,
            (slice(*level) for level in pairwise(self._levels)),
        )

    def _sweep(
        self,
        start_nodes: np.ndarray,
        src: np.ndarray,
        dst: np.ndarray,
        levels: Iterator[slice],
    ) -> np.ndarray:
        log_totals = np.full(len(self._word_of), -np.inf)
        log_totals[start_nodes] = 0
        for edges in levels:
            np.logaddexp.at(
                log_totals, dst[edges], log_totals[src[edges]] + self._weights[edges]
            )
        return log_totals
