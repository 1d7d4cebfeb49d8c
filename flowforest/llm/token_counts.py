"""Greedy WordPiece token counting in linear time.

The automaton is LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (EMNLP 2021), simplified for
counting: each failure link stores the number of tokens it pops rather than the tokens themselves.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowforest.llm.columns import with_struct_fields
from flowforest.llm.vocabulary import WORD_START, fits_in_word
from flowforest.llm.words import IDENTITY_BYTE_MAP, DistinctWords, map_word_lists

_ROOT = 0


class LongestMatchAutomaton:
    """A vocabulary trie with failure links, which are followed when a node has no edge for the next byte."""

    def __init__(self, pieces: Iterable[bytes]):
        self._children: list[dict[int, int]] = [{}]
        terminal_nodes = {
            self._insert(piece) for piece in pieces if fits_in_word(piece)
        }
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _ROOT, 1
                else:
                    self._link(node, parent, byte)
                queue.append(node)

    def count(self, word: bytes) -> int:
        """Count the tokens in ``word`` using greedy longest-match tokenization. Return 0 if matching fails."""
        children = self._children
        failure = self._failure
        pop_counts = self._popped
        node, n_tokens = _ROOT, 0
        for byte in WORD_START + word:
            while (child := children[node].get(byte)) is None:
                n_tokens = n_tokens + pop_counts[node]
                node = failure[node]
                if node is None:
                    return 0
            node = child
        while node != _ROOT:
            n_tokens = n_tokens + pop_counts[node]
            node = failure[node]
            if node is None:
                return 0
        return n_tokens

    def _insert(self, piece: bytes) -> int:
        node = _ROOT
        for byte in piece:
            node = self._children[node].setdefault(byte, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _link(self, node: int, parent: int, byte: int) -> None:
        """Set the failure link and pop count by following the parent's failure links until ``byte`` has an edge."""
        n_tokens = self._popped[parent]
        fallback = self._failure[parent]
        while fallback is not None and byte not in self._children[fallback]:
            n_tokens = n_tokens + self._popped[fallback]
            fallback = self._failure[fallback]
        if fallback is not None:
            self._failure[node], self._popped[node] = (
                self._children[fallback][byte],
                n_tokens,
            )


def with_token_counts(documents: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown_words``, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized is unknown
    and counts as a single token. All counts are 0 for null and blank texts, and long texts are not truncated.
    Rows are processed independently regardless of id, so duplicates are preserved and empty input gives empty
    output. Existing columns with the same names as the output columns are overwritten; others pass through.
    """
    automaton = LongestMatchAutomaton(pieces)

    def count_tokens(word_lists: pa.ListArray) -> pa.StructArray:
        distinct = DistinctWords(word_lists)
        words = distinct.words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        n_tokens = np.fromiter(map(automaton.count, words), np.int64, len(words))
        return pa.StructArray.from_arrays(
            [
                distinct.words_per_text,
                distinct.sum_per_text(np.maximum(n_tokens, 1)),
                distinct.sum_per_text(n_tokens == 0),
            ],
            ["n_words", "n_tokens", "n_unknown_words"],
        )

    counts = map_word_lists(
        col("text"),
        IDENTITY_BYTE_MAP,
        count_tokens,
        "n_words bigint, n_tokens bigint, n_unknown_words bigint",
    )
    return with_struct_fields(documents, counts)
