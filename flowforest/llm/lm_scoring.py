"""Document likelihood scoring with a unigram subword language model.

The model samples pieces independently until it emits the end token. A text's probability is the sum over all
its segmentations. Pieces never span whitespace, so the sum factorises over words and each distinct word in a
batch needs only one lattice. Words are split as in :mod:`flowforest.llm.word_model`.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from flowforest.llm.lattice import Lattice, PieceTrie
from flowforest.llm.vocabulary import fits_in_word
from flowforest.llm.word_model import END_TOKEN
from flowforest.llm.words import (
    LOWERCASE_BYTE_MAP,
    DistinctWords,
    map_word_lists,
    iter_slices,
)

# A lattice uses about 100 bytes of memory per input byte.
_LATTICE_BYTES = 128 * 1024


@dataclass(frozen=True)
class SubwordModel:
    """Unigram subword model. ``log_weights`` holds each piece's natural log probability, with the end token last."""

    pieces: tuple[bytes, ...]
    log_weights: np.ndarray
    trie: PieceTrie

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> "SubwordModel":
        """Build a model from a scored vocabulary. The end token and missing single bytes get the minimum score."""
        min_score = min(scores.values())
        all_scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        pieces = tuple(filter(fits_in_word, all_scores))
        weights = np.array([*map(all_scores.get, pieces), min_score], float)
        return cls(pieces, weights - np.logaddexp.reduce(weights), PieceTrie(pieces))

    def adapted(self, counts: DataFrame, passes: int = 1) -> "SubwordModel":
        """Return a model with piece weights re-estimated by expectation-maximisation over corpus token ``counts``.

        The current weights serve as the initial estimate and as a prior worth one observation per piece, so an
        empty corpus leaves them unchanged. Only one sum per piece is collected to the driver.
        """
        prior = len(self.log_weights) * np.exp(self.log_weights)
        model = self
        for _ in range(passes):
            piece_counts = prior + model._expected_uses(counts)
            model = replace(self, log_weights=np.log(piece_counts / piece_counts.sum()))
        return model

    def log10_probability(self, text: Column) -> Column:
        """Return the log10 probability of ``text``. Null or blank text is scored as the end token alone."""

        def score_batch(word_lists: pa.ListArray) -> pa.Array:
            distinct = DistinctWords(word_lists)
            marginals = np.zeros(len(distinct.words))
            for word_slice, lattice in self._lattices(distinct.words):
                marginals[word_slice] = lattice.log_marginals()
            return pa.array(
                (distinct.sum_per_text(marginals) + self.log_weights[-1]) / math.log(10)
            )

        return map_word_lists(text, LOWERCASE_BYTE_MAP, score_batch, "double")

    def _lattices(self, words: pa.StringArray) -> Iterator[tuple[slice, Lattice]]:
        for word_slice in iter_slices(words, _LATTICE_BYTES) if len(words) else ():
            yield word_slice, Lattice(words[word_slice], self.trie, self.log_weights)

    def _expected_uses(self, counts: DataFrame) -> np.ndarray:
        def sum_expected_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            piece_counts = np.zeros(len(self.log_weights))
            for batch in batches:
                is_end = pc.equal(batch["token"], END_TOKEN)
                piece_counts[-1] += batch["count"].filter(is_end).to_numpy().sum()
                words, word_counts = batch.filter(pc.invert(is_end)).columns
                for word_slice, lattice in self._lattices(words.cast(pa.string())):
                    piece_counts += lattice.expected_pieces(
                        word_counts[word_slice].to_numpy()
                    )
            yield pa.record_batch(
                [np.flatnonzero(piece_counts), piece_counts[piece_counts != 0]],
                ["piece", "uses"],
            )

        partial_counts = counts.select("token", "count").mapInArrow(
            sum_expected_counts, "piece bigint, uses double"
        )
        piece_ids, total_counts = (
            partial_counts.groupBy("piece").sum("uses").toArrow().columns
        )
        return np.bincount(
            piece_ids.to_numpy(), total_counts.to_numpy(), len(self.log_weights)
        )


def with_likelihood(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the log10 probability of the full text marginalised over its segmentations, without a shuffle.

    Byte fallback lets any text be segmented, so the score is finite regardless of text length. A task needs about
    100 bytes of memory per byte of its longest word. Null text is treated as empty. Rows are scored independently
    and ids are ignored, so duplicates are preserved and empty input produces empty output. An existing ``score``
    column is replaced.
    """
    return documents.withColumn("score", model.log10_probability(col("text")))
