"""Corpus token counts and a smoothed unigram language model, used as a baseline for other scores.

Tokenisation lower-cases ASCII letters, splits on ASCII whitespace and appends one end token. A null text
yields only the end token.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from flowforest.llm.columns import temp_column_name
from flowforest.llm.words import (
    LOWERCASE_BYTE_MAP,
    DistinctWords,
    map_word_lists,
    iter_slices,
    split_words,
)
from flowforest.runtime import checkpoint

END_TOKEN = "\n"

_SMOOTHING = 0.5
_MAX_FREQUENT_BYTES = 32


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return a checkpointed ``count`` per distinct ``token``. Counts are pre-aggregated before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([[END_TOKEN], [len(batch)]], ["token", "count"])
            for chunk in iter_slices(batch["text"]):
                words = split_words(batch["text"][chunk], LOWERCASE_BYTE_MAP).flatten()
                yield pa.record_batch(
                    words.value_counts().flatten(), ["token", "count"]
                )

    partials = documents.select(col("text").alias("text")).mapInArrow(
        count_partition, "token string, count bigint"
    )
    return checkpoint(partials.groupBy("token").agg(F.sum("count").alias("count")))


def score_with_word_model(
    documents: DataFrame, counts: DataFrame, frequent_words: int = 500_000
) -> DataFrame:
    """Score documents, replacing ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    The score is the sum of log10((c + 0.5) / (N + 0.5 * (V + 1))) over a text's tokens, where c is the token's
    frequency in ``counts``, N is the total count (``train_tokens``) and V is the vocabulary size. A token is
    known if c > 0.

    Up to ``frequent_words`` short, frequent words are sent to every task, which removes the hot keys from the
    join that looks up the remaining tokens. Each row is scored independently, including duplicates. If
    ``counts`` is empty, no token is known and every score is 0.
    """
    total_tokens, vocab_size, frequent_tokens = _summarise_token_counts(
        counts, frequent_words
    )
    row_id_col = temp_column_name()
    frequent_col = temp_column_name()
    rare_col = temp_column_name()
    checkpointed = checkpoint(
        documents.withColumn(
            frequent_col, _score_frequent(col("text"), frequent_tokens)
        )
        .drop("text")
        .withColumn(row_id_col, monotonically_increasing_id())
    )
    rare_df = (
        checkpointed.select(
            row_id_col, explode(col(frequent_col)["others"]).alias("token")
        )
        .join(counts, "token")
        .groupBy(row_id_col)
        .agg(
            struct(
                count("*").alias("known"), F.sum(_log_prob_gain()).alias("gain")
            ).alias(rare_col)
        )
    )

    def sum_partials(field: str) -> Column:
        return col(frequent_col)[field] + coalesce(col(rare_col)[field], lit(0))

    unknown_score = math.log10(
        _SMOOTHING / (total_tokens + _SMOOTHING * (vocab_size + 1))
    )
    scores = {
        "n_tokens": col(frequent_col)["tokens"],
        "n_known": sum_partials("known"),
        "train_tokens": lit(total_tokens).cast("bigint"),
        "base_score": col(frequent_col)["tokens"] * unknown_score
        + sum_partials("gain"),
    }
    frequent_df = checkpointed.withColumn(
        frequent_col, col(frequent_col).dropFields("others")
    )
    return (
        frequent_df.join(rare_df, row_id_col, "left")
        .withColumns(scores)
        .drop(row_id_col, frequent_col, rare_col)
    )


def _log_prob_gain() -> Column:
    """Return a token's log10 probability gain over an unknown token, based on its ``count``."""
    return log10(col("count") / _SMOOTHING + 1)


def _summarise_token_counts(
    counts: DataFrame, frequent_words: int
) -> tuple[int, int, pa.Table]:
    """Return the total token count, the vocabulary size and a ``gain`` lookup table.

    The table covers the end token and at most ``frequent_words`` other tokens.
    """
    # Bigint counts fall into at most 63 log2 buckets, which bounds the collect.
    bucket = floor(log2("count"))
    histogram = sorted(
        counts.groupBy(bucket).agg(count("*"), F.sum("count")).collect(), reverse=True
    )
    num_top_buckets = np.searchsorted(
        np.cumsum([size for _, size, _ in histogram]), frequent_words, side="right"
    )
    is_short = octet_length("token") <= _MAX_FREQUENT_BYTES
    is_frequent = (
        bucket.isin([row[0] for row in histogram[:num_top_buckets]]) & is_short
    )
    lookup = counts.filter(is_frequent | (col("token") == END_TOKEN)).select(
        "token", _log_prob_gain().alias("gain")
    )
    return (
        sum(row[2] for row in histogram),
        sum(row[1] for row in histogram),
        lookup.toArrow().combine_chunks(),
    )


def _score_frequent(text: Column, lookup: pa.Table) -> Column:
    """Score a text against the frequent-token lookup table.

    Return a struct with the token count (``tokens``), the number of matches (``known``), their total
    ``gain`` and the list of unmatched words (``others``).
    """
    end_gains = lookup.filter(pc.equal(lookup["token"], END_TOKEN))["gain"].to_pylist()

    def score_batch(word_lists: pa.ListArray) -> pa.StructArray:
        vocab = DistinctWords(word_lists)
        gains = (
            lookup["gain"]
            .take(pc.index_in(vocab.words, lookup["token"]))
            .fill_null(0)
            .to_numpy()
        )
        num_unmatched = vocab.sum_per_text(gains == 0)
        unmatched_words = vocab.words.take(
            vocab.occurrences[(gains == 0)[vocab.occurrences]]
        )
        return pa.StructArray.from_arrays(
            [
                vocab.words_per_text + 1,
                vocab.words_per_text - num_unmatched + len(end_gains),
                vocab.sum_per_text(gains) + sum(end_gains),
                pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(num_unmatched)).astype(np.int32),
                    unmatched_words,
                ),
            ],
            ["tokens", "known", "gain", "others"],
        )

    return map_word_lists(
        text,
        LOWERCASE_BYTE_MAP,
        score_batch,
        "tokens bigint, known bigint, gain double, others array<string>",
    )
