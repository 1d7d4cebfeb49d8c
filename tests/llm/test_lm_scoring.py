"""Tests for lattice likelihoods against brute-force segmentation, and for the word model against its formula."""

import math
from collections import Counter

import numpy as np
import pytest

from flowforest.llm.lm_scoring import SubwordModel, with_likelihood
from flowforest.llm.word_model import END_TOKEN, count_tokens, score_with_word_model
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents,
    lower,
    make_edge_case_rows,
    generate_text,
    split_words,
)

SCORES = {
    b" ": -2.0,
    b" a": -1.0,
    b" ab": -2.5,
    b"a": -1.5,
    b"b": -1.7,
    b"ab": -2.0,
    b"bab": -3.0,
    "é".encode(): -4.0,
}


def segmentations(suffix: bytes, weights: dict[bytes, float]):
    if not suffix:
        yield [], 1.0
    for length in range(1, len(suffix) + 1):
        if suffix[:length] in weights:
            for pieces, weight in segmentations(suffix[length:], weights):
                yield [suffix[:length], *pieces], weights[suffix[:length]] * weight


def get_token_weights(model: SubwordModel) -> dict:
    return dict(zip([*model.pieces, END_TOKEN], np.exp(model.log_weights), strict=True))


@pytest.fixture
def short_words(generator) -> list[tuple]:
    def random_word() -> str:
        return "".join(generator.choices("aabbABéz", k=generator.randint(1, 7)))

    return [
        (0, None),
        (None, " "),
        *((n, " ".join(random_word() for _ in range(n % 9))) for n in range(1, 120)),
    ]


def test_score_marginalises_over_all_segmentations(spark, like_a_cluster, short_words):
    model = SubwordModel.from_scores(SCORES)
    weights = get_token_weights(model)

    def expected_score(text) -> float:
        marginals = [
            sum(w for _, w in segmentations(b" " + word.encode(), weights))
            for word in split_words(lower(text))
        ]
        return sum(map(math.log10, [*marginals, weights[END_TOKEN]]))

    assert sum(weights.values()) == pytest.approx(1) and weights[b" a"] / weights[
        b" "
    ] == pytest.approx(math.e)
    result_df = with_likelihood(make_documents(spark, short_words), model).select(
        "doc_id", "score"
    )
    assert_rows(
        result_df, [(doc_id, expected_score(text)) for doc_id, text in short_words]
    )


def test_adaptation_pass_weights_pieces_by_expected_counts(
    spark, like_a_cluster, short_words
):
    model = SubwordModel.from_scores(SCORES)
    weights = get_token_weights(model)
    counts = {piece: len(weights) * weight for piece, weight in weights.items()}
    counts[END_TOKEN] += len(short_words)
    for word in (word for _, text in short_words for word in split_words(lower(text))):
        paths = list(segmentations(b" " + word.encode(), weights))
        for pieces, weight in paths:
            for piece in pieces:
                counts[piece] += weight / sum(weight for _, weight in paths)
    adapted = model.adapted(count_tokens(make_documents(spark, short_words)))
    assert get_token_weights(adapted) == pytest.approx(
        {piece: count / sum(counts.values()) for piece, count in counts.items()}
    )
    assert get_token_weights(
        model.adapted(count_tokens(make_documents(spark, [])))
    ) == pytest.approx(weights)


def test_scores_long_word_without_underflow_or_truncation(spark):
    model = SubwordModel.from_scores({b"x": -1.0, b"xx": -2.0})
    log_weights = dict(zip(model.pieces, model.log_weights[:-1], strict=True))
    prev, curr = -math.inf, log_weights[b" "]
    for _ in range(200_000):
        prev, curr = curr, np.logaddexp(
            curr + log_weights[b"x"], prev + log_weights[b"xx"]
        )
    actual = (
        with_likelihood(make_documents(spark, [(1, "x" * 200_000)]), model)
        .first()
        .score
    )
    assert actual == pytest.approx(
        (curr + model.log_weights[-1]) / math.log(10), rel=1e-12
    )


def test_adaptation_raises_held_out_score_above_noise(spark, generator, scored_pieces):
    train_df = make_documents(
        spark, [(n, generate_text(generator, 200)) for n in range(200)]
    )
    text = generate_text(generator, 200)
    eval_df = make_documents(
        spark,
        [
            (0, text),
            (1, "".join(generator.sample(text, len(text)))),
            *make_edge_case_rows(),
        ],
    )
    base_model = SubwordModel.from_scores(scored_pieces)
    before, after = (
        dict(with_likelihood(eval_df, model).select("doc_id", "score").collect())
        for model in (base_model, base_model.adapted(count_tokens(train_df), passes=2))
    )
    assert after[0] > 0.7 * before[0] and after[0] > 0.5 * after[1]
    assert all(-math.inf < score < 0 for score in after.values())


@pytest.mark.parametrize(
    ("frequent_words", "training_rows"), [(0, 70), (40, 70), (10_000, 70), (40, 0)]
)
def test_word_scores_match_formula_for_any_frequent_word_limit(
    spark, like_a_cluster, generator, frequent_words, training_rows
):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(generator, n, 1 + 5 * n)) for n in range(90)),
        (99, generate_text(generator, 50_000)),
    ]
    counts = Counter(
        token
        for _, text in rows[:training_rows]
        for token in [*split_words(lower(text)), END_TOKEN]
    )
    expected = []
    for doc_id, text in rows:
        frequencies = [
            counts[token] for token in [*split_words(lower(text)), END_TOKEN]
        ]
        score = math.fsum(
            math.log10((c + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for c in frequencies
        )
        expected.append(
            (
                doc_id,
                len(frequencies),
                sum(map(bool, frequencies)),
                counts.total(),
                score,
            )
        )
    counts_df = count_tokens(make_documents(spark, rows[:training_rows]))
    assert_rows(
        score_with_word_model(
            make_documents(spark, rows), counts_df, frequent_words
        ).drop("source"),
        expected,
    )
