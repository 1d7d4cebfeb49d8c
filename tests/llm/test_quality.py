"""Tests for text metrics against a Python reference, and for quality rule ordering and short-circuiting."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import assert_true, col, repeat, sha2, substring

from flowforest.llm import quality
from flowforest.llm.quality import STANDARD_RULES, Rule
from flowforest.sources.tables import read_table
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    physical_plan,
    generate_text,
    word_ngrams,
    split_words,
)


def expected_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_metrics_match_reference(spark, generator):
    def random_text(count: int) -> str:
        return "".join(
            generator.choices(["a ", "a ", "b\n", "<é> ", "\n", " "], k=count)
        )

    long_text = generate_text(generator, 60_000)
    rows = [
        *make_edge_case_rows(),
        *((n, random_text(3 * n)) for n in range(150)),
        (200, "a " * 8),
        (201, "a " * 9),
    ]
    rows.append((202, f"{long_text} {long_text[:999]}"))
    result_df = quality.with_text_metrics(make_documents(spark, rows)).drop(
        "text", "source"
    )
    assert_rows(
        result_df, [(doc_id, *expected_quality_metrics(text)) for doc_id, text in rows]
    )


def test_standard_rules_reject_low_quality_text_and_keep_prose(spark, generator):
    # The low-quality samples are synthetic.
    texts = {
        "too_few_words": generate_text(generator, 19),
        "repeated_phrases": f"{generate_text(generator, 10)} " * 5,
        "repeated_lines": "".join(
            f"{generate_text(generator, 2)}\nsubscribe to our newsletter\n"
            for _ in range(9)
        ),
        "many_symbols": generate_text(generator, 50).replace(" ", " | "),
        "odd_word_length": " ".join(
            generate_text(generator, 4).replace(" ", "") for _ in range(30)
        ),
        "few_letters": " ".join(map(str, range(1000, 1050))),
        "mostly_capitals": generate_text(generator, 50).upper(),
        None: generate_text(generator, 20),
    }
    df = make_documents(spark, enumerate(texts.values()))
    result_df = quality.with_quality_verdict(df)
    assert_rows(
        result_df.select("text", "kept", "rejected_by"),
        [(text, not rule, rule) for rule, text in texts.items()],
    )
    assert_rows(quality.drop_rejected(df), [(7, texts[None], "web")])
    assert not re.search("Python|Exchange", physical_plan(result_df))


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark, generator):
    def starts_with(letters: str):
        return lambda text: substring(text.content, 1, 1).isin(*letters)

    rules = [
        Rule("never", starts_with("z")),
        Rule(
            "slow",
            lambda text: (sha2(repeat(text.content, 2000), 512) != "")
            & starts_with("abcdef")(text),
        ),
        Rule("overlapped", starts_with("abc")),
        Rule("wide", starts_with("abcde")),
    ]
    df = make_documents(
        spark,
        [
            (n, "abcdeeeeeeeeeeeeeefg"[n % 20] + generate_text(generator, 30))
            for n in range(400)
        ],
    )
    # Warm up first so that code loading and compilation do not skew the timings.
    quality.estimate_rules(df, rules)
    estimates = {
        estimate.rule.name: estimate for estimate in quality.estimate_rules(df, rules)
    }
    order = list(estimates)
    assert order.index("wide") < order.index("slow") < order.index("never")
    assert estimates["slow"].cost > 5 * estimates["wide"].cost
    assert (
        estimates["slow"].selectivity == pytest.approx(0.5)
        and estimates["never"].selectivity == 0
    )


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule(
        "trap", lambda text: assert_true(text.n_words() >= 20).isNotNull()
    )
    df = make_documents(spark, [(1, "too short"), (2, "word " * 20)])
    result_df = df.select(
        quality.first_failed_rule(col("text"), [STANDARD_RULES[0], raising_rule])
    )
    assert_rows(result_df, [("too_few_words",), (None,)])


def test_verdicts_match_quality_labels_regardless_of_rule_order(spark, medium_dir):
    labelled_df = read_table(spark, medium_dir, "documents").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    kept_reversed = (
        quality.first_failed_rule(col("text"), STANDARD_RULES[::-1])
        .isNull()
        .alias("kept_backwards")
    )
    actual = (
        quality.with_quality_verdict(labelled_df, sample_rows=50)
        .select("quality", "kept", kept_reversed)
        .toPandas()
    )
    pass_rates = actual.groupby("quality").kept.mean()
    assert (
        (actual.kept == actual.kept_backwards).all()
        and pass_rates[1] >= 0.95
        and pass_rates[0] <= 0.05
    )
