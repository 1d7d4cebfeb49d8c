"""Quality filtering with a short-circuiting rule cascade, using only built-in Spark functions.

Each rule is first profiled on a sample. The rules are then ordered by rejections per unit of time and
evaluated in a single ``CASE`` expression, so a rejected text skips the remaining rules. The order
affects the cost and which rule is reported, but never which documents are kept.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, reflect, try_divide, when

from flowforest.llm.columns import let, make_struct, with_struct_fields
from flowforest.llm.text_measures import TokenizedText, measure_text


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects a text when true. A null result counts as a pass."""

    name: str
    rejects: Callable[[TokenizedText], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's cost in seconds per sampled text, and its rejection rate among texts that pass earlier rules."""

    rule: Rule
    cost: float
    selectivity: float


def too_few_words(n_words: Column) -> Column:
    return n_words < 20


def too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > 30 * n_words


# Based on Rae et al., "Scaling Language Models" (2021), appendix A, excluding the English-specific rules.
BASE_RULES = (
    Rule("too_few_words", lambda text: too_few_words(text.n_words())),
    Rule(
        "repeated_phrases",
        lambda text: too_repetitive(text.n_repeat_words(), text.n_words()),
    ),
)
FURTHER_RULES = (
    Rule(
        "repeated_lines", lambda text: 100 * text.dup_line_chars() > 30 * text.n_chars()
    ),
    Rule("many_symbols", lambda text: 100 * text.n_symbols() > 10 * text.n_words()),
    Rule(
        "odd_word_length",
        lambda text: ~try_divide(text.word_chars(), text.n_words()).between(2, 15),
    ),
    Rule(
        "few_letters",
        lambda text: text.n_chars_of(r"[^\p{L}\p{M}\s]") > 0.5 * text.word_chars(),
    ),
    Rule(
        "mostly_capitals",
        lambda text: text.n_chars_of(r"\p{Lu}") > 0.5 * text.word_chars(),
    ),
)
STANDARD_RULES = BASE_RULES + FURTHER_RULES


def estimate_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_rows: int = 2000,
    seed: int = 0,
) -> list[RuleEstimate]:
    """Profile ``rules`` on about ``sample_rows`` documents and return their estimates in evaluation order.

    Rules overlap, so each is chosen greedily based on its rejections among the texts that pass earlier rules.
    Ties go to the cheaper rule.
    """
    sample = documents.select("text").sample(
        min(1.0, sample_rows / max(documents.count(), 1)), seed
    )
    trials = measure_text(
        col("text"),
        lambda text: array(*(_time_rule(rule.rejects(text)) for rule in rules)),
    )
    remaining = list(range(len(rules)))
    elapsed_ns = [
        F.sum(col("trials")[i]["ended"] - col("trials")[i]["began"]) for i in remaining
    ]
    # One row per combination of verdicts, so the collected result is bounded by the sample size.
    verdict_stats = (
        sample.select(trials.alias("trials"))
        .groupBy(
            array(*(col("trials")[i]["verdict"] for i in remaining)).alias("verdicts")
        )
        .agg(count("*").alias("texts"), array(*elapsed_ns).alias("nanoseconds"))
        .collect()
    )
    n_sampled = sum(row.texts for row in verdict_stats)
    costs = [
        max(sum(row.nanoseconds[i] for row in verdict_stats), 1)
        / max(n_sampled, 1)
        / 1e9
        for i in remaining
    ]

    estimates = []
    while remaining:
        n_passing = max(sum(row.texts for row in verdict_stats), 1)
        reject_rates = {
            i: sum(row.texts for row in verdict_stats if row.verdicts[i]) / n_passing
            for i in remaining
        }
        best = min(remaining, key=lambda i: (-reject_rates[i] / costs[i], costs[i]))
        estimates.append(RuleEstimate(rules[best], costs[best], reject_rates[best]))
        remaining.remove(best)
        verdict_stats = [row for row in verdict_stats if not row.verdicts[best]]
    return estimates


def first_failed_rule(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects ``text``, or null. Later rules are not evaluated."""

    def build_cascade(tokenized: TokenizedText) -> Column:
        failed_rule = lit(None).cast("string")
        for rule in reversed(rules):
            failed_rule = when(rule.rejects(tokenized), rule.name).otherwise(
                failed_rule
            )
        return failed_rule

    return measure_text(text, build_cascade)


def with_quality_verdict(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_rows: int = 2000,
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the name of a failed rule, without a shuffle.

    Null text is treated as empty, which the standard rules reject. ``sample_rows`` only limits the sample
    used to order the rules; every text is measured in full. Rows are processed independently of each other
    and of their ids, so duplicates are preserved and empty input gives empty output. Existing columns with
    the same names as the output columns are overwritten.
    Sampling costs an extra scan; to avoid it, pass already ordered rules to :func:`first_failed_rule`.
    """
    failed_rule = _build_rule_cascade(documents, rules, sample_rows)
    return with_struct_fields(
        documents,
        let(
            failed_rule, lambda name: make_struct(kept=name.isNull(), rejected_by=name)
        ),
    )


def drop_rejected(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_rows: int = 2000,
) -> DataFrame:
    """Return the rows that :func:`with_quality_verdict` marks as kept, with the input schema unchanged."""
    return documents.filter(_build_rule_cascade(documents, rules, sample_rows).isNull())


def with_text_metrics(documents: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (0 for null text)."""

    def compute_metrics(text: TokenizedText) -> Column:
        return make_struct(
            n_words=text.n_words(),
            word_chars=text.word_chars(),
            n_symbols=text.n_symbols(),
            n_dup_lines=text.n_dup_lines(),
            n_repeat_words=text.n_repeat_words(),
        )

    return with_struct_fields(documents, measure_text(col("text"), compute_metrics))


def _build_rule_cascade(
    documents: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> Column:
    return first_failed_rule(
        col("text"),
        [estimate.rule for estimate in estimate_rules(documents, rules, sample_rows)],
    )


def _time_rule(predicate: Column) -> Column:
    """Read the executor's clock before and after a rule. Relies on struct fields being evaluated in order."""

    def nano_time() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    return make_struct(began=nano_time(), verdict=predicate, ended=nano_time())
