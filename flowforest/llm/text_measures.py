"""Text metrics for the quality rules, as column expressions that run in at most O(n log n) time."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    get,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from flowforest.llm.columns import (
    NON_SPACE,
    SPACE,
    let,
    make_struct,
    shingle_hashes,
    shingles,
    array_length,
    split_on,
)


@dataclass(frozen=True)
class TokenizedText:
    """A non-null text and its words, split on ASCII whitespace."""

    content: Column
    words: Column

    def n_words(self) -> Column:
        return array_length(self.words)

    def n_chars(self) -> Column:
        return length(self.content).cast("bigint")

    def word_chars(self) -> Column:
        """Count the code points in all words."""
        return _total_length(self.words)

    def n_chars_of(self, character_class: str) -> Column:
        """Count the code points that match a regex character class."""
        return self.n_chars() - length(
            regexp_replace(self.content, f"{character_class}+", "")
        )

    def n_symbols(self) -> Column:
        """Count the symbols typical of markup, tables and spam."""
        return self.n_chars_of("[#*$%&|<>]")

    def n_dup_lines(self) -> Column:
        """Count the non-blank lines that duplicate an earlier line."""
        return let(
            self._filled_lines(),
            lambda lines: array_length(lines) - array_length(array_distinct(lines)),
        )

    def dup_line_chars(self) -> Column:
        """Count the code points in non-blank lines that duplicate an earlier line."""
        return let(
            self._filled_lines(),
            lambda lines: _total_length(lines) - _total_length(array_distinct(lines)),
        )

    def n_repeat_words(self, width: int = 8) -> Column:
        """Count the words covered by repeated n-grams of ``width`` words, including the first occurrence.

        Distinct hashes imply distinct n-grams, so the n-grams themselves are compared only if a hash repeats.
        """
        has_dup_hash = let(
            shingle_hashes(self.words, width),
            lambda hashes: size(array_distinct(hashes)) < size(hashes),
        )
        ngrams = transform(
            shingles(self.words, width),
            lambda ngram, start: make_struct(run=ngram, start=start),
        )
        repeat_starts = sort_array(let(sort_array(ngrams), _repeated_ngram_starts))
        return (
            when(
                has_dup_hash,
                let(repeat_starts, lambda starts: _count_covered_words(starts, width)),
            )
            .otherwise(0)
            .cast("bigint")
        )

    def _filled_lines(self) -> Column:
        return F.filter(split(self.content, "\n"), lambda line: line.rlike(NON_SPACE))


def measure_text(text: Column, metric_fn: Callable[[TokenizedText], Column]) -> Column:
    """Split ``text`` into words once and apply ``metric_fn`` to the result. Null is treated as empty."""
    return let(
        split_on(text, SPACE),
        lambda words: metric_fn(TokenizedText(coalesce(text, lit("")), words)),
    )


def _total_length(texts: Column) -> Column:
    return length(array_join(texts, "")).cast("bigint")


def _repeated_ngram_starts(sorted_runs: Column) -> Column:
    def has_adjacent_duplicate(entry: Column, i: Column) -> Column:
        return (entry.run == get(sorted_runs, i - 1).run) | (
            entry.run == get(sorted_runs, i + 1).run
        )

    return F.filter(sorted_runs, has_adjacent_duplicate)["start"]


def _count_covered_words(sorted_starts: Column, width: int) -> Column:
    gaps = transform(sorted_starts, lambda start, i: start - get(sorted_starts, i - 1))
    return aggregate(gaps, lit(0), lambda total, gap: total + least(gap, lit(width)))
