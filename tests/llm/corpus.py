"""Builders for small synthetic test corpora."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowforest.runtime import create_small_dataframe

SCHEMA = "doc_id bigint, text string, source string"

# Synthetic edge cases for text splitting, case folding and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n\n",
    "one",
    " Two  WORDS ",
    "ÉCOLE École école İstanbul ΟΔΟΣ ß",
    "no break line\u0085next\x1cfile\x00null",
    "é ́accent 😀😀 日本語のテキスト",
    "it's don't  <|endoftext|> 3.14 a-b_c",
    "crlf line\r\ncrlf line\r\ncrlf line",
    "x" * 3000,
]

# Names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_COLUMNS = (
    *(
        "document",
        "hash",
        "content",
        "fingerprint",
        "words",
        "count",
        "key",
        "start",
        "offset",
        "row",
        "first",
    ),
    *(
        "token",
        "ids",
        "queue",
        "bucket",
        "payload",
        "digest",
        "kept",
        "n_words",
        "score",
        "a.b",
        "c `d",
    ),
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return create_small_dataframe(spark, [(*row, "web")[:3] for row in rows], SCHEMA)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID with different text and a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[5],
        (rows[4][0], "another text of that id"),
        (None, "a text without an id"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("own") for name in CLASHING_COLUMNS})


def generate_text(
    generator: random.Random, num_words: int, vocab_size: int = 100_000
) -> str:
    """Generate a text of ``num_words`` random synthetic words."""
    return " ".join(
        _make_word(generator.randrange(vocab_size)) for _ in range(num_words)
    )


def lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _make_word(word_id: int) -> str:
    syllables = ("ka", "ro", "mi", "te", "sun", "lo", "ve", "da", "pi", "nor")
    return "".join(syllables[int(digit)] for digit in str(word_id))
