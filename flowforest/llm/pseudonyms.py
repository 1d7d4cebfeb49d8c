"""Format-preserving, keyed pseudonymisation of PII using only built-in Spark functions.

A pseudonym depends only on the value and the key, so equal values map to the same pseudonym across documents
and runs, distinct values stay distinct, and there is no mapping table to build, shuffle or secure.
"""

import hashlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    flatten,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
)

from flowforest.errors import InputError
from flowforest.llm.columns import (
    let,
    make_struct,
    replace_matches,
    array_length,
    with_struct_fields,
)
from flowforest.llm.feistel import permute
from flowforest.llm.personal_formats import STANDARD_FORMATS, PiiFormat


def pseudonymise(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = STANDARD_FORMATS
) -> DataFrame:
    """Replace the PII in ``text`` and add ``n_replaced`` and ``replacements``, without a shuffle.

    ``replacements`` lists the ``kind`` and new ``value`` of each replacement in order; original values are not
    retained. The standard formats are email addresses, IBANs, card, social security and phone numbers, IPv4
    addresses and numeric dates from 1900 to 2099. Matches that fail checksum, range or calendar validation are
    left unchanged, as are null and empty texts. Each text is processed in full and keeps its length. Rows are
    processed independently of each other and of their ids, so duplicates are preserved and empty input gives
    empty output. Existing columns with the same names as the output columns are overwritten.

    Year-last dates with slashes or hyphens are parsed month first unless only day first is valid. Dates with
    dots are parsed day first. Years have four digits; days and months have one or two and keep their width.

    A digest of ``key`` is embedded in the query plan, so plans and event logs are as sensitive as the key itself.
    """
    return with_struct_fields(
        documents, _rewrite_pii(col("text"), key, formats, backwards=False)
    )


def restore(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = STANDARD_FORMATS
) -> DataFrame:
    """Reverse :func:`pseudonymise` using the same key; ``replacements`` then lists the original values."""
    return with_struct_fields(
        documents, _rewrite_pii(col("text"), key, formats, backwards=True)
    )


def _rewrite_pii(
    text: Column, key: str, formats: Sequence[PiiFormat], backwards: bool
) -> Column:
    if not key or not formats:
        raise InputError("pseudonyms need a key and at least one format")
    pii_pattern = "|".join(f"(?:{fmt.pattern})" for fmt in formats)
    prefilter_pattern = "|".join(sorted({fmt.clue for fmt in formats}))

    def rewrite_match(value: Column) -> Column:
        result = make_struct(kind=lit(None).cast("string"), value=value)
        for fmt in reversed(formats):
            derived_key = hashlib.sha256(f"{fmt.kind}|{key}".encode()).hexdigest()
            new_value = fmt.rewrite(
                value, partial(permute, key=derived_key, backwards=backwards)
            )
            is_valid = when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.is_valid(value))
            result = when(
                is_valid, make_struct(kind=lit(fmt.kind), value=new_value)
            ).otherwise(result)
        return result

    def rewrite_line(line: Column) -> Column:
        def apply_replacements(results: Column) -> Column:
            replacements = F.filter(results, lambda result: result.kind.isNotNull())
            new_line = when(
                size(replacements) > 0,
                replace_matches(line, pii_pattern, results["value"]),
            ).otherwise(line)
            return make_struct(text=new_line, replacements=replacements)

        candidates = when(
            line.rlike(prefilter_pattern), regexp_extract_all(line, lit(pii_pattern), 0)
        ).otherwise(array())
        return let(transform(candidates, rewrite_match), apply_replacements)

    def join_lines(lines: Column) -> Column:
        replacements = coalesce(flatten(lines["replacements"]), array())
        return make_struct(
            text=array_join(lines["text"], "\n"),
            n_replaced=array_length(replacements),
            replacements=replacements,
        )

    return let(transform(split(text, "\n"), rewrite_line), join_lines)
