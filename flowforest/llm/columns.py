"""Column and DataFrame helpers for operators that process whole texts with built-in Spark functions."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flowforest.runtime import broadcast_if_small

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element when it is used inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def array_length(items: Column) -> Column:
    """Return the array length as a bigint."""
    return size(items).cast("bigint")


def indices(stop: Column, step: int = 1) -> Column:
    """Return the array 0, ``step``, 2 * ``step``, ... up to but excluding ``stop``."""
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(array())


def array_slice(items: Column, start: Column, end: Column) -> Column:
    """Return the elements in ``[start, end)``. Inside a lambda, Spark's ``slice`` would copy the whole array."""
    return transform(indices(end - start), lambda offset: get(items, start + offset))


def split_on(text: Column, separator: str) -> Column:
    """Split ``text`` on the character class ``separator``, dropping empty parts. Null yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"{separator}+"), "")


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern`` in ``text`` with the elements of ``replacements``, in order."""
    parts = zip_with(
        split(text, pattern), replacements, lambda part, repl: concat_ws("", part, repl)
    )
    return array_join(parts, "")


def shingles(words: Column, width: int) -> Column:
    """Return all space-joined ``width``-word shingles. ``words`` must be a plain column or bound by :func:`let`."""
    return transform(
        indices(size(words) - width + 1),
        lambda start: concat_ws(
            " ", *(get(words, start + offset) for offset in range(width))
        ),
    )


def shingle_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each ``width``-word shingle, computed recursively from the hashes of its two halves."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))
    shift = width // 2

    def combine_halves(halves: Column) -> Column:
        count = greatest(size(halves) - shift, lit(0))
        return zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, shift + 1, count),
            lambda a, b: xxhash64(a, b),
        )

    return let(
        words if width == 2 else shingle_hashes(words, width - shift), combine_halves
    )


def document_key() -> Column:
    """Return the composite key ``document``. It sorts by id and distinguishes documents with null or duplicate ids."""
    return make_struct(doc_id=col("doc_id"), text_hash=xxhash64("text")).alias(
        "document"
    )


def explode_from_text(df: DataFrame, key: Column, items: Column) -> DataFrame:
    """Explode the struct array ``items`` into rows of ``key`` and struct fields, both derived from column ``text``.

    The key is projected first. Selecting it alongside the generator would copy the text into every output row.
    """
    keyed_df = df.select(key, "text")
    return keyed_df.select(keyed_df.columns[0], inline(items))


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same name.

    The struct passes through a generator so that the optimizer can't inline its expression into downstream filters.
    """
    struct_col = temp_column_name()
    struct_df = df.withColumn(struct_col, explode(array(fields)))
    columns = {
        field: col(struct_col)[field]
        for field in struct_df.schema[struct_col].dataType.names
    }
    return struct_df.withColumns(columns).drop(struct_col)


def with_findings(
    documents: DataFrame, findings: DataFrame, derive_fields: Callable[[Column], Column]
) -> DataFrame:
    """Add the fields that ``derive_fields`` computes from each document's sorted array of distinct ``findings``.

    ``findings`` has the join key ``document`` from :func:`document_key`; its other columns form one finding.
    """
    key_col = temp_column_name()
    findings_col = temp_column_name()
    finding = struct(*findings.drop("document").columns)
    grouped_df = findings.groupBy(col("document").alias(key_col)).agg(
        sort_array(collect_set(finding)).alias(findings_col)
    )
    joined_df = documents.join(
        broadcast_if_small(grouped_df), document_key() == col(key_col), "left"
    )
    return with_struct_fields(
        joined_df, derive_fields(coalesce(findings_col, array()))
    ).drop(key_col, findings_col)


def semi_join_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose key is in the ``document`` column of ``keys_df``."""
    return _filter_by_key(documents, keys_df, "left_semi")


def anti_join_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose key is not in the ``document`` column of ``keys_df``."""
    return _filter_by_key(documents, keys_df, "left_anti")


def _filter_by_key(documents: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    key_col = temp_column_name()
    join_keys = broadcast_if_small(keys_df.select(col("document").alias(key_col)))
    return documents.join(join_keys, document_key() == col(key_col), how)


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"
