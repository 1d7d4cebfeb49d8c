"""Label encoding for protocol and state names, so that cleaning doesn't drop their sessions as non-numeric."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower

from flowforest.functions.columns import normalize_text
from flowforest.operators.ordering import with_running_totals
from flowforest.runtime import broadcast_if_small
from flowforest.schema import CODED_FIELDS

CODE_COLUMNS = ("field_name", "category", "code")
CODE_SCHEMA = "field_name string, category string, code int"


def encode_categories(
    sessions: DataFrame, codes: DataFrame, fields: Sequence[str] = CODED_FIELDS
) -> DataFrame:
    """Replace the categories in ``fields`` with their codes, as strings. Unmapped categories are left unchanged."""
    encoded_df = sessions
    codes = broadcast_if_small(codes.select(*CODE_COLUMNS))
    for field in fields:
        if field in sessions.columns:
            lookup_df = codes.filter(col("field_name") == field).selectExpr(
                "category AS _name", "string(code) AS _code"
            )
            encoded_df = (
                encoded_df.join(lookup_df, lower(field) == col("_name"), "left")
                .withColumn(field, coalesce("_code", field))
                .drop("_name", "_code")
            )
    return encoded_df


def extend_codes(
    sessions: DataFrame, codes: DataFrame, fields: Sequence[str] = CODED_FIELDS
) -> DataFrame:
    """Return all existing and newly observed categories with their ``code``, ``is_new`` flag and ``line_count``.

    Existing codes never change, so stored sessions and trained models stay valid. New categories get
    their field's next codes, in code point order.
    """
    observed_df = (
        sessions.unpivot(
            [],
            [normalize_text(field).alias(field) for field in fields],
            "field_name",
            "category",
        )
        .filter(col("category").isNotNull())
        .withColumn("line_count", lit(1))
    )
    categories = (
        observed_df.unionByName(codes.select(*CODE_COLUMNS), allowMissingColumns=True)
        .groupBy("field_name", "category")
        .agg(F.min("code").alias("code"), count("line_count").alias("line_count"))
        .withColumn("new", col("code").isNull().cast("int"))
    )
    max_codes = codes.groupBy("field_name").agg(F.max("code").alias("largest"))
    next_code = coalesce("largest", lit(-1)) + col("new_upto")
    return (
        with_running_totals(categories, ["field_name"], "category", ["new"])
        .join(max_codes, "field_name", "left")
        .select(
            "field_name",
            "category",
            coalesce("code", next_code).cast("int").alias("code"),
            col("new").cast("boolean").alias("is_new"),
            "line_count",
        )
    )
