"""Jobs that load and maintain the session collection."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowforest.operators.captures import (
    is_accepted,
    with_rejection_reasons,
    parse_sessions,
)
from flowforest.operators.categories import (
    CODE_COLUMNS,
    CODE_SCHEMA,
    encode_categories,
    extend_codes,
)
from flowforest.operators.reviews import (
    REVIEW_AUDIT_COLUMNS,
    get_relabelled_sessions,
    with_review_audit_columns,
)
from flowforest.runtime import (
    run_actions_concurrently,
    create_small_dataframe,
    temporary_folder,
)
from flowforest.sources import files
from flowforest.sources.batch_tables import KeyedTable
from flowforest.sources.capture_files import CaptureScan
from flowforest.sources.catalog import Field
from flowforest.sources.collections import Collection, get_file_collection


def load_captures(
    spark: SparkSession,
    capture_dir: str,
    fields: Sequence[Field],
    codes: DataFrame,
    target: Collection,
    quarantine: Collection,
) -> DataFrame:
    """Load capture files, overwriting ``target`` with the accepted lines and ``quarantine`` with the rejected ones.

    Returns the sessions read back from ``target``.
    """
    with parsed_captures(spark, capture_dir, fields, codes) as (
        accepted_df,
        rejected_df,
    ):
        loaded_df, _ = run_actions_concurrently(
            spark,
            lambda: target.store(accepted_df),
            lambda: quarantine.replace(rejected_df),
        )
    return loaded_df


@contextmanager
def parsed_captures(
    spark: SparkSession,
    folder: str,
    fields: Sequence[Field],
    codes: DataFrame,
    names: Sequence[str] | None = None,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the encoded sessions and rejected lines from all capture files, or only those listed in ``names``.

    Both DataFrames are valid only inside the ``with`` block. The files are read and validated once, into a
    staging table that stores accepted and rejected text in separate columns. With column pruning, line
    numbering reads neither column and each result reads only its own.
    """
    with temporary_folder(spark, "captures") as staging_dir:
        scan = CaptureScan(spark, folder, staging_dir, names)
        validated_df = scan.lines.withColumn("ok", is_accepted(fields)).selectExpr(
            "* EXCEPT (ok, line_text)",
            "IF(ok, line_text, NULL) AS accepted",
            "IF(ok, NULL, line_text) AS rejected",
        )
        lines = scan.numbered(
            get_file_collection(staging_dir, "lines").store(validated_df)
        )
        accepted_df, rejected_df = (
            lines.filter(col(text_col).isNotNull()).withColumnRenamed(
                text_col, "line_text"
            )
            for text_col in ("accepted", "rejected")
        )
        yield encode_categories(
            parse_sessions(accepted_df, fields), codes
        ), with_rejection_reasons(rejected_df, fields)


def merge_category_codes(sessions: DataFrame, codes: Collection) -> DataFrame:
    """Append codes to the stored code table for any new category values in the unencoded ``sessions``.

    The table is created if missing and is append-only, so an interruption or rerun never changes an existing code.
    Returns all existing and observed values; see :func:`flowforest.operators.categories.extend_codes`.
    """
    spark = sessions.sparkSession
    is_missing = codes.is_files and not files.exists(spark, codes.location)
    existing_codes = (
        create_small_dataframe(spark, [], CODE_SCHEMA)
        if is_missing
        else codes.read(spark, CODE_SCHEMA)
    )
    extended_codes = extend_codes(sessions, existing_codes)
    codes.append(extended_codes.filter("is_new").select(*CODE_COLUMNS))
    return extended_codes


class ReviewedSessions:
    """A stored copy of the session collection, with labels updated from the latest analyst reviews."""

    def __init__(self, location: str):
        self._table = KeyedTable(location, ["session_id"])

    def create_if_missing(self, sessions: DataFrame) -> None:
        """Initialize the table from ``sessions`` if it doesn't exist yet."""
        if self._table.last_batch(sessions.sparkSession) is None:
            self._table.upsert(with_review_audit_columns(sessions), 0)

    def apply(self, reviews: DataFrame) -> None:
        """Merge a batch of reviews, upserting only the sessions that have a newer review in the batch.

        The merge is idempotent, and batches may arrive in any order.
        """
        spark = reviews.sparkSession
        updates = get_relabelled_sessions(self._table.read(spark), reviews)
        self._table.upsert(updates, self._table.last_batch(spark) + 1)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all sessions with the review that set their label and a ``label_changed`` flag."""
        return self._table.read(spark).withColumn(
            "label_changed", ~col("label").eqNullSafe(col("original_label"))
        )

    def as_collection(self, spark: SparkSession) -> DataFrame:
        """Return all sessions with their current labels and no audit columns, matching the training input schema."""
        return self._table.read(spark).drop(*REVIEW_AUDIT_COLUMNS)
