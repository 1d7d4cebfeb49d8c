"""Plans that ingest capture lines, session documents and analyst reviews into the session collection."""

from pyspark.sql import DataFrame, SparkSession

from flowforest.jobs.loading import ReviewedSessions, merge_category_codes
from flowforest.operators import captures, documents
from flowforest.runtime import new_scratch_dir
from flowforest.schema import CODED_FIELDS
from flowforest.sources.collections import Collection
from flowforest.sources.tables import read_fields, read_sessions, read_table


def rejected_capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected capture line's file name, line number and rejection reason."""
    lines = read_table(spark, data_dir, "capture_lines")
    return (
        captures.rejected_lines(lines, read_fields(spark, data_dir))
        .drop("line_text")
        .distinct()
    )


def extend_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign codes to new protocol and state names in the captures and merge them into a copy of the code table."""
    lines = read_table(spark, data_dir, "capture_lines")
    sessions = captures.accepted_sessions(lines, read_fields(spark, data_dir))
    codes = Collection(new_scratch_dir(spark, "category-codes"))
    codes.replace(read_table(spark, data_dir, "category_codes"))
    return merge_category_codes(
        sessions.select(*captures.LINE_KEY, *CODED_FIELDS).distinct(), codes
    )


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field types of the schemaless session documents, with missing and null counts per field."""
    return documents.infer_schema(read_table(spark, data_dir, "session_documents"))


def read_session_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the features and label of every session document as numeric values."""
    raw_documents = read_table(spark, data_dir, "session_documents")
    return documents.read_features(raw_documents, read_fields(spark, data_dir))


def apply_label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the reviews into a copy of the collection and return each session's current label."""
    collection = ReviewedSessions(new_scratch_dir(spark, "reviewed-sessions"))
    collection.create_if_missing(read_sessions(spark, data_dir))
    collection.apply(read_table(spark, data_dir, "label_reviews"))
    return collection.read(spark).select(
        "session_id", "label", "attack_cat", "review_id", "label_changed"
    )
