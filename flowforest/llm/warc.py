"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, with payload deduplication.

Records are serialised and parsed with column expressions; :mod:`flowforest.llm.bundles` handles storage.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    str_to_map,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from flowforest.llm.bundles import BundleLayout, read_bundles, write_bundles
from flowforest.llm.columns import replace_matches
from flowforest.runtime import broadcast_if_small, checkpoint

_DOUBLE_CRLF = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = r"[\x00-\x20\x7F]"


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    layout: BundleLayout = BundleLayout(),
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive in ``archive_dir``.

    The payload is the UTF-8 encoded HTML (empty if null) and is never split across frames. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest id becomes a response record and the rest
    become revisit records that refer to it. Rows that tie for that id are all responses, and null ids sort last.
    Identical rows produce identical records.

    Null URLs become ``about:blank``; spaces and control characters in URLs are percent-encoded. Other columns
    are ignored, and empty input produces an empty archive. ``captured_at`` defaults to the current time.
    """
    captures = pages.select(
        col("page_id").cast("bigint"),
        _target_uri(col("url")).alias("uri"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    first_capture = F.min(when(col("page_id").isNotNull(), struct("page_id", "uri")))
    originals = (
        captures.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_capture.alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    with_originals = captures.join(
        broadcast_if_small(originals), "digest", "left"
    ).withColumn(
        "original",
        when(~col("original.page_id").eqNullSafe(col("page_id")), col("original")),
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with_record_ids = with_originals.withColumn(
        "record_id", _record_id(struct("page_id", "uri"))
    )
    write_bundles(
        with_record_ids.withColumn("record", _build_record(warc_date)),
        archive_dir,
        ".warc.zst",
        layout,
    )


def read_archive(
    spark: SparkSession, archive_dir: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records from an archive, or seek to those whose ``record_id`` is in ``record_ids``.

    The result has the index columns plus ``page_id``, ``url``, ``captured_at``, ``record_type``,
    ``refers_to_record`` and the binary ``payload``, which is empty for revisit records.
    """
    header, block = _split_at_blank_line(col("record"))
    fields = col("fields")
    body = substring("block", 1, fields["Content-Length"].cast("int"))
    return (
        read_bundles(spark, archive_dir, record_ids)
        .withColumns(
            {
                "fields": str_to_map(header.cast("string"), lit("\r\n"), lit(": ")),
                "block": block,
            }
        )
        .withColumns(
            {
                "page_id": fields["Page-ID"].cast("bigint"),
                "url": fields["WARC-Target-URI"],
                "captured_at": fields["WARC-Date"].cast("timestamp"),
                "record_type": fields["WARC-Type"],
                "refers_to_record": fields["WARC-Refers-To"],
                "payload": _split_at_blank_line(body)[1],
            }
        )
        .drop("record", "fields", "block")
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced response, and add that response's page id as ``refers_to``.

    These values are null if the response is missing from ``records``. Because ``records`` is checkpointed,
    replace payloads with derived values first if the raw bytes are not needed.
    """
    checkpointed = checkpoint(records)
    revisits = checkpointed.filter("record_type = 'revisit'")
    responses = checkpointed.filter("record_type != 'revisit'")
    referenced_responses = (
        responses.select(
            col("record_id").alias("refers_to_record"),
            col("page_id").alias("refers_to"),
            *columns,
        )
        .join(
            broadcast_if_small(revisits.select("refers_to_record").distinct()),
            "refers_to_record",
            "left_semi",
        )
        .dropDuplicates(["refers_to_record"])
    )
    resolved = revisits.drop(*columns).join(
        broadcast_if_small(referenced_responses), "refers_to_record", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _target_uri(url: Column) -> Column:
    unsafe_chars = regexp_extract_all(url, lit(_UNSAFE_IN_URI), 0)
    escapes = transform(
        unsafe_chars, lambda char: format_string("%%%02X", F.ascii(char))
    )
    return coalesce(replace_matches(url, _UNSAFE_IN_URI, escapes), lit("about:blank"))


def _record_id(capture: Column) -> Column:
    """Derive a UUIDv8 from the page id, URI and payload digest, so a revisit can compute its response's record id."""
    capture_hash = sha2(concat_ws(" ", "digest", capture.uri, capture.page_id), 256)
    return regexp_replace(
        capture_hash,
        "^(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _build_record(warc_date: str) -> Column:
    original = col("original")
    is_revisit = original.isNotNull()
    http_header = format_string(_HTTP_HEADER_TEMPLATE, octet_length("payload"))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    header = _build_header(
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": lit(warc_date),
            "WARC-Target-URI": col("uri"),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id(original)),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": when(is_revisit, warc_date),
            "Page-ID": col("page_id").cast("string"),
            "Content-Type": lit("application/http;msgtype=response"),
            "Content-Length": (octet_length(http_header) + octet_length(body)).cast(
                "string"
            ),
        }
    )
    return concat(
        header.cast("binary"),
        lit(_DOUBLE_CRLF),
        http_header.cast("binary"),
        body,
        lit(_DOUBLE_CRLF),
    )


def _build_header(fields: Mapping[str, Column]) -> Column:
    """Build a WARC header from the version line and the non-null fields."""
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    return concat_ws("\r\n", lit("WARC/1.1"), *lines)


def _split_at_blank_line(message: Column) -> tuple[Column, Column]:
    header = substring_index(message.cast("string"), _DOUBLE_CRLF.decode(), 1)
    return header, substr(message, octet_length(header) + len(_DOUBLE_CRLF) + 1)
