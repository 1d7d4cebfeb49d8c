"""Tests for WARC archive round trips, Zstandard and WARC compliance, and random access. All pages are synthetic."""

import hashlib
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from flowforest.errors import IncompleteTableError, InputError
from flowforest.llm.bundles import BundleLayout, read_index
from flowforest.llm.seekable import SeekableFile, compress_frame, build_seek_table
from flowforest.llm.warc import read_archive, resolve_revisits, write_archive
from flowforest.runtime import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

SMALL_LAYOUT = BundleLayout(frame_bytes=3000, bundle_bytes=4000)
NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)


def make_pages(spark, rows):
    return create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )


@pytest.fixture
def rows(generator) -> list[tuple]:
    texts = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n",
        generate_text(generator, 100_000),
    ]
    texts += [generate_text(generator, 40) for _ in range(100)]
    return [
        (n, f"https://example.com/{n}", text)
        for n, text in enumerate([*texts, texts[-1]])
    ]


@pytest.fixture
def archive(spark, rows, tmp_path):
    write_archive(
        with_clashing_columns(make_pages(spark, rows)),
        tmp_path / "an archive",
        NOON,
        layout=SMALL_LAYOUT,
    )
    return tmp_path / "an archive"


def test_round_trip_preserves_pages(spark, rows, archive):
    result_df = resolve_revisits(read_archive(spark, archive)).select(
        "page_id", "url", "payload", "captured_at"
    )
    assert_rows(
        result_df,
        [(page_id, url, (html or "").encode(), NOON) for page_id, url, html in rows],
    )


def test_bundles_are_standard_zstd_with_valid_warc_records_and_seek_table(
    rows, archive
):
    page_ids = []
    bundles = list((archive / "bundles").iterdir())
    for file in bundles:
        data = file.read_bytes()
        num_frames, descriptor, magic = struct.unpack("<IBI", data[-9:])
        frame_sizes = list(struct.iter_unpack("<II", data[-9 - 8 * num_frames : -9]))
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert file.name.endswith(".warc.zst") and (descriptor, magic) == (
            0,
            0x8F92EAB1,
        )
        assert [sum(column) for column in zip(*frame_sizes, strict=True)] == [
            len(data) - 17 - 8 * num_frames,
            len(remaining),
        ]
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            payload = (rows[int(fields["Page-ID"])][2] or "").encode()
            assert (
                version == "WARC/1.1" and remaining[length : length + 4] == b"\r\n\r\n"
            )
            assert (
                fields["WARC-Payload-Digest"]
                == f"sha256:{hashlib.sha256(payload).hexdigest()}"
            )
            assert remaining[:length].split(b"\r\n\r\n", 1)[1] == (
                payload if fields["WARC-Type"] == "response" else b""
            )
            page_ids.append(int(fields["Page-ID"]))
            remaining = remaining[length + 4 :]
    assert len(bundles) > 4 and sorted(page_ids) == list(range(len(rows)))


def test_indexed_read_skips_other_frames(spark, rows, archive):
    index_entry_df = (
        read_index(spark, archive)
        .filter("frame = 1 AND offset > 0")
        .limit(1)
        .checkpoint()
    )
    for file in (archive / "bundles").iterdir():
        # Deliberately corrupt the first frame of each bundle.
        file.write_bytes(bytes(40) + file.read_bytes()[40:])
    (record,) = read_archive(spark, archive, index_entry_df).collect()
    assert (
        record.record_id == index_entry_df.first().record_id
        and record.payload == (rows[record.page_id][2] or "").encode()
    )
    with pytest.raises(PythonException, match="ZstdError"):
        read_archive(spark, archive).collect()


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_min_page_id(
    spark, never_broadcast, tmp_path
):
    short_html = "é" * 49 + "x"
    long_html = "é" * 50
    other_html = "y" * 100
    rows = [
        (5, "a", long_html),
        (3, None, long_html),
        (3, None, long_html),
        (3, "b c\r\n", long_html),
        (None, "d", long_html),
    ]
    rows += [
        (1, "e", short_html),
        (2, "e", short_html),
        (None, "f", other_html),
        (None, "f", other_html),
    ]
    write_archive(make_pages(spark, rows), tmp_path)
    result_df = resolve_revisits(read_archive(spark, tmp_path))
    assert_rows(
        result_df.selectExpr(
            "page_id", "url", "record_type", "refers_to", "string(payload) AS html"
        ),
        [
            *(
                (page_id, url, "revisit", 3, long_html)
                for page_id, url in [(5, "a"), (None, "d")]
            ),
            *(
                (3, url, "response", None, long_html)
                for url in ["about:blank", "about:blank", "b%20c%0D%0A"]
            ),
            *(
                (page_id, url, "response", None, html)
                for page_id, url, html in rows[5:]
            ),
        ],
    )


def test_archive_rejects_overwrite_and_incomplete_read(spark, rows, archive):
    with pytest.raises(InputError, match="not empty"):
        write_archive(make_pages(spark, rows), archive)
    (archive / "index" / "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        read_archive(spark, archive)


def test_bundle_names_are_deterministic(spark, rows, archive, tmp_path):
    write_archive(
        make_pages(spark, rows), tmp_path / "again", NOON, layout=SMALL_LAYOUT
    )
    first, second = (
        {file.name for file in (folder / "bundles").iterdir()}
        for folder in (archive, tmp_path / "again")
    )
    assert first == second


def test_rejects_truncated_bundle():
    frames = [compress_frame(b"one", 3), compress_frame(b"two", 3)]
    bundle = b"".join([*frames, build_seek_table(frames)])
    assert SeekableFile(pa.BufferReader(bundle)).frame(1) == b"two"
    for length in (0, len(bundle) - 1):
        with pytest.raises(InputError, match="seek table"):
            SeekableFile(pa.BufferReader(bundle[:length]))
