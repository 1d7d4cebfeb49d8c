"""Tests for ingesting capture files, code tables, documents and reviews. All malformed input is synthetic."""

import gzip
import json
import math
from datetime import timedelta

import pytest
from flowforest.jobs.loading import ReviewedSessions, merge_category_codes
from flowforest.runtime import create_small_dataframe
from flowforest.sources.capture_files import read_capture_lines
from flowforest.sources.collections import get_file_collection
from tests.awkward_data import NOON
from tests.compare import assert_rows


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "100",
        }
    )
    input_dir = tmp_path / "in coming"
    large_file_lines = [f"line {i} " * (i % 5) for i in range(600)]
    part_files = {"file_name=big%3A1/0": ["1"], "file_name=big%3A1/1": ["2"]}
    contents = {
        "a b+%.csv": large_file_lines,
        "day 2/a.csv": ["x\ry", "", "z"],
        **part_files,
    }
    for name, lines in contents.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes("\n".join(lines).encode())
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(b"p\nq\n"))

    captures = {
        "a b+%.csv": large_file_lines,
        "day 2/a.csv": ["x\ry", "", "z"],
        "big:1": ["1", "2"],
        "packed.csv.gz": ["p", "q"],
    }
    expected = [
        (name, line_no, text)
        for name, lines in captures.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert_rows(read_capture_lines(spark, input_dir), expected)
    assert_rows(read_capture_lines(spark, input_dir / "packed.csv.gz"), expected[-2:])


def test_reads_hidden_files_but_skips_markers_and_checksums(spark, tmp_path):
    captures = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "_day/copy-d [1].csv",
        "day/.e f.csv",
        "x{1,2}.csv",
    ]
    for name in [
        *captures,
        "_SUCCESS",
        "day/_SUCCESS",
        "a.csv.md5",
        ".gone.csv.crc",
        "_temporary/0/part-0",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f"{name}\n")
    (tmp_path / "empty").mkdir()
    assert_rows(
        read_capture_lines(spark, tmp_path), [(name, 1, name) for name in captures]
    )
    assert_rows(
        read_capture_lines(spark, tmp_path / "_b.csv"), [("_b.csv", 1, "_b.csv")]
    )
    assert read_capture_lines(spark, tmp_path / "empty").isEmpty()


def test_category_codes_are_stable_across_merges(spark, tmp_path):
    code_table = get_file_collection(tmp_path, "codes")

    def merge_protocols(*protocols):
        sessions_df = create_small_dataframe(
            spark, [(name, "") for name in protocols], "proto string, state string"
        )
        return merge_category_codes(sessions_df, code_table).drop("field_name")

    assert_rows(
        merge_protocols("UDP", "tcp", "udp "),
        [("tcp", 0, True, 1), ("udp", 1, True, 2)],
    )
    assert_rows(
        merge_protocols("arp", "udp"),
        [("arp", 2, True, 1), ("tcp", 0, False, 0), ("udp", 1, False, 1)],
    )
    assert merge_protocols("arp", "udp").filter("is_new").isEmpty()
    assert_rows(
        code_table.read(spark),
        [("proto", "tcp", 0), ("proto", "udp", 1), ("proto", "arp", 2)],
    )


def test_review_merge_is_order_independent_and_idempotent(spark, tmp_path):
    sessions_df = create_small_dataframe(
        spark,
        [(1, "a", "", 0), (2, "b", None, None), (3, "c", "Worm", 1)],
        "session_id bigint, srcip string, attack_cat string, label int",
    )
    schema = "review_id bigint, session_id bigint, reviewed_at timestamp, label int, attack_cat string"
    newer_reviews_df = create_small_dataframe(
        spark,
        [(5, 1, NOON, 1, None), (6, 2, NOON, None, "?"), (7, 99, NOON, 1, "Flood")],
        schema,
    )
    yesterday = NOON - timedelta(days=1)
    late_reviews_df = create_small_dataframe(
        spark,
        [(9, 1, yesterday, 0, ""), (4, 1, NOON, 0, ""), (8, 3, NOON, 1, "Probe")],
        schema,
    )

    for batch_df in (newer_reviews_df, late_reviews_df, late_reviews_df):
        collection = ReviewedSessions(tmp_path)
        collection.create_if_missing(sessions_df)
        collection.apply(batch_df)

    assert_rows(
        collection.as_collection(spark),
        [(1, "a", None, 1), (2, "b", None, None), (3, "c", "Probe", 1)],
    )
    audit_df = collection.read(spark).select("session_id", "review_id", "label_changed")
    assert_rows(audit_df, [(1, 5, True), (2, None, False), (3, 8, False)])
