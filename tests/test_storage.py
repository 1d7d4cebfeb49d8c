"""Tests for collections, exports, batch tables and the shared directory."""

import math
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from flowforest.errors import IncompleteTableError, InputError, TooLargeError
from flowforest.plans.evaluation_sql import EVALUATE_EXPORTED_PREDICTIONS
from flowforest.runtime import (
    collect_bounded,
    new_scratch_dir,
    get_shared_dir,
    create_small_dataframe,
    temporary_folder,
)
from flowforest.sources.batch_tables import AppendTable, KeyedTable
from flowforest.sources.collections import Collection
from flowforest.sources.tables import read_table
from tests.awkward_data import NOON
from tests.compare import assert_rows


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_collection_round_trips_after_overwrite(spark, tmp_path, file_format):
    timestamp = NOON.replace(microsecond=123456)
    rows = [
        (1, [0.1 + 0.2, math.nan, -math.inf, None], timestamp, ""),
        (2, [], None, 'a"\n'),
        (3, None, NOON, None),
    ]
    collection = Collection(tmp_path / "records", file_format)
    collection.replace(spark.range(100))
    assert_rows(
        collection.store(
            create_small_dataframe(
                spark, rows, "id int, xs array<double>, at timestamp, text string"
            )
        ),
        rows,
    )


def test_csv_collection_preserves_empty_strings_nulls_whitespace_and_newlines(
    spark, tmp_path
):
    texts = ["", None, " ", " a ", 'a"\nb', "a\rb", "\\N", "null", '""', "a,b", "é\\"]
    rows = [
        (i, text, None if i % 2 else 0.1 + 0.2, NOON) for i, text in enumerate(texts)
    ]
    df = create_small_dataframe(
        spark, rows, "id int, text string, x double, at timestamp"
    )
    collection = Collection(tmp_path, "csv")
    assert_rows(collection.store(df), rows)
    assert_rows(collection.read(spark).select("text"), zip(texts))


def test_connector_receives_collection_name_and_options(spark):
    class EchoReader(DataSourceReader):
        def __init__(self, options):
            self.row = options["database"], options["collection"]

        def read(self, partition):
            yield self.row

    class Echo(DataSource):
        """Stub connector that returns its options as a single row."""

        def schema(self):
            return "database string, collection string"

        def reader(self, schema):
            return EchoReader(self.options)

    spark.dataSource.register(Echo)
    assert_rows(
        Collection("sessions", "Echo", {"database": "traffic"}).read(spark),
        [("traffic", "sessions")],
    )


def test_replace_only_overwrites_previous_outputs(spark, tmp_path):
    (tmp_path / "capture.csv").write_text("keep me")
    for location in (tmp_path, tmp_path / "capture.csv"):
        with pytest.raises(InputError, match="won't be replaced"):
            Collection(location).replace(spark.range(1))
    assert (tmp_path / "capture.csv").read_text() == "keep me"


def test_read_rejects_partially_written_collection(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(IncompleteTableError):
        Collection(tmp_path).read(spark, "id int")


def test_append_table_ignores_uncommitted_batches_and_overwrites_replayed_batches(
    spark, tmp_path
):
    table = AppendTable(tmp_path)
    with pytest.raises(IncompleteTableError):
        table.read(spark)
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    uncommitted_writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(str(tmp_path / "batch=2"))
    assert_rows(table.read_numbered(spark), [(0, 0), (1, 1)])


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table, expected = KeyedTable(tmp_path, ["key"], snapshot_every=2), {}
    batches = [
        ({1: "a", 2: "b"}, []),
        ({2: "c", 3: "d"}, [1]),
        ({1: "e"}, [3, 9]),
        ({4: None}, [2]),
    ]
    for batch_id, (upserts, deleted_keys) in enumerate(batches):
        for _ in range(2):
            upserts_df = create_small_dataframe(
                spark, upserts.items(), "key int, value string"
            )
            table.upsert(
                upserts_df,
                batch_id,
                remove=create_small_dataframe(spark, zip(deleted_keys), "key int"),
            )
        expected = {
            key: value
            for key, value in {**expected, **upserts}.items()
            if key not in deleted_keys
        }
        assert_rows(table.read(spark), expected.items())
    assert_rows(table.read(spark, before=2), [(2, "c"), (3, "d")])
    assert not any(
        "=0" in file or "=1" in file for file in table.read(spark).inputFiles()
    )


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first = new_scratch_dir(spark, "job")
    second = new_scratch_dir(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_temporary_folder_is_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), temporary_folder(spark, "job") as temp_dir:
        spark.range(1).write.parquet(f"{temp_dir}/table")
        raise ZeroDivisionError
    assert Path(temp_dir).parent.exists() and not Path(temp_dir).exists()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooLargeError):
        collect_bounded(spark.range(6), 5, "rows")
