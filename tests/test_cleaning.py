"""Tests for numeric casting, row filtering, rounding, deduplication, class weights and train/test splits."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from flowforest.errors import MissingClassError, MissingColumnError
from flowforest.operators import cleaning, sampling
from flowforest.operators.twins import find_feature_duplicates
from flowforest.plans import preparation
from flowforest.runtime import create_small_dataframe
from flowforest.schema import FEATURES
from flowforest.sources.tables import read_table
from tests.awkward_data import INVALID_NUMERIC_STRINGS, VALID_NUMERIC_STRINGS
from tests.builders import make_feature_table
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def dirty(spark):
    rows = [
        (1, "1.0004", 2.0, "x", 0),
        (2, "1.0001", 2.0, "x", 0),
        (3, "tcp", 2.0, "x", 0),
        (4, " ", 2.0, "x", 1),
        (5, "3", math.nan, "x", 1),
        (6, "4", 2.0, None, 0),
        (7, "0.5005", 2.0, "", 1),
        (8, " 5 ", math.inf, "x", 0),
        (9, "6", 2.0, "x", None),
    ]
    return create_small_dataframe(
        spark, rows, "session_id bigint, a string, b double, note string, label int"
    )


def ids(df):
    return sorted(row.session_id for row in df.select("session_id").collect())


def test_cast_numeric_parses_only_decimal_strings(spark):
    strings_df = create_small_dataframe(
        spark,
        [(text, text) for text in VALID_NUMERIC_STRINGS + INVALID_NUMERIC_STRINGS],
        "text string, value string",
    )
    expected = [(text, float(text)) for text in VALID_NUMERIC_STRINGS] + [
        (text, None) for text in INVALID_NUMERIC_STRINGS
    ]
    assert_rows(cleaning.cast_numeric(strings_df, ["value"]), expected)


def test_cast_numeric_converts_booleans_and_nulls_nested_types(spark):
    df = create_small_dataframe(spark, [(True, [1])], "flag boolean, nested array<int>")
    assert_rows(cleaning.cast_numeric(df, df.columns), [(1.0, None)])


def test_clean_checks_all_columns_for_nulls_unless_subset_is_given(dirty):
    assert ids(cleaning.clean(dirty, ["a", "b"])) == [1, 2, 7, 8]
    assert ids(cleaning.clean(dirty, ["a", "b"], subset=["a", "b", "label"])) == [
        1,
        2,
        6,
        7,
        8,
    ]


def test_training_and_scoring_require_finite_features(dirty):
    assert ids(cleaning.filter_trainable(dirty, ["a", "b"])) == [1, 2, 7]
    assert ids(cleaning.filter_scorable(dirty, ["a", "b"])) == [1, 2, 6, 7, 9]
    unscorable_df = cleaning.filter_unscorable(dirty, ["a", "b"]).select(
        "session_id", "bad_feature"
    )
    assert_rows(unscorable_df, [(3, "a"), (4, "a"), (5, "b"), (8, "b")])


def test_deduplicate_after_rounding_keeps_min_session_id(dirty):
    deduplicated_df = cleaning.deduplicate(
        cleaning.clean(dirty, ["a", "b"], rounded=True)
    )
    assert_rows(
        sampling.with_class_weights(deduplicated_df).select(
            "session_id", "a", "copies", "weight"
        ),
        [(1, 1.0, 2, 0.75), (7, 0.501, 1, 1.5), (8, 5.0, 1, 0.75)],
    )


def test_feature_duplicates_are_classified_by_label_agreement(spark):
    values = np.zeros((8, len(FEATURES)))
    values[:, 3] = 0.0, -0.0, 0.0, 1, 1, 2, 2, 3
    duplicates_df = find_feature_duplicates(
        make_feature_table(spark, values, [0, 1, 1, 0, 1, 0, 0, 1])
    )
    mixed = [
        (0, 0, 0, 1, 2, "minority"),
        (1, 1, 0, 1, 2, "majority"),
        (2, 1, 0, 1, 2, "majority"),
    ]
    tied = [(3, 0, 3, 1, 1, "tied"), (4, 1, 3, 1, 1, "tied")]
    assert_rows(
        duplicates_df,
        [*mixed, *tied, (5, 0, 5, 2, 0, "unanimous"), (6, 0, 5, 2, 0, "unanimous")],
    )


def test_missing_column_error_includes_column_name(dirty):
    with pytest.raises(MissingColumnError, match="sttl"):
        cleaning.clean(dirty, ["a", "sttl"])
    with pytest.raises(MissingColumnError, match="label"):
        cleaning.clean(dirty.drop("label"), ["a"])


def test_class_weights_require_both_classes(dirty):
    with pytest.raises(MissingClassError, match="label 1"):
        sampling.class_weights(dirty.where("label = 0"))


def test_cleaning_counts_are_zero_for_empty_table(spark, small_dir):
    empty_df = read_table(spark, small_dir, "network_sessions").where("session_id < 0")
    assert_rows(cleaning.cleaning_counts(empty_df), [(0, 0, 0, 0)])
    assert_rows(
        cleaning.count_dropped_rows_by_column(empty_df),
        [(name, 0, 0, 0, 0, 0) for name in empty_df.columns[1:]],
    )


def test_cleaning_is_idempotent(spark, small_dir):
    cleaned_df = preparation.clean_sessions(spark, small_dir)
    assert (
        cleaning.clean(cleaning.normalize_sessions(cleaned_df.dropna())).collect()
        == cleaned_df.collect()
    )


def test_normalizes_column_names_and_deduplicates_across_document_ids(spark):
    rows = [("a", 1.5, 1, None), ("b", 1.5, None, 1), ("c", 2.5, 0, 1)]
    records_df = create_small_dataframe(spark, rows, "i string, x double, y int, z int")
    sessions_df = cleaning.normalize_sessions(
        records_df.toDF("_id", "ct_src_ ltm", "Label", "label")
    )
    assert sessions_df.columns == ["session_id", "ct_src_ltm", "label"]
    deduplicated_df = cleaning.deduplicate(cleaning.clean(sessions_df, ["ct_src_ltm"]))
    assert_rows(deduplicated_df.drop("session_id"), [(1.5, 1.0, 2), (2.5, 0.0, 1)])


def test_session_id_uses_document_id_or_falls_back_to_null_aware_content_hash(spark):
    records_df = create_small_dataframe(
        spark,
        [("a", 1, None), ("b", 1, None), (None, None, 1)],
        "_id string, x int, y int",
    )
    assert len(set(ids(cleaning.normalize_sessions(records_df)))) == 3
    assert len(set(ids(cleaning.normalize_sessions(records_df.drop("_id"))))) == 2
    with_id_df = records_df.where("_id IS NOT NULL")
    assert ids(cleaning.normalize_sessions(with_id_df)) == ids(
        cleaning.normalize_sessions(with_id_df.withColumn("x", lit(5)))
    )


def test_keyed_split_is_uniform_and_independent_of_partitioning(spark):
    sessions_df = spark.range(0, 320_000, 16).toDF("session_id")
    train_df, test_df = sampling.split(sessions_df)
    assert sorted(ids(train_df) + ids(test_df)) == ids(sessions_df)
    assert (
        ids(test_df)
        == ids(sampling.split(sessions_df.repartition(7))[1])
        != ids(sampling.split(sessions_df, seed=1)[1])
    )
    for _, count in test_df.groupBy(expr("session_id DIV 32000")).count().collect():
        assert abs(count - 400) <= 4 * math.sqrt(2000 * 0.2 * 0.8)


@pytest.mark.parametrize(
    "plan", [preparation.train_test_split, preparation.random_split]
)
def test_split_holds_out_20_percent_of_each_class(spark, medium_dir, plan):
    split_pdf = plan(spark, medium_dir).toPandas()
    assert sorted(split_pdf.session_id) == ids(
        preparation.deduplicated_sessions(spark, medium_dir)
    )
    for _, split_names in split_pdf.groupby("label").split_name:
        assert (
            abs((split_names == "test").sum() - 0.2 * len(split_names))
            <= 2 * math.sqrt(len(split_names)) + 1
        )
