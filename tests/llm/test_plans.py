"""Tests for built-in corpus plans against reference SQL, and for all operators on empty input and column collisions."""

import random
import struct
import time
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowforest.llm import plans, plans_sql, quality
from flowforest.llm.licenses import with_licenses
from flowforest.llm.line_dedup import remove_repeated_chunks
from flowforest.llm.lm_scoring import SubwordModel, with_likelihood
from flowforest.llm.pseudonyms import pseudonymise
from flowforest.llm.token_counts import with_token_counts
from flowforest.llm.word_model import count_tokens, score_with_word_model
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

EXPECTED_COLUMNS = {
    plans.token_counts: "doc_id n_words n_tokens n_unknown_words",
    plans.deduplicated_lines: "doc_id text n_removed_lines removed_chunks removed_paragraphs",
    plans.packed_pieces: "doc_id start length ids_crc32 doc_tokens sequence_id offset source",
    plans.simhash_groups: "doc_id fingerprint component_id",
    plans.license_scan: "doc_id licenses license_matches",
    plans.pseudonymised_texts: "doc_id text n_replaced replacements",
    plans.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    plans.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    plans.benchmark_overlap: "doc_id n_words n_hit n_items items_sha256 contaminated",
    plans.archive_round_trip: "page_id payload_bytes payload_digest record_type refers_to",
}

REFERENCE_SQL = {
    plans.quality_verdicts: plans_sql.QUALITY_VERDICTS,
    plans.benchmark_overlap: plans_sql.BENCHMARK_OVERLAP,
    plans.archive_round_trip: plans_sql.ARCHIVE_ROUND_TRIP,
}

# Operators that pass their input columns through, each paired with the colliding columns it overwrites.
COLUMN_ADDING_OPERATORS = {
    "token counts": (lambda df: with_token_counts(df, [b" a"]), {"n_words"}),
    "line dedup": (remove_repeated_chunks, set()),
    "licenses": (with_licenses, set()),
    "pseudonyms": (lambda df: pseudonymise(df, "made-up key"), set()),
    "likelihood": (
        lambda df: with_likelihood(df, SubwordModel.from_scores({b"a": -1.0})),
        {"score"},
    ),
    "word model": (
        lambda df: score_with_word_model(df, count_tokens(df), frequent_words=2),
        set(),
    ),
    "quality": (
        lambda df: quality.with_text_metrics(quality.with_quality_verdict(df)),
        {"kept", "n_words"},
    ),
}


def copy_tables(source: str, target: Path, transform) -> str:
    for name in ("documents", "benchmark", "pages"):
        pq.write_table(
            transform(name, pq.read_table(Path(source, f"{name}.parquet"))),
            target / f"{name}.parquet",
        )
    return str(target)


@pytest.fixture(scope="module")
def odd_corpus_dir(small_dir, tmp_path_factory) -> str:
    passage = generate_text(random.Random(1), 30)
    extra_rows = {
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in [*make_edge_case_rows(), (9500, passage)]
        ],
        "benchmark": [
            {"item_id": n, "text": text}
            for n, text in [(900, passage), (1000, passage), (901, "One")]
        ],
        "pages": [
            {"page_id": page_id, "html": text}
            for page_id, text in [*make_edge_case_rows(), *make_edge_case_rows(9100)]
        ],
    }

    def append_rows(name: str, table: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [table, table[:3], pa.Table.from_pylist(extra_rows[name], table.schema)]
        )

    return copy_tables(small_dir, tmp_path_factory.mktemp("odd-corpus"), append_rows)


@pytest.mark.parametrize("plan", REFERENCE_SQL)
def test_plan_matches_reference_sql(spark, odd_corpus_dir, plan):
    assert_matches_sql(plan(spark, odd_corpus_dir), REFERENCE_SQL[plan], odd_corpus_dir)


@pytest.mark.parametrize("plan", EXPECTED_COLUMNS)
def test_empty_input_returns_empty_result_with_expected_columns(
    spark, small_dir, tmp_path, plan
):
    result_df = plan(
        spark, copy_tables(small_dir, tmp_path, lambda _, table: table[:0])
    )
    assert (
        result_df.columns == EXPECTED_COLUMNS[plan].split()
        and result_df.collect() == []
    )


@pytest.fixture(scope="module")
def long_texts_dir(small_dir, tmp_path_factory) -> str:
    generator = random.Random(2)
    lines = "\n".join(generate_text(generator, 3) for _ in range(60_000))
    texts = [
        f"{lines}\n{lines}",
        "a " * 100_000,
        "All rights reserved. 192.0.2.1 " * 2000,
        "日本語" * 10_000,
    ]
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
        "benchmark": [{"item_id": 1, "text": "a " * 12}],
        "pages": [
            {"page_id": page_id, "html": text} for page_id, text in enumerate(texts)
        ],
    }
    data_dir = tmp_path_factory.mktemp("long-texts")
    return copy_tables(
        small_dir,
        data_dir,
        lambda name, table: pa.Table.from_pylist(tables[name], table.schema),
    )


@pytest.mark.parametrize("plan", EXPECTED_COLUMNS)
def test_plan_avoids_quadratic_runtime_on_large_documents(spark, long_texts_dir, plan):
    start_time = time.monotonic()
    assert set(plan(spark, long_texts_dir).toArrow()[0].to_pylist()) == {0, 1, 2, 3}
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS)
def test_extra_columns_pass_through_despite_name_collisions(spark, name):
    operator, overwritten = COLUMN_ADDING_OPERATORS[name]
    actual = operator(
        with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    ).toArrow()
    assert (
        len(actual) == len(make_edge_case_rows())
        and len(set(actual.column_names)) == actual.num_columns
    )
    assert {
        column
        for column in CLASHING_COLUMNS
        if set(actual[column].to_pylist()) != {"own"}
    } == overwritten


def test_training_excludes_held_out_documents(spark, tmp_path):
    rows = [
        (None, "shared"),
        *((doc_id, f"Shared own-{doc_id}") for doc_id in range(30)),
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in range(30)]
    total = 2 + 3 * held_out.count(False)
    expected = [
        (None, False, 2, 2, total),
        *((n, flag, 3, 3 - flag, total) for n, flag in enumerate(held_out)),
    ]
    assert_rows(
        plans.language_model_scores(spark, str(tmp_path)).drop("base_score", "score"),
        expected,
    )


def test_piece_checksum_uses_little_endian_32_bit_ids(spark, tmp_path):
    make_documents(spark, [(7, "World")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    checksum = zlib.crc32(struct.pack("<2I", 1002, 1))
    assert_rows(
        plans.packed_pieces(spark, str(tmp_path)), [(7, 0, 2, checksum, 2, 0, 0, "web")]
    )


def test_fingerprints_are_written_as_sixteen_hex_digits(spark, tmp_path):
    make_documents(spark, [(1, None), (2, "A")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(
        plans.simhash_groups(spark, str(tmp_path)),
        [(1, "0" * 16, 1), (2, "88e4fe59adf7b0cc", 2)],
    )
