"""End-to-end pipeline tests on a corpus with one synthetic case per stage."""

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from flowforest.runtime import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

CLEAN_DOC_IDS = set(range(20))
JUNK, QUOTING, COPY, REWRAPPED, LEAKING, SECOND_COPY = range(100, 106)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    generator = random.Random(5)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: "\n".join(generate_text(generator, 9) for _ in range(30))
        for n in CLEAN_DOC_IDS
    }
    benchmark_text = generate_text(generator, 25)
    texts |= {
        JUNK: "### " * 99,
        QUOTING: "\n".join(
            [generate_text(generator, 300), texts[0], generate_text(generator, 300)]
        ),
        COPY: texts[1],
        SECOND_COPY: texts[3],
        REWRAPPED: texts[2].replace("\n", " "),
        LEAKING: f"{generate_text(generator, 99)} {benchmark_text}",
    }
    df = make_documents(
        spark, [(n, text, f"source-{n % 3}") for n, text in texts.items()]
    )
    df.withColumn("n_chars", length("text").cast("bigint")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_small_dataframe(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_removes_expected_content_and_rerun_resumes(
    spark, corpus_dir, tmp_path
):
    pieces = corpus_pipeline.run(spark, corpus_dir, tmp_path).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    remaining_ids = [
        {row.doc_id for row in df.collect()} - CLEAN_DOC_IDS for df in stage_dfs
    ]
    assert (
        remaining_ids[0]
        == remaining_ids[1]
        == {QUOTING, COPY, SECOND_COPY, REWRAPPED, LEAKING}
    )
    assert remaining_ids[2:] == [
        {QUOTING, COPY, LEAKING},
        {QUOTING, COPY},
        {QUOTING, COPY},
    ]
    assert all(
        df.schema == spark.read.parquet(f"{corpus_dir}/documents.parquet").schema
        for df in stage_dfs[:-1]
    )
    before, after = (
        dict(df.select("doc_id", "n_chars").collect()) for df in stage_dfs[:2]
    )
    assert {n for n in before if before[n] != after[n]} == {
        QUOTING,
        COPY,
        SECOND_COPY,
    } and after[COPY] == 0
    assert CLEAN_DOC_IDS <= {piece.doc_id for piece in pieces}

    first_run_files = sorted((tmp_path / "quality_rules").iterdir())
    (tmp_path / "packing" / "_SUCCESS").unlink()
    assert_rows(corpus_pipeline.run(spark, corpus_dir, tmp_path), pieces)
    assert sorted((tmp_path / "quality_rules").iterdir()) == first_run_files


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [2, 17, 12, 17, 17])),
)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, generator, corpus_dir, stage, rows_left
):
    null_id_row = (None, generate_text(generator, 50_000), None)
    df = with_clashing_columns(
        make_documents(spark, [*make_edge_case_rows(), null_id_row, null_id_row])
    )
    df = df.withColumn("n_chars", lit(None).cast("bigint"))
    result_df = stage(spark, df, corpus_dir)
    if stage is corpus_pipeline.pack:
        assert result_df.filter("start = 0").count() == rows_left
    else:
        assert result_df.dtypes == df.dtypes and len(result_df.collect()) == rows_left
    empty_df = stage(spark, df.limit(0), corpus_dir)
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []
