"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage;
``sf_dir`` is the data directory containing ``documents.parquet`` and ``benchmark.parquet``. All stages except
the last preserve the input columns, including any extra ones. Empty input produces empty output.
"""

import argparse
import itertools
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from flowforest.llm.decontamination import drop_contaminated
from flowforest.llm.line_dedup import without_repeated_chunks
from flowforest.llm.packing import pack_documents
from flowforest.llm.plans import training_encoder
from flowforest.llm.quality import drop_rejected
from flowforest.llm.simhash import drop_near_duplicates
from flowforest.llm.words import set_default_arrow_batch_size
from flowforest.runtime import new_scratch_dir
from flowforest.session import build_session
from flowforest.sources import files
from flowforest.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_rejected(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of lines and paragraphs that appear earlier in the corpus, and recompute ``n_chars``.

    Null text stays null. Fully duplicated documents become empty, so the next stage treats them as duplicates.
    """
    return without_repeated_chunks(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Documents with no words form one cluster."""
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Rows with null text are kept.
    """
    set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and split it into segments of token ids, packed into 2048-token sequences.

    Null text is encoded as just the end-of-text token.
    """
    set_default_arrow_batch_size(spark)
    return pack_documents(docs, training_encoder()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the final stage.

    Each stage's output is written as Parquet under ``output_dir`` (by default a new shared scratch directory) and
    read back for the next stage. Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output_dir = output_dir or new_scratch_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _read_or_materialize(
            spark,
            files.join_path(output_dir, name),
            partial(stage, spark, docs, sf_dir),
        )
    return docs


def _read_or_materialize(
    spark: SparkSession, base_path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``base_path``, materializing it first if needed.

    Incomplete writes are left in place and skipped in favour of a path with a numeric suffix.
    """
    for attempt in itertools.count(1):
        table_path = base_path if attempt == 1 else f"{base_path}-{attempt}"
        is_new = not files.exists(spark, table_path)
        if is_new:
            compute().write.parquet(table_path)
        if is_new or files.exists(spark, files.join_path(table_path, "_SUCCESS")):
            return spark.read.parquet(table_path)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args()
    segments = run(build_session(), args.data, args.output)
    segments.selectExpr(
        "count_if(start = 0) AS documents", "sum(length) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
