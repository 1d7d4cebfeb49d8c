"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table.

They read ``documents`` (``doc_id``, ``text``, ``source``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``), and load tokenizer files from the directory set by ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from flowforest.llm import quality, warc
from flowforest.llm.decontamination import find_contamination
from flowforest.llm.licenses import with_licenses
from flowforest.llm.line_dedup import remove_repeated_chunks
from flowforest.llm.lm_scoring import SubwordModel, with_likelihood
from flowforest.llm.packing import pack_documents
from flowforest.llm.pseudonyms import pseudonymise
from flowforest.llm.simhash import find_near_duplicate_groups
from flowforest.llm.token_counts import with_token_counts
from flowforest.llm.tokenizing import DocumentEncoder, WordwiseEncoder
from flowforest.llm.vocabulary import read_scored_pieces, tokenizer_file
from flowforest.llm.word_model import count_tokens, score_with_word_model
from flowforest.runtime import new_scratch_dir
from flowforest.sources.tables import read_table

PSEUDONYM_KEY_SETTING = "spark.flowforest.pseudonyms.secret"
TRIAL_PSEUDONYM_KEY = "a public key, for trials only"

PIECE_VOCABULARY = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def training_encoder() -> DocumentEncoder:
    """Return the encoder used to tokenize documents for sequence packing."""
    return WordwiseEncoder(tokenizer_file(TRAINING_TOKENIZER), END_OF_DOCUMENT_ID)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and greedy word-piece tokens, to budget a training run."""
    counts = with_token_counts(
        _read_documents(spark, data_dir),
        read_scored_pieces(tokenizer_file(PIECE_VOCABULARY)),
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown_words")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks and paragraphs that occur earlier in the corpus, and report what was removed."""
    deduplicated = remove_repeated_chunks(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "text", "n_removed_lines", "removed_chunks", "removed_paragraphs"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack 2048-token sequences that match the corpus source mixture, returning each piece's position and checksum."""
    return pack_documents(_read_documents(spark, data_dir), training_encoder()).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices in each document and report their locations."""
    return with_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "license_matches"
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms.

    Set ``spark.flowforest.pseudonyms.secret`` for real data: the trial key is public, so anyone can reverse them.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_PSEUDONYM_KEY)
    return pseudonymise(_read_documents(spark, data_dir), key).select(
        "doc_id", "text", "n_replaced", "replacements"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a subword model and a word model, both trained on an 80% split.

    The 20% holdout is selected by a checksum of the id; documents with a null id are never held out.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    documents = _read_documents(spark, data_dir).select(
        "doc_id", "text", held_out.alias("held_out")
    )
    counts = count_tokens(documents.filter("NOT held_out"))
    model = SubwordModel.from_scores(
        read_scored_pieces(tokenizer_file(PIECE_VOCABULARY))
    ).adapted(counts)
    return score_with_word_model(with_likelihood(documents, model), counts).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, whether it is too short or repetitive, and whether it passes all rules.

    The base rules follow from metrics already computed for every document, so the cascade runs only the other rules.
    """
    documents = _read_documents(spark, data_dir)
    evaluated = quality.with_text_metrics(
        quality.with_quality_verdict(documents, quality.FURTHER_RULES)
    )
    n_words = col("n_words")
    base_failed = quality.too_few_words(n_words) | quality.too_repetitive(
        col("n_repeat_words"), n_words
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    passes_all_rules = col("kept") & ~base_failed
    return evaluated.select(
        "doc_id",
        *metric_columns,
        base_failed.alias("base_failed"),
        passes_all_rules.alias("kept")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, with a digest of the matched item ids."""
    ids_as_text = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(ids_as_text, 256).alias("items_sha256"),
        "contaminated",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC, read them back, and report each page's record, payload size and payload digest."""
    archive_dir = new_scratch_dir(spark, "web-archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    metadata = {
        "payload_bytes": octet_length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    records = warc.read_archive(spark, archive_dir).withColumns(metadata)
    projected = records.select(
        "record_id", "refers_to_record", "record_type", "page_id", *metadata
    )
    return warc.resolve_revisits(projected, list(metadata)).select(
        "page_id", *metadata, "record_type", "refers_to"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
