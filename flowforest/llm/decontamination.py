"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of word shingles with their offsets. A document span
containing k of a window's n shingles must contain at least one of any n - k + 1 of them, so only that prefix
is joined, ordered by ascending corpus frequency (Chaudhuri et al., "A Primitive Operator for Similarity
Joins", ICDE 2006). Each hit determines a candidate start position. If the window fits inside the document
at that position, all of its shingles are checked by exact match. Texts are scanned once, and a size-bounded
Bloom filter drops most non-benchmark shingles, so the corpus is never shuffled even if the benchmark is large.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from flowforest.errors import InputError
from flowforest.llm.bloom import bloom_semi_join
from flowforest.llm.columns import (
    document_key,
    indices,
    let,
    make_struct,
    shingles,
    array_length,
    array_slice,
    anti_join_documents,
)
from flowforest.llm.words import ALPHANUMERIC_BYTE_MAP, map_word_lists
from flowforest.runtime import broadcast_if_small, checkpoint, create_small_dataframe

_SLICE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class OverlapSettings:
    """Criteria for matching a benchmark item.

    Items are split into sliding windows of ``window_words`` words. If an item is shorter, or ``window_words``
    is ``None``, the whole item is one window. A window matches where at least ``min_containment`` of its shingles
    appear at their expected offsets. A value of 1 requires an exact match; lower values allow word substitutions.
    """

    window_words: int | None = 10
    shingle_words: int = 5
    min_containment: float = 1.0

    def __post_init__(self):
        if not 0 < self.min_containment <= 1:
            raise InputError("the containment must be above 0 and at most 1")
        if self.shingle_words < 1 or (
            self.window_words is not None and self.window_words < 1
        ):
            raise InputError("windows and shingles need at least one word")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return one row per input row, reporting where items of ``benchmark`` (``item_id``, ``text``) occur in it.

    The output columns are ``doc_id``, ``n_words``, ``hit_spans`` (zero-based ``first_word`` and exclusive
    ``end_word`` of each match), ``n_hit`` (words covered by any match), sorted ``item_ids``, and ``contaminated``.

    Tokenization lowercases A-Z and splits on non-alphanumeric ASCII characters. Null text has no words, items
    without words never match, and items with a null id match but are omitted from ``item_ids``. Long texts are
    not truncated. Duplicate rows get identical results, and duplicate items count once. Empty input yields empty
    output, an empty benchmark flags no documents, and extra columns are ignored.
    """
    word_counts, matches = _find_window_matches(documents, benchmark, settings)
    matches_by_document = matches.groupBy("document").agg(
        _sorted_union("spans"), _sorted_union("item_ids")
    )
    spans = coalesce("spans", F.array())
    hit_positions = flatten(
        transform(spans, lambda span: sequence(span.first_word, span.end_word - 1))
    )
    return word_counts.join(matches_by_document, "document", "left").select(
        "document.doc_id",
        col("n_words").cast("bigint"),
        spans.alias("hit_spans"),
        array_length(array_distinct(hit_positions)).alias("n_hit"),
        coalesce("item_ids", F.array()).alias("item_ids"),
        (size(spans) > 0).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    _, matches = _find_window_matches(documents, benchmark, settings)
    return anti_join_documents(documents, matches.select("document").distinct())


def _find_window_matches(
    documents: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return (``document``, ``n_words``) per input row, and (``spans``, ``item_ids``) per document-window match."""
    windows = checkpoint(_build_benchmark_windows(benchmark, settings))
    members = windows.select(
        "window_no",
        "length",
        "spare",
        posexplode("shingles").alias("offset", "shingle"),
    )
    widths = [width for (width,) in windows.select("width").distinct().collect()] or [
        settings.shingle_words
    ]
    bloom_keys = members.select("shingle").union(
        create_small_dataframe(documents.sparkSession, [(None,)], "shingle string")
    )
    filtered_shingles = checkpoint(
        bloom_semi_join(
            _explode_positional_shingles(documents, widths), bloom_keys, "shingle"
        )
    )
    hits = filtered_shingles.filter("shingle IS NOT NULL")
    span = make_struct(first_word=col("start"), end_word=col("start") + col("length"))
    matches = (
        _verified(
            _find_candidates(hits, _select_prefix_shingles(members, hits)),
            members,
            hits,
        )
        .groupBy("document", "window_no")
        .agg(collect_list(span).alias("spans"))
        .join(broadcast_if_small(windows.select("window_no", "item_ids")), "window_no")
    )
    return (
        filtered_shingles.filter("shingle IS NULL").select("document", "n_words"),
        matches,
    )


def _sorted_union(array_col: str) -> Column:
    """Aggregate a group's arrays into their sorted union. Avoids ``array_distinct``, which is quadratic on structs."""

    def deduplicate_sorted(items: Column) -> Column:
        return F.filter(items, lambda item, i: ~item.eqNullSafe(get(items, i - 1)))

    return let(sort_array(flatten(collect_set(array_col))), deduplicate_sorted).alias(
        array_col
    )


def _tokenize(text: Column) -> Column:
    return map_word_lists(
        text,
        ALPHANUMERIC_BYTE_MAP,
        lambda word_lists: word_lists,
        "array<string>",
        _SLICE_BYTES,
    )


def _build_benchmark_windows(
    benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Build the distinct windows with their ``item_ids``, ``length``, ``shingles`` and shingle ``width``.

    ``spare`` is the maximum number of shingles that may be missing from a match.
    """

    def build_sliding_windows(words: Column) -> Column:
        length = least(size(words), lit(settings.window_words))
        return transform(
            indices(size(words) - length + 1),
            lambda start: array_slice(words, start, start + length),
        )

    words = col("words")
    n_shingles = size("shingles")
    short_window_shingles = when(
        size(words) < settings.shingle_words, F.array(array_join(words, " "))
    )
    return (
        benchmark.select(
            "item_id",
            explode(let(_tokenize(col("text")), build_sliding_windows)).alias("words"),
        )
        .filter(size(words) > 0)
        .groupBy(words)
        .agg(collect_set("item_id").alias("item_ids"))
        .select(
            monotonically_increasing_id().alias("window_no"),
            "item_ids",
            size(words).alias("length"),
            least(size(words), lit(settings.shingle_words)).alias("width"),
            short_window_shingles.otherwise(
                shingles(words, settings.shingle_words)
            ).alias("shingles"),
        )
        .withColumn(
            "spare",
            n_shingles
            - ceil(n_shingles * lit(settings.min_containment).cast("decimal(10, 9)")),
        )
    )


def _explode_positional_shingles(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Emit each ``shingle`` with its ``position``, plus a null sentinel per input row to preserve its ``n_words``."""

    def build_shingles_by_width(words: Column) -> Column:
        shingle_arrays = [
            F.array(lit(None).cast("string")),
            *(shingles(words, width) for width in widths),
        ]
        return F.array(
            *(
                make_struct(n_words=size(words), shingles=array)
                for array in shingle_arrays
            )
        )

    return (
        documents.select(document_key(), _tokenize(col("text")).alias("words"))
        .select("document", inline(build_shingles_by_width(col("words"))))
        .select(
            "document", "n_words", posexplode("shingles").alias("position", "shingle")
        )
    )


def _select_prefix_shingles(members: DataFrame, hits: DataFrame) -> DataFrame:
    """Select each window's ``spare`` + 1 rarest shingles in the corpus; any match must contain at least one."""
    rarest_first = Window.partitionBy("window_no").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        members.join(
            broadcast_if_small(hits.groupBy("shingle").count()), "shingle", "left"
        )
        .withColumn("rank", row_number().over(rarest_first))
        .filter("rank <= spare + 1")
        .select("shingle", "window_no", "offset", "length")
    )


def _find_candidates(hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``start`` in a ``document`` where a window's prefix shingle aligns and the window is in bounds."""
    start = col("position") - col("offset")
    return (
        hits.join(broadcast_if_small(prefixes), "shingle")
        .filter(
            (col("length") <= col("n_words"))
            & start.between(0, col("n_words") - col("length"))
        )
        .select("document", "window_no", start.alias("start"))
        .distinct()
    )


def _verified(candidates: DataFrame, members: DataFrame, hits: DataFrame) -> DataFrame:
    """Keep the candidates that are missing at most ``spare`` of their window's shingles."""
    distinct_hits = hits.select(
        "document", "position", "shingle", lit(True).alias("present")
    ).distinct()
    return (
        candidates.join(broadcast_if_small(members), "window_no")
        .withColumn("position", col("start") + col("offset"))
        .join(distinct_hits, ["document", "position", "shingle"], "left")
        .groupBy("document", "window_no", "start", "length", "spare")
        .agg(count_if(col("present").isNull()).alias("lacking"))
        .filter("lacking <= spare")
    )
