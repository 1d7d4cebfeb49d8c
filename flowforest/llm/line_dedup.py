"""Corpus-wide deduplication of repeated line spans, using only built-in Spark functions.

Texts are split by content-defined chunking: a boundary is placed at each local minimum of a rolling
hash over the line hashes. A boundary depends only on the two lines before it and the two after it, so a
shared passage is split the same way wherever it occurs, and its interior chunks match across documents.

A short passage has no interior chunk, and the edges of a longer one share chunks with the surrounding text. So
paragraphs are compared as well: the shortest line spans above a word threshold that start or end at each line.
These cover every word of a passage above the threshold, so it is matched in full regardless of its context.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    col,
    concat,
    flatten,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flowforest.errors import InputError
from flowforest.llm.columns import (
    NON_SPACE,
    SPACE,
    document_key,
    indices,
    let,
    make_struct,
    explode_from_text,
    array_length,
    split_on,
    array_slice,
    with_findings,
)
from flowforest.operators.lookup import look_up
from flowforest.runtime import broadcast_if_small, checkpoint


def line_chunks(text: Column, min_lines: int = 2) -> Column:
    """Split ``text`` into chunks with ``first_line`` (zero-based), ``end_line`` (exclusive) and ``content``.

    A chunk has at least ``min_lines`` lines and ``2 * min_lines - 1`` on average. Each boundary depends
    on ``min_lines`` lines on either side. Texts with fewer than ``min_lines`` lines produce no chunks.
    """

    def split_at_boundaries(lines: Column, boundaries: Column) -> Column:
        return zip_with(
            array_prepend(boundaries, 0),
            array_append(boundaries, size(lines)),
            lambda first, end: make_struct(
                first_line=first,
                end_line=end,
                content=array_join(array_slice(lines, first, end), "\n"),
            ),
        )

    def build_chunks(lines: Column) -> Column:
        hashes = transform(lines, lambda line: xxhash64(line))
        boundaries = let(
            let(hashes, _rolling_hashes),
            lambda rolling: _find_chunk_boundaries(rolling, min_lines - 1),
        )
        return when(
            size(lines) >= min_lines,
            let(boundaries, lambda bounds: split_at_boundaries(lines, bounds)),
        ).otherwise(array())

    return let(split(text, "\n"), build_chunks)


def paragraphs(text: Column, paragraph_words: int = 50) -> Column:
    """Return the shortest line spans exceeding ``paragraph_words`` words: ``first_line``, ``end_line`` and ``hash``.

    One span starts and one ends at each non-blank line, provided ``text`` has enough words; each is listed once.
    Spans overlap, so their hashes are computed from the line hashes without materializing their content.
    """

    def build_spans(hashes: Column, non_blank_lines: Column) -> Column:
        def extend_span(span: Column, index: Column) -> Column:
            line = get(non_blank_lines, index)
            extended = make_struct(
                origin=span.origin, reached=line.number, words=span.words + line.words
            )
            return when(span.words > paragraph_words, span).otherwise(extended)

        def find_shortest_spans(step: int) -> Column:
            def build_span_from(line: Column, index: Column) -> Column:
                available = size(non_blank_lines) - 1 - index if step > 0 else index
                offsets = indices(least(available, paragraph_words + 1 - line.words))
                initial = make_struct(
                    origin=line, reached=line.number, words=line.words
                )
                return aggregate(
                    offsets,
                    initial,
                    lambda acc, offset: extend_span(acc, index + step * (offset + 1)),
                )

            return F.filter(
                transform(non_blank_lines, build_span_from),
                lambda span: span.words > paragraph_words,
            )

        def hash_span(span: Column) -> Column:
            first = least(span.origin.number, span.reached)
            end = greatest(span.origin.number, span.reached) + 1
            return make_struct(
                first_line=first,
                end_line=end,
                hash=xxhash64(array_slice(hashes, first, end)),
            )

        # Skip backward spans that need their last line to exceed the threshold: the forward scan also finds them.
        backward_only = F.filter(
            find_shortest_spans(-1),
            lambda span: span.words - span.origin.words > paragraph_words,
        )
        return transform(concat(find_shortest_spans(1), backward_only), hash_span)

    def build_paragraphs(lines: Column) -> Column:
        word_counts = transform(
            lines,
            lambda line, i: make_struct(number=i, words=size(split_on(line, SPACE))),
        )
        return let(
            transform(lines, lambda line: xxhash64(line)),
            lambda hashes: let(
                F.filter(word_counts, lambda line: line.words > 0),
                lambda non_blank: build_spans(hashes, non_blank),
            ),
        )

    return let(split(text, "\n"), build_paragraphs)


def find_duplicate_chunks(
    documents: DataFrame, min_lines: int = 2, paragraph_words: int | None = 50
) -> DataFrame:
    """Find chunks and paragraphs that are byte-identical to an earlier occurrence.

    Returns ``document``, ``first_line``, ``end_line``, ``kept_in`` (the id of the document with the first occurrence)
    and ``is_chunk`` (false for paragraphs). Spans that overlap the first occurrence are not duplicates. Hashes are
    counted first, so only spans with a repeated hash are extracted, checkpointed and compared. Map-side aggregation
    and a salted join handle skew, so a chunk may occur in any fraction of the documents.
    """
    if min_lines < 2 or (paragraph_words or 0) < 0:
        raise InputError(
            "a chunk must have at least two lines, and a number of words can't be negative"
        )
    spans = (
        explode_from_text(
            documents, document_key(), line_chunks(col("text"), min_lines)
        )
        .filter(col("content").rlike(NON_SPACE))
        .select("document", "first_line", "end_line", xxhash64("content").alias("hash"))
        .withColumn("is_chunk", lit(True))
    )
    if paragraph_words is not None:
        paragraph_spans = explode_from_text(
            documents, document_key(), paragraphs(col("text"), paragraph_words)
        )
        spans = spans.unionByName(paragraph_spans.withColumn("is_chunk", lit(False)))
    hashed_spans = checkpoint(spans)
    duplicate_hashes = broadcast_if_small(
        hashed_spans.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = checkpoint(
        _with_content(
            documents, hashed_spans.join(duplicate_hashes, "hash", "left_semi")
        )
    )
    start, end = (
        make_struct(document=col("document"), line=col(name))
        for name in ("first_line", "end_line")
    )
    dedup_keys = ["hash", "is_chunk", "content"]
    first_occurrences = candidates.groupBy(*dedup_keys).agg(
        F.min(end).alias("first_end")
    )
    return (
        look_up(candidates, first_occurrences, dedup_keys, spread_by="document")
        .filter(start >= col("first_end"))
        .select(
            "document",
            "first_line",
            "end_line",
            col("first_end.document.doc_id").alias("kept_in"),
            "is_chunk",
        )
    )


def remove_repeated_chunks(
    documents: DataFrame, min_lines: int = 2, paragraph_words: int | None = 50
) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence by id (nulls first) and line number.

    Duplicate passages of one or more whole lines with more than ``paragraph_words`` words are also removed, unless
    it is ``None``. Adds ``removed_chunks`` (``first_line``, ``end_line``, ``kept_in``), ``removed_paragraphs`` (the
    numbers of any additional lines removed) and ``n_removed_lines``, replacing existing columns with those names.

    Lines are split on line feeds only. Blank lines are removed only as part of a non-blank chunk or paragraph. Null
    texts are preserved, texts shorter than ``min_lines`` have no chunks, and long texts are chunked in full.

    No rows are dropped: a later copy of a whole document ends up with empty text. Rows with the same id and text
    count as one document and are not deduplicated against each other; other ties on id are broken by a hash of the
    text. Empty input produces empty output.
    """

    def build_output_columns(removed: Column) -> Column:
        chunks = transform(
            F.filter(removed, lambda span: span.is_chunk),
            lambda span: span.dropFields("is_chunk"),
        )
        return make_struct(
            text=_remove_chunks_from_text(removed),
            removed_chunks=chunks,
            removed_paragraphs=array_except(
                _chunk_line_numbers(removed), _chunk_line_numbers(chunks)
            ),
            n_removed_lines=array_length(array_distinct(_chunk_line_numbers(removed))),
        )

    return with_findings(
        documents,
        find_duplicate_chunks(documents, min_lines, paragraph_words),
        build_output_columns,
    )


def without_repeated_chunks(
    documents: DataFrame, min_lines: int = 2, paragraph_words: int | None = 50
) -> DataFrame:
    """Deduplicate ``text`` like :func:`remove_repeated_chunks`, without adding columns."""
    duplicates = find_duplicate_chunks(documents, min_lines, paragraph_words)
    return with_findings(
        documents,
        duplicates,
        lambda removed: make_struct(text=_remove_chunks_from_text(removed)),
    )


def _with_content(documents: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add a ``content`` column to ``chunks`` with the text of each chunk's lines."""

    def extract_content(doc_chunks: Column) -> Column:
        def add_content(chunk: Column, lines: Column) -> Column:
            return chunk.withField(
                "content",
                array_join(array_slice(lines, chunk.first_line, chunk.end_line), "\n"),
            )

        all_lines = split(when(size(doc_chunks) > 0, col("text")), "\n")
        return make_struct(
            chunks=let(
                all_lines,
                lambda lines: transform(
                    doc_chunks, lambda chunk: add_content(chunk, lines)
                ),
            )
        )

    chunks_by_doc = with_findings(
        documents.select("doc_id", "text"), chunks, extract_content
    ).select(document_key(), "chunks")
    return chunks_by_doc.select("document", inline("chunks"))


def _chunk_line_numbers(chunks: Column) -> Column:
    return flatten(
        transform(chunks, lambda chunk: sequence(chunk.first_line, chunk.end_line - 1))
    )


def _remove_chunks_from_text(chunks: Column) -> Column:
    def drop_chunk_lines(lines: Column) -> Column:
        return transform(
            array_except(indices(size(lines)), _chunk_line_numbers(chunks)),
            lambda i: get(lines, i),
        )

    deduplicated = array_join(let(split("text", "\n"), drop_chunk_lines), "\n")
    return when(size(chunks) > 0, deduplicated).otherwise(col("text"))


def _rolling_hashes(hashes: Column) -> Column:
    """Compute a cyclic polynomial hash (Buzhash) over a sliding window of two lines."""

    def hash_window(index: Column) -> Column:
        first = get(hashes, index)
        second = get(hashes, index + 1)
        return (
            shiftleft(first, 1)
            .bitwiseOR(shiftrightunsigned(first, 63))
            .bitwiseXOR(second)
        )

    return transform(indices(size(hashes) - 1), hash_window)


def _find_chunk_boundaries(rolling_hashes: Column, radius: int) -> Column:
    """Return the second line's index for each window whose hash is a strict minimum within ``radius`` windows."""

    def is_local_minimum(index: Column) -> Column:
        neighbours = array(
            *(
                get(rolling_hashes, index + offset)
                for offset in range(-radius, radius + 1)
                if offset
            )
        )
        return forall(
            neighbours, lambda neighbour: get(rolling_hashes, index) < neighbour
        )

    return transform(
        F.filter(indices(size(rolling_hashes)), is_local_minimum),
        lambda index: index + 1,
    )
