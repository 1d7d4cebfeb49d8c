"""Tests for content-defined line chunking, and for deduplication against a sequential reference implementation."""

from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, transform, xxhash64
from xxhash import xxh64_intdigest

from flowforest.llm import line_dedup
from flowforest.llm.line_dedup import (
    line_chunks,
    paragraphs,
    remove_repeated_chunks,
    without_repeated_chunks,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def chunk_bounds(lines: list[str]) -> list[tuple[int, int]]:
    hashes = [xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling = [
        to_signed_int64((prev << 1 | prev >> 63) ^ curr)
        for prev, curr in pairwise(hashes)
    ]
    boundaries = [
        i + 1
        for i in range(1, len(rolling) - 1)
        if rolling[i] < min(rolling[i - 1], rolling[i + 1])
    ]
    return list(pairwise([0, *boundaries, len(lines)])) if len(lines) > 1 else []


def long_passages(lines: list[str]) -> list[tuple[int, int]]:
    """Return the line ranges of passages over 50 words, excluding those that split into two such passages."""
    word_counts = [len(split_words(line)) for line in lines]
    spans = []
    for first in (i for i, count in enumerate(word_counts) if count):
        head = tail = 0
        for last in range(first, len(lines)):
            head, tail = (
                (head, tail + word_counts[last])
                if head > 50
                else (head + word_counts[last], 0)
            )
            if tail > 50:
                break
            if head > 50 and word_counts[last]:
                spans.append((first, last + 1))
    return spans


def reference_deduplicate(rows: list[tuple]) -> list[tuple]:
    def sort_key(row):
        return -1 if row[0] is None else row[0], to_signed_int64(
            xxh64_intdigest((row[1] or "").encode(), 42)
        )

    first_seen, first_ends, results = {}, {}, {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        lines, removed_chunks = (text or "").split("\n"), []
        for start, end in chunk_bounds(lines):
            content = "\n".join(lines[start:end])
            if content in first_seen and split_words(content):
                removed_chunks.append(
                    {
                        "first_line": start,
                        "end_line": end,
                        "kept_in": first_seen[content],
                    }
                )
            first_seen.setdefault(content, doc_id)
        removed_lines = {
            i
            for chunk in removed_chunks
            for i in range(chunk["first_line"], chunk["end_line"])
        }
        for start, end in long_passages(lines):
            if first_ends.setdefault(tuple(lines[start:end]), (len(results), end)) <= (
                len(results),
                start,
            ):
                removed_lines.update(range(start, end))
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_lines
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            removed_chunks,
            len(removed_lines),
        )
    return [results[row] for row in rows]


def generate_lines(generator, count: int) -> list[str]:
    return [generate_text(generator, 6) for _ in range(count)]


def test_deduplication_matches_sequential_reference(spark, never_broadcast, generator):
    passages = [generate_lines(generator, count) for count in (3, 8, 25)]
    texts = []
    for n in range(90):
        before = generate_lines(generator, n % 5)
        after = generate_lines(generator, n % 3)
        texts.append(
            "\n".join(before + generator.choice(passages) * (1 + n % 2) + after)
        )
    long_text = "\n".join(generate_lines(generator, 10_000) * 2)
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (None, texts[50]),
        (500, long_text),
        *make_edge_case_rows(),
        *make_edge_case_rows(9100),
    ]
    result_df = remove_repeated_chunks(make_documents(spark, rows))
    assert_rows(
        result_df.select("doc_id", "text", "removed_chunks", "n_removed_lines"),
        reference_deduplicate(rows),
    )


def test_removes_shared_passage_at_any_offset_and_keeps_unique_lines(spark, generator):
    passage = generate_lines(generator, 40)
    unique_lines = [generate_lines(generator, i + 2) for i in range(9)]
    rows = [
        (i, "\n".join(lines[:i] + passage + lines[i:]))
        for i, lines in enumerate(unique_lines)
    ]
    overlap_rows = [
        (20 + n, "\n".join([*generate_lines(generator, 4), passage[9]]))
        for n in range(3)
    ]
    df = make_documents(spark, [*rows, *overlap_rows, (99, rows[0][1])])
    actual = dict(remove_repeated_chunks(df).select("doc_id", "text").collect())
    assert (
        actual[0] == rows[0][1]
        and actual[99] == ""
        and all(actual[doc_id] == text for doc_id, text in overlap_rows)
    )
    for offset in range(1, 9):
        remaining_lines = actual[offset].split("\n")
        assert [
            line for line in remaining_lines if line not in passage
        ] == unique_lines[offset]
        assert not set(remaining_lines) & set(passage[7:-7])


def test_removes_duplicate_line_over_fifty_words_in_any_context(
    spark, never_broadcast, generator
):
    long_line = generate_text(generator, 51)
    short_line = f" {generate_text(generator, 50)} \r"
    unique_lines = [generate_lines(generator, 4) for _ in range(5)]
    texts = [
        "\n".join(
            [*lines[:n], long_line, *lines[n:], short_line, generate_text(generator, 3)]
        )
        for n, lines in enumerate(unique_lines)
    ]
    df = make_documents(spark, [*enumerate(texts), (8, long_line), (9, texts[0])])
    expected = [
        (n, texts[n].replace(f"{long_line}\n", ""), [n], 1) for n in range(1, 5)
    ]
    result_df = remove_repeated_chunks(df).select(
        "doc_id", "text", "removed_paragraphs", "n_removed_lines"
    )
    assert_rows(
        result_df, [(0, texts[0], [], 0), *expected, (8, "", [0], 1), (9, "", [], 7)]
    )
    chunks_only_df = remove_repeated_chunks(df, paragraph_words=None)
    assert_rows(
        chunks_only_df.select("doc_id", "text"),
        [*enumerate(texts), (8, long_line), (9, "")],
    )


def test_fully_removes_duplicate_multiline_passage_over_fifty_words_in_any_context(
    spark, generator
):
    long_cases = [
        (50, 1),
        (26, 25),
        (30, 30, 5),
        (2, 60, 2),
        (3, 40, 40, 3),
        (20, 0, 20, 0, 20),
        (9,) * 6,
        (1,) * 51,
    ]
    rows, expected = [], []
    for word_counts in [*long_cases, (25, 25)]:
        passage = [generate_text(generator, count) for count in word_counts]
        for i in range(4):
            before = generate_lines(generator, i)
            after = generate_lines(generator, 3 - i)
            rows.append((len(rows), "\n".join(before + passage + after)))
            if word_counts in long_cases:
                expected.append(
                    (rows[-1][0], "\n".join(before + after), len(passage))
                    if i
                    else (*rows[-1], 0)
                )
    expected += [
        (doc_id, text, n_removed)
        for doc_id, text, _, n_removed in reference_deduplicate(rows[-4:])
    ]
    assert_rows(
        remove_repeated_chunks(make_documents(spark, rows)).select(
            "doc_id", "text", "n_removed_lines"
        ),
        expected,
    )
    assert_rows(
        without_repeated_chunks(make_documents(spark, rows)).drop("source"),
        [row[:2] for row in expected],
    )


def test_keeps_one_full_copy_of_self_overlapping_passage(spark, generator):
    line = generate_text(generator, 20)
    result_df = remove_repeated_chunks(
        make_documents(spark, [(1, "\n".join([line] * 10))])
    )
    assert result_df.first().text == "\n".join([line] * 3)


def test_keeps_distinct_paragraphs_on_hash_collision(spark, generator, monkeypatch):
    def colliding_paragraphs(*args):
        return transform(
            paragraphs(*args), lambda paragraph: paragraph.withField("hash", lit(0))
        )

    monkeypatch.setattr(line_dedup, "paragraphs", colliding_paragraphs)
    rows = [(n, "\n".join(generate_lines(generator, 12))) for n in range(5)]
    assert_rows(
        remove_repeated_chunks(make_documents(spark, rows)).select("doc_id", "text"),
        rows,
    )


@pytest.mark.parametrize("min_lines", [2, 4])
def test_chunks_cover_text_exactly_and_respect_min_lines(spark, generator, min_lines):
    text = "\n".join(generate_lines(generator, 700))
    chunks = (
        make_documents(spark, [(1, text)])
        .select(line_chunks(col("text"), min_lines))
        .first()[0]
    )
    assert "\n".join(chunk.content for chunk in chunks) == text
    assert min(chunk.end_line - chunk.first_line for chunk in chunks) == min_lines
    assert 700 / len(chunks) == pytest.approx(2 * min_lines - 1, rel=0.15)


def test_keeps_distinct_chunks_on_hash_collision(spark, generator, monkeypatch):
    real_hash = xxhash64
    monkeypatch.setattr(
        line_dedup.F,
        "xxhash64",
        lambda *cols: lit(0) if str(cols[0]) == "content" else real_hash(*cols),
    )
    rows = [(n, "\n".join(generate_lines(generator, 9))) for n in range(5)]
    result_df = remove_repeated_chunks(make_documents(spark, [*rows, (5, rows[0][1])]))
    assert_rows(result_df.select("doc_id", "text"), [*rows, (5, "")])
