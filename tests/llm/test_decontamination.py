"""Tests the prefix-filtered join against a brute-force search of every window at every position."""

import re

import pytest

from flowforest.errors import InputError
from flowforest.llm import decontamination
from flowforest.llm.bloom import bloom_semi_join
from flowforest.llm.decontamination import (
    OverlapSettings,
    drop_contaminated,
    find_contamination,
)
from flowforest.runtime import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents,
    lower,
    make_edge_case_rows,
    generate_text,
    word_ngrams,
    with_clashing_columns,
)


def normalised_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def make_benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def expected_contamination(
    text: str | None, items: list[tuple], overlap: OverlapSettings
) -> tuple:
    words = normalised_words(text)
    spans = set()
    item_ids = set()
    for item_id, item_text in items:
        window_size = min(
            len(normalised_words(item_text)), overlap.window_words or 10**6
        )
        for window in (
            word_ngrams(normalised_words(item_text), window_size) if window_size else ()
        ):
            window_shingles = word_ngrams(
                window, min(window_size, overlap.shingle_words)
            )
            doc_shingles = word_ngrams(words, min(window_size, overlap.shingle_words))
            for start in range(len(words) - window_size + 1):
                match_count = sum(
                    shingle == doc_shingles[start + offset]
                    for offset, shingle in enumerate(window_shingles)
                )
                if match_count / len(window_shingles) >= overlap.min_containment:
                    spans.add((start, start + window_size))
                    item_ids.add(item_id)
    sorted_spans = [
        {"first_word": first, "end_word": end} for first, end in sorted(spans)
    ]
    matched_positions = {position for span in spans for position in range(*span)}
    return (
        len(words),
        sorted_spans,
        len(matched_positions),
        sorted(item_ids - {None}),
        bool(spans),
    )


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapSettings(),
        OverlapSettings(window_words=None, shingle_words=2, min_containment=0.8),
    ],
)
def test_find_contamination_matches_brute_force(
    spark, never_broadcast, generator, overlap
):
    items = [(n, generate_text(generator, 3 + 2 * n, 3)) for n in range(12)]
    items += [
        (20, "ONE"),
        (21, "école, İstanbul"),
        (22, None),
        (23, "?!"),
        (24, items[8][1]),
        items[8],
        (None, "id"),
    ]
    texts = [generate_text(generator, n, 3) for n in range(50)]
    for _, item_text in items[:12] * 3:
        words = item_text.split()
        words[generator.randrange(len(words))] = generator.choice(["ka", "other"])
        texts.append(
            f"{generate_text(generator, generator.randrange(3))} {'; '.join(words).upper()}"
        )
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), overlap
    )
    assert_rows(
        result,
        [
            (doc_id, *expected_contamination(text, items, overlap))
            for doc_id, text in rows
        ],
    )


def test_drops_only_documents_containing_a_full_window(spark, generator):
    item_words = generate_text(generator, 30).split()
    filler = generate_text(generator, 100_000)
    rows = [
        (1, f"{filler} {' '.join(item_words[5:15])}"),
        (1, f"{filler} {' '.join(item_words[5:14])}"),
        (2, None),
        (2, None),
    ]
    rows.append((None, " ".join(item_words)))
    result = drop_contaminated(
        make_documents(spark, rows), make_benchmark(spark, [(1, " ".join(item_words))])
    )
    assert_rows(result, [(*row, "web") for row in rows[1:4]])


def test_common_leading_phrase_does_not_generate_candidates(
    spark, generator, monkeypatch
):
    rows = [
        (n, f"which of the following statements is true {generate_text(generator, 5)}")
        for n in range(50)
    ]
    original_verify = decontamination._verified
    captured_candidates = []
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda *args: captured_candidates.append(args[0]) or original_verify(*args),
    )
    find_contamination(
        with_clashing_columns(make_documents(spark, rows)),
        make_benchmark(spark, [rows[7]]),
    )
    assert {row.document.doc_id for row in captured_candidates[0].collect()} == {7}


def test_full_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values = spark.range(50_000).selectExpr("id", "nullif(string(id), '0') AS value")
    matched_ids = {
        row.id
        for row in bloom_semi_join(
            values, values.filter("id < 5000"), "value", max_words=1000
        ).collect()
    }
    assert matched_ids >= set(range(5000)) and len(matched_ids) - 5000 < 0.02 * 45_000


def test_empty_benchmark_yields_no_contamination(spark):
    result = find_contamination(
        make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
    )
    assert_rows(result, [(1, 2, [], 0, [], False)])


def test_rejects_zero_min_containment():
    with pytest.raises(InputError):
        OverlapSettings(min_containment=0)
