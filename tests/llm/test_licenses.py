"""Tests license detection against exact containment across notice positions and formatting."""

import re

import pytest

from flowforest.errors import InputError
from flowforest.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from flowforest.llm.licenses import ScanSettings, with_licenses
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    word_ngrams,
)


def normalised_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def containment(template: str, text: str) -> float:
    template_shingles = set(word_ngrams(normalised_words(template), 3))
    return len(template_shingles & set(word_ngrams(normalised_words(text), 3))) / len(
        template_shingles
    )


def test_standard_notices_match_only_their_own_license_at_every_offset(
    spark, generator
):
    rows = make_edge_case_rows()
    expected = [(doc_id, [], []) for doc_id, _ in make_edge_case_rows()]
    for template in STANDARD_TEMPLATES:
        for offset in range(6):
            notice = (
                template.text.upper().replace(" ", "\n * ")
                if offset % 2
                else template.text
            )
            rows.append(
                (
                    len(rows),
                    f"{generate_text(generator, offset)} {notice} {generate_text(generator, offset % 3)}",
                )
            )
            span = {
                "first_word": offset,
                "end_word": offset + len(normalised_words(template.text)),
            }
            expected.append(
                (
                    rows[-1][0],
                    [template.license],
                    [span | {"license": template.license, "containment": 1}],
                )
            )
    assert_rows(
        with_licenses(make_documents(spark, rows)).select(
            "doc_id", "licenses", "license_matches"
        ),
        expected,
    )


def test_long_creative_commons_notices_match_only_their_own_license(spark):
    license_names = {
        "CC-BY-4.0": "Attribution",
        "CC-BY-SA-4.0": "Attribution-ShareAlike",
        "CC-BY-ND-4.0": "Attribution-NoDerivatives",
        "CC-BY-NC-4.0": "Attribution-NonCommercial",
        "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
        "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
    }
    notice = (
        "This work is licensed under a Creative Commons {} 4.0 International License."
    )
    result = with_licenses(
        make_documents(spark, enumerate(map(notice.format, license_names.values())))
    )
    assert_rows(
        result.select("doc_id", "licenses"),
        [(doc_id, [spdx_id]) for doc_id, spdx_id in enumerate(license_names)],
    )


@pytest.mark.parametrize(
    "settings", [ScanSettings(), ScanSettings(window=12, stride=6, rows_per_band=3)]
)
def test_edited_notices_match_only_when_containment_meets_threshold(
    spark, never_broadcast, generator, settings
):
    # These license templates are synthetic.
    templates = [
        LicenseTemplate(f"made-up-{n}", generate_text(generator, 14 + 9 * n))
        for n in range(8)
    ]
    rows, expected = [], []
    for doc_id in range(160):
        template = templates[doc_id % 8]
        words = template.text.split()
        for _ in range(generator.randrange(6)):
            position = generator.randrange(len(words))
            words[position : position + 1] = generator.choice([[], ["other"]])
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(generator, doc_id % 23),
                        *words,
                        generate_text(generator, 9),
                    ]
                ),
            )
        )
        score = containment(template.text, rows[-1][1])
        expected.append(
            (doc_id, [template.license], [score]) if score >= 0.8 else (doc_id, [], [])
        )
    assert 40 < sum(bool(row[1]) for row in expected) < 140
    result = with_licenses(make_documents(spark, rows), templates, settings)
    assert_rows(
        result.select("doc_id", "licenses", "license_matches.containment"), expected
    )


def test_detects_multiple_notices_at_end_of_long_text_and_ignores_scattered_words(
    spark, generator
):
    long_text = (
        generate_text(generator, 100_000)
        + "\nReleased under the MIT License.\n"
        + "All rights reserved. " * 500
    )
    scattered_text = f"Released under the {generate_text(generator, 40)} under the MIT {generate_text(generator, 40)} the MIT License"
    result = with_licenses(
        make_documents(
            spark,
            [
                (1, long_text),
                (1, long_text),
                (None, long_text[-90:]),
                (2, scattered_text),
            ],
        )
    )
    expected_licenses = ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert_rows(
        result.select("doc_id", "licenses"),
        [
            (1, expected_licenses),
            (1, expected_licenses),
            (None, expected_licenses[:1]),
            (2, []),
        ],
    )


@pytest.mark.parametrize("shingles", [1, 2, 5, 9, 200])
def test_uses_fewest_bands_that_satisfy_max_miss_rate(shingles):
    settings = ScanSettings()
    similarity = settings.least_similarity(shingles)
    band_miss_rate = 1 - similarity**settings.rows_per_band
    num_bands = settings.bands(similarity)
    assert (
        similarity >= 0.25
        and band_miss_rate**num_bands
        <= settings.max_miss
        < band_miss_rate ** (num_bands - 1)
    )


@pytest.mark.parametrize("templates", [[], [LicenseTemplate("short", "two words")]])
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(InputError):
        with_licenses(make_documents(spark, []), templates)
