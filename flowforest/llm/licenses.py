"""Detect license notices anywhere in a document, using only built-in Spark functions.

MinHash signatures are computed over sliding windows of the text, and their LSH bands are joined to those of
the template windows. Each collision is verified by comparing the template's shingles with those around the window.
Equal MinHash values imply a shared shingle, so windows that share no shingle with any template are skipped.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    col,
    collect_set,
    exists,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    reverse,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from flowforest.errors import InputError
from flowforest.llm.columns import (
    document_key,
    indices,
    let,
    make_struct,
    explode_from_text,
    shingle_hashes,
    shingles,
    split_on,
    array_slice,
    with_findings,
)
from flowforest.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from flowforest.runtime import broadcast_if_small, checkpoint, create_small_dataframe


@dataclass(frozen=True)
class ScanSettings:
    """Settings for license detection.

    Windows contain ``window`` shingles of ``shingle_words`` words and start every ``stride`` words. A passage
    matches if it contains at least ``min_containment`` of a template's shingles. The number of LSH bands is
    derived from the other settings so that the false negative probability is at most ``max_miss``.
    """

    shingle_words: int = 3
    window: int = 4
    stride: int = 3
    rows_per_band: int = 2
    min_containment: float = 0.8
    max_miss: float = 0.001

    def __post_init__(self):
        if not (
            0 < self.stride <= self.window
            and 0 < self.min_containment <= 1
            and 0 < self.max_miss < 1
        ):
            raise InputError(
                "the stride must be from 1 to the window, and containment and miss rate within (0, 1]"
            )

    def least_similarity(self, n_template_shingles: int) -> float:
        """Return a lower bound on the best Jaccard similarity between windows of a matching passage and its template.

        Any run of window - stride + 1 shingles is fully contained in some window, and at least one of the
        template's disjoint runs has no more than the average number of missing shingles.
        """
        run_length = min(n_template_shingles, self.window - self.stride + 1)
        max_missing = math.floor(
            round((1 - self.min_containment) * n_template_shingles, 9)
        )
        min_shared = max(
            run_length - max_missing // (n_template_shingles // run_length), 1
        )
        return min_shared / (
            self.window + min(n_template_shingles, self.window) - min_shared
        )

    def bands(self, similarity: float) -> int:
        """Return the minimum number of bands for a false negative rate of at most ``max_miss`` at ``similarity``."""
        band_miss_prob = 1 - similarity**self.rows_per_band
        return (
            math.ceil(math.log(self.max_miss, band_miss_prob)) if band_miss_prob else 1
        )


def with_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add a sorted array of the ``licenses`` detected in each text, with match details in ``license_matches``.

    Each match describes a template's best passage: zero-based ``first_word``, exclusive ``end_word``, ``license``
    and ``containment``. Where passages overlap, only the highest-scoring template is reported, so one version of
    a license doesn't also match related versions. Tied templates are all reported.

    Words are case-insensitive runs of letters and digits; comment markers and line breaks are ignored. Null and
    empty texts get empty arrays, and long texts are not truncated. Rows with null or duplicate ids are processed
    normally, empty input yields empty output, and existing columns with the output names are overwritten.
    """

    def build_shingles(text: Column) -> Column:
        return let(
            _tokenize(text), lambda words: shingles(words, settings.shingle_words)
        )

    templates_df = create_small_dataframe(
        documents.sparkSession,
        [(template_id, *template) for template_id, template in enumerate(templates)],
        "template int, license string, text string",
    ).withColumn("shingles", build_shingles(col("text")))
    template_rows = [
        row.asDict()
        for row in templates_df.orderBy("template")
        .select("license", "shingles")
        .collect()
    ]
    if not template_rows or not all(template["shingles"] for template in template_rows):
        raise InputError(
            f"there must be templates, each of at least {settings.shingle_words} words"
        )
    n_bands = settings.bands(
        min(
            settings.least_similarity(len(template["shingles"]))
            for template in template_rows
        )
    )
    templates_by_id = from_json(
        lit(json.dumps(template_rows)),
        "array<struct<license: string, shingles: array<string>>>",
    )
    candidates = _find_lsh_candidates(documents, templates_df, settings, n_bands)

    def derive_license_fields(doc_candidates: Column) -> Column:
        def score_candidate(candidate: Column, doc_shingles: Column) -> Column:
            return _find_best_passage(
                get(templates_by_id, candidate.template),
                candidate.starts,
                doc_shingles,
                settings.window,
            )

        passages = let(
            build_shingles(when(size(doc_candidates) > 0, col("text"))),
            lambda doc_shingles: transform(
                doc_candidates,
                lambda candidate: score_candidate(candidate, doc_shingles),
            ),
        )
        verified = F.filter(
            passages,
            lambda passage: passage.match.containment >= settings.min_containment,
        )
        return let(
            sort_array(array_distinct(let(verified, _suppress_overlaps)["match"])),
            lambda matches: make_struct(
                licenses=sort_array(array_distinct(matches["license"])),
                license_matches=matches,
            ),
        )

    return with_findings(documents, candidates, derive_license_fields)


def _tokenize(text: Column) -> Column:
    return split_on(lower(text), r"[^\p{L}\p{N}]")


def _find_lsh_candidates(
    documents: DataFrame, templates_df: DataFrame, settings: ScanSettings, n_bands: int
) -> DataFrame:
    """Return candidate start positions (``starts``) for each ``document`` and ``template`` with a band collision."""
    template_windows = checkpoint(
        _explode_windows(templates_df, col("template"), settings, stride=1)
    )
    lsh_index = _band_keys(template_windows, settings, n_bands).toDF(
        "template", "offset", "key"
    )
    template_shingles = template_windows.select(
        explode("shingles").alias("shingle")
    ).distinct()
    candidate_windows = (
        _explode_windows(documents, document_key(), settings, settings.stride)
        .withColumn("shingle", explode("shingles"))
        .join(broadcast_if_small(template_shingles), "shingle", "left_semi")
        .drop("shingle")
        .distinct()
    )
    return (
        _band_keys(candidate_windows, settings, n_bands)
        .join(broadcast_if_small(lsh_index), "key")
        .groupBy(col("owner").alias("document"), "template")
        .agg(collect_set(col("start") - col("offset")).alias("starts"))
    )


def _explode_windows(
    df: DataFrame, owner_key: Column, settings: ScanSettings, stride: int
) -> DataFrame:
    """Explode the ``text`` column into one row per window, with ``owner``, ``start`` and hashed ``shingles``."""

    def build_windows(hashes: Column) -> Column:
        # The last window may extend past the end. Padding with the last shingle leaves its shingle set unchanged.
        def build_window(start: Column) -> Column:
            positions = (
                least(start + offset, size(hashes) - 1)
                for offset in range(settings.window)
            )
            return make_struct(
                start=start,
                shingles=array(*(get(hashes, position) for position in positions)),
            )

        start_limit = greatest(
            size(hashes) - settings.window + stride, least(size(hashes), lit(1))
        )
        return transform(indices(start_limit, stride), build_window)

    hashes = shingle_hashes(_tokenize(col("text")), settings.shingle_words)
    return explode_from_text(df, owner_key.alias("owner"), let(hashes, build_windows))


def _band_keys(windows: DataFrame, settings: ScanSettings, n_bands: int) -> DataFrame:
    """Return one row of ``owner``, ``start`` and ``key`` per LSH band of each window's MinHash signature."""

    def min_hash(seed_col: str) -> Column:
        hashes = [
            xxhash64(get("shingles", i).bitwiseXOR(col(seed_col)))
            for i in range(settings.window)
        ]
        return reduce(least, hashes)

    seed_cols = [f"seed_{row}" for row in range(settings.rows_per_band)]
    band_seeds = [
        make_struct(**{name: xxhash64(lit(f"{band} {name}")) for name in seed_cols})
        for band in range(n_bands)
    ]
    banded_df = windows.select("*", inline(array(*band_seeds)))
    return banded_df.select(
        "owner", "start", xxhash64(*map(min_hash, seed_cols)).alias("key")
    )


def _find_best_passage(
    template: Column, starts: Column, doc_shingles: Column, margin: int
) -> Column:
    """Score a template against ``doc_shingles`` at each of ``starts``; return the best passage, earliest on ties."""
    n_template_shingles = size(array_distinct(template.shingles))

    def score_passage(passage_start: Column, passage: Column, shared: Column) -> Column:
        reversed_passage = reverse(passage)
        last_shared = get(array_intersect(reversed_passage, shared), 0)
        first_pos = passage_start + array_position(passage, get(shared, 0)) - 1
        last_pos = (
            passage_start
            + size(passage)
            - array_position(reversed_passage, last_shared)
        )
        match = make_struct(
            first_word=first_pos,
            end_word=last_pos + size(split(last_shared, " ")),
            license=template.license,
            containment=size(shared) / n_template_shingles,
        )
        return make_struct(
            fit=2 * size(shared) - n_template_shingles,
            earliness=-first_pos,
            match=match,
        )

    def score_at(start: Column) -> Column:
        passage_start = greatest(start - margin, lit(0))
        passage_end = least(
            start + size(template.shingles) + margin, size(doc_shingles)
        )
        return let(
            array_slice(doc_shingles, passage_start, passage_end),
            lambda passage: let(
                array_intersect(passage, template.shingles),
                lambda shared: score_passage(passage_start, passage, shared),
            ),
        )

    return array_max(transform(starts, score_at))


def _suppress_overlaps(passages: Column) -> Column:
    """Drop passages that overlap another with a higher ``fit`` score (shared minus missing shingles)."""

    def suppresses(other: Column, passage: Column) -> Column:
        overlaps = (other.match.first_word < passage.match.end_word) & (
            passage.match.first_word < other.match.end_word
        )
        return overlaps & (other.fit > passage.fit)

    return F.filter(
        passages,
        lambda passage: ~exists(passages, lambda other: suppresses(other, passage)),
    )
