"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against brute-force pairwise comparison."""

import numpy as np
import pytest
from pyspark.sql.functions import create_map
from xxhash import xxh64_intdigest

from flowforest.llm import bk_trees
from flowforest.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from flowforest.operators.components import find_component_roots
from flowforest.runtime import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents,
    lower,
    make_edge_case_rows,
    generate_text,
    word_ngrams,
    split_words,
)


def simhash(text: str | None) -> int:
    words = split_words(lower(text))
    hashes = [
        xxh64_intdigest(" ".join(ngram).encode(), 42)
        for ngram in word_ngrams(words, min(4, len(words)))
        if ngram
    ]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return (bits + 2**63) % 2**64 - 2**63


def reference_connected_components(
    fingerprints: np.ndarray, labels: np.ndarray, radius: int
) -> np.ndarray:
    adjacency = (
        bk_trees.distance(fingerprints[:, None], fingerprints[None, :]) <= radius
    )
    while (
        (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels


def clustered_fingerprints(count: int, n_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    values = rng.choice(rng.integers(-(2**63), 2**63 - 1, n_clusters), count)
    for _ in range(5):
        values ^= rng.integers(0, 2, count) << rng.integers(0, 64, count)
    return np.unique(np.append(values, [0, -1, ~values[0]]))


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_bk_tree_search_returns_exact_neighbours_with_same_key(radius):
    values = clustered_fingerprints(1500, 12)
    trees = bk_trees.build_trees(values[::2] % 3, values[::2])
    keys = np.where(np.arange(len(values)) % 10, values % 3, 7)
    match_counts = np.zeros((len(values), len(trees.nodes)), int)
    for query, node in bk_trees.search_trees(trees, keys, values, radius):
        np.add.at(match_counts, (query, node), 1)
    within_radius = bk_trees.distance(values[:, None], trees.nodes[None, :]) <= radius
    assert sorted(trees.nodes) == sorted(values[::2])
    np.testing.assert_array_equal(
        match_counts, within_radius & (keys[:, None] == trees.nodes % 3)
    )


def test_bk_tree_search_prunes_edges_outside_radius(monkeypatch):
    values = clustered_fingerprints(2000, 2000)
    real_distance = bk_trees.distance
    comparison_counts = []
    trees = bk_trees.build_trees(values * 0, values)
    monkeypatch.setattr(
        bk_trees,
        "distance",
        lambda a, b: comparison_counts.append(len(a)) or real_distance(a, b),
    )
    list(bk_trees.search_trees(trees, values * 0, values, 2))
    assert sum(comparison_counts) < 0.1 * len(values) ** 2


@pytest.mark.parametrize(
    ("fingerprints", "masks"), [(10, 5), (10**8, 15), (3 * 10**10, 35), (10**18, 70)]
)
def test_similar_fingerprints_share_a_blocking_key_at_any_scale(fingerprints, masks):
    bitmasks = np.array(block_masks(4, fingerprints))
    differences = np.bitwise_or.reduce(
        1 << np.random.default_rng(1).integers(0, 64, (5000, 4)), axis=1
    )
    assert (
        len(bitmasks) == masks
        and ((differences[:, None] & bitmasks) == 0).any(axis=1).all()
    )


def test_splitting_skewed_shards_preserves_connectivity_without_emitting_cliques(
    spark, never_broadcast
):
    values = clustered_fingerprints(900, 3)
    df = create_small_dataframe(spark, zip(values.tolist()), "fingerprint bigint")
    edges_df = find_hamming_edges(df, 4, shard_nodes=64).checkpoint()
    roots = reference_connected_components(values, values, 4)
    assert_rows(
        find_component_roots(edges_df),
        np.column_stack([values, roots])[values != roots].tolist(),
    )
    assert (
        edges_df.distinct().count()
        < (bk_trees.distance(values[:, None], values[None, :]) <= 4).sum() / 5
    )


def test_near_duplicate_groups_match_brute_force(spark, generator):
    texts = [generate_text(generator, 12_000)]
    for _ in range(8):
        words = generate_text(generator, 400).split()
        for _ in range(12):
            words[generator.randrange(400)] = "changed"
            texts += [" ".join(words)] * generator.randint(1, 2)
    generator.shuffle(texts)
    rows = [
        *enumerate(texts),
        (800, texts[0].upper().replace(" ", "\n ")),
        (None, texts[1]),
        *make_edge_case_rows(),
    ]
    fingerprints = np.array([simhash(text) for _, text in rows])
    min_ids = reference_connected_components(
        fingerprints, np.array([10**6 if n is None else n for n, _ in rows]), 4
    ).tolist()
    assert len(set(min_ids)) < len(set(fingerprints)) - 20
    component_ids = [None if n == 10**6 else n for n in min_ids]
    expected = zip(
        [n for n, _ in rows], fingerprints.tolist(), component_ids, strict=True
    )
    assert_rows(
        find_near_duplicate_groups(make_documents(spark, rows)).select(
            "doc_id", "fingerprint", "component_id"
        ),
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, generator):
    text_a, text_b, text_c = (generate_text(generator, 50) for _ in range(3))
    rows = [
        (3, text_a),
        (2, text_a, "a"),
        (2, text_a, "b"),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (None, text_c),
    ]
    deduped_df = drop_near_duplicates(
        make_documents(spark, [*rows, (8, None), (7, " ")]).withColumn(
            "extra", create_map()
        )
    )
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(2, text_a), (3, text_b), (None, text_c), (7, " ")],
    )
