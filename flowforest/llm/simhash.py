"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

A single BK-tree over the whole corpus would be too large for one task and would prune poorly. Instead, the
bits are split into ``radius + k`` blocks, so fingerprints within the radius match on at least ``k`` blocks
(Manku et al., "Detecting Near-Duplicates for Web Crawling", WWW 2007). One tree is built per value of each
combination of ``k`` blocks, and each shard holds many trees. This partitioning does not miss any matches.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from flowforest.errors import InputError
from flowforest.llm.bk_trees import BKTrees, build_trees, search_trees
from flowforest.llm.columns import (
    document_key,
    indices,
    semi_join_documents,
    make_struct,
    anti_join_documents,
)
from flowforest.llm.words import (
    LOWERCASE_BYTE_MAP,
    map_word_lists,
    offsets_and_bytes,
    concat_ranges,
)
from flowforest.operators.components import find_component_roots
from flowforest.operators.lookup import look_up
from flowforest.runtime import broadcast_if_small, checkpoint, get_shuffle_partitions

_HASH_SEED = 42
_BITS = 64
_TARGET_TREE_NODES = 256
_SLICE_BYTES = 2 * 1024 * 1024


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a bigint.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the space-joined shingles, counting duplicates. A text shorter than a shingle
    is treated as a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    def compute_simhash(word_lists: pa.ListArray) -> pa.Array:
        return pa.array(_majority_bits(*_shingle_hashes(word_lists, shingle_words)))

    return map_word_lists(
        text, LOWERCASE_BYTE_MAP, compute_simhash, "bigint", _SLICE_BYTES
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_nodes: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``is_first`` and ``document`` for each input row.

    Fingerprints at most ``max_distance`` bits apart are connected, so all texts with no words form one group.
    ``component_id`` is the smallest id in the document's connected component, and is null only if every id in
    the component is null. ``is_first`` flags the document with that id in each group. Ties go to the lowest
    text hash, and duplicate rows get identical results. Long texts are hashed in full, empty input gives
    empty output, and other columns are ignored.
    """
    hashed = checkpoint(
        documents.select(
            document_key(), fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    edges = find_hamming_edges(hashed.select("fingerprint"), max_distance, shard_nodes)
    roots = find_component_roots(edges).toDF("fingerprint", "root")
    with_roots = look_up(hashed, roots, ["fingerprint"], spread_by="document")
    components = checkpoint(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    sort_key = make_struct(
        unnamed=col("document.doc_id").isNull(), document=col("document")
    )
    representatives = components.groupBy("root").agg(
        F.min(sort_key)["document"].alias("first")
    )
    representative = col("first")
    return look_up(components, representatives, ["root"], spread_by="document").select(
        "document.doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative == col("document")).alias("is_first"),
        "document",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicate_groups` group, with all its columns.

    Ties on both id and text go to the row with the lowest hash of the remaining columns.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    duplicate_keys = checkpoint(
        groups.groupBy("document", "is_first")
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    unique_rows = anti_join_documents(documents, duplicate_keys)
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return unique_rows
    tied_rows = semi_join_documents(documents, tied_keys).select(
        document_key(), struct("*").alias("row")
    )
    deduplicated = tied_rows.groupBy("document").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, shard_nodes: int = 2048
) -> DataFrame:
    """Return edges that transitively connect all ``fingerprint`` values at most ``radius`` bits apart.

    Each search emits a spanning forest of its matches rather than all pairs. A shard's fingerprints are also
    its queries, so the search runs in the task that built the trees. A shard larger than ``shard_nodes`` is
    split into parts, and each part's trees are also joined to the queries of later parts, using a broadcast
    join if they are small enough and a shuffle otherwise. The full corpus never has to be broadcast.
    """
    if not 0 <= radius < _BITS // 2:
        raise InputError(f"the radius must be from 0 to {_BITS // 2 - 1} bits")
    tree_schema = "keys array<bigint>, nodes array<bigint>, edges array<bigint>"
    shard_parts = checkpoint(
        _partition_into_shards(
            checkpoint(fingerprints.distinct()), radius, shard_nodes
        ).withColumn(
            "trees", arrow_udf(_build_tree_structs, tree_schema)("keys", "fingerprints")
        )
    )
    shared_trees = broadcast_if_small(
        shard_parts.filter("parts > 1").select("shard", "part", "trees")
    )
    cross_part_queries = (
        shard_parts.filter("part > 0")
        .select(
            "shard", explode(indices(col("part"))).alias("part"), "keys", "fingerprints"
        )
        .repartition(get_shuffle_partitions(shard_parts.sparkSession), "shard", "part")
        .join(shared_trees, ["shard", "part"])
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _find_spanning_edges(*row, radius)
                for row in zip(*batch.columns, strict=True)
            ]
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["one", "other"])

    search_cols = ["trees", "keys", "fingerprints"]
    return (
        shard_parts.select(*search_cols)
        .union(cross_part_queries.select(*search_cols))
        .mapInArrow(find_edges, "one bigint, other bigint")
    )


def block_masks(radius: int, fingerprints: int) -> list[int]:
    """Return bigint bit masks such that any two values within ``radius`` bits match under at least one mask.

    The number and width of the masks grow with the ``fingerprints`` count to keep trees small on large corpora.
    """
    target_bits = min(math.log2(max(fingerprints / _TARGET_TREE_NODES, 1)), _BITS / 2)
    blocks_per_mask = next(
        count
        for count in itertools.count(1)
        if _BITS * count / (radius + count) >= target_bits
    )
    n_blocks = radius + blocks_per_mask
    block_combinations = itertools.combinations(range(n_blocks), blocks_per_mask)
    masks = [
        sum(1 << bit for bit in range(_BITS) if bit % n_blocks in blocks)
        for blocks in block_combinations
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _partition_into_shards(
    distinct_fingerprints: DataFrame, radius: int, shard_nodes: int
) -> DataFrame:
    """Partition fingerprints into shards, splitting oversized shards into parts.

    Each row has ``shard``, ``part``, ``parts`` and up to about ``shard_nodes`` tree ``keys`` and ``fingerprints``.
    """
    n_fingerprints = distinct_fingerprints.count()
    masks = block_masks(radius, n_fingerprints)
    # Shards are a quarter full on average, so only a skewed tree key causes an overflow.
    n_shards = 1 + 4 * n_fingerprints * len(masks) // shard_nodes
    keys = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    entries = distinct_fingerprints.withColumn("key", explode(keys)).withColumn(
        "shard", pmod("key", lit(n_shards))
    )
    skewed_shards = (
        entries.groupBy("shard")
        .agg(ceil(F.count("*") / shard_nodes).alias("parts"))
        .filter("parts > 1")
    )
    return (
        entries.join(broadcast_if_small(skewed_shards), "shard", "left")
        .withColumn("part", pmod(xxhash64("fingerprint"), coalesce("parts", lit(1))))
        .groupBy("shard", "part", "parts")
        .agg(sort_array(collect_list(struct("key", "fingerprint"))).alias("entries"))
        .selectExpr(
            "shard",
            "part",
            "parts",
            "entries.key AS keys",
            "entries.fingerprint AS fingerprints",
        )
    )


def _build_tree_structs(keys: pa.Array, fingerprints: pa.Array) -> pa.Array:
    trees = [
        build_trees(*map(_flatten_to_numpy, part))
        for part in zip(keys, fingerprints, strict=True)
    ]
    return pa.StructArray.from_arrays(
        [pa.array(arrays, pa.list_(pa.int64())) for arrays in zip(*trees, strict=True)],
        list(BKTrees._fields),
    )


def _find_spanning_edges(
    tree_struct: pa.StructScalar,
    keys: pa.ListScalar,
    queries: pa.ListScalar,
    radius: int,
) -> np.ndarray:
    """Return a (2, n) array of edges from each matched fingerprint to the smallest one in its component."""
    trees = BKTrees(*map(_flatten_to_numpy, tree_struct.values()))
    vertices, vertex_ids = np.unique(
        np.concatenate([trees.nodes, _flatten_to_numpy(queries)]), return_inverse=True
    )
    parents = np.arange(len(vertices))
    for query_idx, node_idx in search_trees(
        trees, _flatten_to_numpy(keys), _flatten_to_numpy(queries), radius
    ):
        edges = vertex_ids[np.stack([len(trees.nodes) + query_idx, node_idx])]
        while (edges := parents[edges[:, parents[edges[0]] != parents[edges[1]]]]).size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            while (parents[parents] != parents).any():
                parents = parents[parents]
    return np.stack([vertices, vertices[parents]])[:, vertices != vertices[parents]]


def _flatten_to_numpy(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy()


def _shingle_hashes(
    word_lists: pa.ListArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count per text."""
    word_offsets, data = offsets_and_bytes(
        pc.binary_join_element_wise(word_lists.flatten(), "", " ")
    )
    text_offsets = word_lists.offsets.to_numpy()
    widths = np.minimum(np.diff(text_offsets), width)
    counts = np.where(widths > 0, np.diff(text_offsets) - widths + 1, 0)
    first_words = concat_ranges(text_offsets[:-1], counts)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(widths, counts)] - 1
    hashes = (
        xxh64_intdigest(data[start:end], _HASH_SEED)
        for start, end in zip(starts.data, ends.data, strict=True)
    )
    return np.fromiter(hashes, "<u8", len(starts)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using a histogram per byte position to count votes."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    votes = [
        np.bincount(bin_offsets + values, minlength=len(counts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(votes) > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
