"""Jaccard similarity self-join over word n-gram sets, using MinHash locality-sensitive hashing (LSH).

Texts are deduplicated first, then shuffled on their band hashes. Buckets with the same minimum node id form a group,
so near duplicates are compared once rather than once per band. Large groups are split into blocks of bounded size,
and each pair of blocks forms a tile. A candidate pair belongs to one tile, and is verified on the full sets of 64-bit
n-gram hashes.

Words are split on whitespace and are not normalised. A text with fewer than ``n`` words is a single n-gram. Null texts
and texts without words never match. Every row is treated as a document: ids may be null or non-unique, and repeated
rows count as ordinary duplicates. Empty input produces empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from queuelens.llm import minhash
from queuelens.llm.frames import text_digest, pack_row
from queuelens.scaling.components import connected_components
from queuelens.scaling.joins import join_lookup
from queuelens.scaling.ordering import keep_first_per_key
from queuelens.sources.scratch import materialise, release


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts, including the target recall for pairs exactly at the threshold.

    ``block_texts`` and ``block_ngrams`` control the size of a tile's blocks and do not affect the result.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    permutations: int = 128
    seed: int = 0
    block_texts: int = 512
    block_ngrams: int = 500_000


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs of distinct texts as ``(left_id, right_id, jaccard)``, and an ``(id, text_id)`` mapping.

    Each text is identified by the smallest id among its exact duplicates. The number of pairs is quadratic in the size
    of a near-duplicate group; ``cluster_near_duplicates`` avoids listing them.
    """
    rows = _add_document_keys(docs, id_column, text_column)
    doc_sketches, distinct_texts = _sketch_and_deduplicate(rows, config)

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right, jaccard = _verify_candidates(tile, config.threshold)
        left_indices, right_indices = np.nonzero(jaccard)
        pair_ids = tile["id"].take(left[left_indices]), tile["id"].take(
            right[right_indices]
        )
        return pa.table(
            [*pair_ids, jaccard[left_indices, right_indices]],
            names=["a", "b", "jaccard"],
        )

    id_type = rows.schema["id"].dataType.simpleString()
    tiles = _build_all_tiles(_find_lsh_candidates(rows, distinct_texts, config))
    pairs = tiles.applyInArrow(
        find_tile_pairs, f"a {id_type}, b {id_type}, jaccard double"
    )
    id_mapping = join_lookup(
        doc_sketches,
        distinct_texts.select("digest", F.col("id").alias("text_id")),
        ["digest"],
        "id",
    )
    return (
        pairs.select(
            F.least("a", "b").alias("left_id"),
            F.greatest("a", "b").alias("right_id"),
            "jaccard",
        ),
        id_mapping.select("id", F.coalesce("text_id", "id").alias("text_id")),
    )


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return each document's id, ``class_id`` and ``n_links``.

    A cluster is a connected component of the similarity graph, and ``class_id`` is its smallest id. ``n_links`` counts
    the other documents whose similarity to this one meets the threshold, including exact duplicates.
    """
    rows = _add_document_keys(docs, id_column, text_column)
    doc_sketches, distinct_texts = _sketch_and_deduplicate(rows, config)
    links = _compute_tile_links(
        _build_all_tiles(_find_lsh_candidates(rows, distinct_texts, config)), config
    )
    clusters = _build_clusters(distinct_texts, links, _find_components(links))
    return join_lookup(doc_sketches, clusters, ["digest"], "id").select(
        F.col("id").alias(id_column),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all input columns regardless of name.

    Clusters match those of ``cluster_near_duplicates``. Link counts are not needed, so already connected texts are not
    compared. Only texts left outside a large cluster by the first pass are compared with all of its members.
    """
    rows = _add_document_keys(docs, id_column, text_column)
    doc_sketches, distinct_texts = _sketch_and_deduplicate(rows, config)
    candidates = materialise(_find_lsh_candidates(rows, distinct_texts, config))
    links = _compute_tile_links(_build_diagonal_tiles(candidates), config)
    components = _find_components(links)
    if not (large_group_candidates := candidates.filter(F.col("blocks") > 1)).isEmpty():
        residual_links = _compute_tile_links(
            _build_residual_tiles(large_group_candidates, components), config
        )
        if not residual_links.isEmpty():
            release(components)
            links = links.union(residual_links)
            components = _find_components(links)
    release(doc_sketches, candidates)
    clusters = _build_clusters(distinct_texts, links, components)
    labelled = join_lookup(rows.drop("text"), clusters, ["digest"], "id")
    representatives = labelled.filter(
        F.col("is_first") & F.col("id").eqNullSafe(F.col("class_id"))
    )
    deduplicated = labelled.filter(F.col("n_links").isNull()).unionByName(
        keep_first_per_key(representatives, ["digest"], [F.to_json("row")])
    )
    return deduplicated.select("row.*")


def _add_document_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(text_column, F.lit(""))
    keys = F.col(id_column).alias("id"), text_digest(text).alias("digest")
    return docs.select(pack_row(docs), text.alias("text"), *keys)


def _minhash_column(config: SimilarityConfig, include_ngrams: bool) -> Column:
    banding = minhash.Banding.for_recall(
        config.threshold, config.recall, config.permutations
    )

    @F.arrow_udf(
        "size long, buckets array<long>" + ", ngrams array<long>" * include_ngrams
    )
    def sketch(texts: pa.Array) -> pa.Array:
        return minhash.compute_sketches(
            texts, config.n, banding, config.seed, include_ngrams
        )

    return sketch("text").alias("sketch")


def _sketch_and_deduplicate(
    rows: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Materialise per-document sketches and the distinct non-blank texts, assigning each text a ``node`` id."""
    doc_sketches = materialise(
        rows.select("id", "digest", _minhash_column(config, False)).select(
            "id", "digest", "sketch.*"
        )
    )
    distinct_texts = doc_sketches.filter(F.col("size") > 0).groupBy(
        "digest", "size", "buckets"
    )
    distinct_texts = distinct_texts.agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    return doc_sketches, materialise(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )


def _find_lsh_candidates(
    rows: DataFrame, distinct_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the n-gram set of each text that shares a bucket, once per ``group``, with the group's block count."""
    band_entries = distinct_texts.select(
        "node", "size", F.posexplode("buckets").alias("band", "bucket")
    )
    buckets = band_entries.groupBy("bucket").agg(
        F.min("node").alias("group"), F.count("*").alias("texts")
    )
    shared_buckets = materialise(buckets.filter(F.col("texts") > 1).drop("texts"))
    memberships = join_lookup(band_entries, shared_buckets, ["bucket"], "node").dropna(
        subset="group"
    )
    memberships = materialise(
        memberships.groupBy("group", "node", "size").agg(
            F.collect_list("band").alias("bands")
        )
    )

    blocks_needed = F.greatest(
        F.count("*") / config.block_texts, F.sum("size") / config.block_ngrams
    )
    block_counts = memberships.groupBy("group").agg(
        F.least(F.ceil(blocks_needed), F.count("*")).alias("blocks")
    )
    large_groups = materialise(block_counts.filter(F.col("blocks") > 1))
    membership = F.struct(
        "group", "bands", F.coalesce("blocks", F.lit(1)).alias("blocks")
    )
    groups_by_node = (
        join_lookup(memberships, large_groups, ["group"], "node")
        .groupBy("node")
        .agg(F.collect_list(membership).alias("seats"))
    )
    candidate_lookup = materialise(
        distinct_texts.select(
            "node", "digest", "copies", F.col("id").alias("first")
        ).join(groups_by_node, "node")
    )
    release(shared_buckets, memberships, large_groups)

    candidate_docs = join_lookup(
        rows.drop("row"), candidate_lookup, ["digest"], "id"
    ).dropna(subset="node")
    candidate_docs = keep_first_per_key(
        candidate_docs.filter(F.col("id").eqNullSafe(F.col("first"))), ["node"], ["id"]
    )
    sketches = candidate_docs.select(
        "node", "id", "copies", "seats", _minhash_column(config, True)
    )
    return sketches.select(
        "node", "id", "copies", "sketch.buckets", "sketch.ngrams", F.inline("seats")
    )


def _build_all_tiles(candidates: DataFrame) -> GroupedData:
    """Pair each block with itself and with every other block in its group."""
    return _tiles(
        candidates, _assign_block(F.col("blocks")), _index_range(F.col("blocks"))
    )


def _build_diagonal_tiles(candidates: DataFrame) -> GroupedData:
    """Pair each block with itself, adding the group's minimum node to each. Large groups accept pairs from any band."""
    num_blocks = F.col("blocks")
    block_ids = F.when(
        F.col("node") == F.col("group"), _index_range(num_blocks)
    ).otherwise(F.array(_assign_block(num_blocks)))
    bands = F.when(num_blocks > 1, _index_range(F.size("buckets"))).otherwise(
        F.col("bands")
    )
    return _tiles(
        candidates.withColumn("bands", bands), F.explode(block_ids), F.array("block")
    )


def _build_residual_tiles(candidates: DataFrame, components: DataFrame) -> GroupedData:
    """Put the texts outside a group's largest component in separate blocks and pair them with the whole group."""
    labelled = join_lookup(candidates, components, ["node"], "group")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    residual_fraction = 1 - F.max("count") / F.sum("count")
    largest_components = (
        labelled.groupBy("group", "blocks", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max_by("component", "count").alias("core"),
            F.ceil(F.max("blocks") * residual_fraction).alias("outer"),
        )
    )
    in_largest = F.col("component") == F.col("core")
    num_residual_blocks = F.col("outer")
    num_blocks = F.col("blocks")
    return _tiles(
        join_lookup(labelled, materialise(largest_components), ["group"], "node"),
        F.when(in_largest, num_residual_blocks + _assign_block(num_blocks)).otherwise(
            _assign_block(num_residual_blocks)
        ),
        _index_range(
            F.when(in_largest, num_residual_blocks).otherwise(
                num_residual_blocks + num_blocks
            )
        ),
    )


def _tiles(candidates: DataFrame, block: Column, others: Column) -> GroupedData:
    """Replicate each text to the tiles that pair its ``block`` with each block in ``others``, and group by tile."""
    replicated = candidates.withColumn("block", block).withColumn(
        "other", F.explode(others)
    )
    tile_keys = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    return replicated.withColumns(tile_keys).groupBy("group", "low", "high")


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "group"), num_blocks)


def _index_range(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0).cast("long"), count - 1))


def _verify_candidates(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices and their Jaccard matrix, zeroed except for matches the tile owns.

    A pair is owned by the group of its first matching band.
    """
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    buckets, bands, ngram_sets = (
        tile[name].combine_chunks() for name in ("buckets", "bands", "ngrams")
    )
    buckets = buckets.flatten().to_numpy().reshape(len(tile), -1)
    owned_bands = np.zeros(buckets.shape, bool)
    owned_bands[
        pc.list_parent_indices(bands).to_numpy(), bands.flatten().to_numpy()
    ] = True

    band_matches = buckets[left, None] == buckets[right]
    is_candidate = (
        band_matches.any(axis=2)
        & owned_bands[left[:, None], band_matches.argmax(axis=2)]
    )
    if low == high:
        is_candidate &= left[:, None] < right
    if not is_candidate.any():
        return left, right, np.zeros(is_candidate.shape)
    sizes = pc.list_value_length(ngram_sets).to_numpy()
    intersections = minhash.intersection_sizes(ngram_sets, left, right)
    jaccard = intersections / (sizes[left, None] + sizes[right] - intersections)
    return left, right, np.where(is_candidate & (jaccard >= threshold), jaccard, 0.0)


def _summarise_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched text's component root and number of matching documents within the tile."""
    left, right, jaccard = _verify_candidates(tile, threshold)
    adjacency = jaccard > 0
    nodes = tile["node"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += adjacency @ doc_counts[right]
    link_counts[right] += doc_counts[left] @ adjacency

    roots, previous_roots = np.arange(len(tile)), None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots.copy()
        for side, other_side, edges in (
            (left, right, adjacency),
            (right, left, adjacency.T),
        ):
            min_neighbour_root = np.where(edges, roots[other_side], len(tile)).min(
                axis=1, initial=len(tile)
            )
            roots[side] = np.minimum(roots[side], min_neighbour_root)
        roots = roots[roots]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _compute_tile_links(tiles: GroupedData, config: SimilarityConfig) -> DataFrame:
    schema = "node long, root long, links long"
    return materialise(
        tiles.applyInArrow(lambda tile: _summarise_tile(tile, config.threshold), schema)
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )


def _build_clusters(
    distinct_texts: DataFrame, links: DataFrame, components: DataFrame
) -> DataFrame:
    """Materialise ``class_id``, ``is_first`` and ``n_links`` per ``digest`` for texts with exact or near duplicates."""
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    linked_texts = distinct_texts.join(link_counts, "node", "left").select(
        "digest",
        "id",
        F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    linked_texts = materialise(linked_texts.filter(F.col("n_links") > 0))
    representative = F.min(
        F.struct(F.isnull("id").alias("nameless"), "id", "digest")
    ).alias("first")
    representatives = materialise(linked_texts.groupBy("component").agg(representative))
    is_first = (F.col("first.digest") == F.col("digest")).alias("is_first")
    clusters = join_lookup(linked_texts, representatives, ["component"], "digest")
    clusters = materialise(
        clusters.select(
            "digest", F.col("first.id").alias("class_id"), is_first, "n_links"
        )
    )
    release(distinct_texts, links, components, linked_texts, representatives)
    return clusters
