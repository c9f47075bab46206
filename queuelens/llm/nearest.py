"""Approximate nearest neighbour search by inner product, using balanced posting lists (SPANN: Chen et al., 2021).

Vectors near a cluster boundary are replicated to several lists. Each query searches a centroid graph and probes lists
within a distance ratio of the nearest centroid. The ratio is data-dependent, so it is tuned against brute force.

Query and candidate rows are dropped if the id is null or the vector is null, empty, all zeros or contains a null or
non-finite component. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded,
other columns are ignored, and empty input returns no rows.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    split_into_blocks,
    l2_normalise,
)
from queuelens.llm.frames import bounded_sample
from queuelens.llm.texts import combine_hashes, to_list_array
from queuelens.llm.top_k import (
    QUERY_BLOCK_SIZE,
    select_top_k_hits,
    is_finite,
    search_shards,
)
from queuelens.scaling.ordering import keep_first_per_key
from queuelens.sources.scratch import materialise, release

_LOG = logging.getLogger(__name__)
_HITS_SCHEMA = "query_id long, id long, score double"
_ROUTED_SCHEMA = "id long, vector array<double>, shard int, lists array<int>"
_MIN_BEAM_WIDTH = 16


@dataclass(frozen=True)
class ProbeConfig:
    """Beam width and distance ratio used for probing, with their measured recall."""

    width: int
    ratio: float
    recall: float | None = None


@dataclass(frozen=True)
class SphereTransform:
    """Reduces maximum inner product search to nearest neighbour search on a unit sphere with one extra dimension."""

    dimensions: int
    radius: float

    def stored(self, vectors: pa.Array) -> np.ndarray:
        """Scale indexed vectors by the maximum norm and append a component that gives them unit length."""
        points = _to_matrix(vectors, self.dimensions) / self.radius
        return np.column_stack(
            [points, np.sqrt((1 - np.square(points).sum(axis=1)).clip(0))]
        )

    def asked(self, vectors: pa.Array) -> np.ndarray:
        """L2-normalise query vectors and append a zero component."""
        return np.pad(
            l2_normalise(_to_matrix(vectors, self.dimensions)), [(0, 0), (0, 1)]
        )


@dataclass(frozen=True)
class IndexMetadata:
    """Index metadata shared with every task. Its size is bounded by the number of posting lists.

    Lists are concatenated at the offsets in ``starts`` and split into shards of ``shard_postings``. A shard can hold
    many adjacent lists, while a list skewed by duplicate vectors spans many shards.
    """

    sphere: SphereTransform
    graph: CentroidGraph
    starts: np.ndarray
    residents: np.ndarray
    shard_postings: int

    def needed_ratios(
        self, vectors: pa.Array, beam_width: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lists found by each query's beam search and the minimum distance ratio at which each is probed.

        The nearest lists are always probed, until together they are the primary lists of more than ``k`` vectors.
        """
        list_ids, distances = self.graph.search(self.sphere.asked(vectors), beam_width)
        ratios = distances / np.maximum(distances[:, :1], 1e-9)
        preceding_counts = (
            np.cumsum(self.residents[list_ids], axis=1) - self.residents[list_ids]
        )
        return list_ids, np.where(preceding_counts <= k, 0.0, ratios)

    def post(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Route each vector to one shard of each of its ``lists``."""
        rows = pc.list_parent_indices(batch["lists"]).to_numpy()
        list_ids = batch["lists"].flatten().to_numpy()
        id_hashes = (
            combine_hashes(batch["id"].to_numpy().view(np.uint64)[None]) >> 1
        ).astype(np.int64)
        offsets = (
            self.starts[list_ids] + id_hashes[rows] % np.diff(self.starts)[list_ids]
        )
        return _group_by_shard(batch, rows, offsets // self.shard_postings, list_ids)

    def probe(
        self, batch: pa.RecordBatch, probe_config: ProbeConfig, k: int
    ) -> pa.RecordBatch:
        """Route each query to all shards of the lists within the distance ratio."""
        candidates, ratios = self.needed_ratios(batch["vector"], probe_config.width, k)
        should_probe = (ratios <= probe_config.ratio) & (
            np.diff(self.starts)[candidates] > 0
        )
        rows = np.nonzero(should_probe)[0]
        list_ids = candidates[should_probe]
        first_shard = self.starts[list_ids] // self.shard_postings
        num_shards = (
            (self.starts[list_ids + 1] - 1) // self.shard_postings - first_shard + 1
        )
        shards = np.arange(num_shards.sum()) + np.repeat(
            first_shard - (np.cumsum(num_shards) - num_shards), num_shards
        )
        return _group_by_shard(
            batch, np.repeat(rows, num_shards), shards, np.repeat(list_ids, num_shards)
        )


@dataclass(frozen=True)
class PostingIndex:
    """A materialised ``(id, vector, lists)`` table of all indexed rows, with its index metadata."""

    postings: DataFrame
    directory: IndexMetadata


def prepare_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Materialise the valid, deduplicated rows as ``(id, vector)``, the input the rest of this module expects."""
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    valid_vectors = vectors.dropna().filter(
        is_finite("vector") & F.exists("vector", lambda x: x != 0)
    )
    return materialise(keep_first_per_key(valid_vectors, ["id"], ["vector"]))


def build_index(
    vectors: DataFrame,
    list_rows: int = 64,
    replicas: int = 4,
    boundary_ratio: float = 1.1,
    sample_rows: int = 65_536,
    shard_postings: int = 32_768,
    seed: int = 0,
) -> PostingIndex:
    """Index every vector, fitting centroids on at most ``sample_rows`` rows with at least eight rows per centroid.

    Each list is the primary list of about ``list_rows`` vectors, or more if the sample limits the centroid count.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    num_vectors, dimensions, radius = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    sphere = SphereTransform(dimensions or 1, radius or 1.0)
    sample = (
        bounded_sample(vectors, "id", sample_rows, seed)
        .toArrow()["vector"]
        .combine_chunks()
    )
    points = (
        np.unique(sphere.stored(sample), axis=0) if num_vectors else np.ones((1, 2))
    )
    num_clusters = max(1, min(num_vectors // list_rows, len(points) // 8))
    graph = CentroidGraph.over(
        fit_balanced_centroids(points, num_clusters, np.random.default_rng(seed))
    )

    @F.arrow_udf("array<int>")
    def assign_lists(batch: pa.Array) -> pa.Array:
        return to_list_array(
            graph.assign(sphere.stored(batch), replicas, boundary_ratio), np.int32
        )

    postings = materialise(vectors.withColumn("lists", assign_lists("vector")))
    assignments = postings.select(F.posexplode("lists").alias("place", "list"))
    sizes = np.zeros((2, num_clusters), np.int64)
    for list_id, *counts in (
        assignments.groupBy("list")
        .agg(F.count("*"), F.count_if(F.col("place") == 0))
        .collect()
    ):
        sizes[:, list_id] = counts
    return PostingIndex(
        postings,
        IndexMetadata(
            sphere, graph, np.cumsum([0, *sizes[0]]), sizes[1], shard_postings
        ),
    )


def tune_probing(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    exclude_self: bool = True,
    sample_queries: int = 256,
    seed: int = 0,
) -> ProbeConfig:
    """Find the cheapest probe config that reaches ``recall`` on a query sample, against brute force over all rows."""
    metadata = index.directory
    sample = (
        bounded_sample(queries, "id", sample_queries, seed)
        .toArrow()
        .sort_by("id")
        .combine_chunks()
    )
    ground_truth = _brute_force_search(index, sample, k, exclude_self)
    expected = (
        index.postings.join(F.broadcast(ground_truth), "id")
        .select("query_id", "lists")
        .toArrow()
        .combine_chunks()
    )
    release(ground_truth)
    beam_width = _MIN_BEAM_WIDTH
    if not len(expected):
        return ProbeConfig(beam_width, 1.0, 1.0)

    hit_rows = pc.list_parent_indices(expected["lists"]).to_numpy()
    list_ids = pc.list_flatten(expected["lists"]).to_numpy()
    query_rows = np.searchsorted(
        sample["id"].to_numpy(), expected["query_id"].to_numpy()
    )[hit_rows]
    while True:
        ratios_by_list = np.full((len(sample), len(metadata.residents)), np.inf)
        np.put_along_axis(
            ratios_by_list,
            *metadata.needed_ratios(sample["vector"].chunk(0), beam_width, k),
            axis=1,
        )
        min_ratios = np.full(len(expected), np.inf)
        np.minimum.at(min_ratios, hit_rows, ratios_by_list[query_rows, list_ids])
        if np.isfinite(min_ratios).mean() >= (1 + recall) / 2:
            break
        beam_width *= 2
    ratio = float(np.quantile(min_ratios, recall, method="inverted_cdf"))
    probe_config = ProbeConfig(beam_width, ratio, float((min_ratios <= ratio).mean()))
    _LOG.info("Tuned on %d queries: %s", len(sample), probe_config)
    return probe_config


def find_nearest_neighbours(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    probe_config: ProbeConfig | None = None,
    exclude_self: bool = True,
    query_block: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return the approximate top ``k`` by inner product as ``(query_id, rank, id, score)``, breaking ties by smallest id."""
    metadata = index.directory
    probe_config = probe_config or tune_probing(
        index, queries, k, exclude_self=exclude_self
    )

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in split_into_blocks(
                np.arange(len(batch)), probe_config.width * metadata.sphere.dimensions
            ):
                yield metadata.probe(batch.take(rows), probe_config, k)

    def search_shard(shard: pa.Table, shard_queries: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        corpus_rows = _group_rows_by_list(shard)
        query_rows = _group_rows_by_list(shard_queries)
        tiles = [
            (corpus_rows[list_id], query_rows[list_id])
            for list_id in corpus_rows.keys() & query_rows.keys()
        ]
        return _score_tiles(
            shard, shard_queries, tiles, metadata.sphere.dimensions, k, exclude_self
        )

    postings = index.postings.mapInArrow(
        lambda batches: map(metadata.post, batches), _ROUTED_SCHEMA
    )
    probes = materialise(queries.mapInArrow(route_queries, _ROUTED_SCHEMA))
    return select_top_k_hits(
        search_shards(postings, probes, search_shard, "double", query_block), k
    )


def _brute_force_search(
    index: PostingIndex, queries: pa.Table, k: int, exclude_self: bool
) -> DataFrame:
    dimensions = index.directory.sphere.dimensions

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            corpus = pa.table(batch).sort_by("id")
            tiles = [(np.arange(len(batch)), np.arange(len(queries)))]
            yield from _score_tiles(
                corpus, queries, tiles, dimensions, k, exclude_self
            ).to_batches()

    return materialise(
        select_top_k_hits(
            index.postings.select("id", "vector").mapInArrow(
                score_batches, _HITS_SCHEMA
            ),
            k,
        )
    )


def _score_tiles(
    corpus: pa.Table,
    queries: pa.Table,
    tiles: list[tuple],
    dimensions: int,
    k: int,
    exclude_self: bool,
) -> pa.Table:
    """Return each query's top ``k`` hits across tiles of (corpus rows, query rows). ``corpus`` must be sorted by id.

    Unlike a matrix product, ``einsum`` uses the same summation order for every pair, so equal vectors tie exactly.
    """
    ids = corpus["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    vectors, query_vectors = (
        _to_matrix(table["vector"].combine_chunks(), dimensions)
        for table in (corpus, queries)
    )
    best_scores = np.full((len(queries), k), -np.inf)
    best_rows = np.full((len(queries), k), -1)
    for corpus_rows, query_rows in tiles:
        for block in split_into_blocks(query_rows, 4 * len(corpus_rows)):
            scores = np.einsum("qd,nd->qn", query_vectors[block], vectors[corpus_rows])
            if exclude_self:
                scores[query_ids[block, None] == ids[corpus_rows]] = -np.inf
            can_improve = (scores >= best_scores[block, -1:]).any(axis=1)
            block, scores = block[can_improve], scores[can_improve]
            top_indices = _top_k_indices(scores, k)
            rows = np.hstack([best_rows[block], corpus_rows[top_indices]])
            scores = np.hstack(
                [best_scores[block], np.take_along_axis(scores, top_indices, axis=1)]
            )
            scores[:, k:][(rows[:, k:, None] == rows[:, None, :k]).any(axis=2)] = (
                -np.inf
            )
            order = np.lexsort((rows, -scores))[:, :k]
            best_scores[block], best_rows[block] = (
                np.take_along_axis(arr, order, axis=1) for arr in (scores, rows)
            )
    is_hit = best_scores > -np.inf
    hits = query_ids[np.nonzero(is_hit)[0]], ids[best_rows[is_hit]], best_scores[is_hit]
    return pa.table(list(hits), names=["query_id", "id", "score"])


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, breaking ties by lowest index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    selected_ties = is_tied & (
        np.cumsum(is_tied, axis=1, dtype=np.int32)
        <= k - is_above.sum(axis=1, keepdims=True)
    )
    return np.nonzero(is_above | selected_ties)[1].reshape(-1, k)


def _group_rows_by_list(routed: pa.Table) -> dict[int, np.ndarray]:
    lists = routed["lists"].combine_chunks()
    list_ids = lists.flatten().to_numpy()
    order = np.argsort(list_ids, kind="stable")
    unique_ids, starts = np.unique(list_ids[order], return_index=True)
    return dict(
        zip(
            unique_ids.tolist(),
            np.split(pc.list_parent_indices(lists).to_numpy()[order], starts[1:]),
        )
    )


def _group_by_shard(
    batch: pa.RecordBatch, rows: np.ndarray, shards: np.ndarray, list_ids: np.ndarray
) -> pa.RecordBatch:
    """Group list ids into one row per vector and shard, so each vector is shuffled to a shard only once."""
    order = np.lexsort((shards, rows))
    rows = rows[order]
    shards = shards[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(shards, prepend=-1))
    grouped = pa.ListArray.from_arrays(
        np.append(starts, len(rows)), list_ids[order].astype(np.int32)
    )
    routed = batch.take(rows[starts])
    return pa.record_batch(
        {
            "id": routed["id"],
            "vector": routed["vector"],
            "shard": shards[starts],
            "lists": grouped,
        }
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    vectors = pc.list_slice(vectors, 0, dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = vectors.flatten().to_numpy()
    return matrix
