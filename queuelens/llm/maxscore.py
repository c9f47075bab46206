"""Exact top-k inner product search over a sharded inverted index, using MaxScore (Turtle and Flood, 1995)."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.top_k import (
    QUERY_BLOCK_SIZE,
    select_top_k_hits,
    is_finite,
    search_shards,
)
from queuelens.scaling.ordering import keep_first_per_key
from queuelens.sources.scratch import materialise

_MIN_SCORE = np.iinfo(np.int64).min


def quantise(
    vectors: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Convert dense vectors to ``(id, terms, weights)``, with one term per dimension and weight ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    return vectors.filter(is_finite(vector_column)).select(
        F.col(id_column).alias("id"),
        F.transform(vector_column, lambda _, index: index).alias("terms"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias(
            "weights"
        ),
    )


def exact_top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = 8192,
    query_block: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``(query_id, rank, id, score)``, breaking ties by smallest id.

    Both inputs need an integer ``id``, distinct integer ``terms`` and signed integer ``weights`` of the same length.
    Rows that share no term with the query, including empty vectors, are ranked with a score of 0. Rows with null
    values or array elements in these columns are dropped, and duplicate ids keep the smallest vector. Other columns
    are ignored. Empty input returns no rows. Scores that could overflow 64 bits raise an error.
    """
    corpus = materialise(_filter_valid_vectors(corpus))
    queries = materialise(_filter_valid_vectors(queries))
    num_shards = max(1, math.ceil(corpus.count() / shard_rows))
    postings = corpus.withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(num_shards)).cast("int")
    )
    probes = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )

    def search_shard(shard: pa.Table, shard_queries: pa.Table) -> pa.Table:
        index, hits = InvertedIndex(shard), []
        for query_id, terms, weights in zip(
            *(shard_queries[name].to_numpy() for name in ("id", "terms", "weights"))
        ):
            ids, scores = index.top(
                terms, weights, k, skip=query_id if exclude_self else None
            )
            hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(hits)), names=["query_id", "id", "score"])

    return select_top_k_hits(
        search_shards(postings, probes, search_shard, "long", query_block), k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    array_columns = (F.col(name).cast("array<long>") for name in ("terms", "weights"))
    typed = vectors.select(F.col("id").cast("long"), *array_columns)
    is_invalid = (
        F.exists("terms", F.isnull)
        | F.exists("weights", F.isnull)
        | (F.size("terms") != F.size("weights"))
    )
    return keep_first_per_key(
        typed.dropna().filter(~is_invalid), ["id"], ["terms", "weights"]
    )


class PostingList:
    """One term's postings in a shard. Stored as a dense array for direct indexing if most rows contain the term."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, shard_rows: int):
        self.rows, self.weights = rows, weights
        if 2 * len(rows) > shard_rows:
            self.rows = slice(None)
            self.weights = np.zeros(shard_rows, np.int64)
            self.weights[rows] = weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Return the term's weight for each of ``rows``, or 0 where it is absent."""
        if isinstance(self.rows, slice):
            return self.weights[rows]
        indices = np.searchsorted(self.rows[:-1], rows)
        return self.weights[indices] * (self.rows[indices] == rows)


class InvertedIndex:
    """Posting lists for one shard, with the minimum and maximum weight of each list."""

    def __init__(self, vectors: pa.Table):
        vectors = vectors.sort_by("id").combine_chunks()
        terms, weights = (
            pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
        )
        order = np.argsort(terms, kind="stable")
        rows, weights = (
            pc.list_parent_indices(vectors["terms"]).to_numpy()[order],
            weights[order],
        )
        self.ids = vectors["id"].to_numpy()
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.extremes = np.stack(
            [np.minimum.reduceat(weights, starts), np.maximum.reduceat(weights, starts)]
        )
        spans = map(slice, starts, [*starts[1:], None])
        self.lists = [
            PostingList(rows[span], weights[span], len(self.ids)) for span in spans
        ]

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows, excluding the id ``skip``.

        Essential terms are scanned in full until the combined upper bound of the remaining terms falls below the
        threshold. Those non-essential terms are probed only for rows that can still reach the threshold.
        """
        term_lists, suffix_bounds = self._by_bound(terms, weights)
        rows = np.flatnonzero(self.ids != skip)
        scores = np.zeros(len(self.ids), np.int64)
        threshold = _MIN_SCORE
        num_essential = 0
        while (
            num_essential < len(term_lists)
            and suffix_bounds[num_essential] >= threshold
        ):
            postings, weight = term_lists[num_essential]
            scores[postings.rows] += weight * postings.weights
            num_essential += 1
            if (
                threshold == _MIN_SCORE
                and 2 * suffix_bounds[num_essential] <= suffix_bounds[0]
                and len(rows) >= k
            ):
                threshold = _kth_score_lower_bound(
                    rows, scores, term_lists[num_essential:], k
                )

        scores = scores[rows]
        for (postings, weight), bound in zip(
            term_lists[num_essential:], suffix_bounds[num_essential:]
        ):
            competitive = np.flatnonzero(scores + bound >= threshold)
            rows = rows[competitive]
            scores = scores[competitive] + weight * postings.probe(rows)
        candidates = np.flatnonzero(scores >= threshold)
        top_indices = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        return self.ids[rows[top_indices]], scores[top_indices]

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[list[tuple[PostingList, int]], list[int]]:
        """Return (posting list, query weight) pairs by descending upper bound, and the suffix sums of the bounds."""
        indices = np.searchsorted(self.terms, terms)
        is_match = (np.searchsorted(self.terms, terms, side="right") > indices) & (
            weights != 0
        )
        indices, weights = indices[is_match], weights[is_match]
        if (
            np.abs(self.extremes[:, indices] * weights.astype(float)).max(axis=0).sum()
            >= 2.0**63
        ):
            raise OverflowError(
                "These weights are too large for 64-bit scores; quantise with a smaller scale."
            )
        bounds = (self.extremes[:, indices] * weights).max(axis=0, initial=0)
        order = np.argsort(-bounds, kind="stable")
        term_lists = [
            (self.lists[i], weight)
            for i, weight in zip(indices[order].tolist(), weights[order].tolist())
        ]
        return term_lists, [*np.cumsum(bounds[order][::-1])[::-1].tolist(), 0]


def _kth_score_lower_bound(
    rows: np.ndarray,
    scores: np.ndarray,
    remaining: list[tuple[PostingList, int]],
    k: int,
) -> int:
    """Return a lower bound on the k-th highest score by fully scoring the rows with the best partial scores."""
    num_candidates = min(4 * k, len(rows))
    candidates = rows[np.argpartition(scores[rows], -num_candidates)[-num_candidates:]]
    full_scores = scores[candidates] + sum(
        weight * postings.probe(candidates) for postings, weight in remaining
    )
    return int(np.sort(full_scores)[-k])
