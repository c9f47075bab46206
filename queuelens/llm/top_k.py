"""Run blocks of queries against a sharded index and merge the per-shard results."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.scaling.joins import join_lookup
from queuelens.sources.scratch import materialise

QUERY_BLOCK_SIZE = 2048


def is_finite(vector: Column | str) -> Column:
    """Check that all components of a vector are finite. Return null if the vector or a component is null."""
    return F.forall(vector, lambda x: F.abs(x) < float("inf"))


def search_shards(
    postings: DataFrame,
    probes: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    query_block_size: int,
) -> DataFrame:
    """Apply ``search_fn`` to each shard and the queries routed to it, and return ``(query_id, id, score)`` hits.

    Both inputs need ``shard`` and ``id`` columns. A shard with more than ``query_block_size`` queries is replicated
    once per query block, so a task holds one shard and one block regardless of query skew.
    """
    block_counts = materialise(
        probes.groupBy("shard").agg(
            F.ceil(F.count("*") / query_block_size).alias("blocks")
        )
    )
    block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    index_side = join_lookup(postings, block_counts, ["shard"], "id").withColumn(
        "block", block_ids
    )
    query_side = join_lookup(probes, block_counts, ["shard"], "id").withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks")
    )
    index_side, query_side = (
        side.toDF(*side.columns).groupBy("shard", "block")
        for side in (index_side, query_side)
    )
    return index_side.cogroup(query_side).applyInArrow(
        search_fn, f"query_id long, id long, score {score_type}"
    )


def select_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct hits per query with their ``rank``, breaking ties by ascending id.

    Spark also applies the limit before the shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return (
        hits.select("query_id", rank.alias("rank"), "id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )
