"""Co-locate linked documents in evenly sized shards using balanced label propagation (Ugander and Backstrom, 2013).

Uses only DataFrame operations and collects at most one row per pair of shards to the driver.
"""

import itertools
import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from queuelens.errors import InputError
from queuelens.llm.frames import add_cumulative_offset
from queuelens.scaling.joins import join_lookup
from queuelens.sources.scratch import materialise, release

_LOG = logging.getLogger(__name__)
_PLACEMENT_COLUMNS = ("id", "size", "shard")
_MIN_IMPROVEMENT = 0.001
_QUOTA_STEPS = 100


def link_equal_keys(
    docs: DataFrame, key_column: str, id_column: str = "doc_id"
) -> DataFrame:
    """Return links ``(a, b)`` from each document to the lowest-id document with the same non-null key."""
    keyed = docs.select(
        F.col(id_column).alias("a"), F.col(key_column).alias("key")
    ).dropna()
    groups = keyed.groupBy("key").agg(
        F.min("a").alias("b"), F.count("*").alias("members")
    )
    representatives = materialise(groups.filter(F.col("members") > 1).drop("members"))
    return (
        join_lookup(keyed, representatives, ["key"], "a")
        .filter(F.col("a") != F.col("b"))
        .select("a", "b")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    size_column: str = "size",
    max_steps: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Return each row's id, size, ``shard`` and ``slot`` within the shard. Both indices are zero-based and contiguous.

    Linked documents start from a seeded, balanced assignment. Each step moves them to the shard with most of their
    neighbours, subject to quotas, until the edge cut stops decreasing. Unlinked documents are then assigned to even out
    the loads, large ones first. Balance takes priority over co-location: a group larger than a shard is split.

    ``links`` has id columns ``a`` and ``b``. Direction, duplicates, self-loops, nulls and unknown ids are ignored. Null
    or negative sizes count as 0. Rows with a null id are unlinked. Rows that share a linked id move together, and each
    gets its own slot. Ties are broken by a seeded hash, so results are deterministic. Other columns are ignored, and
    empty input yields no rows.
    """
    if shards < 1:
        raise InputError("There must be at least one shard.")
    size = F.greatest(F.col(size_column).cast("long"), F.lit(0))
    rows = docs.select(F.col(id_column).alias("id"), size.alias("size"))
    both_directions = F.array(
        *(
            F.struct(F.col(a).alias("id"), F.col(b).alias("neighbour"))
            for a, b in ("ab", "ba")
        )
    )
    edges = materialise(
        links.filter(F.col("a") != F.col("b"))
        .select(F.inline(both_directions))
        .distinct()
    )
    degrees = edges.groupBy("id").agg(F.count("*").alias("degree"))
    rows = materialise(rows.join(degrees, "id", "left"))
    total_size, mean_size = rows.agg(F.sum("size"), F.avg("size")).fillna(0).first()
    capacity = total_size / shards

    nodes = (
        rows.dropna(subset="degree")
        .groupBy("id", "degree")
        .agg(F.sum("size").alias("size"))
    )
    assignments, loads = _run_label_propagation(
        _fill_least_loaded_shards(nodes, [0] * shards, seed),
        edges,
        shards,
        capacity,
        max_steps,
        seed,
    )
    if max(loads) > capacity:
        assignments = materialise(_evict_overflow(assignments, capacity, seed))
    rows = materialise(
        join_lookup(rows, assignments.select("id", "shard"), ["id"], "size").select(
            *_PLACEMENT_COLUMNS
        )
    )

    assigned = rows.dropna(subset="shard")
    unassigned = rows.filter(F.col("shard").isNull())
    for size_filter in (F.col("size") > mean_size, F.col("size") <= mean_size):
        assigned = assigned.unionByName(
            _fill_least_loaded_shards(
                unassigned.filter(size_filter),
                _collect_shard_totals(assigned, shards, F.sum("size"))[0],
                seed,
            )
        )
    with_slots = add_cumulative_offset(
        assigned, ["shard"], F.lit(1), ["id", "size"], seed
    )
    return with_slots.drop("total").toDF(id_column, size_column, "shard", "slot")


def _run_label_propagation(
    assignments: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: float,
    max_steps: int,
    seed: int,
) -> tuple[DataFrame, list[int]]:
    """Run label propagation and return the assignment with the smallest edge cut found, and its per-shard loads."""
    best_assignments, best_loads, best_cut, quotas = (
        None,
        None,
        math.inf,
        [1.0] * shards,
    )
    for step in range(max_steps + 1):
        proposals = materialise(_propose_moves(assignments, edges, quotas, step, seed))
        release(assignments)
        sums = (F.sum(name).alias(name) for name in ("size", "gain", "cut", "at_home"))
        flows = (
            proposals.groupBy(
                "shard", F.when(F.col("leaving"), F.col("target")).alias("target")
            )
            .agg(*sums)
            .collect()
        )
        loads = [0] * shards
        for flow in flows:
            loads[flow.shard] += flow.size
        cut_count, internal_count = (
            sum(flow[name] for flow in flows) / 2 for name in ("cut", "at_home")
        )
        _LOG.info(
            "Step %d: %d of %d links are cut.",
            step,
            cut_count,
            cut_count + internal_count,
        )
        if cut_count >= best_cut:
            release(proposals)
            break
        release(*([best_assignments] if step else []))
        best_assignments = proposals
        best_loads = loads
        best_cut = cut_count

        moves = sorted(flow for flow in flows if flow.target is not None)
        quotas = _compute_move_quotas(moves, [capacity - load for load in loads])
        if (
            step == max_steps
            or sum(move.gain * quotas[move.target] for move in moves)
            <= _MIN_IMPROVEMENT * cut_count
        ):
            break
        assignments = materialise(_apply_moves(proposals, quotas, seed + step))
    return best_assignments, best_loads


def _compute_move_quotas(
    moves: Sequence[Row], spare_capacity: Sequence[float]
) -> list[float]:
    """Return the fraction of proposed incoming bytes each shard can accept, accounting for accepted outgoing moves."""
    quotas = [1.0] * len(spare_capacity)
    for _ in range(_QUOTA_STEPS):
        available, requested = list(spare_capacity), [0] * len(spare_capacity)
        for move in moves:
            available[move.shard] += move.size * quotas[move.target]
            requested[move.target] += move.size
        previous_quotas = quotas
        quotas = [
            min(1.0, max(0.0, a) / b) if b else 1.0
            for a, b in zip(available, requested)
        ]
        if math.dist(previous_quotas, quotas) < 1e-6:
            break
    return quotas


def _propose_moves(
    assignments: DataFrame,
    edges: DataFrame,
    quotas: Sequence[float],
    step: int,
    seed: int,
) -> DataFrame:
    """Add each node's internal (``at_home``) and ``cut`` edge counts, best ``target``, ``gain`` and ``leaving`` flag.

    A node only moves towards a higher-ranked neighbour, which stops two neighbours from swapping shards indefinitely.
    Even steps rank by degree, which moves a whole group to its hub's shard in one step. Odd steps rank by whether a
    node's shard just accepted all incoming moves (a quota of 1), so a hub whose neighbours were rejected moves to them.
    """
    has_capacity = F.lit([int(quota == 1) for quota in quotas])[F.col("shard")]
    rank = F.array(
        has_capacity if step % 2 else F.col("degree"),
        F.xxhash64("id", F.lit(seed + step)),
    )
    neighbours = assignments.select(
        F.col("id").alias("neighbour"),
        F.col("shard").alias("target"),
        rank.alias("rank"),
    )
    affinities = join_lookup(edges, neighbours, ["neighbour"], "id").dropna(
        subset="target"
    )
    affinities = affinities.groupBy("id", "target").agg(
        F.count("*").alias("pull"), F.max("rank").alias("rank")
    )

    is_cross_shard = F.col("target") != F.col("shard")
    candidates = (
        assignments.join(affinities, "id", "left")
        .groupBy(*assignments.columns)
        .agg(
            F.sum(F.when(~is_cross_shard, F.col("pull")).otherwise(0)).alias("at_home"),
            F.sum(F.when(is_cross_shard, F.col("pull")).otherwise(0)).alias("cut"),
            F.max(F.when(is_cross_shard, F.struct("pull", "rank", "target"))).alias(
                "best"
            ),
        )
    )
    gain = F.coalesce(F.col("best.pull") - F.col("at_home"), F.lit(0))
    move_columns = {
        "target": F.col("best.target"),
        "gain": gain,
        "leaving": (gain > 0) & (F.col("best.rank") > rank),
    }
    return candidates.withColumns(
        move_columns | {"followed_rank": F.col("best.rank")[0]}
    ).drop("best")


def _apply_moves(proposals: DataFrame, quotas: Sequence[float], seed: int) -> DataFrame:
    """Apply moves up to the byte quota for each source-target pair, prioritising by gain, then by neighbour rank."""
    priorities = {
        f"by_{name}": -F.floor(F.log2(F.col(name) + 0.5))
        for name in ("gain", "followed_rank")
    }
    candidates = proposals.filter("leaving").withColumns(priorities)
    with_offsets = add_cumulative_offset(
        candidates, ["shard", "target"], F.col("size"), ["id"], seed, list(priorities)
    )
    within_quota = (
        F.col("offset") + F.col("size") / 2
        <= F.col("total") * F.lit(list(quotas))[F.col("target")]
    )
    moved = with_offsets.withColumn(
        "shard", F.when(within_quota, F.col("target")).otherwise(F.col("shard"))
    )
    return (
        proposals.filter(~F.col("leaving"))
        .select(*_PLACEMENT_COLUMNS, "degree")
        .unionByName(moved.select(*_PLACEMENT_COLUMNS, "degree"))
    )


def _evict_overflow(assignments: DataFrame, capacity: float, seed: int) -> DataFrame:
    """Evict the nodes with the fewest internal edges from shards left over capacity by whole-document moves."""
    ranked = assignments.withColumn("priority", -F.floor(F.log2(F.col("at_home") + 1)))
    with_offsets = add_cumulative_offset(
        ranked, ["shard"], F.col("size"), ["id"], seed, ["priority"]
    )
    return with_offsets.filter(F.col("offset") + F.col("size") / 2 <= capacity)


def _fill_least_loaded_shards(
    rows: DataFrame, loads: Sequence[int], seed: int
) -> DataFrame:
    """Assign each row a ``shard`` by filling the least-loaded shards to an equal load, and materialise the result."""
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    weight, total, loads = (
        (F.col("size"), total, loads) if total else (F.lit(1), count, [0] * len(loads))
    )
    target_load = min(
        (total + cumulative_load) / n
        for n, cumulative_load in enumerate(itertools.accumulate(sorted(loads)), 1)
    )
    upper_bounds = list(
        itertools.accumulate(max(0.0, target_load - load) for load in loads)
    )

    def bisect_shards(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(
            row_midpoint < upper_bounds[mid], bisect_shards(low, mid)
        ).otherwise(bisect_shards(mid + 1, high))

    row_midpoint = F.col("offset") + weight / 2
    with_offsets = add_cumulative_offset(rows, [], weight, ["id"], seed)
    return materialise(
        with_offsets.withColumn("shard", bisect_shards(0, len(loads) - 1)).drop(
            "offset", "total"
        )
    )


def _collect_shard_totals(
    rows: DataFrame, shards: int, *aggregates: Column
) -> list[list[int]]:
    totals = {
        shard: values
        for shard, *values in rows.groupBy("shard").agg(*aggregates).collect()
    }
    return [
        [totals[shard][i] if shard in totals else 0 for shard in range(shards)]
        for i in range(len(aggregates))
    ]
