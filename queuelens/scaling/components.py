"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.scaling.joins import join_lookup
from queuelens.sources.scratch import materialise, release


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to a ``component``, identified by one of its nodes.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours. The first iteration ranks by
    node ID, which immediately contracts any component whose nodes are all adjacent to its minimum node. Later
    iterations rank by a reseeded hash, which shrinks any graph by a constant factor on average, so even a long chain
    converges in O(log n) iterations. Each iteration and the final result are materialised to truncate the lineage.
    """
    mappings = []
    edges_df = materialise(edges_df)
    while not mappings or not edges_df.isEmpty():
        mappings.append(
            materialise(_select_merge_targets(edges_df, step=len(mappings)))
        )
        previous_df = edges_df
        edges_df = materialise(_contract_edges(edges_df, mappings[-1]))
        release(previous_df)
    release(edges_df)

    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        previous_df = components_df
        components_df = materialise(
            _relabel_nodes(mapping_df, "component", components_df, spread_by="node")
        )
        release(previous_df, mapping_df)
    return components_df


def _select_merge_targets(edges_df: DataFrame, step: int) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        rank = F.xxhash64(endpoint, F.lit(step)) if step else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_node("a"), rank_node("b")).alias("target"),
    )
    return candidates_df.groupBy("node").agg(F.min("target")["node"].alias("component"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Relabel both endpoints with their merge targets, then drop self-loops and duplicate edges."""
    relabelled_df = edges_df.withColumn("link", F.xxhash64("a", "b"))
    for endpoint in ("a", "b"):
        relabelled_df = _relabel_nodes(
            relabelled_df, endpoint, mapping_df, spread_by="link"
        )
    sorted_endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return (
        relabelled_df.filter(F.col("a") != F.col("b"))
        .select(*sorted_endpoints)
        .distinct()
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping_df: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its merge target, leaving unmapped nodes unchanged."""
    targets_df = mapping_df.select(
        F.col("node").alias(column), F.col("component").alias("target")
    )
    joined_df = join_lookup(df, targets_df, [column], spread_by)
    return joined_df.withColumn(column, F.coalesce("target", column)).drop("target")
