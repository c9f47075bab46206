"""Compare skew-resistant operators with brute-force results, using a hot key with at least a third of the rows."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from queuelens.errors import InputError
from queuelens.scaling.bounds import collect_bounded
from queuelens.scaling.components import connected_components
from queuelens.scaling.joins import join_group_aggregate, join_lookup
from queuelens.scaling.medians import compute_exact_medians
from queuelens.scaling.ordering import add_row_index, add_previous_row
from queuelens.sources.scratch import materialise
from tests.support import collect_by_key, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None, int]]:
    rng = random.Random(3)
    keys = ["hot"] * 40 + [None, *map(str, range(60))]
    return [
        (row_id, rng.choice(keys), rng.randrange(3))
        for row_id in rng.sample(range(-(2**61), 2**61), 600)
    ]


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(rows, "id bigint, key string, time int")


def max_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_add_row_index_numbers_rows_across_partitions(table, rows):
    sorted_rows = sorted((time, row_id) for row_id, _, time in rows)
    indexed_df = add_row_index(table, ["time", "id"], "place")
    assert collect_by_key(indexed_df, "id", "place") == {
        row_id: i for i, (_, row_id) in enumerate(sorted_rows)
    }


def test_add_previous_row_handles_hot_key_split_across_partitions(table, rows):
    last_id_by_key, expected = {}, {}
    for _, row_id, key in sorted(
        (time, row_id, key) for row_id, key, time in rows if key
    ):
        expected[row_id], last_id_by_key[key] = last_id_by_key.get(key), row_id
    assert (
        collect_by_key(
            add_previous_row(table.dropna(), "key", ["time", "id"]), "id", "previous.id"
        )
        == expected
    )


def test_join_group_aggregate_avoids_partition_skew(table, rows):
    min_id_by_key = {
        key: row_id
        for row_id, key, time in sorted(rows, reverse=True)
        if key and time == 0
    }
    joined_df = join_group_aggregate(
        table, ["key"], F.min(F.when(F.col("time") == 0, F.col("id"))), "first", "id"
    )

    assert collect_by_key(joined_df, "id", "first") == {
        row_id: min_id_by_key[key] for row_id, key, _ in rows if key in min_id_by_key
    }
    assert max_partition_share(joined_df.where("key = 'hot'")) < 0.25


def test_lookup_is_broadcast_only_when_known_to_be_small(spark, table, rows):
    unknown_size_df = spark.createDataFrame(
        [("hot", "busy"), ("7", "quiet")], "key string, name string"
    )
    salted_df = join_lookup(table, unknown_size_df, ["key"], spread_by="id")
    broadcast_df = join_lookup(
        table, materialise(unknown_size_df), ["key"], spread_by="id"
    )

    expected = {
        row_id: {"hot": "busy", "7": "quiet"}.get(key) for row_id, key, _ in rows
    }
    assert (
        collect_by_key(salted_df, "id", "name")
        == collect_by_key(broadcast_df, "id", "name")
        == expected
    )
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert max_partition_share(salted_df.where("name = 'busy'")) < 0.3


def test_medians_are_exact_for_small_tied_and_large_groups(spark):
    small_groups = {
        "one": [4.0],
        "even": [1.0, 9.0],
        None: [-2.0, 5.0, 5.0, 7.0],
        "split": [1.0, 1.0, 3.0, 3.0],
    }
    small_group_rows = [
        (key, value) for key, values in small_groups.items() for value in values
    ] + [("empty", None), ("one", None)]
    large_df = spark.range(400_001).select(
        (F.col("id") % 2).cast("string"), F.pow(F.xxhash64("id") / 1e18, 3)
    )
    df = spark.createDataFrame(small_group_rows, "key string, value double").union(
        large_df
    )

    expected = {key: statistics.median(values) for key, values in small_groups.items()}
    expected |= (
        large_df.toDF("key", "value")
        .toArrow()
        .to_pandas()
        .groupby("key")["value"]
        .median()
        .to_dict()
    )
    assert (
        collect_by_key(
            compute_exact_medians(df, "key", "value", "median"), "key", "median"
        )
        == expected
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    nodes = [f"n{i:03}" for i in random.Random(1).sample(range(1000), 402)]
    chain = nodes[:200]
    star = nodes[200:400]
    pair = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        tuple(pair),
        tuple(pair[::-1]),
    ]

    groups = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).groupBy("component")
    components = [
        sorted(row[1]) for row in groups.agg(F.collect_list("node")).collect()
    ]
    assert sorted(components) == sorted(map(sorted, (chain, star, pair)))


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), "things", limit=3)) == 3
    with pytest.raises(InputError, match="at most 3 things"):
        collect_bounded(spark.range(4), "things", limit=3)
