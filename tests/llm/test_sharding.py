"""Tests that shards are balanced, slots are contiguous and linked documents are co-located."""

import random
import zlib
from collections import Counter

from queuelens.llm import queries
from queuelens.llm.sharding import assign_shards, link_equal_keys
from tests.llm.corpora import add_conflicting_columns
from tests.support import get_physical_plan

SIZES = "doc_id long, size long"
LINKS = "a long, b long"


def compute_shard_sizes(rows, num_shards: int) -> list[int]:
    """Return each shard's size in bytes, after asserting that its slots are contiguous from 0."""
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    return [sum(row.size for row in shard_rows) for shard_rows in rows_by_shard]


def test_swaps_colocate_communities_when_every_document_is_linked(spark):
    rng = random.Random(4)
    docs = [(doc_id, rng.randint(50, 150)) for doc_id in range(1200)]
    links = [
        (doc_id, doc_id // 10 * 10 + rng.randrange(10))
        for doc_id in range(1200)
        for _ in range(4)
    ]
    links += [(doc_id, (doc_id + 1) % 10 + doc_id // 10 * 10) for doc_id in range(1200)]
    input_dfs = spark.createDataFrame(docs, SIZES), spark.createDataFrame(links, LINKS)

    rows = assign_shards(*input_dfs, shards=4, max_steps=4).collect()

    shard_by_doc = {row.doc_id: row.shard for row in rows}
    sizes = compute_shard_sizes(rows, 4)
    assert max(sizes) - min(sizes) <= 2 * 150
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.2 * len(links)


def test_oversized_group_is_split_and_assignment_is_deterministic(spark, spark_config):
    skewed_rows = [
        (doc_id, 10, "hot" if doc_id % 3 == 0 else None) for doc_id in range(600)
    ]
    docs = spark.createDataFrame(skewed_rows, f"{SIZES}, digest string")
    rows = assign_shards(docs, link_equal_keys(docs, "digest"), 6).collect()

    assert compute_shard_sizes(rows, 6) == [1000] * 6
    assert (
        max(Counter(row.shard for row in rows if row.doc_id % 3 == 0).values()) == 100
    )
    spark_config({"spark.sql.shuffle.partitions": 3})
    assert sorted(
        assign_shards(docs.repartition(5), link_equal_keys(docs, "digest"), 6).collect()
    ) == sorted(rows)


def test_assigns_all_rows_despite_nulls_duplicates_and_invalid_links(spark):
    sizes = [(1, 5), (1, 5), (2, None), (3, -4), (None, 7), (None, 7), (4, 20)]
    docs = add_conflicting_columns(spark.createDataFrame(sizes, SIZES))
    links = spark.createDataFrame([(1, 2), (2, 1), (3, 3), (4, 99), (None, 1)], LINKS)
    rows = assign_shards(docs, links, 2).collect()
    assert sum(compute_shard_sizes(rows, 2)) == 44
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in sizes)
    assert len({row.shard for row in rows if row.doc_id == 1}) == 1


def test_query_balances_bytes_and_colocates_duplicates_without_python_udfs(
    spark, medium_desk
):
    texts = {
        row.doc_id: row.text.encode()
        for row in spark.read.parquet(f"{medium_desk}/documents.parquet").collect()
    }
    result = queries.document_shards(spark, medium_desk)
    rows = result.collect()

    assert {row.doc_id: row[1:4] for row in rows} == {
        doc_id: (len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    }
    sizes = compute_shard_sizes(rows, 40)
    assert 0.9 < min(sizes) * 40 / sum(sizes) < max(sizes) * 40 / sum(sizes) < 1.1
    assert len({(texts[row.doc_id], row.shard) for row in rows}) <= 1.01 * len(
        {*texts.values()}
    )
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
