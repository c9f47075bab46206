"""Test data mixing targets, demand curves and training order against hand-computed values."""

import math
from collections import Counter

import pytest

from queuelens.errors import InputError
from queuelens.llm import mixing, queries
from tests.llm.corpora import add_conflicting_columns
from tests.support import collect_by_key

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sources = [("a", 10, 5), ("b", 100, 2), ("c", 290, 1), ("d", 0, 5), ("e", 0, 0)]
    sources_df = spark.createDataFrame(
        sources, "source string, source_size long, weight int"
    )
    targets = mixing.compute_capped_targets(sources_df, epochs=1.5, max_epochs=2)
    assert collect_by_key(targets, "source", "target") == pytest.approx(
        {"a": 20, "b": 200, "c": 380, "d": 0, "e": 0}
    )


def test_positions_invert_the_integral_of_the_schedule(spark):
    docs = spark.createDataFrame(
        [(doc_id, "x y", "early" if doc_id < 300 else None) for doc_id in range(400)],
        SOURCE_DOCS_SCHEMA,
    )
    schedule = spark.createDataFrame(
        [("early", [2.0, 0.0, None]), (None, [0.0, 3.0, 1.0])], SCHEDULE_SCHEMA
    )
    sizes = mixing.compute_document_sizes(docs, mixing.word_count("text"))

    samples = (
        mixing.assign_training_positions(sizes, schedule, 1000, knots=(0, 0.8, 1))
        .orderBy("position")
        .collect()
    )

    expected_early = [
        800 - math.sqrt(800**2 - 1600 * midpoint) for midpoint in range(1, 400, 2)
    ]
    expected_late = [
        math.sqrt(1600 * midpoint) if midpoint < 400 else midpoint + 400
        for midpoint in range(1, 600, 2)
    ]
    assert [sample.position for sample in samples if sample.source] == pytest.approx(
        expected_early
    )
    assert [
        sample.position for sample in samples if not sample.source
    ] == pytest.approx(expected_late)
    epochs = [
        [sample.id for sample in samples if not sample.source and sample.epoch == epoch]
        for epoch in range(3)
    ]
    assert [sample.id for sample in samples if not sample.source] == sum(epochs, [])
    assert epochs[0] != epochs[1] and all(
        sorted(epoch) == list(range(300, 400)) for epoch in epochs
    )
    assert all(abs(sample.position - 2 * i) <= 4 for i, sample in enumerate(samples))


def test_knots_must_span_the_training_run(spark):
    with pytest.raises(InputError, match="knots"):
        mixing.assign_training_positions(
            spark.range(0), spark.range(0), 10, knots=(0, 0.5)
        )


def test_rows_are_sorted_by_position_and_emitted_once_per_sample(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (2, "c", None),
        (None, "d e f", "s"),
        (3, None, "s"),
        (4, "g", "other"),
    ]
    docs = add_conflicting_columns(spark.createDataFrame(rows, SOURCE_DOCS_SCHEMA))
    schedule = spark.createDataFrame(
        [("s", [14.0, 14.0]), (None, [1.0, 1.0])], SCHEDULE_SCHEMA
    )
    positions = mixing.assign_training_positions(
        mixing.compute_document_sizes(docs, mixing.word_count("text")), schedule, 15
    )

    mixed_df = mixing.sort_in_training_order(docs, positions)

    ids = [row.doc_id for row in mixed_df.collect()]
    assert mixed_df.columns == docs.columns and Counter(ids) == {1: 4, None: 2, 2: 1}
    assert ids == [
        sample.id
        for sample in positions.orderBy("position").collect()
        for _ in range(1 + (sample.id == 1))
    ]


def test_source_mix_meets_targets_and_is_deterministic(spark, spark_config, tmp_path):
    counts = {"B": 20, "a": 600, "é": 300, None: 80}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "one\ttwo too\x0bthree " * 2, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, None, "B"), (-2, "", "a"), (-3, "w " * 600, "a")]
    spark.createDataFrame(rows, SOURCE_DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    mix = {
        row.doc_id: row for row in queries.source_mix(spark, str(tmp_path)).collect()
    }

    for source, size, target in [
        ("B", 120, 240),
        ("a", 4200, 5800),
        ("é", 1800, 2900),
        (None, 480, 960),
    ]:
        source_rows = [
            mix[doc_id] for doc_id, _, doc_source in rows if doc_source == source
        ]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix.values())
    spark_config({"spark.sql.shuffle.partitions": 3})
    assert collect_by_key(
        queries.source_mix(spark, str(tmp_path)), "doc_id", "taken"
    ) == {doc_id: mix[doc_id].taken for doc_id in mix}
