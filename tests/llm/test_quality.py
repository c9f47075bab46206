"""Tests for the quality rule ensemble: text statistics, rule extraction and held-out accuracy."""

import zlib

import pytest
from pyspark.sql import functions as F

from queuelens.llm import quality, queries
from queuelens.llm.text_statistics import text_statistics
from tests.llm.corpora import DOCS_SCHEMA, generate_text, add_conflicting_columns
from tests.support import agreement_rate, collect_by_key

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values(spark):
    texts = spark.createDataFrame(
        [("Äb Äb 12 #.\n\nÄb Äb 12 #.",), (None,), ("",)], "text string"
    ).coalesce(1)
    text_stats, *empty_text_stats = [
        row[0].asDict() for row in texts.select(text_statistics("text")).collect()
    ]
    assert list(text_stats.values()) == pytest.approx(
        [
            8,
            2,
            4,
            4 / 16,
            8 / 16,
            4 / 16,
            2 / 16,
            2 / 16,
            4 / 8,
            2 / 8,
            5 / 8,
            2 / 6,
            1 / 2,
        ]
    )
    assert all({*stats.values()} == {0} for stats in empty_text_stats)


def test_extracts_a_rule_for_each_tree_node():
    tree = """  Tree 0 (weight 1.0):
    If (feature 0 <= 9.5)
     If (feature 0 <= 2.5E-1)
      Predict: 0.0
     Else (feature 0 > 2.5E-1)
      Predict: 1.0
    Else (feature 0 > 9.5)
     Predict: 0.0"""
    expected_rules = [
        "words <= 9.5",
        "words <= 0.25",
        "words <= 9.5 and words > 0.25",
        "words > 9.5",
    ]
    assert list(map(str, quality.parse_tree_rules(tree))) == expected_rules


def test_sparse_ensemble_detects_low_quality_text_despite_invalid_labels(spark):
    # Synthetic low-quality data: every fourth text is uppercase.
    texts = [
        (
            generate_text(doc_id, 60).upper()
            if doc_id % 4 == 0
            else generate_text(doc_id, 60)
        )
        for doc_id in range(300)
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[1]), (900, None), (901, "")]
    rows.append((902, generate_text(0, 5000) + generate_text(1, 50_000).upper()))
    docs = add_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA)).withColumn(
        "score", F.lit("theirs")
    )
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)] + [
        (0, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (5000, 0),
    ]

    ensemble = quality.fit_quality_rules(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), sample_rows=150
    )

    scores = {
        row.doc_id: row.score for row in quality.score_quality(docs, ensemble).collect()
    }
    assert 0 < len(ensemble.weights) < 30
    assert [scores[doc_id] >= 0.5 for doc_id in range(200, 300)] == [
        doc_id % 4 > 0 for doc_id in range(200, 300)
    ]
    assert (
        0 <= scores[900] == scores[901] <= 1
        and scores[None] == scores[1]
        and scores[902] < 0.3
    )
    filtered_rows = quality.filter_by_quality(docs, ensemble, 0.3).collect()
    assert sorted(filtered_rows, key=str) == sorted(
        (row for row in docs.collect() if scores[row.doc_id] >= 0.3), key=str
    )


@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4), ([(0, 0), (1, 1)], 1 / 2)],
)
def test_scores_fall_back_to_prior_when_training_data_is_uninformative(
    spark, marks, score
):
    docs = spark.createDataFrame([(0, "same"), (1, "same")], DOCS_SCHEMA)
    ensemble = quality.fit_quality_rules(
        docs, spark.createDataFrame(marks, LABELS_SCHEMA)
    )
    assert collect_by_key(
        quality.score_quality(docs, ensemble), "doc_id", "score"
    ) == pytest.approx({0: score, 1: score})


def test_long_concatenation_of_high_quality_texts_scores_as_high_quality(
    spark, medium_desk
):
    docs, labels = (
        spark.read.parquet(f"{medium_desk}/{name}.parquet")
        for name in ("documents", "labels")
    )
    high_quality_rows = (
        docs.join(labels.filter("quality = 1"), "doc_id").orderBy("doc_id").collect()
    )
    lines_by_prefix = {
        line[:30]: line for row in high_quality_rows for line in row.text.split("\n")
    }
    long_doc = spark.createDataFrame(
        [(0, "\n".join(lines_by_prefix.values()))], DOCS_SCHEMA
    )
    assert (
        quality.score_quality(long_doc, quality.fit_quality_rules(docs, labels))
        .first()
        .score
        > 0.5
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_desk, tmp_path
):
    labels = collect_by_key(
        spark.read.parquet(f"{medium_desk}/labels.parquet"), "doc_id", "quality"
    )
    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in labels.items()
    ]
    spark.createDataFrame(flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_desk}/documents.parquet")

    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_desk).collect()
    }

    assert [doc_id for doc_id in labels if scored[doc_id].held_out] == held_out
    assert all(row.predicted == (row.score >= 0.3) for row in scored.values())
    assert (
        agreement_rate(
            [scored[doc_id].predicted for doc_id in held_out],
            [labels[doc_id] for doc_id in held_out],
        )
        >= 0.97
    )
    assert {
        row.doc_id: row
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    } == scored
