import re
import shutil

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from queuelens import Settings
from queuelens.labelling.models import KeywordModel
from queuelens.plans import triage
from queuelens.plans.statements import load_statements
from queuelens.sources.tables import Tables
from tests.plain_classifier import ReferenceClassifier
from tests.support import (
    agreement_rate,
    collect_by_key,
    read_report,
    run_sql,
    write_tables,
)

STATEMENTS = load_statements()
SMALL_SAMPLE_SETTINGS = Settings(training_size=300, pause_seconds=0)
LONG_FORMAT_REPORTS = (
    "team_load",
    "recent_team_load",
    "queue_by_true_category",
    "queue_by_resolver",
    "ownership_sensitivity",
)


def assert_labels_match_reference(
    actual: dict,
    llm_labels: dict[str, str],
    reference: ReferenceClassifier,
    texts: dict[str, str],
) -> None:
    assert actual.keys() == texts.keys()
    assert {
        ticket_id: label
        for ticket_id, (label, source) in actual.items()
        if source == "llm"
    } == llm_labels
    predictions = {
        ticket_id: label
        for ticket_id, (label, source) in actual.items()
        if source == "classifier"
    }
    assert len(predictions) == len(texts) - len(llm_labels)
    assert (
        agreement_rate(
            list(predictions.values()),
            reference.predict([texts[ticket_id] for ticket_id in predictions]),
        )
        >= 0.98
    )


def test_training_tickets_keep_their_label_and_the_rest_are_predicted(
    spark, trained_output, training_labels, plain_classifier, prepared_texts
):
    labelled_df = spark.read.parquet(str(trained_output / "labelled_tickets"))
    clean_df = spark.read.parquet(str(trained_output / "clean_tickets"))

    assert set(labelled_df.columns) == {
        *clean_df.columns,
        "true_category",
        "label_source",
    }
    actual = collect_by_key(labelled_df, "ticket_id", "true_category", "label_source")
    assert_labels_match_reference(
        actual, training_labels, plain_classifier, prepared_texts
    )
    accuracy_rows = read_report(trained_output / "reports/classifier_accuracy")
    assert [row[0] for row in accuracy_rows] == ["gold_set", "dev", "test"]


def test_distillation_requests_llm_labels_only_for_the_sample(
    spark, awkward_desk, prepared_texts, tmp_path
):
    sample_query = f"SELECT ticket_id FROM ({STATEMENTS['training_sample']}) WHERE sample_rank <= 300"
    labels_query = f"FROM ({STATEMENTS['label_with_cache_dry_run']}) WHERE ticket_id IN ({sample_query})"
    expected_rows = run_sql(labels_query, awkward_desk).to_pylist()
    taxonomy = run_sql("FROM categories", awkward_desk)["label"].to_pylist()
    llm_labels = {
        row["ticket_id"]: row["label"]
        for row in expected_rows
        if row["label"] in taxonomy
    }
    reference = ReferenceClassifier(
        [prepared_texts[ticket_id] for ticket_id in llm_labels],
        list(llm_labels.values()),
    )

    model = KeywordModel(Tables(spark, awkward_desk).note_rules)
    result_df = triage.distil_from_sample(
        spark, awkward_desk, tmp_path, SMALL_SAMPLE_SETTINGS, model
    )

    assert_labels_match_reference(
        collect_by_key(result_df, "ticket_id", "true_category", "label_source"),
        llm_labels,
        reference,
        prepared_texts,
    )
    requested_rows = (
        spark.read.parquet(str(tmp_path / "model_calls"))
        .select(F.explode("ticket_ids"))
        .collect()
    )
    assert sorted(row[0] for row in requested_rows) == sorted(
        row["ticket_id"] for row in expected_rows if not row["from_cache"]
    )
    cached_labels = collect_by_key(
        spark.read.parquet(str(tmp_path / "label_cache")), "ticket_id", "label"
    )
    assert cached_labels == {row["ticket_id"]: row["label"] for row in expected_rows}


def write_inputs_with_stage_as_cache(spark, data_dir: str, output_dir) -> str:
    """Write inputs with the labelled_tickets stage as the label cache, so SQL can reproduce every report."""
    labelled_df = spark.read.parquet(str(output_dir / "labelled_tickets"))
    input_tables = {
        name: run_sql(f"FROM {name}", data_dir)
        for name in ("tickets", "agents", "categories", "channels")
    }
    cache_table = labelled_df.selectExpr(
        "ticket_id", "'v3' AS prompt_version", "true_category AS label"
    ).toArrow()
    return write_tables(
        output_dir.parent / "relabelled", label_cache=cache_table, **input_tables
    )


def unpivot_matrix_report(report_path) -> list[tuple]:
    header, *rows = read_report(report_path)
    return [
        (row[0], column, int(value))
        for row in rows
        for column, value in zip(header[1:], row[1:])
    ]
