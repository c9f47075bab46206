import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from queuelens import Settings
from queuelens.errors import InputError
from queuelens.labelling.models import Reply
from queuelens.operators.evaluation import prompt_predictions
from queuelens.plans import accuracy
from queuelens.scaling import bounds
from tests.support import (
    collect_by_key,
    cached,
    make_dataframe,
    read_report,
    make_ticket,
    write_tables,
)


def reviewed(ticket_id: str, gold_set: str, gold_label: str | None) -> dict:
    return {
        "ticket_id": ticket_id,
        "gold_set": gold_set,
        "gold_label": gold_label,
        "customer_message": "a,\nb",
    }


def test_review_sheet_is_never_overwritten_and_loads_as_gold_set(spark, tmp_path):
    tickets = [
        make_ticket(
            f"T{n}", customer_message=' "hi",\r\nthere ', agent_notes="Parcel late"
        )
        for n in range(9)
    ]
    rules = [
        {"rule_order": 1, "label": "Delivery & Shipping", "note_pattern": "parcel"}
    ]
    data_dir = write_tables(tmp_path / "data", tickets=tickets, note_rules=rules)
    output_dir = tmp_path / "out"

    dev_labels = collect_by_key(
        accuracy.review_sheet_dev(spark, data_dir, output_dir, Settings(dev_size=6)),
        "ticket_id",
        "gold_label",
    )
    with pytest.raises(InputError, match="may hold hand-checked labels"):
        accuracy.review_sheet_dev(spark, data_dir, output_dir)
    assert [row[3] for row in read_report(output_dir / "review_dev.csv")] == [
        "customer_message",
        *[' "hi",\r\nthere '] * 6,
    ]

    shutil.copytree(output_dir / "review_dev.csv", tmp_path / "data/review_dev.csv")
    assert (
        collect_by_key(
            accuracy.load_gold_sets(spark, data_dir), "ticket_id", "gold_label"
        )
        == dev_labels
    )
    held_out_labels = collect_by_key(
        accuracy.review_sheet_held_out(spark, data_dir, output_dir),
        "ticket_id",
        "gold_label",
    )
    assert sorted([*dev_labels, *held_out_labels]) == [
        row["ticket_id"] for row in tickets
    ]


def test_review_sheet_without_valid_labels_raises(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        reviewed_labels=[reviewed("A", "test", "other"), reviewed("B", "test", None)],
    )
    with pytest.raises(InputError, match="valid gold_label"):
        accuracy.evaluate_prompts(spark, data_dir, tmp_path / "out")

    write_tables(tmp_path, reviewed_labels=[reviewed("C", "dev", "Other")])
    with pytest.raises(InputError, match="No valid gold_label in the test set"):
        accuracy.load_gold_sets(spark, data_dir)


def test_evaluation_overwrites_error_reports_and_appends_to_log(spark, tmp_path):
    gold_rows = [reviewed("A", "dev", "Other"), reviewed("B", "dev", "Other")]
    data_dir = write_tables(
        tmp_path / "data",
        reviewed_labels=gold_rows,
        label_cache=[cached("A", "Connectivity")],
    )
    reports_dir = tmp_path / "out/reports"

    accuracy.evaluate_prompts(spark, data_dir, tmp_path / "out")
    write_tables(tmp_path / "data", label_cache=[cached("B", "Other")])
    accuracy.evaluate_prompts(spark, data_dir, tmp_path / "out")

    errors = read_report(reports_dir / "label_errors/prompt_version=v3/gold_set=dev")
    assert errors[1:] == [["A", "a,\nb", "Other", "Connectivity"]]
    assert read_report(reports_dir / "top_confusions")[1:] == [
        ["v3", "dev", "1", "Other", "Connectivity", "1"]
    ]
    log_df = spark.read.csv(str(reports_dir / "evaluation_log"), header=True).orderBy(
        "evaluated_at"
    )
    assert [(row.uncached, row.llm_accuracy) for row in log_df.collect()] == [
        ("1", "0.0"),
        ("0", "0.5"),
    ]


def test_labels_from_prompt_trial_are_used_in_later_evaluations(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        reviewed_labels=[reviewed("A", "dev", "Other"), reviewed("A", "dev", "Other")],
        label_cache=[cached("A", "Connectivity")],
        prompts=[{"prompt_version": "v4", "prompt_text": "{categories}"}],
    )

    # Return a fixed label for the only ticket.
    def stub_model(system_prompt: str, payload: str) -> Reply:
        return Reply('{"labels": [{"id": "A", "category": "Other"}]}')

    accuracy.trial_prompt(
        spark,
        data_dir,
        tmp_path / "out",
        Settings(prompt_version="v4", pause_seconds=0),
        stub_model,
    )
    scores_df = accuracy.evaluate_prompts(spark, data_dir, tmp_path / "out")
    assert collect_by_key(scores_df, "prompt_version", "n", "llm_hits") == {
        "v3": (2, 0),
        "v4": (2, 2),
    }


def test_tuning_uses_only_dev_set_and_ranks_errors(spark, tmp_path):
    gold_rows = [reviewed(ticket_id, "dev", "Other") for ticket_id in "AABC"] + [
        reviewed("H", "test", "Other")
    ]
    gold_rows[3]["bot_tag"] = "Other"
    prompts = [{"prompt_version": "v4", "prompt_text": "{categories}"}]
    cache_rows = [cached("B", "Connectivity", "v4")]
    data_dir = write_tables(
        tmp_path, reviewed_labels=gold_rows, label_cache=cache_rows, prompts=prompts
    )
    output_dir = tmp_path / "out"
    settings = Settings(prompt_version="v4", pause_seconds=0)

    # Return a fixed label for ticket C only.
    def stub_model(system_prompt: str, payload: str) -> Reply:
        return Reply('{"labels": [{"id": "C", "category": "Other"}]}')

    for model in (stub_model, None):
        assert sorted(
            accuracy.tune_prompt_on_dev(
                spark, data_dir, output_dir, settings, model
            ).collect()
        ) == [
            *[("A", "Other", "INVALID", False, 1, 0.25, 0.25)] * 2,
            ("B", "Other", "Connectivity", True, 2, 0.25, 0.25),
            ("C", "Other", "Other", False, None, 0.25, 0.25),
        ]
    assert [
        row.ticket_ids
        for row in spark.read.parquet(str(output_dir / "model_calls")).collect()
    ] == [["A", "C"]]
    assert (
        len(
            read_report(
                output_dir
                / "reports/trial_errors/v4-dev/prompt_version=v4/gold_set=dev"
            )
        )
        == 1 + 3
    )
    log_rows = spark.read.csv(
        str(output_dir / "reports/evaluation_log"), header=True
    ).collect()
    assert [(row.gold_set, row.n) for row in log_rows] == [("dev", "4")] * 2
    with pytest.raises(InputError, match="No row of the final set"):
        accuracy.trial_prompt(
            spark, data_dir, output_dir, Settings(gold_set="final"), stub_model
        )


@pytest.mark.usefixtures("many_partitions")
def test_duplicate_gold_rows_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(bounds, "BROADCAST_BYTES", 0)
    gold_df = make_dataframe(
        spark, "reviewed_labels", [reviewed("hot", "dev", "Other")] * 4000
    )
    cache_df = make_dataframe(
        spark, "label_cache", [cached("hot", "Other"), cached("cold", "Other", "v1")]
    )
    predictions = (
        prompt_predictions(gold_df, cache_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    label_counts = Counter((row.prompt_version, row.llm) for row in predictions)
    assert label_counts == {("v3", "Other"): 4000, ("v1", "INVALID"): 4000}
    assert max(Counter(row.task for row in predictions).values()) < len(predictions) / 5
