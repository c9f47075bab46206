"""Jobs that build the manually reviewed gold sets and evaluate the labellers against them."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.errors import InputError
from queuelens.functions import notes
from queuelens.labelling.models import Model
from queuelens.operators import evaluation
from queuelens.operators.gold import validate_sheets, aggregate_gold_tickets
from queuelens.operators.sampling import build_review_sheet
from queuelens.plans.desk import DeskContext
from queuelens.plans.labels import fetch_and_store_labels, mark_cache_hits
from queuelens.scaling.bounds import repartition_if_small
from queuelens.scaling.joins import join_lookup
from queuelens.session import run_concurrently
from queuelens.settings import DEFAULTS, Settings
from queuelens.sources import files
from queuelens.sources.reports import CSV_OPTIONS, announce, write_report
from queuelens.sources.scratch import materialise


def note_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the leading segments of each closing note, with the stated issue first."""
    tickets = DeskContext(spark, data_dir, settings).kept
    return tickets.select(
        "ticket_id", notes.note_segments("agent_notes").alias("segments")
    )


def note_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive a reference label from each ticket's closing note, independently of the customer message."""
    desk = DeskContext(spark, data_dir, settings)
    tickets = repartition_if_small(
        desk.kept.select("ticket_id", "agent_notes"), "ticket_id"
    )
    return tickets.withColumn(
        "match", notes.match_note("agent_notes", desk.note_rules)
    ).select("ticket_id", "match.*")


def review_sheet_dev(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the manual review sheet for the dev set used in prompt tuning."""
    desk = DeskContext(spark, data_dir, settings, output_dir)
    return _write_review_sheet(
        desk, desk.sample(settings.dev_size, settings.dev_seed), "dev"
    )


def review_sheet_held_out(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the manual review sheet for the held-out test set, excluding dev set tickets."""
    desk = DeskContext(spark, data_dir, settings, output_dir)
    dev_set = desk.reviewed.filter(F.col("gold_set") == "dev")
    return _write_review_sheet(
        desk,
        desk.sample(settings.held_out_size, settings.held_out_seed, dev_set),
        "test",
    )


def load_gold_sets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the corrected review sheets and return the tickets to exclude from training."""
    desk = DeskContext(spark, data_dir, settings)
    validate_sheets(desk.reviewed, desk.labels)
    return aggregate_gold_tickets(desk.gold)


def evaluate_prompts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each prompt version's cached labels on each gold set, write its errors and log the run."""
    desk = DeskContext(spark, data_dir, settings, output_dir)
    _require_gold(desk)
    return _write_evaluation_reports(
        desk,
        materialise(_get_predictions(desk).drop("channel", "agent_notes")),
        desk.report("label_errors"),
    )


def trial_prompt(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model: Model | None = None,
) -> DataFrame:
    """Score one prompt version and the bot on a single gold set, labelling only uncached tickets to limit cost.

    Only ``settings.gold_set`` is labelled and reported. Misclassifications are written and the run is logged.
    """
    desk = DeskContext(spark, data_dir, settings, output_dir)
    return evaluation.prompt_scores(_run_prompt_trial(desk, model), desk.labels)


def tune_prompt_on_dev(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model: Model | None = None,
) -> DataFrame:
    """Run ``trial_prompt`` and return each gold row with its prediction and the frequency rank of its error type."""
    desk = DeskContext(spark, data_dir, settings, output_dir)
    predictions = _run_prompt_trial(desk, model)
    # Both are safe to broadcast: they have at most one row per label pair.
    confusion_ranks = evaluation.rank_confusions(
        evaluation.filter_misclassified(predictions)
    ).select("gold_label", "llm", "place")
    scores = evaluation.prompt_scores(predictions, desk.labels).select(
        "gold_set", "llm_accuracy", "bot_accuracy"
    )
    ranked = predictions.join(
        F.broadcast(confusion_ranks), ["gold_label", "llm"], "left"
    ).join(F.broadcast(scores), "gold_set")
    rank = F.col("place").alias("mistake_rank")
    return ranked.select(
        "ticket_id",
        "gold_label",
        "llm",
        "from_cache",
        rank,
        "llm_accuracy",
        "bot_accuracy",
    )


def label_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the gold tickets that each prompt version misclassified."""
    return evaluation.filter_misclassified(
        _get_predictions(DeskContext(spark, data_dir, settings))
    )


def top_confusions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each prompt version's most common misclassifications to guide prompt tuning."""
    return evaluation.top_confusions(
        label_errors(spark, data_dir, settings), settings.top_mistakes
    )


def accuracy_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute 95% confidence intervals for the accuracy of each prompt version and of the bot."""
    desk = DeskContext(spark, data_dir, settings)
    return evaluation.accuracy_intervals(desk.gold, _get_predictions(desk))


def category_precision_recall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute per-category precision and recall for each prompt version."""
    desk = DeskContext(spark, data_dir, settings)
    return evaluation.precision_recall(_get_predictions(desk), desk.labels)


def prompt_version_shift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report label transitions between prompt versions for tickets labelled by both."""
    return evaluation.label_transitions(
        DeskContext(spark, data_dir, settings).label_cache
    )


def note_rule_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how often the note rules suggest a label, and how often it had to be corrected."""
    desk = DeskContext(spark, data_dir, settings)
    return evaluation.note_rule_quality(desk.gold, desk.note_rules)


def note_label_cross_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-check all model labels against the closing notes, including tickets outside the gold sets."""
    desk = DeskContext(spark, data_dir, settings)
    return evaluation.note_cross_check(
        desk.kept.join(desk.valid_labels, "ticket_id"), desk.note_rules
    )


def _require_gold(desk: DeskContext) -> None:
    if desk.gold.isEmpty():
        raise InputError(
            "No hand-checked row has a valid gold_label; fill in a review sheet first."
        )


def _run_prompt_trial(desk: DeskContext, model: Model | None) -> DataFrame:
    """Label the selected gold set, write reports and return predictions. Deduplicates tickets using ``min(text)``."""
    version = desk.settings.prompt_version
    gold_set = desk.settings.gold_set
    gold = desk.gold.filter(F.col("gold_set") == gold_set).drop(
        "channel", "agent_notes"
    )
    if gold.isEmpty():
        raise InputError(
            f"No row of the {gold_set} set has a valid gold_label; fill in its review sheet first."
        )
    messages = materialise(
        desk.with_text(gold).groupBy("ticket_id").agg(F.min("text").alias("text"))
    )
    cache_entries = desk.label_cache.join(messages, "ticket_id", "left_semi")
    labels = fetch_and_store_labels(
        desk, messages.withColumn("ingest_seq", F.lit(0)), cache_entries, model
    )
    trial_labels = materialise(
        mark_cache_hits(
            labels.join(messages, "ticket_id", "left_semi"), cache_entries, version
        )
    )
    labelled = join_lookup(gold, trial_labels, ["ticket_id"]).withColumnRenamed(
        "label", "llm"
    )
    predictions = materialise(
        labelled.withColumns(
            {"prompt_version": F.lit(version), "uncached": F.lit(False)}
        )
    )
    _write_evaluation_reports(
        desk,
        predictions,
        desk.report("trial_errors/" + quote(f"{version}-{gold_set}", safe="")),
    )
    return predictions


def _write_evaluation_reports(
    desk: DeskContext, predictions: DataFrame, errors_path: str
) -> DataFrame:
    """Overwrite the error and top-confusion reports, append the scores to the run log and return the scores."""
    scores = evaluation.prompt_scores(predictions, desk.labels)
    misclassified = evaluation.filter_misclassified(predictions)
    confusions = evaluation.top_confusions(misclassified, desk.settings.top_mistakes)
    key_columns = ("prompt_version", "gold_set")
    errors_writer = misclassified.write.partitionBy(*key_columns).option(
        "partitionOverwriteMode", "static"
    )
    log_entries = scores.withColumn("evaluated_at", F.current_timestamp())
    run_concurrently(
        desk.spark,
        partial(errors_writer.csv, errors_path, mode="overwrite", **CSV_OPTIONS),
        partial(
            announce, confusions, desk.report("top_confusions"), *key_columns, "place"
        ),
        partial(
            write_report,
            log_entries,
            desk.report("evaluation_log"),
            *key_columns,
            mode="append",
        ),
    )
    return scores


def _get_predictions(desk: DeskContext) -> DataFrame:
    return evaluation.prompt_predictions(desk.gold, desk.all_labels)


def _write_review_sheet(
    desk: DeskContext, sample: DataFrame, gold_set: str
) -> DataFrame:
    path = desk.output(f"review_{gold_set}.csv")
    if files.exists(desk.spark, path):
        raise InputError(
            f"{path} exists and may hold hand-checked labels; move it away to draw a new sheet."
        )
    sheet = materialise(build_review_sheet(sample, desk.note_rules))
    write_report(sheet, path, "ticket_id", mode="errorifexists")
    return sheet
