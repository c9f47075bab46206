"""Triage pipeline from the raw export to team load, in three stages: clean, categorise and analyse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.labelling.models import Model
from queuelens.learning.classifier import label_tickets, train_classifier
from queuelens.operators import cleaning, routing, volumes, workload
from queuelens.operators.evaluation import classifier_scores
from queuelens.operators.ownership import filter_valid_labels
from queuelens.operators.quality import cleaning_counters
from queuelens.operators.sampling import sample_tickets, exclude_tickets
from queuelens.plans.classification import training_tickets
from queuelens.plans.desk import CLASSIFIER, CLEAN_STAGE, LABELLED_STAGE, DeskContext
from queuelens.plans.labels import fetch_and_store_labels
from queuelens.plans.teams import write_comparable_loads, write_monthly_tables
from queuelens.session import run_concurrently
from queuelens.settings import DEFAULTS, Settings
from queuelens.sources import files, schemas
from queuelens.sources.reports import announce, write_matrix, write_report
from queuelens.sources.scratch import materialise
from queuelens.sources.stages import read_stage, write_stage
from queuelens.sources.tables import empty_table

_REPORT_DIMENSIONS = (
    "month",
    "channel",
    "category",
    "true_category",
    "assigned_team",
    "agent_team",
)


def triage_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean, categorise and analyse in one run, and return the team load.

    Each stage reads the previous stage's output and overwrites its own.
    """
    ctx = DeskContext(spark, data_dir, settings, output_dir)
    clean_df = write_clean_stage(ctx)
    labelled_df = _write_labelled_stage(ctx, clean_df, training_tickets(ctx, clean_df))
    return workload.team_load(write_reports(ctx, labelled_df), ctx.roster)


def cold_start_triage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model: Model | None = None,
) -> DataFrame:
    """Compute team load from unlabelled tickets: clean, label a sample with the LLM, train, classify and report.

    The input label cache is ignored. Labels saved to the output directory by an earlier run are reused.
    """
    ctx = DeskContext(spark, data_dir, settings, output_dir)
    clean_df = write_clean_stage(ctx)
    training_df = _build_labelled_sample(
        ctx, clean_df, empty_table(spark, schemas.LABEL_CACHE), model
    )
    load_df = workload.team_load(
        write_reports(ctx, _write_labelled_stage(ctx, clean_df, training_df)),
        ctx.roster,
    )
    counts = {
        "cached_labels": ctx.store.cached(settings.prompt_version).count(),
        "trained_on": training_df.count(),
    }
    return load_df.withColumns(
        {name: F.lit(count).cast("bigint") for name, count in counts.items()}
    )


def clean_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Filter and deduplicate tickets, correct timestamps, add service and roster fields, and write the clean stage."""
    return write_clean_stage(DeskContext(spark, data_dir, settings, output_dir))


def categorise_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Categorise every ticket in the clean stage using a classifier trained on the cached labels."""
    ctx = DeskContext(spark, data_dir, settings, output_dir)
    clean_df = get_or_create_clean_stage(ctx)
    labelled_df = _write_labelled_stage(ctx, clean_df, training_tickets(ctx, clean_df))
    return labelled_df.select("ticket_id", "true_category", "label_source")


def distil_from_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model: Model | None = None,
) -> DataFrame:
    """Label a fixed-size sample with the LLM, then categorise the remaining tickets with a classifier trained on it.

    Sampled tickets without a valid label are dropped from the training set and are not replaced.
    """
    ctx = DeskContext(spark, data_dir, settings, output_dir)
    clean_df = get_or_create_clean_stage(ctx)
    labelled_df = _write_labelled_stage(
        ctx, clean_df, _build_labelled_sample(ctx, clean_df, ctx.label_cache, model)
    )
    return labelled_df.select("ticket_id", "true_category", "label_source")


def analyse_workload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all workload and routing reports from the labelled stage, and return the headline metrics.

    If the labelled stage does not exist yet, it is built from the cached labels and the bot's tags.
    """
    ctx = DeskContext(spark, data_dir, settings, output_dir)
    path = ctx.output(LABELLED_STAGE)
    if files.exists(spark, path):
        labelled_df = read_stage(spark, path)
    else:
        tickets_df = ctx.tickets_with(*_REPORT_DIMENSIONS)
        labelled_df = write_stage(
            tickets_df.select("ticket_id", "transfers", *_REPORT_DIMENSIONS), path
        )
    return routing.headline_metrics(write_reports(ctx, labelled_df), settings)


def write_clean_stage(ctx: DeskContext) -> DataFrame:
    """Validate the inputs, write the clean stage, report the cleaning counters and return the written stage."""
    raw_df = ctx.read_checked(
        "tickets", schemas.TICKETS, schemas.REQUIRED_TICKET_COLUMNS
    )
    roster_df = ctx.read_checked("agents", schemas.AGENTS)
    clean_df = cleaning.enrich_tickets(
        cleaning.filter_and_deduplicate_tickets(raw_df, ctx.settings),
        roster_df,
        ctx.channels,
        ctx.settings,
    )
    stage_df = write_stage(clean_df, ctx.output(CLEAN_STAGE))
    announce(
        cleaning_counters(raw_df, stage_df, ctx.settings), ctx.report("cleaning_audit")
    )
    return stage_df


def get_or_create_clean_stage(ctx: DeskContext) -> DataFrame:
    """Return the clean stage, writing it first if it is missing or incomplete."""
    path = ctx.output(CLEAN_STAGE)
    return (
        read_stage(ctx.spark, path)
        if files.is_write_complete(ctx.spark, path)
        else write_clean_stage(ctx)
    )


def write_reports(ctx: DeskContext, labelled_df: DataFrame) -> DataFrame:
    """Aggregate the labelled stage in one pass, write all reports from the resulting counts and return the counts."""
    settings, roster_df = ctx.settings, ctx.roster
    counts_df = volumes.materialise_counts(
        ctx.with_owner(volumes.count_tickets(labelled_df, *_REPORT_DIMENSIONS))
    )

    def write_team_load() -> None:
        write_report(
            workload.team_load(counts_df, roster_df), ctx.report("team_load"), "team"
        )

    def write_recent_load() -> None:
        recent_df = workload.recent_load(
            workload.recent_totals(counts_df, roster_df, settings)
        )
        write_report(recent_df, ctx.report("recent_team_load"), "team")

    def write_sensitivity() -> None:
        sensitivity_df = workload.ownership_sensitivity(
            counts_df, roster_df, ctx.categories, ctx.channels, settings
        )
        write_report(
            sensitivity_df,
            ctx.report("findings/ownership_sensitivity"),
            "scenario",
            "team",
        )

    def write_headline() -> None:
        announce(
            routing.headline_metrics(counts_df, settings),
            ctx.report("findings/headline"),
        )

    def write_shares(name: str, dimension: str) -> None:
        write_report(
            routing.queue_shares(counts_df, dimension, settings),
            ctx.report(name),
            F.desc("tickets"),
            dimension,
        )

    run_concurrently(
        ctx.spark,
        write_team_load,
        write_recent_load,
        write_sensitivity,
        write_headline,
        partial(write_shares, "queue_by_true_category", "true_category"),
        partial(write_shares, "queue_by_resolver", "agent_team"),
        partial(
            write_matrix,
            counts_df,
            ctx.report("tag_crosstab"),
            "category",
            "true_category",
        ),
        partial(write_comparable_loads, ctx, counts_df),
        partial(write_monthly_tables, ctx, counts_df),
    )
    return counts_df


def _build_labelled_sample(
    ctx: DeskContext, clean_df: DataFrame, cache_df: DataFrame, model: Model | None
) -> DataFrame:
    candidates_df = exclude_tickets(
        clean_df.select("ingest_seq", "ticket_id", "customer_message"), ctx.gold
    )
    sample_df = materialise(
        ctx.with_text(
            sample_tickets(
                candidates_df, ctx.settings.training_size, ctx.settings.training_seed
            )
        )
    )
    labels_df = fetch_and_store_labels(
        ctx, sample_df, cache_df.join(sample_df, "ticket_id", "left_semi"), model
    )
    return materialise(
        sample_df.join(filter_valid_labels(labels_df, ctx.labels), "ticket_id")
    )


def _write_labelled_stage(
    ctx: DeskContext, clean_df: DataFrame, training_df: DataFrame
) -> DataFrame:
    classifier = train_classifier(training_df, ctx.settings)
    scores_df = classifier_scores(classifier.predict(ctx.gold))
    labelled_df, *_ = run_concurrently(
        ctx.spark,
        partial(
            write_stage,
            label_tickets(clean_df, classifier, training_df),
            ctx.output(LABELLED_STAGE),
        ),
        partial(classifier.save, ctx.output(CLASSIFIER)),
        partial(announce, scores_df, ctx.report("classifier_accuracy"), "gold_set"),
    )
    return labelled_df
