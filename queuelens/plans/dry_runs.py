"""Offline, zero-cost dry runs of the labelling jobs, using the note rules in place of a language model.

Each run writes to a new directory so keyword predictions never contaminate the real label cache.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from queuelens.labelling.models import KeywordModel
from queuelens.plans import accuracy, labels, triage
from queuelens.settings import DEFAULTS, Settings
from queuelens.sources.tables import Tables

_NEXT_PROMPT = Settings(prompt_version="v4")


def label_with_cache_dry_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label every ticket from the cache, falling back to keyword matching on cache misses."""
    return _dry_run(labels.label_with_cache, spark, data_dir, settings)


def distil_from_sample_dry_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Categorise every ticket from a sample whose uncached tickets are labelled by keyword."""
    return _dry_run(triage.distil_from_sample, spark, data_dir, settings)


def cold_start_triage_dry_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute team load from a cold start, using only a sample labelled by keyword."""
    return _dry_run(triage.cold_start_triage, spark, data_dir, settings)


def trial_prompt_dry_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the configured prompt on one gold set, labelling its uncached tickets by keyword."""
    return _dry_run(accuracy.trial_prompt, spark, data_dir, settings)


def tune_prompt_on_dev_dry_run(
    spark: SparkSession, data_dir: str, settings: Settings = _NEXT_PROMPT
) -> DataFrame:
    """Return row-level results for the next prompt version, labelling its uncached tickets by keyword."""
    return _dry_run(accuracy.tune_prompt_on_dev, spark, data_dir, settings)


def _dry_run(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
) -> DataFrame:
    no_delay_settings = replace(settings, pause_seconds=0, backoff_seconds=0)
    return job(
        spark,
        data_dir,
        settings=no_delay_settings,
        model=KeywordModel(Tables(spark, data_dir).note_rules),
    )
