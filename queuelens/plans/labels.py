"""Jobs that request labels from a language model and maintain the label cache and usage ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.errors import InputError
from queuelens.functions.text import to_single_line
from queuelens.labelling.models import HostedModel, Model
from queuelens.labelling.requests import (
    summarise_backlog,
    build_requests,
    render_prompt,
)
from queuelens.labelling.runner import find_cache_misses, label_uncached_messages
from queuelens.operators import calls
from queuelens.operators.ownership import get_labels_for_version
from queuelens.operators.sampling import add_sample_rank
from queuelens.plans.desk import DeskContext
from queuelens.settings import DEFAULTS, Settings


def prepare_messages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ticket's preprocessed input text for the model and classifier, with a truncation flag."""
    desk = DeskContext(spark, data_dir, settings)
    is_truncated = F.length(to_single_line("customer_message")) > settings.message_chars
    return desk.with_text(desk.kept).select(
        "ticket_id", "text", is_truncated.alias("was_cut")
    )


def training_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select a deterministic sample of tickets to label for training, excluding gold tickets."""
    desk = DeskContext(spark, data_dir, settings)
    sample = desk.sample(
        settings.training_size, settings.training_seed, without=desk.gold
    )
    return add_sample_rank(sample, settings.training_seed).select(
        "ticket_id", "sample_rank", "customer_message"
    )


def label_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise cache coverage and the remaining labelling backlog per prompt version and month."""
    desk = DeskContext(spark, data_dir, settings)
    return summarise_backlog(
        desk.dated, desk.label_cache, list(desk.prompt_texts), desk.labels
    )


def label_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the requests for all uncached tickets without sending them."""
    desk = DeskContext(spark, data_dir, settings)
    system_prompt = F.lit(_build_system_prompt(desk)).alias("system_prompt")
    cache_misses = desk.with_text(desk.kept).join(
        desk.cached_labels, "ticket_id", "left_anti"
    )
    requests = build_requests(cache_misses, settings.tickets_per_request)
    return requests.select("request_no", "ticket_ids", system_prompt, "payload")


def label_with_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model: Model | None = None,
) -> DataFrame:
    """Label every ticket, calling ``model`` only for cache misses and resuming interrupted runs.

    ``from_cache`` indicates whether the label was in the input cache.
    """
    desk = DeskContext(spark, data_dir, settings, output_dir)
    labels = fetch_and_store_labels(
        desk, desk.with_text(desk.kept), desk.label_cache, model
    )
    labelled = desk.kept.select("ticket_id").join(labels, "ticket_id")
    return mark_cache_hits(labelled, desk.label_cache, settings.prompt_version)


def label_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run ``label_with_cache`` against the configured chat-completions endpoint."""
    if not (settings.model_url and settings.model_name):
        raise InputError("Set model_url and model_name to label with a hosted model.")
    return label_with_cache(spark, data_dir, output_dir, settings)


def decode_model_replies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the logged raw responses into one validated label per call and requested ticket."""
    desk = DeskContext(spark, data_dir, settings)
    return calls.decode_replies(
        desk.model_calls.dropDuplicates(["call_id"]), desk.labels
    )


def request_retry_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each request's attempt count and the cost of its unusable responses."""
    return calls.audit_retries(
        DeskContext(spark, data_dir, settings).model_calls, settings
    )


def merge_label_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the logged labels into the stored cache; ``action`` compares each entry with the input cache."""
    desk = DeskContext(spark, data_dir, settings, output_dir)
    desk.store.upsert(
        desk.label_cache, calls.latest_answers(desk.model_calls, desk.labels)
    )
    input_cache = desk.label_cache.withColumnRenamed("label", "given")
    action = (
        F.when(F.isnull("given"), "inserted")
        .when(F.col("given") != F.col("label"), "repaired")
        .otherwise("kept")
    )
    joined = desk.store.cached().join(
        input_cache, ["prompt_version", "ticket_id"], "left"
    )
    return joined.withColumn("action", action).drop("given")


def merge_usage_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge logged call usage into each prompt version's stored ledger without double-counting calls."""
    desk = DeskContext(spark, data_dir, settings, output_dir)
    desk.store.import_usage(desk.model_calls)
    return desk.store.write_ledger(desk.prompts)


def label_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each prompt version's cost per ticket and the projected monthly cost of labelling all tickets."""
    desk = DeskContext(spark, data_dir, settings)
    usage = calls.usage_per_call(desk.model_calls).distinct()
    return calls.labelling_cost(
        calls.build_usage_ledger(desk.prompts, usage), desk.dated, settings
    )


def fetch_and_store_labels(
    desk: DeskContext,
    messages: DataFrame,
    cache_entries: DataFrame,
    model: Model | None,
) -> DataFrame:
    """Fetch and store a label for each preprocessed message, and return the prompt version's stored labels.

    ``cache_entries`` are upserted first, so later runs need only the store. ``model`` defaults to the configured
    hosted model. If no model is available and a label is missing, raises ``InputError`` without saving anything.
    """
    settings = desk.settings
    store = desk.store
    system_prompt = _build_system_prompt(desk)
    cache_entries = cache_entries.filter(
        F.col("prompt_version") == settings.prompt_version
    )
    if model is None and settings.model_url:
        model = HostedModel(settings.model_url, settings.model_name)
    if model is None:
        available_labels = get_labels_for_version(
            store.merged_with(cache_entries), settings.prompt_version
        )
        if not find_cache_misses(
            messages, available_labels, desk.labels, settings
        ).isEmpty():
            raise InputError(
                "Some tickets have no cached label; pass a model, or set model_url and model_name."
            )
    store.upsert(cache_entries)
    if model is not None:
        label_uncached_messages(messages, model, system_prompt, store, settings)
    store.write_ledger(desk.prompts)
    return store.cached(settings.prompt_version)


def mark_cache_hits(
    labelled: DataFrame, cache: DataFrame, prompt_version: str
) -> DataFrame:
    """Add ``from_cache``, true if ``cache`` has the ticket's label for this version. Expects one row per ticket."""
    cached_tickets = get_labels_for_version(cache, prompt_version).select(
        "ticket_id", F.lit(True).alias("from_cache")
    )
    return labelled.join(cached_tickets, "ticket_id", "left").fillna(
        {"from_cache": False}
    )


def _build_system_prompt(desk: DeskContext) -> str:
    version = desk.settings.prompt_version
    if version not in desk.prompt_texts:
        raise InputError(
            f"There is no prompt {version}; the versions are {', '.join(sorted(desk.prompt_texts))}."
        )
    return render_prompt(desk.prompt_texts[version], desk.labels)
