"""Derive each ticket's true category and owning team."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.functions.lookups import owning_team
from queuelens.policy import Category, Channel


def get_labels_for_version(cache: DataFrame, prompt_version: str) -> DataFrame:
    """Return each ticket's cached ``label`` for a prompt version, including invalid labels."""
    return cache.filter(F.col("prompt_version") == prompt_version).select(
        "ticket_id", "label"
    )


def filter_valid_labels(
    labelled: DataFrame, labels: Sequence[str], column: str = "label"
) -> DataFrame:
    """Keep rows whose label exactly matches a taxonomy label."""
    return labelled.filter(F.col(column).isin(*labels))


def add_true_category(tickets: DataFrame, valid_labels: DataFrame) -> DataFrame:
    """Add ``true_category`` from the LLM label, falling back to the bot's tag."""
    llm_categories = valid_labels.withColumnRenamed("label", "true_category")
    joined = tickets.join(llm_categories, "ticket_id", "left")
    return joined.withColumn("true_category", F.coalesce("true_category", "category"))


def add_true_owner(
    df: DataFrame,
    categories: Sequence[Category],
    channels: Sequence[Channel],
    required: bool = False,
) -> DataFrame:
    """Add ``true_owner`` to tickets or ticket counts, based on ``true_category`` and ``channel``.

    If the policy defines no owner, the value is null, or evaluation raises an error when ``required`` is set.
    """
    owner = owning_team("true_category", categories, channels)
    if required:
        error_message = F.format_string(
            "No team owns %s tickets on the channel %s", "true_category", "channel"
        )
        owner = F.coalesce(owner, F.raise_error(error_message))
    return df.withColumn("true_owner", owner)


def add_suggested_team(
    tickets: DataFrame, categories: Sequence[Category], channels: Sequence[Channel]
) -> DataFrame:
    """Add ``suggested_team``: the owner of the ticket's predicted category."""
    return tickets.withColumn(
        "suggested_team", owning_team("predicted_category", categories, channels)
    )
