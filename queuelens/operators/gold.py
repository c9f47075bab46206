"""Validate and aggregate gold rows: manually reviewed rows with a valid label. Duplicate rows are each counted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.errors import InputError
from queuelens.policy import GOLD_SETS
from queuelens.scaling.bounds import collect_bounded


def validate_sheets(reviewed: DataFrame, labels: Sequence[str]) -> None:
    """Raise ``InputError`` if the dev or test sheet has rows but no valid label. Missing sheets are allowed."""
    valid_count = F.count_if(F.col("gold_label").isin(*labels)).alias("valid")
    sheets = (
        reviewed.filter(F.col("gold_set").isin(*GOLD_SETS))
        .groupBy("gold_set")
        .agg(valid_count)
    )
    invalid_sets = sorted(
        sheet.gold_set
        for sheet in collect_bounded(sheets, "gold sets")
        if not sheet.valid
    )
    if invalid_sets:
        raise InputError(
            f"No valid gold_label in the {' and '.join(invalid_sets)} set; use one of: {'; '.join(labels)}"
        )


def aggregate_gold_tickets(gold: DataFrame) -> DataFrame:
    """Return one row per gold ticket with its label (null if its rows disagree) and set membership flags.

    A ticket in both the dev and test sets indicates data leakage.
    """
    unanimous_label = F.when(
        F.min("gold_label") == F.max("gold_label"), F.min("gold_label")
    )
    return gold.groupBy("ticket_id").agg(
        unanimous_label.alias("gold_label"),
        F.count("*").alias("gold_rows"),
        *(
            F.bool_or(F.col("gold_set") == name).alias(f"in_{name}")
            for name in GOLD_SETS
        ),
    )
