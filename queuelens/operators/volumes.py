"""Pre-aggregated ticket counts shared by all workload and routing reports, and their zero-filled rollups."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.lookups import explode_cases
from queuelens.functions.numbers import sum_if
from queuelens.scaling.bounds import coalesce_if_tiny
from queuelens.scaling.grids import fill_grid
from queuelens.sources.scratch import materialise

MONTHLY_DIMENSIONS = (
    "category",
    "true_category",
    "assigned_team",
    "agent_team",
    "true_owner",
)


def count_tickets(tickets: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate ``tickets``, ``known_tickets`` (non-null transfer count) and ``transfers`` by the given dimensions.

    Other operators take this result as ``counts``. Its size depends on the cardinality of the calendar and
    organisational dimensions, not on ticket volume. Every report accepts counts at a finer grain than it needs.
    """
    return tickets.groupBy(*dimensions).agg(
        F.count("*").alias("tickets"),
        F.count("transfers").alias("known_tickets"),
        F.sum("transfers").alias("transfers"),
    )


def materialise_counts(counts: DataFrame) -> DataFrame:
    """Materialise counts for reuse across reports."""
    return coalesce_if_tiny(materialise(counts))


def roll_up(counts: DataFrame, *dimensions: str) -> DataFrame:
    """Sum ``tickets`` by a subset of dimensions, dropping rows where any of them is null."""
    non_null_counts = counts.dropna(subset=list(dimensions))
    return non_null_counts.groupBy(*dimensions).agg(F.sum("tickets").alias("tickets"))


def compute_monthly_volumes(counts: DataFrame) -> DataFrame:
    """Count tickets per ``dimension``, month and ``value``, zero-filled within each dimension."""
    dimensions = explode_cases(
        {name: F.col(name) for name in MONTHLY_DIMENSIONS}, "dimension", "value"
    )
    monthly_counts = roll_up(
        counts.select("month", "tickets", dimensions), "dimension", "month", "value"
    )
    return fill_grid(
        monthly_counts, "month", "value", ["tickets"], within=["dimension"]
    )


def pivot_monthly_by_owner(counts: DataFrame, teams: Mapping[str, str]) -> DataFrame:
    """Pivot counts with a non-null owner to one row per month and one column per entry in ``teams``."""
    counts_with_owner = counts.filter(F.col("true_owner").isNotNull())
    return counts_with_owner.groupBy("month").agg(
        *(
            sum_if(F.col("true_owner") == team, "tickets").alias(column)
            for column, team in teams.items()
        )
    )


def compute_daily_backlog(tickets: DataFrame) -> DataFrame:
    """Count each queue's ``opened`` and ``open_at_end`` tickets for every day with new tickets in any queue.

    Each ticket emits +1 on its open date and -1 on its close date. The backlog is a running sum of the daily
    deltas, which avoids exploding tickets into one row per open day.
    """
    created_date = F.to_date("created_at")
    resolved_date = F.to_date("resolved_at")

    def event(day, opened: int, delta: int):
        return F.struct(
            day.alias("day"),
            F.lit(opened).alias("opened"),
            F.lit(delta).alias("change"),
        )

    close_date = F.when(resolved_date < created_date, created_date).otherwise(
        resolved_date
    )
    daily_totals = (
        tickets.select(
            "assigned_team",
            F.inline(F.array(event(created_date, 1, 1), event(close_date, 0, -1))),
        )
        .filter(F.col("day").isNotNull())
        .groupBy("day", "assigned_team")
        .agg(F.sum("opened").alias("opened"), F.sum("change").alias("change"))
    )
    return (
        fill_grid(daily_totals, "day", "assigned_team", ["opened", "change"])
        .withColumn(
            "open_at_end",
            F.sum("change").over(Window.partitionBy("assigned_team").orderBy("day")),
        )
        .withColumn("opened_anywhere", F.sum("opened").over(Window.partitionBy("day")))
        .filter(F.col("assigned_team").isNotNull() & (F.col("opened_anywhere") > 0))
        .select("day", "assigned_team", "opened", "open_at_end")
    )
