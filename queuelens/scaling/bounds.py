"""Size limits and checks for broadcasting, collecting to the driver and single-task processing."""

from pyspark.sql import DataFrame, Row, Window, WindowSpec

from queuelens.errors import InputError

_MEBIBYTE = 1024 * 1024

BROADCAST_BYTES = 8 * _MEBIBYTE
SINGLE_TASK_BYTES = _MEBIBYTE
MIN_SPLIT_BYTES = 4 * _MEBIBYTE
MAX_COLLECT_ROWS = 10_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on file sizes and does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast, or False if its size is unknown."""
    return estimate_size_bytes(rows) <= BROADCAST_BYTES


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect a small DataFrame, such as a policy table, raising ``InputError`` if it exceeds ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise InputError(f"Expected at most {limit} {description}, but found more.")
    return collected


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by the unique ``key`` if the input is too small to use all cores for expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, key)
        if estimate_size_bytes(rows) < parallelism * MIN_SPLIT_BYTES
        else rows
    )


def coalesce_if_tiny(counts_df: DataFrame) -> DataFrame:
    """Coalesce a tiny materialised aggregate to one partition to avoid shuffles in downstream reports."""
    return (
        counts_df.coalesce(1)
        if estimate_size_bytes(counts_df) <= SINGLE_TASK_BYTES
        else counts_df
    )


def global_window() -> WindowSpec:
    """Return an unpartitioned window for aggregates keyed by team, category or calendar period.

    These aggregates do not grow with ticket volume, and the window avoids a second scan of the tickets.
    """
    return Window.partitionBy()
