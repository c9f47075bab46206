"""Order-dependent operations that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.sources.scratch import materialise


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``.

    Spark also applies the limit on the map side, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def add_row_index(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a zero-based global row index as ``output_col``. ``order_by`` must define a total order."""
    sorted_df = _sort_into_blocks(df, order_by)
    sizes_df = sorted_df.groupBy("_block").agg(
        F.count("*").alias("size"), F.min("_position").alias("start")
    )
    rows_before = F.sum("size").over(Window.orderBy("_block")) - F.col("size")
    offsets_df = sizes_df.select(
        "_block", (rows_before - F.col("start")).alias("_shift")
    )
    indexed_df = sorted_df.join(F.broadcast(offsets_df), "_block").withColumn(
        output_col, F.col("_position") + F.col("_shift")
    )
    return indexed_df.drop("_block", "_position", "_shift")


def add_previous_row(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a ``previous`` struct with the ``key`` and ``order_by`` columns of the key's preceding row, or null.

    Equivalent to ``lag`` per key, but lets a hot key span multiple partitions. The first row of each
    partition uses the last row of the preceding partition.
    """
    current_row = F.struct(key, *order_by)
    sorted_df = _sort_into_blocks(df, [key, *order_by])
    last_rows_df = sorted_df.groupBy("_block").agg(F.max(current_row).alias("last"))
    boundaries_df = last_rows_df.select(
        "_block", F.lag("last").over(Window.orderBy("_block")).alias("_carried")
    )
    previous_in_partition = F.lag(current_row).over(
        Window.partitionBy("_block").orderBy("_position")
    )
    previous_row = F.coalesce("_before", "_carried")
    return (
        sorted_df.withColumn("_before", previous_in_partition)
        .join(F.broadcast(boundaries_df), "_block")
        .withColumn("previous", F.when(previous_row[key] == F.col(key), previous_row))
        .drop("_block", "_position", "_before", "_carried")
    )


def _sort_into_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort into evenly sized range partitions (blocks), materialised to keep the sampled boundaries stable.

    There is at most one block per shuffle partition, so a table with one row per block can be broadcast.
    """
    position_cols = {
        "_block": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialise(df.orderBy(*order_by).withColumns(position_cols))
