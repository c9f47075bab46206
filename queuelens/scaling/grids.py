"""Zero-filling of missing key combinations in report grids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_grid(
    df: DataFrame,
    axis_col: str,
    series_col: str,
    count_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return a row for every combination of observed ``series_col`` and ``axis_col`` values, with missing counts as 0.

    ``df`` must have one row per key and is scanned once. Axis values are hashed into one bucket per shuffle partition,
    and each bucket is filled by a single task. Each ``within`` group is filled independently.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    axis_bucket = F.pmod(F.xxhash64(axis_col), F.lit(num_buckets)).cast("int")
    # Replicate the first row of each series so that the series is present in every bucket.
    is_first = (
        F.row_number().over(Window.partitionBy(*within, series_col).orderBy(axis_col))
        == 1
    )
    target_buckets = F.when(
        is_first, F.sequence(F.lit(0), F.lit(num_buckets - 1))
    ).otherwise(F.array(axis_bucket))
    bucketed_df = df.withColumn("strip", target_buckets).withColumn(
        "strip", F.explode("strip")
    )

    entries = F.collect_list(
        F.when(F.col("strip") == axis_bucket, F.struct(axis_col, F.struct(*count_cols)))
    )
    series_df = bucketed_df.groupBy(*within, series_col, "strip").agg(
        F.map_from_entries(entries).alias("points")
    )
    axis_values = F.collect_set(F.map_keys("points")).over(
        Window.partitionBy(*within, "strip")
    )
    grid_df = series_df.withColumn("observed", F.array_distinct(F.flatten(axis_values)))
    cell_counts = F.try_element_at("points", F.col(axis_col))
    return grid_df.withColumn(axis_col, F.explode("observed")).select(
        *within,
        axis_col,
        series_col,
        *(F.coalesce(cell_counts[name], F.lit(0)).alias(name) for name in count_cols)
    )
