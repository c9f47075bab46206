"""Exact medians of groups too large for Spark's ``median``, which holds a group's values in memory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.scaling.joins import join_lookup
from queuelens.sources.scratch import materialise

_SKETCH_ACCURACY = 100_000
_QUANTILE_MARGIN = 5 / _SKETCH_ACCURACY


def compute_exact_medians(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median as ``output_col`` for each key with a non-null value, including the null key.

    A quantile sketch first bounds the median with a margin of five times its guaranteed rank error.
    Clamping values to these bounds preserves the median and leaves only about one distinct value in
    ten thousand to shuffle and rank. ``df`` is scanned twice, so pass a materialised DataFrame.
    """
    values_df = df.filter(F.col(value_col).isNotNull()).select(
        F.struct(key).alias("group"), value_col
    )
    bounds = F.percentile_approx(
        value_col, [0.5 - _QUANTILE_MARGIN, 0.5 + _QUANTILE_MARGIN], _SKETCH_ACCURACY
    )
    bounds_df = materialise(values_df.groupBy("group").agg(bounds.alias("bracket")))
    clamped = F.least(F.greatest(value_col, F.col("bracket")[0]), F.col("bracket")[1])
    value_counts_df = (
        join_lookup(values_df, bounds_df, ["group"], spread_by=value_col)
        .groupBy("group", clamped.alias("value"))
        .agg(F.count("*").alias("times"))
    )
    group_window = Window.partitionBy("group")
    cumulative_df = value_counts_df.withColumns(
        {
            "through": F.sum("times").over(group_window.orderBy("value")),
            "size": F.sum("times").over(group_window),
        }
    )
    is_middle_value = F.col("size").between(
        2 * (F.col("through") - F.col("times")), 2 * F.col("through")
    )
    medians_df = (
        cumulative_df.filter(is_middle_value)
        .groupBy("group")
        .agg(F.avg("value").alias(output_col))
    )
    return medians_df.select(F.col("group")[key].alias(key), output_col)
