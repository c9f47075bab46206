"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.names import quoted_columns


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns. Unpack with ``row.*``."""
    return F.struct(*quoted_columns(df)).alias("row")


def text_digest(text: Column | str) -> Column:
    """Return the text's SHA-256 digest truncated to 128 bits, or null for null input."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(df: DataFrame, key_column: str, size: int, seed: int) -> DataFrame:
    """Sample the ``size`` rows whose unique keys hash lowest, prefiltering by hash to keep the sort small."""
    key_hash = F.shiftrightunsigned(F.xxhash64(key_column, F.lit(seed)), 1)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash <= fraction * 2.0**63)
        .orderBy(key_hash, key_column)
        .limit(size)
    )


def add_cumulative_offset(
    df: DataFrame,
    group_by: Sequence[str],
    amount: Column,
    key_columns: Sequence[str],
    seed: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive running sum (``offset``) and group sum (``total``) of ``amount``.

    Groups are defined by the ``group_by`` columns, which must be non-null. Rows are ordered by the low-cardinality
    ``order_by`` columns, then by a seeded hash of ``key_columns``. Each group is summed in hash-range buckets, so no
    task holds an entire group. The row order does not depend on the number of buckets.
    """
    bucket_bits = (4 * get_shuffle_partitions(df)).bit_length()
    hashed_df = df.withColumns(
        {"_draw": F.xxhash64(*key_columns, F.lit(seed)), "_amount": amount}
    )
    hashed_df = hashed_df.withColumn(
        "_stretch", F.shiftright("_draw", 64 - bucket_bits)
    )
    bucket_keys = [*group_by, *order_by, "_stretch"]

    def exclusive_running_sum(
        partition_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("_amount").over(window) - F.col("_amount")

    bucket_totals = hashed_df.groupBy(*bucket_keys).agg(
        F.sum("_amount").alias("_amount")
    )
    group_total = F.sum("_amount").over(Window.partitionBy(*group_by)).alias("total")
    bucket_offsets = bucket_totals.select(
        *bucket_keys,
        exclusive_running_sum(group_by, [*order_by, "_stretch"]).alias("_start"),
        group_total
    )
    offset = F.col("_start") + exclusive_running_sum(
        bucket_keys, ["_draw", *key_columns, "_amount"]
    )
    return hashed_df.join(bucket_offsets, bucket_keys).select(
        *df.columns, offset.alias("offset"), "total"
    )
