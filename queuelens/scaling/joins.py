"""Salted joins for skewed keys.

The salt is a hash of ``spread_by``, a column that varies within a join key. Each row on the other side is replicated
only for the salts that occur with its key: once or twice for a typical key, thousands of times for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.scaling.bounds import is_broadcastable
from queuelens.sources.scratch import materialise

_NUM_SALT_BUCKETS = 4096


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = None,
) -> DataFrame:
    """Left-join a lookup table with unique keys, using a broadcast join if it is small and a salted join otherwise.

    The salted join scans ``df`` twice. Omit ``spread_by`` if rows may be exact duplicates: ``df`` is then materialised
    with a generated row ID to salt on.
    """
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    if spread_by is None:
        indexed_df = materialise(
            df.withColumn("_copy", F.monotonically_increasing_id())
        )
        return join_lookup(indexed_df, lookup_df, keys, "_copy").drop("_copy")
    salted_df = _add_salt(df, spread_by)
    matched_lookup_df = (
        salted_df.groupBy(*keys).agg(_collect_salts()).join(lookup_df, list(keys))
    )
    return salted_df.join(
        _explode_salts(matched_lookup_df), [*keys, "_salt"], "left"
    ).drop("_salt")


def join_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    agg_expr: Column,
    output_col: str,
    spread_by: str,
) -> DataFrame:
    """Add each group's ``agg_expr`` to its rows as ``output_col``, dropping groups with a null key or aggregate.

    Uses a salted join because the equivalent window function would sort each group in a single task.
    """
    salted_df = _add_salt(df.dropna(subset=list(keys)), spread_by)
    groups_df = (
        salted_df.groupBy(*keys)
        .agg(agg_expr.alias(output_col), _collect_salts())
        .dropna(subset=output_col)
    )
    return salted_df.join(_explode_salts(groups_df), [*keys, "_salt"]).drop("_salt")


def _add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALT_BUCKETS)).cast("int")
    )


def _collect_salts() -> Column:
    return F.collect_set("_salt").alias("_salts")


def _explode_salts(groups_df: DataFrame) -> DataFrame:
    return groups_df.withColumn("_salt", F.explode("_salts")).drop("_salts")
