"""Quoting for column names from exported data, which may contain dots, spaces or backticks."""

from pyspark.sql import DataFrame


def quoted_columns(df: DataFrame) -> list[str]:
    """Return the column names, in order, as backtick-quoted SQL identifiers."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]
