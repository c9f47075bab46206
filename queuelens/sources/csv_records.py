"""Parse ticket exports (CSV, RFC 4180) by header name, tracking each record's position in its file.

Spark's CSV source maps columns by position across a directory, does not number records and discards their raw text.
Quarantining needs header mapping, record numbers and raw text, so exports are read as text and parsed with expressions.

A *record table* has the columns ``record_no`` (one-based, excluding the header and empty lines),
``header`` (the column names), ``record`` (the raw text) and ``fields`` (unquoted, null if empty).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.session import unless_configured

# Quoting can only begin at the start of a field; elsewhere a quote is literal, like the inch mark in `5" speaker`.
# All quantifiers are possessive, so fields of any length match without a backtracking stack.
_QUOTED = r'(?:"[^"]*+")*+'
_FIELD_IN_FILE = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+"
_FIELD = rf"({_QUOTED}[^,]*+),"
_BYTE_ORDER_MARK = "\\A\ufeff"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def split_records(files_df: DataFrame, text_col: str) -> DataFrame:
    """Parse the whole-file contents in ``text_col`` into a record table, preserving the other columns."""
    passthrough_cols = [name for name in files_df.columns if name != text_col]
    content = F.regexp_replace(text_col, _BYTE_ORDER_MARK, "")
    split_df = files_df.select(
        *passthrough_cols,
        F.regexp_extract_all(content, F.lit(_RECORD), 0).alias("records"),
    )
    records = F.transform(
        "records", lambda record, index: _parse_record(record, index.cast("bigint"))
    )
    with_header_df = split_df.withColumn("header", _fields(F.get("records", 0)))
    return with_header_df.select(*passthrough_cols, "header", F.inline(records)).filter(
        F.col("record_no") > 0
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into a record table with a source ``file`` column. Parsing needs no shuffle."""
    # Cap listing parallelism; by default, Spark launches one task per subdirectory.
    with unless_configured(
        spark, {_LISTING_TASKS: str(spark.sparkContext.defaultParallelism)}
    ):
        files_df = spark.read.schema("value string").text(
            path, wholetext=True, recursiveFileLookup=True
        )
    return split_records(
        files_df.select(F.col("_metadata.file_path").alias("file"), "value"), "value"
    )


def get_field(name: str) -> Column:
    """Return the field with header ``name`` from a record table, or null if it is empty or missing from the file."""
    return F.get("fields", F.array_position("header", name).cast("int") - 1)


def has_wrong_field_count() -> Column:
    """Return a predicate that is true when a record's field count differs from its header's."""
    return F.size("fields") != F.size("header")


def _parse_record(record: Column, record_no: Column) -> Column:
    """Parse a record into a struct. Always expand it with a generator so downstream filters do not parse it again."""
    return F.struct(
        record_no.alias("record_no"),
        record.alias("record"),
        _fields(record).alias("fields"),
    )


def _fields(record: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD), 1), _unquote
    )


def _unquote(raw: Column) -> Column:
    unescaped = F.replace(
        F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(raw.isin("", '""'), None)
        .when(raw.startswith('"') & raw.endswith('"'), unescaped)
        .otherwise(raw)
    )
