"""Read multi-line CSV (RFC 4180) input tables with Spark's CSV source. Each file is read by a single task."""

import csv
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.scaling.bounds import collect_bounded, is_broadcastable
from queuelens.scaling.joins import join_lookup
from queuelens.sources.schemas import SEQUENCE_COLUMNS, Schema, require_columns
from queuelens.sources.scratch import materialise

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_FILE_PATH_COLUMN = "_metadata.file_path"


def read_csv_table(
    spark: SparkSession, path: str, schema: Schema, required_cols: Iterable[str]
) -> DataFrame:
    """Read a CSV file or directory by header name, casting columns in ``schema`` and leaving the rest as strings.

    Missing required columns raise immediately. Missing sequence columns in ``schema`` are derived from record order,
    and other missing columns are null. A malformed record fails the job that reads it, reporting the file and record.
    """
    files_by_header = _group_files_by_header(spark, path) or {"": []}
    headers = [
        next(csv.reader([line.removeprefix(_BYTE_ORDER_MARK)]))
        for line in files_by_header
    ]
    for header in headers:
        require_columns([*header, *SEQUENCE_COLUMNS], required_cols, path)
    names = list(
        dict.fromkeys(
            [*schema, *(name for header in headers for name in header if name)]
        )
    )

    group_dfs = map(
        partial(_read_file_group, spark, path, names),
        headers,
        files_by_header,
        files_by_header.values(),
    )
    records_df = materialise(reduce(DataFrame.union, group_dfs))
    columns = {
        name: _cast_field(index, name, schema.get(name, "string"))
        for index, name in enumerate(names)
    }
    for name in SEQUENCE_COLUMNS:
        if name in schema and not all(name in header for header in headers):
            columns[name] = F.col("records_before") + F.col("record_no")
    typed_df = _number_records(records_df).select(
        *(column.alias(name) for name, column in columns.items())
    )
    # Materialise small tables such as the roster again so they get an accurate size estimate and can be broadcast.
    return materialise(typed_df) if is_broadcastable(records_df) else typed_df


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group files by header and line ending. Spark maps columns by position, so each group must be read separately."""
    lines_df = spark.read.schema("value string").text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    first_splits_df = lines_df.where(
        (F.col("_metadata.file_block_start") == 0) & ~F.col("value").isin("", "\r")
    )
    indexed_df = first_splits_df.select(
        F.col(_FILE_PATH_COLUMN).alias("file"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    headers_df = indexed_df.groupBy("file").agg(
        F.min_by("value", "place").alias("line")
    )
    return dict(
        sorted(
            collect_bounded(
                headers_df.groupBy("line").agg(F.collect_list("file")),
                "different headers",
            )
        )
    )


def _read_file_group(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    header: list[str],
    first_line: str,
    files: list[str],
) -> DataFrame:
    """Read the records in ``files``, ordering their ``fields`` to match ``names``."""
    positional_cols = [f"field_{index}" for index in range(len(header))]
    records_df = spark.read.csv(
        path,
        ", ".join(f"{name} string" for name in (*positional_cols, "malformed")),
        header=True,
        multiLine=True,
        escape='"',
        # Set the line ending explicitly; with auto-detection, Spark also rewrites line breaks inside fields.
        lineSep="\r\n" if first_line.endswith("\r") else "\n",
        columnNameOfCorruptRecord="malformed",
        recursiveFileLookup=True,
    )
    fields = (
        positional_cols[header.index(name)] if name in header else F.lit(None)
        for name in names
    )
    return records_df.where(F.col(_FILE_PATH_COLUMN).isin(files)).select(
        F.col(_FILE_PATH_COLUMN).alias("file"),
        F.monotonically_increasing_id().alias("place"),
        F.array(*fields).alias("fields"),
        F.isnotnull("malformed").alias("malformed"),
    )


def _number_records(records_df: DataFrame) -> DataFrame:
    """Add ``record_no`` and each file's ``records_before`` offset in path order. The window has one row per file."""
    sizes_df = records_df.groupBy("file").agg(
        F.count("*").alias("size"), F.min("place").alias("start")
    )
    records_before = F.sum("size").over(Window.orderBy("file")) - F.col("size")
    offsets_df = materialise(
        sizes_df.select("file", "start", records_before.alias("records_before"))
    )
    joined_df = join_lookup(records_df, offsets_df, ["file"], spread_by="place")
    return joined_df.withColumn("record_no", F.col("place") - F.col("start") + 1)


def _cast_field(index: int, name: str, data_type: str) -> Column:
    text = F.when(
        F.col("malformed"), _raise_record_error("not as many fields as the header")
    ).otherwise(F.col("fields")[index])
    if data_type == "string":
        return text
    # Spreadsheets and pandas write integers as floats (2.0) when a column contains nulls.
    value = (
        F.regexp_replace(text, r"\.0$", "") if data_type.endswith("int") else text
    ).try_cast(data_type)
    return F.coalesce(
        value,
        F.when(
            text.isNotNull(), _raise_record_error(f"{name} is not a valid {data_type}")
        ),
    )


def _raise_record_error(message: str) -> Column:
    return F.raise_error(
        F.format_string("%s, record %d: %s", "file", "record_no", F.lit(message))
    )
