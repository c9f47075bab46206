"""Pipeline stages persisted as Parquet. Downstream jobs only read a stage once its write has completed."""

import random

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from queuelens.errors import InputError
from queuelens.sources import files

# IDs, timestamps, durations and free text rarely repeat, so Parquet would build dictionaries only to discard them.
_HIGH_CARDINALITY_COLUMNS = (
    *("ingest_seq", "ticket_id", "customer_id", "order_id"),
    *(
        "created_at",
        "first_response_at",
        "resolved_at",
        "handle_hours",
        "resolution_hours",
    ),
    *("customer_message", "agent_notes"),
)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return read_stage(df.sparkSession, path, df.schema)


def write_stage(tickets: DataFrame, path: str) -> DataFrame:
    """Overwrite the stage at ``path`` with tickets partitioned by month and read it back."""
    build_monthly_writer(tickets).parquet(path, mode="overwrite")
    return read_stage(tickets.sparkSession, path, tickets.schema)


def read_stage(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a stage, raising ``InputError`` if it is missing or partially written."""
    if not files.is_write_complete(spark, path):
        raise InputError(
            f"{path} is missing or half-written; run the job that writes it first."
        )
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.to(schema.toNullable())


def build_monthly_writer(tickets: DataFrame) -> DataFrameWriter:
    """Build a writer partitioned by month. Rows are not repartitioned, so no task has to write a whole month."""
    encoding_options = {
        f"parquet.enable.dictionary#{column}": False
        for column in _HIGH_CARDINALITY_COLUMNS
    }
    return tickets.write.partitionBy("month").options(
        partitionOverwriteMode="static", **encoding_options
    )


def append(writer: DataFrameWriter, path: str) -> None:
    """Append Parquet files to a table without modifying its existing files.

    Each append uses its own attempt ID. Otherwise Hadoop's committer would also commit task output
    left by a killed job with the same attempt ID, duplicating those rows.
    """
    attempt_id = random.SystemRandom().randrange(1, 2**31)
    writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
        path, mode="append"
    )
