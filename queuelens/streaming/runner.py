"""Helpers for reading tables as streams and running checkpointed streaming queries."""

from collections.abc import Callable, Iterable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from queuelens.errors import InputError
from queuelens.session import unless_configured
from queuelens.settings import DEFAULTS, Settings
from queuelens.sources import files
from queuelens.sources.schemas import Schema, validate_schema, to_ddl
from queuelens.sources.scratch import scratch_scope
from queuelens.streaming.arrivals import OUT_OF_ORDER

BatchHandler = Callable[[DataFrame, int], None]

# State grows with the number of tickets, so store it off-heap in RocksDB and use changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: Schema,
    settings: Settings = DEFAULTS,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Stream a table's Parquet files as they arrive, oldest first. The folder may initially be empty."""
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise InputError(f"A stream follows Parquet files, but there is no {path}")
    if spark.read.schema(to_ddl(schema)).parquet(path).inputFiles():
        validate_schema(spark.read.parquet(path), schema, required or schema, path)
    reader = spark.readStream.schema(to_ddl(schema)).option("maxFileAge", _MAX_FILE_AGE)
    if settings.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", settings.files_per_batch)
    # Use a glob, because the file source rejects a literal path to a single-file table.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def run_stream(
    stream: DataFrame,
    handle_batch: BatchHandler,
    checkpoint: str,
    settings: Settings = DEFAULTS,
) -> None:
    """Process all data added since the checkpoint and return, or keep polling if ``poll_seconds`` is set.

    On restart, the in-flight micro-batch is replayed with the same rows and batch ID. Scratch tables are deleted
    at the end of the micro-batch that created them.
    """

    def handle_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            handle_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    if settings.poll_seconds:
        writer = writer.trigger(processingTime=f"{settings.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with unless_configured(stream.sparkSession, _STATE_STORE_CONFIG):
        query = writer.foreachBatch(handle_batch_with_cleanup).start()
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if OUT_OF_ORDER not in str(error):
            raise
        raise InputError(
            f"A ticket {OUT_OF_ORDER}. Files are read by modification time, which must follow ingest_seq. "
            "Start again in a new output folder with files_per_batch=0, which reads all present files at once."
        ) from error
    finally:
        query.stop()
