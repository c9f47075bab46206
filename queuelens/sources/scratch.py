"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from queuelens.errors import InputError
from queuelens.session import is_local
from queuelens.sources import files

_SCRATCH_NAME = f"queuelens-scratch-{uuid.uuid4().hex}"
_CREATION_LOCK = threading.Lock()
_TABLE_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE_PATHS: ContextVar[list[str]] = ContextVar("scratch_scope")

# By default, Parquet buffers 100 values before checking their size, and Spark reads thousands per batch.
_LARGE_VALUES_KEY = "queuelens.bulky"
_LARGE_VALUE_WRITE_OPTIONS = {
    "parquet.block.size": 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "compression": "none",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the ``SparkFiles`` root in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise InputError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{SparkFiles.getRootDirectory()}"


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique output path for a job whose caller did not specify one."""
    return f"{get_shared_folder(spark)}/queuelens-output-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the application's scratch folder, which is deleted on exit."""
    folder = f"{get_shared_folder(spark)}/{_SCRATCH_NAME}"
    with _CREATION_LOCK:
        if not files.exists(spark, folder):
            files.create_temporary_folder(spark, folder)
    path = f"{folder}/{uuid.uuid4().hex}"
    _SCOPE_PATHS.get([]).append(path)
    return path


def bulky(df: DataFrame, column: str) -> DataFrame:
    """Mark a column as holding multi-megabyte values, so ``materialise`` writes them to be read one at a time."""
    return df.withMetadata(column, {_LARGE_VALUES_KEY: True})


def materialise(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    The result survives executor loss, has truncated lineage, and has accurate size statistics that Spark
    uses to decide whether it can be broadcast.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    options = (
        _LARGE_VALUE_WRITE_OPTIONS
        if any(_LARGE_VALUES_KEY in field.metadata for field in df.schema)
        else {}
    )
    df.write.options(**options).parquet(path, partitionBy=list(partition_by))
    materialised_df = spark.read.schema(df.schema).parquet(path)
    _TABLE_PATHS[materialised_df] = path
    return materialised_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by ``materialise``. Other DataFrames are ignored."""
    for df in dfs:
        if path := _TABLE_PATHS.pop(df, None):
            files.remove_scratch_folder(df.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every scratch table that the current thread created inside the block."""
    created_paths: list[str] = []
    token = _SCOPE_PATHS.set(created_paths)
    try:
        yield
    finally:
        _SCOPE_PATHS.reset(token)
        for path in created_paths:
            files.remove_scratch_folder(spark, path)
