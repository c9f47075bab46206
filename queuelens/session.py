"""SparkSession setup and utilities. Jobs also accept any caller-provided session."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every Column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_CONFIG_LOCK = threading.RLock()

# Limit concurrency because each running step holds query plans, broadcasts and threads on the driver.
_MAX_CONCURRENT_STEPS = 3


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("queuelens").config(
        map={**_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


class MemoryTrimmer:
    """Reclaims driver memory left over from broadcasts and results that are no longer needed.

    Large, short-lived arrays make the JVM grow its heap, which then stays allocated even when mostly unused. Garbage
    collection shrinks the heap and lets Spark clean up state from finished jobs.
    """

    def __init__(self, spark: SparkSession):
        # Skip JVM trimming in local mode, where tasks share the driver's heap and need the space.
        self._runtime = (
            None if is_local(spark) else spark._jvm.java.lang.Runtime.getRuntime()
        )
        self._heap_bytes = 0

    def trim(self) -> None:
        """Free unused memory. After the first call, JVM garbage collection is triggered only if the heap has grown."""
        pa.default_memory_pool().release_unused()
        if self._runtime is not None and self._runtime.totalMemory() > self._heap_bytes:
            self._runtime.gc()
            self._heap_bytes = self._runtime.totalMemory()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in a bounded thread pool to improve cluster utilisation, and return their results."""
    trimmer = MemoryTrimmer(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        for _ in as_completed(futures):
            trimmer.trim()
    return [future.result() for future in futures]


@contextmanager
def unless_configured(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``options`` that are not already set on the session."""
    with _CONFIG_LOCK:
        unset_keys = [key for key in options if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, options[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
