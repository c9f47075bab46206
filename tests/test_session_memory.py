"""The driver holds one compact model at a time and releases unused memory."""

import time
import tracemalloc
import weakref
from functools import partial
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from queuelens import Settings, session

TWO_ITERATION_SETTINGS = Settings(max_iterations=2)


@pytest.fixture(scope="module")
def training(spark):
    # Synthetic test messages.
    examples = [
        ("late parcel", "Delivery"),
        ("billed twice", "Billing"),
        ("lost parcel", "Delivery"),
    ] * 3
    rows = [(str(i), *example) for i, example in enumerate(examples)]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["ticket_id", "text", "label"])
    )


@pytest.mark.parametrize(
    "master, collections", [("yarn", [1, 1, 2, 2]), ("local[4]", [0, 0, 0, 0])]
)
def test_heap_growth_triggers_gc_except_in_local_mode(master, collections):
    spark = Mock(**{"sparkContext.master": master})
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    runtime.gc.side_effect = lambda: runtime.totalMemory.configure_mock(
        return_value=300
    )
    trimmer = session.MemoryTrimmer(spark)
    gc_counts = []
    for heap_size in (500, 300, 400, 280):
        runtime.totalMemory.return_value = heap_size
        trimmer.trim()
        gc_counts.append(runtime.gc.call_count)
    assert gc_counts == collections


def test_run_concurrently_limits_concurrency_and_trims_memory_after_each_step(
    spark, monkeypatch
):
    active_steps, concurrency_samples = set(), []

    def run_step(step_id):
        active_steps.add(step_id)
        time.sleep(0.2)
        concurrency_samples.append(len(active_steps))
        active_steps.remove(step_id)
        return step_id

    monkeypatch.setattr(session.MemoryTrimmer, "trim", mock_trim := Mock())
    assert session.run_concurrently(
        spark, *(partial(run_step, step_id) for step_id in range(9))
    ) == list(range(9))
    assert 1 < max(concurrency_samples) <= 3 and mock_trim.call_count == 9
