"""Training rows are packed compactly and stored so that each task reads them in small batches."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from queuelens.sources.scratch import bulky, materialise


def test_large_values_are_written_one_per_row_group(spark):
    value_col = (
        F.repeat(F.col("id").cast("string"), 2_000_000).cast("binary").alias("value")
    )
    materialised_df = materialise(
        bulky(spark.range(4, numPartitions=1).select(value_col), "value")
    )

    (path,) = materialised_df.inputFiles()
    assert pq.ParquetFile(path.removeprefix("file://")).num_row_groups == 4
    assert [
        row.value == str(i).encode() * 2_000_000
        for i, row in enumerate(materialised_df.collect())
    ] == [True] * 4
