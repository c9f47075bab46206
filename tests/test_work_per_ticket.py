"""Sampling, scoring and writing process every ticket, so they must avoid redundant work."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from queuelens.operators.sampling import sample_tickets
from queuelens.sources.stages import write_stage

# Synthetic test messages.
EDGE_CASE_MESSAGES = [
    "a",
    "é😀₹ é😀₹",
    "aaaaaaaaaaaa",
    "the the\u2003the the",
    "zzqq",
    "?!",
]


def test_sampling_sorts_by_precomputed_hashes(spark, capsys):
    sample_df = sample_tickets(
        spark.range(50).selectExpr("string(id) AS ticket_id"), 5, 42
    )
    sample_df.explain()
    (top_k_node,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if "TakeOrderedAndProject" in line
    )
    assert "md5" not in top_k_node and sample_df.columns == ["ticket_id"]


def test_write_stage_dictionary_encodes_categorical_columns_but_not_free_text(
    spark, tmp_path
):
    columns = "'2025-01' AS month", "'chat' AS channel", "'made up' AS customer_message"
    write_stage(spark.range(100, numPartitions=1).selectExpr(*columns), str(tmp_path))
    (path,) = tmp_path.glob("*/*.parquet")
    row_group = pq.read_metadata(path).row_group(0)
    assert [row_group.column(i).has_dictionary_page for i in range(2)] == [True, False]
