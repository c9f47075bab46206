"""Tests for plan properties that keep jobs efficient at scale: few scans, column pruning and predicate pushdown."""

import re
from types import SimpleNamespace

import pytest

from queuelens.errors import InputError
from queuelens.plans.catalog import JOBS
from queuelens.sources import files
from queuelens.sources.scratch import (
    materialise,
    release,
    scratch_scope,
    get_shared_folder,
)
from queuelens.sources.stages import write_table
from tests.support import get_physical_plan

SINGLE_PASS_REPORTS = [
    "team_load",
    "ownership_sensitivity",
    "hire_allocation",
    "misroute_by_queue",
    "daily_open_backlog",
    "sla_breach_rates",
]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("name", SINGLE_PASS_REPORTS)
def test_report_scans_tickets_once_prunes_text_columns_and_avoids_shuffle_by_agent(
    spark, small_desk, name
):
    plan = get_physical_plan(JOBS[name](spark, small_desk))

    (scan,) = re.findall(r"PushedFilters: .*\nReadSchema: struct<ingest_seq.*", plan)
    assert "GreaterThanOrEqual(created_at" in scan
    assert "customer_message" not in scan and "agent_notes" not in scan
    assert not re.search(
        r"Input.*created_at.*\nArguments: hashpartitioning\(agent_id", plan
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in path
        for path in materialise(spark.range(3)).inputFiles()
    )


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_only_released_or_out_of_scope_scratch_tables_are_deleted(spark, tmp_path):
    def exists(df) -> bool:
        return files.exists(spark, df.inputFiles()[0])

    external_df = write_table(spark.range(3), str(tmp_path))
    retained_df = materialise(external_df)
    released_df = materialise(external_df)
    with scratch_scope(spark):
        scoped_df = materialise(spark.range(3))
    release(external_df, released_df, retained_df.select("id"))
    assert [
        exists(df) for df in (external_df, retained_df, released_df, scoped_df)
    ] == [True, True, False, False]
