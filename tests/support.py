"""Shared test helpers for building small input tables and comparing results."""

import contextlib
import csv
import io
import itertools
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from queuelens.sources import schemas

TABLE_SCHEMAS = {
    "tickets": schemas.TICKETS,
    "agents": schemas.AGENTS,
    "ticket_exports": schemas.TICKET_EXPORTS,
    "shop_orders": schemas.SHOP_ORDERS,
    "products": schemas.PRODUCTS,
    "label_cache": schemas.LABEL_CACHE,
    "model_calls": schemas.MODEL_CALLS,
    "reviewed_labels": schemas.REVIEWED_LABELS,
    "categories": schemas.CATEGORIES,
    "channels": schemas.CHANNELS,
    "note_rules": schemas.NOTE_RULES,
    "prompts": schemas.PROMPTS,
}

_SEQUENCE = itertools.count(1)

parse_timestamp = datetime.fromisoformat


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def simulate_crash_at(target: object, name: str):
    """Return a context manager that patches the named function or method to raise ``SimulatedCrash``."""
    return mock.patch.object(target, name, side_effect=SimulatedCrash)


def submit_test_jobs(request, job: Callable[[str], object]) -> dict[str, Future]:
    """Run ``job(name)`` concurrently for all selected tests that use the calling fixture.

    On tiny tables, single-threaded query planning dominates, so this is much faster than one job per test.
    """
    dependent_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(job, name)
            for name in (test.callspec.params["name"] for test in dependent_tests)
        }


def make_ticket(
    ticket_id: str, created_at: str | None = "2025-03-10 10:00", **fields
) -> dict:
    """Build a raw ticket row with an increasing ``ingest_seq``. Timestamps are passed as ISO strings."""
    row = {
        "ingest_seq": next(_SEQUENCE),
        "ticket_id": ticket_id,
        "created_at": created_at,
        "channel": "chat",
    }
    return {
        name: parse_timestamp(value) if name.endswith("_at") and value else value
        for name, value in (row | fields).items()
    }


def make_assignment(
    agent_id: str,
    team: str | None,
    start: str | None = "2024-01-01",
    end: str | None = None,
) -> dict:
    """Build a roster row with an increasing ``roster_seq``."""
    date_range = {
        "from_date": start and parse_timestamp(start),
        "to_date": end and parse_timestamp(end),
    }
    return {
        "roster_seq": next(_SEQUENCE),
        "agent_id": agent_id,
        "team": team,
        "shift": "morning",
        **date_range,
    }


def cached(ticket_id: str, label: str, prompt_version: str = "v3") -> dict:
    """Build a label cache row."""
    return {"ticket_id": ticket_id, "prompt_version": prompt_version, "label": label}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(schemas.to_ddl(TABLE_SCHEMAS[name])))
    )


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(rows, schemas.to_ddl(TABLE_SCHEMAS[name]))


def write_tables(data_dir: Path, **tables: list[dict] | pa.Table) -> str:
    """Append one Parquet file to each named table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        pq.write_table(table, table_dir / f"part-{next(_SEQUENCE):06}.parquet")
    return str(data_dir)


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each key to a column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def agreement_rate(left: list, right: list) -> float:
    """Return the fraction of positions at which two equal-length lists match."""
    return sum(a == b for a, b in zip(left, right, strict=True)) / len(left)


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_report(path: Path | str) -> list[list[str]]:
    """Read the rows of a report written as a single CSV file."""
    (csv_path,) = Path(path).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return the result."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], name
