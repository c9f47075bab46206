import os
from pathlib import Path

import pytest

from queuelens.plans.statements import with_shared_views
from queuelens.plans.triage import categorise_tickets
from queuelens.session import build_session
from tests.awkward_desk import write_edge_case_tables
from tests.plain_classifier import ReferenceClassifier
from tests.support import run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose any use of the session time zone on timestamp_ntz values.
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", config)
    yield session
    session.stop()


@pytest.fixture
def spark_config(spark):
    """Yield a function that overrides the session config for the duration of a test."""
    original_values = {}

    def set_config(options: dict[str, object]) -> None:
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_config
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(spark_config):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    spark_config(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def small_desk() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_desk() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_desk(spark, small_desk, tmp_path_factory) -> str:
    return write_edge_case_tables(small_desk, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def prepared_texts(awkward_desk) -> dict[str, str]:
    """Return the preprocessed message of each cleaned ticket in the edge-case dataset, sorted by ticket ID."""
    table = run_sql(
        with_shared_views("SELECT ticket_id, text FROM prepared"), awkward_desk
    )
    return dict(sorted(zip(*table.to_pydict().values())))


@pytest.fixture(scope="session")
def training_labels(awkward_desk) -> dict[str, str]:
    table = run_sql(
        with_shared_views("FROM valid_labels SEMI JOIN training USING (ticket_id)"),
        awkward_desk,
    )
    return dict(zip(*table.to_pydict().values()))


@pytest.fixture(scope="session")
def plain_classifier(prepared_texts, training_labels) -> ReferenceClassifier:
    return ReferenceClassifier(
        [prepared_texts[ticket_id] for ticket_id in training_labels],
        list(training_labels.values()),
    )


@pytest.fixture(scope="session")
def trained_output(spark, awkward_desk, tmp_path_factory) -> Path:
    """Clean and categorise the edge-case dataset and return the output folder."""
    output = tmp_path_factory.mktemp("trained")
    categorise_tickets(spark, awkward_desk, output)
    return output
