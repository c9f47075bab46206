"""Jobs fail on missing tables, missing required columns or type mismatches instead of returning wrong results."""

import pytest

from queuelens.errors import InputError
from queuelens.plans import teams
from tests.support import make_arrow_table, make_ticket, write_tables


def make_tickets_without_columns(*columns: str):
    return make_arrow_table(
        "tickets", [make_ticket("T", assigned_team="Billing")]
    ).drop(columns)


@pytest.mark.parametrize("job", [teams.team_load])
def test_schema_validation_reports_missing_columns_and_type_mismatches(
    spark, tmp_path, job
):
    with pytest.raises(
        InputError, match="lacks the required columns: created_at, agent_id"
    ):
        job(
            spark,
            write_tables(
                tmp_path / "missing",
                tickets=make_tickets_without_columns("agent_id", "created_at"),
                agents=[],
            ),
        )
    wrong_type_table = make_tickets_without_columns("transfers").append_column(
        "transfers", [["2"]]
    )
    with pytest.raises(InputError, match="transfers is string, expected int"):
        job(
            spark,
            write_tables(tmp_path / "mistyped", tickets=wrong_type_table, agents=[]),
        )


def test_unused_columns_are_optional(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, tickets=make_tickets_without_columns("csat", "order_id"), agents=[]
    )
    assert {row.team for row in teams.team_load(spark, data_dir).collect()} == {
        "Billing",
        "Chat Frontline",
    }
