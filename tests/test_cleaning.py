from datetime import date

import pyarrow as pa
import pytest

from queuelens import Settings
from queuelens.errors import InputError
from queuelens.operators import cleaning, roster
from queuelens.plans.triage import clean_tickets
from queuelens.policy import STANDARD_CHANNELS
from tests.support import (
    make_arrow_table,
    make_assignment,
    parse_timestamp,
    collect_by_key,
    make_dataframe,
    read_report,
    make_ticket,
    write_tables,
)


def run_cleaning(spark, tickets, agents=()):
    deduplicated = cleaning.filter_and_deduplicate_tickets(
        make_dataframe(spark, "tickets", tickets)
    )
    return cleaning.enrich_tickets(
        deduplicated, make_dataframe(spark, "agents", list(agents)), STANDARD_CHANNELS
    )


def test_date_cutoff_is_applied_before_deduplication(spark):
    tickets = [
        make_ticket("at start", "2025-01-01 00:00:00", sku="first"),
        make_ticket("at start", "2025-01-01 00:00:00", sku="second"),
        make_ticket("too early", "2024-12-31 23:59:59"),
        make_ticket("undated", None),
        make_ticket("first copy strayed", "2024-06-01", sku="first"),
        make_ticket("first copy strayed", "2025-06-01", sku="second"),
    ]
    cleaned = run_cleaning(spark, tickets[::-1])
    assert collect_by_key(cleaned, "ticket_id", "sku") == {
        "at start": "first",
        "first copy strayed": "second",
    }


def test_only_legacy_resolution_time_is_shifted(spark):
    timestamps = {
        "first_response_at": "2025-03-10 10:30",
        "resolved_at": "2025-03-10 06:30",
    }
    tickets = [
        make_ticket("legacy", source_system="legacy_fd", **timestamps),
        make_ticket("unknown source", **timestamps),
    ]
    assert collect_by_key(
        run_cleaning(spark, tickets),
        "ticket_id",
        "resolved_at",
        "resolution_hours",
        "handle_hours",
    ) == {
        "legacy": (parse_timestamp("2025-03-10 12:00"), 2.0, 1.5),
        "unknown source": (parse_timestamp("2025-03-10 06:30"), -3.5, -4.0),
    }


def test_sla_breach_requires_exceeding_target_and_null_transfers_stay_null(spark):
    tickets = [
        make_ticket("on target", first_response_at="2025-03-10 10:15:00", transfers=0),
        make_ticket("late", first_response_at="2025-03-10 10:15:30", transfers=2),
        make_ticket("unanswered"),
        make_ticket("no target", first_response_at="2025-03-12 10:00", channel="Chat"),
    ]
    assert collect_by_key(
        run_cleaning(spark, tickets), "ticket_id", "sla_breach", "transferred"
    ) == {
        "on target": (False, False),
        "late": (True, True),
        "unanswered": (False, None),
        "no target": (False, None),
    }


def test_roster_join_uses_first_listed_assignment_covering_the_ticket(spark):
    agents = [
        make_assignment("moved", "Never", start=None),
        make_assignment("moved", "Billing", start="2025-02-01", end="2025-03-10"),
        make_assignment("moved", "Logistics", start="2025-01-15"),
        make_assignment("left", "Billing", end="2025-03-10"),
    ]
    tickets = [
        make_ticket("before any", "2025-01-14 23:59", agent_id="moved"),
        make_ticket("overlap", "2025-03-10 00:00", agent_id="moved"),
        make_ticket("after the move", "2025-03-10 09:00", agent_id="moved"),
        make_ticket("last day", "2025-03-10 09:00", agent_id="left"),
        make_ticket("stranger", agent_id="unlisted"),
        make_ticket("nobody"),
    ]
    teams = collect_by_key(
        run_cleaning(spark, tickets, agents[::-1]), "ticket_id", "agent_team"
    )
    unmatched = roster.find_uncovered_tickets(
        make_dataframe(spark, "tickets", tickets),
        make_dataframe(spark, "agents", agents),
    )

    expected_reasons = {
        "before any": "outside_assignments",
        "last day": "last_day",
        "stranger": "unknown_agent",
        "nobody": "no_agent",
    }
    assert teams == {
        "overlap": "Billing",
        "after the move": "Logistics",
        **dict.fromkeys(expected_reasons),
    }
    assert collect_by_key(unmatched, "ticket_id", "reason") == expected_reasons


def test_clean_stage_preserves_extra_columns_and_overwrites_previous_output(
    spark, tmp_path
):
    rows = [
        make_ticket("old", "2025-01-05"),
        make_ticket("new", "2025-03-05"),
        make_ticket("new", "2025-03-06"),
    ]
    tickets = make_arrow_table("tickets", rows).append_column(
        "shop.floor", [["a", "b", "c"]]
    )
    data_dir = write_tables(
        tmp_path / "data", tickets=tickets, agents=[make_assignment("A", "Billing")]
    )

    assert clean_tickets(spark, data_dir, tmp_path / "out").count() == 2
    cleaned = clean_tickets(
        spark, data_dir, tmp_path / "out", Settings(start_date=date(2025, 2, 1))
    )

    assert collect_by_key(cleaned, "ticket_id", "`shop.floor`") == {"new": "b"}
    assert dict(zip(*read_report(tmp_path / "out/reports/cleaning_audit"))) == {
        "raw_rows": "3",
        "after_cutoff": "2",
        "dupes_dropped": "1",
        "negative_resolutions": "0",
        "no_roster_match": "1",
        "final_rows": "1",
    }


def test_missing_or_mistyped_input_raises_descriptive_error(spark, tmp_path):
    incomplete = make_arrow_table("tickets", [make_ticket("A")]).drop_columns(
        ["transfers"]
    )
    mistyped = incomplete.append_column("transfers", pa.array(["two"]))

    with pytest.raises(InputError, match="neither tickets.parquet nor tickets.csv"):
        clean_tickets(spark, tmp_path)
    with pytest.raises(InputError, match="lacks the required columns: transfers"):
        clean_tickets(spark, write_tables(tmp_path / "incomplete", tickets=incomplete))
    with pytest.raises(InputError, match="transfers is string, expected int"):
        clean_tickets(spark, write_tables(tmp_path / "mistyped", tickets=mistyped))
