"""Test report calculations on small, hand-checkable inputs and compare approximate aggregates with exact results."""

import math

import pytest
from queuelens.operators import routing, staffing, volumes
from queuelens.plans import customers
from queuelens.plans.statements import with_shared_views
from queuelens.policy import STAFFING_SCENARIOS
from tests.support import collect_by_key, make_dataframe, run_sql, make_ticket

LENS_COUNTS_SCHEMA = "month string, assigned_team string, agent_team string, true_owner string, tickets bigint"
RECENT_TOTALS_SCHEMA = (
    "team string, resolved bigint, true_owner bigint, agents double, months int"
)


def test_hires_and_reassignments_update_team_load(spark):
    rows = [
        ("Logistics", 900, 1516, 5.0, 6),
        ("Chat Frontline", 360, 120, 2.0, 6),
        ("Unstaffed", 9999, 9999, None, 6),
    ]
    totals_df = spark.createDataFrame(rows, RECENT_TOTALS_SCHEMA)

    scenario_df = staffing.evaluate_staffing_scenarios(
        totals_df, STAFFING_SCENARIOS
    ).filter("scenario = 'move_chat_to_logistics'")
    assert collect_by_key(scenario_df, "team", "load_before", "load_after") == {
        "Logistics": (50.5, 36.1),
        "Chat Frontline": (10.0, None),
    }
    hires_df = staffing.allocate_hires(totals_df, 3).filter("lens = 'resolved'")
    assert collect_by_key(hires_df, "hire_no", "team", "load_before") == {
        1: ("Chat Frontline", 30.0),
        2: ("Logistics", 30.0),
        3: ("Logistics", 25.0),
    }


def test_excess_transfer_cost_excludes_null_transfers(spark):
    cases = [("Billing", 2), ("Billing", 0), ("Logistics", 1), (None, 0)]
    tickets = [
        make_ticket(str(case), assigned_team=case[0], transfers=case[1])
        for case in cases
    ]
    tickets.append(make_ticket("unknown", "2025-01-10", assigned_team="Billing"))
    tickets_df = make_dataframe(spark, "tickets", tickets).selectExpr(
        "*", "month(created_at) AS month"
    )
    counts_df = volumes.count_tickets(tickets_df, "month", "assigned_team")

    assert routing.excess_transfer_cost(counts_df).collect() == [
        (2, 1.0, 0.5, 1.0, 1, 3.0, 915.0)
    ]
    assert routing.excess_transfer_cost(counts_df.limit(0)).collect() == [
        (0, None, None, None, 0, None, None)
    ]


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, medium_desk):
    query = """
        SELECT month, channel, metric, list(value ORDER BY value) AS ordered
        FROM timed UNPIVOT (value FOR metric IN (first_response_min, resolution_hours)) GROUP BY ALL
    """
    exact_rows = run_sql(with_shared_views(query), medium_desk).to_pylist()
    estimates = {
        row[:3]: row
        for row in customers.approx_service_percentiles(spark, medium_desk).collect()
    }

    assert len(estimates) == len(exact_rows)
    for *key, sorted_values in (group.values() for group in exact_rows):
        row, n = estimates[tuple(key)], len(sorted_values)
        assert row.n == n
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_approx_distinct_customers_is_within_three_percent(spark, medium_desk):
    query = """
        SELECT assigned_team, coalesce(month, 'all') AS period, count(*), count(DISTINCT customer_id)
        FROM kept WHERE assigned_team IS NOT NULL GROUP BY assigned_team, ROLLUP (month)
    """
    exact_rows = run_sql(with_shared_views(query), medium_desk).to_pylist()
    estimates = {
        row[:2]: row[2:]
        for row in customers.approx_distinct_customers(spark, medium_desk).collect()
    }

    assert estimates == {
        (team, month): (ticket_count, pytest.approx(distinct_count, rel=0.03))
        for team, month, ticket_count, distinct_count in (
            group.values() for group in exact_rows
        )
    }
