"""Customer service metrics: SLA breaches, response and resolution times, CSAT and repeat contacts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.clock import hours_between, quarter_of
from queuelens.functions.lookups import explode_cases
from queuelens.functions.numbers import percent
from queuelens.scaling.ordering import add_previous_row
from queuelens.settings import DEFAULTS, Settings

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 1000
_HLL_LG_CONFIG_K = 14


def count_breaches(tickets: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``tickets``, first-response SLA ``breaches`` and ``unanswered`` tickets per grouping key."""
    return tickets.groupBy(*keys).agg(
        F.count("*").alias("tickets"),
        F.count_if("sla_breach").alias("breaches"),
        F.count_if(F.isnull("first_response_at")).alias("unanswered"),
    )


def compute_breach_rates(tickets: DataFrame) -> DataFrame:
    """Compute the SLA breach rate by hour of day, by channel, by shift and overall in a single pass."""
    dimensions = {
        "hour": F.lpad(F.col("hour_of_day").cast("string"), 2, "0"),
        "channel": F.col("channel"),
        "shift": F.col("agent_shift"),
        "all": F.lit("all"),
    }
    return (
        count_breaches(tickets, "hour_of_day", "channel", "agent_shift")
        .select("tickets", "breaches", explode_cases(dimensions, "dimension", "value"))
        .groupBy("dimension", "value")
        .agg(F.sum("tickets").alias("tickets"), F.sum("breaches").alias("breaches"))
        .withColumn("breach_pct", percent("breaches", "tickets"))
    )


def compute_credit_cost(tickets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the credits owed for breaches per quarter, for each channel with an SLA target."""
    sla_tickets = tickets.filter(F.col("sla_target_min").isNotNull())
    quarterly_breaches = count_breaches(
        sla_tickets, quarter_of("created_at").alias("quarter"), "channel"
    )
    return quarterly_breaches.withColumn(
        "credit_cost", F.col("breaches") * settings.credit_per_breach
    )


def compute_handoff_impact(tickets: DataFrame) -> DataFrame:
    """Compute mean resolution time and CSAT per queue and transfer status (transferred, not transferred, unknown)."""
    return tickets.groupBy(
        "assigned_team", (F.col("transfers") > 0).alias("transferred")
    ).agg(
        F.count("*").alias("tickets"),
        F.avg("resolution_hours").alias("mean_resolution_hours"),
        F.count("csat").alias("responses"),
        F.avg("csat").alias("mean_csat"),
    )


def flag_repeat_contacts(
    tickets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ticket with the customer's previous ticket id, the gap in hours and a repeat-contact flag."""
    contacts = tickets.select("ticket_id", "customer_id", "created_at").dropna(
        subset="customer_id"
    )
    gap_hours = hours_between("previous.created_at", "created_at")
    return add_previous_row(
        contacts, "customer_id", ["created_at", "ticket_id"]
    ).select(
        "ticket_id",
        "customer_id",
        F.col("previous.ticket_id").alias("previous_ticket_id"),
        gap_hours.alias("gap_hours"),
        F.coalesce(gap_hours <= settings.repeat_contact_hours, F.lit(False)).alias(
            "is_repeat"
        ),
    )


def estimate_service_percentiles(tickets: DataFrame) -> DataFrame:
    """Estimate response and resolution time percentiles per month and channel, with at most 0.1% rank error."""
    metrics = {name: F.col(name) for name in ("first_response_min", "resolution_hours")}
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        tickets.select("month", "channel", explode_cases(metrics, "metric", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy("month", "channel", "metric")
        .agg(
            F.count("*").alias("n"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES))
        )
    )


def estimate_distinct_customers(tickets: DataFrame) -> DataFrame:
    """Estimate distinct customers per queue and month, plus a total per queue with ``month`` set to ``all``.

    The total merges the monthly HyperLogLog sketches, whose standard error is below 1%.
    """
    sketch = F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K)
    return (
        tickets.filter(F.col("assigned_team").isNotNull())
        .groupBy("assigned_team", "month")
        .agg(F.count("*").alias("tickets"), sketch.alias("sketch"))
        .withColumn("month", F.explode(F.array("month", F.lit("all"))))
        .groupBy("assigned_team", "month")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )
