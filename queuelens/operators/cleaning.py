"""Clean and deduplicate raw helpdesk records into one row per ticket."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.clock import (
    hours_between,
    start_of_day,
    minutes_interval,
    minutes_between,
    month_of,
)
from queuelens.functions.lookups import sla_target
from queuelens.operators.roster import join_roster
from queuelens.policy import Channel
from queuelens.scaling.bounds import is_broadcastable
from queuelens.scaling.ordering import keep_first_per_key
from queuelens.settings import DEFAULTS, Settings
from queuelens.sources.scratch import materialise


def in_period(settings: Settings = DEFAULTS) -> Column:
    """Check whether a row was created in the reporting period. A null date yields null, so filters drop the row."""
    return F.col("created_at") >= start_of_day(settings.start_date)


def filter_and_deduplicate_tickets(
    raw_tickets: DataFrame,
    settings: Settings = DEFAULTS,
    arrival: Sequence[str] = ("ingest_seq",),
) -> DataFrame:
    """Drop rows created before the reporting period, then keep each ticket's first record in ``arrival`` order.

    The order of the steps matters: if a ticket's first record is out of period, a later in-period record is kept.
    """
    return keep_first_per_key(
        raw_tickets.filter(in_period(settings)), ["ticket_id"], arrival
    )


def local_resolved_at(settings: Settings = DEFAULTS) -> Column:
    """Return ``resolved_at`` in local time. The legacy system logged only this column in UTC."""
    is_legacy = F.col("source_system") == settings.legacy_source
    resolved_at = F.col("resolved_at")
    return F.when(
        is_legacy, resolved_at + minutes_interval(settings.legacy_offset_minutes)
    ).otherwise(resolved_at)


def add_month(tickets: DataFrame) -> DataFrame:
    """Add the creation ``month``."""
    return tickets.withColumn("month", month_of("created_at"))


def add_timings(tickets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert legacy ``resolved_at`` to local time and add the month and durations. Negative durations are kept."""
    return add_month(
        tickets.withColumn("resolved_at", local_resolved_at(settings))
    ).withColumns(
        {
            "handle_hours": hours_between("first_response_at", "resolved_at"),
            "resolution_hours": hours_between("created_at", "resolved_at"),
            "first_response_min": minutes_between("created_at", "first_response_at"),
        }
    )


def add_sla_breach(tickets: DataFrame, channels: Sequence[Channel]) -> DataFrame:
    """Add the first-response SLA target and a breach flag. A missing response or target is not a breach."""
    is_breach = F.coalesce(
        F.col("first_response_min") > F.col("sla_target_min"), F.lit(False)
    )
    return tickets.withColumn("sla_target_min", sla_target(channels)).withColumn(
        "sla_breach", is_breach
    )


def enrich_tickets(
    tickets: DataFrame,
    roster: DataFrame,
    channels: Sequence[Channel],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add all clean-stage columns to deduplicated tickets, without a shuffle. Other columns pass through.

    A null ``transfers`` means unknown rather than zero, so ``transferred`` is null for those rows.
    """
    enriched = add_sla_breach(add_timings(tickets, settings), channels).withColumns(
        {
            "hour_of_day": F.hour("created_at"),
            "has_transfer_data": F.isnotnull("transfers"),
            "transferred": F.col("transfers") > 0,
        }
    )
    return join_roster(enriched, roster)


def get_new_tickets(
    records: DataFrame, stored: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first exported in-period record of each ticket that is not already in ``stored``."""
    return exclude_stored_tickets(
        materialise(
            filter_and_deduplicate_tickets(
                records, settings, arrival=("export_id", "record_no")
            )
        ),
        stored,
    )


def exclude_stored_tickets(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``incoming`` tickets that are not already in ``stored``.

    If the incoming ids are small enough to broadcast, the much larger stored table is scanned but not shuffled.
    """
    incoming_ids = incoming.select("ticket_id")
    stored_ids = stored.select("ticket_id")
    if is_broadcastable(incoming_ids):
        stored_ids = stored_ids.join(
            F.broadcast(incoming_ids), "ticket_id", "left_semi"
        )
    return incoming.join(stored_ids, "ticket_id", "left_anti")
