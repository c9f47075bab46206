"""Detect duplicate tickets that were resubmitted or copied between the two helpdesk systems."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.clock import minutes_interval
from queuelens.operators.cleaning import filter_and_deduplicate_tickets
from queuelens.scaling.components import connected_components
from queuelens.scaling.joins import join_group_aggregate, join_lookup
from queuelens.settings import DEFAULTS, Settings
from queuelens.sources.scratch import materialise

RULES = ("same_id", "same_message", "shifted_copy")

_MESSAGE_KEYS = ["message_digest", "customer_id"]
_CONTACT_KEYS = ["created_at", "customer_id", "sku", "category"]


def find_suspected_duplicates(
    raw_tickets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per rule and suspected duplicate, with the lowest matching ``ingest_seq`` as ``match_seq``.

    ``same_id`` and ``same_message`` (from the same customer) match against rows ingested earlier.
    ``shifted_copy`` matches the same customer, SKU and category exactly one legacy time zone offset earlier.
    """
    earliest_original = F.min(F.when(~F.col("is_later"), F.col("ingest_seq")))
    matches = (
        _find_duplicates_by_key(raw_tickets, ["ticket_id"], "ingest_seq"),
        _find_duplicates_by_key(
            _add_message_digest(raw_tickets), _MESSAGE_KEYS, "ingest_seq"
        ),
        _match_time_shifted_contacts(
            raw_tickets, earliest_original, "ingest_seq", settings
        ).filter("is_later"),
    )
    tagged_matches = (
        df.select(
            F.lit(rule).alias("rule"),
            "ingest_seq",
            "ticket_id",
            F.col("match").alias("match_seq"),
        )
        for rule, df in zip(RULES, matches)
    )
    return reduce(DataFrame.unionByName, tagged_matches)


def count_per_rule(suspected_duplicates: DataFrame) -> DataFrame:
    """Count suspected duplicates per rule, including rules with no matches."""
    counts = suspected_duplicates.agg(
        *(F.count_if(F.col("rule") == rule).alias(rule) for rule in RULES)
    )
    return counts.unpivot([], list(RULES), "rule", "suspects")


def find_duplicate_groups(
    raw_tickets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group resubmissions and time-shifted copies into connected components, with one row per linked ticket.

    Tickets are first filtered to the reporting period and deduplicated by id. Each is then linked only to its
    smallest matching id per match type. This gives the same components as linking all pairs, with at most three
    edges per ticket.
    """
    deduplicated = filter_and_deduplicate_tickets(
        _add_message_digest(raw_tickets), settings
    )
    tickets = materialise(
        deduplicated.select("ticket_id", "message_digest", *_CONTACT_KEYS)
    )
    resubmissions = _find_duplicates_by_key(tickets, _MESSAGE_KEYS, "ticket_id").select(
        "ticket_id", "match"
    )
    shifted_copies = _match_time_shifted_contacts(
        tickets, F.min("ticket_id"), "ticket_id", settings
    ).select("ticket_id", "match")
    edges = resubmissions.union(shifted_copies).toDF("a", "b")
    members = connected_components(edges)
    groups = materialise(
        members.groupBy("component").agg(
            F.min("node").alias("group_id"), F.count("*").alias("group_size")
        )
    )
    members_with_groups = join_lookup(members, groups, ["component"], spread_by="node")
    return members_with_groups.select(
        F.col("node").alias("ticket_id"), "group_id", "group_size"
    )


def _add_message_digest(tickets: DataFrame) -> DataFrame:
    """Add a SHA-256 digest of each message, so messages can be compared without shuffling the full text."""
    return tickets.withColumn(
        "message_digest", F.unhex(F.sha2(F.nullif("customer_message", F.lit("")), 256))
    )


def _find_duplicates_by_key(
    tickets: DataFrame, keys: list[str], id_col: str
) -> DataFrame:
    """Return rows that share ``keys`` with a row that has a lower ``id_col``, with the lowest such id as ``match``."""
    return _join_matches(tickets, keys, F.when(F.count("*") > 1, F.min(id_col)), id_col)


def _match_time_shifted_contacts(
    tickets: DataFrame, match_expr: Column, id_col: str, settings: Settings
) -> DataFrame:
    """Group identical contacts that are one legacy offset apart, and add ``match`` to groups that have both sides.

    Each ticket is exploded into two rows: its original time (``is_later`` true) and shifted forward (false).
    """
    shifted_created_at = F.col("created_at") + minutes_interval(
        settings.legacy_offset_minutes
    )
    exploded = tickets.withColumn("is_later", F.explode(F.lit([True, False])))
    aligned = exploded.withColumn(
        "created_at",
        F.when(F.col("is_later"), F.col("created_at")).otherwise(shifted_created_at),
    )
    has_both_sides = F.min("is_later") != F.max("is_later")
    return _join_matches(
        aligned, _CONTACT_KEYS, F.when(has_both_sides, match_expr), id_col
    )


def _join_matches(
    df: DataFrame, keys: list[str], match_expr: Column, id_col: str
) -> DataFrame:
    matched = join_group_aggregate(df, keys, match_expr, "match", spread_by=id_col)
    return matched.filter(F.col(id_col) != F.col("match"))
