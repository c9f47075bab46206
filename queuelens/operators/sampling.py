"""Deterministic ticket sampling for paid labelling and manual review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.notes import match_note
from queuelens.policy import NoteRule
from queuelens.scaling.bounds import is_broadcastable


def sample_tickets(tickets: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` tickets, or all if there are fewer, independent of row order and partitioning.

    Takes the tickets with the lowest seeded hash of their id, so each task emits at most ``size`` rows and
    a larger sample is a superset of any smaller one with the same seed.
    """
    id_hash, ticket_id = _hash_order(seed)
    # Project the hash so it is computed once per row; a sort expression would be evaluated twice per comparison.
    return (
        tickets.withColumn("_hashed", id_hash)
        .orderBy("_hashed", ticket_id)
        .limit(size)
        .drop("_hashed")
    )


def sample_ticket_rows(
    df: DataFrame, size: int, seed: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Return all rows for the tickets that ``sample_tickets`` selects from those not in ``excluded``.

    Sampling uses only the ids, which avoids shuffling message text for unsampled tickets.
    """
    ticket_ids = df.select("ticket_id").distinct()
    sampled_ids = sample_tickets(
        ticket_ids if excluded is None else exclude_tickets(ticket_ids, excluded),
        size,
        seed,
    )
    return df.join(
        F.broadcast(sampled_ids) if is_broadcastable(sampled_ids) else sampled_ids,
        "ticket_id",
        "left_semi",
    )


def add_sample_rank(sample: DataFrame, seed: int) -> DataFrame:
    """Add a 1-based ``sample_rank`` to the tickets of a fixed-size sample."""
    return sample.withColumn(
        "sample_rank", F.row_number().over(Window.orderBy(*_hash_order(seed)))
    )


def exclude_tickets(tickets: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return tickets whose id is not in ``excluded``, which may contain duplicate ids."""
    return tickets.join(
        excluded.select("ticket_id").distinct(), "ticket_id", "left_anti"
    )


def build_review_sheet(sample: DataFrame, rules: Sequence[NoteRule]) -> DataFrame:
    """Select the columns for manual review, with ``gold_label`` pre-filled from each ticket's closing note."""
    with_suggestions = sample.withColumn(
        "suggested_from_note", match_note("agent_notes", rules)["note_label"]
    )
    return with_suggestions.select(
        "ticket_id",
        "channel",
        F.col("category").alias("bot_tag"),
        "customer_message",
        "agent_notes",
        "suggested_from_note",
        F.col("suggested_from_note").alias("gold_label"),
    )


def _hash_order(seed: int) -> tuple[Column, Column]:
    return F.md5(F.concat(F.lit(f"{seed}:"), "ticket_id")), F.col("ticket_id")
