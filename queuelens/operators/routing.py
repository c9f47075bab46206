"""Routing accuracy of the intake bot and the cost of misrouted tickets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.lookups import explode_cases
from queuelens.functions.numbers import (
    round_one_decimal,
    percent,
    ratio,
    sum_or_zero,
    sum_if,
)
from queuelens.functions.text import tokenize
from queuelens.operators.volumes import roll_up
from queuelens.scaling.bounds import global_window
from queuelens.scaling.grids import fill_grid
from queuelens.settings import DEFAULTS, Settings
from queuelens.sources.scratch import materialise

_MONTHS_PER_QUARTER = 3
_QUARTERS_PER_YEAR = 4
_MIN_TICKETS_PER_WORD = 2


def in_audited_queue(settings: Settings = DEFAULTS) -> Column:
    """Return whether the bot assigned the ticket to the audited queue; false if ``assigned_team`` is null."""
    return F.col("assigned_team").eqNullSafe(settings.audited_queue)


def queue_shares(
    counts: DataFrame, dimension: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the audited queue's ticket count and percentage per non-null value of ``dimension``."""
    totals = roll_up(counts.filter(in_audited_queue(settings)), dimension)
    return totals.withColumn(
        "pct",
        round_one_decimal(percent("tickets", F.sum("tickets").over(global_window()))),
    )


def misrouting_rates(counts: DataFrame) -> DataFrame:
    """Compute each queue's ticket volume, misrouting rate and share of tickets resolved by another team."""
    queue = F.col("assigned_team")
    resolver = F.col("agent_team")
    queue_stats = counts.groupBy(queue).agg(
        F.sum("tickets").alias("tickets"),
        sum_if(~queue.eqNullSafe(F.col("true_owner")), "tickets").alias("misrouted"),
        sum_if(resolver != queue, "tickets").alias("resolved_elsewhere"),
        sum_if(resolver.isNotNull(), "tickets").alias("with_resolver"),
    )
    return queue_stats.select(
        queue,
        "tickets",
        percent("tickets", F.sum("tickets").over(global_window())).alias("share_pct"),
        "misrouted",
        percent("misrouted", "tickets").alias("misrouted_pct"),
        "resolved_elsewhere",
        percent("resolved_elsewhere", "with_resolver").alias("resolved_elsewhere_pct"),
    ).filter(queue.isNotNull())


def compare_suggestions_to_bot(tickets: DataFrame) -> DataFrame:
    """Count how often the bot-assigned and suggested teams match the resolving team, per month and queue."""
    bot_ok, model_ok = (
        F.col(team).eqNullSafe(F.col("agent_team"))
        for team in ("assigned_team", "suggested_team")
    )
    outcomes = {
        "bot_right": bot_ok,
        "model_right": model_ok,
        "gained": model_ok & ~bot_ok,
        "lost": bot_ok & ~model_ok,
    }
    return tickets.groupBy("month", "assigned_team").agg(
        F.count("*").alias("tickets"),
        *(F.count_if(outcome).alias(name) for name, outcome in outcomes.items()),
    )


def add_transfer_costs(counts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add transfers per ticket and transfer cost. Both are null for rows with no known transfer counts."""
    return counts.withColumns(
        {
            "transfers_per_ticket": ratio("transfers", "known_tickets"),
            "transfer_cost": F.col("transfers") * settings.cost_per_transfer,
        }
    )


def tag_crosstab(counts: DataFrame) -> DataFrame:
    """Count tickets per bot tag and true category, filling missing combinations with zero."""
    crosstab = fill_grid(
        roll_up(counts, "category", "true_category"),
        "true_category",
        "category",
        ["tickets"],
    )
    return crosstab.select("category", "true_category", "tickets")


def teams_per_tag(counts: DataFrame) -> DataFrame:
    """Count distinct queues per tag and channel. If always one, queue volumes add no information to the tags."""
    routes = counts.dropna(subset=["category", "assigned_team"]).groupBy(
        "category", "channel", "assigned_team"
    )
    tag_teams = F.size(
        F.collect_set("assigned_team").over(Window.partitionBy("category"))
    ).cast("bigint")
    return (
        routes.agg(F.sum("tickets").alias("routed"))
        .withColumn("tag_teams", tag_teams)
        .groupBy("category", "channel")
        .agg(
            F.sum("routed").alias("tickets"),
            F.count("*").alias("teams"),
            F.min_by(
                "assigned_team", F.struct(-F.col("routed"), "assigned_team")
            ).alias("main_team"),
            (F.sum("routed") - F.max("routed")).alias("exceptions"),
            F.max("tag_teams").alias("tag_teams"),
        )
    )


def monthly_tag_agreement(tickets: DataFrame, valid_labels: DataFrame) -> DataFrame:
    """Compute the share of labelled tickets whose bot tag matches their label, per month and channel."""
    return (
        tickets.join(valid_labels, "ticket_id", "left")
        .groupBy("month", "channel")
        .agg(
            F.count("*").alias("tickets"),
            F.count("label").alias("labelled"),
            F.count_if(F.col("category") == F.col("label")).alias("agreeing"),
        )
        .withColumn("agreement_pct", percent("agreeing", "labelled"))
    )


def excess_transfer_cost(counts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a single row with the audited queue's transfers above the other queues' rate and their quarterly cost."""
    return counts.agg(
        *(expr.alias(name) for name, expr in _transfer_aggregates(settings).items())
    )


def routing_fix_savings(counts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate each queue's savings if misrouted tickets had the transfer rate of its correctly routed tickets.

    Only tickets with a known transfer count and owner are included.
    """
    is_correct = F.col("assigned_team") == F.col("true_owner")
    misrouted_tickets = sum_if(~is_correct, "known_tickets")
    misrouted_transfers = sum_if(~is_correct, "transfers")
    baseline_rate = ratio(
        sum_if(is_correct, "transfers"), sum_if(is_correct, "known_tickets")
    )
    queue_stats = (
        counts.filter(is_correct.isNotNull() & (F.col("known_tickets") > 0))
        .groupBy("assigned_team")
        .agg(
            misrouted_tickets.alias("misrouted"),
            ratio(misrouted_transfers, misrouted_tickets).alias("misrouted_rate"),
            baseline_rate.alias("own_rate"),
            (misrouted_transfers - baseline_rate * misrouted_tickets).alias(
                "avoidable_transfers"
            ),
        )
    )
    return queue_stats.withColumn(
        "avoidable_cost", F.col("avoidable_transfers") * settings.cost_per_transfer
    )


def compare_audited_queue_transfers(
    tickets: DataFrame, period: Column, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count tickets and transfers per period inside and outside the audited queue, excluding null transfer counts."""
    segments = {
        "queue": in_audited_queue(settings),
        "other": ~in_audited_queue(settings),
    }
    grouped = tickets.dropna(subset="transfers").groupBy(period)
    return grouped.agg(
        *(
            F.count_if(condition).alias(f"{segment}_tickets")
            for segment, condition in segments.items()
        ),
        *(
            sum_if(condition, "transfers").alias(f"{segment}_transfers")
            for segment, condition in segments.items()
        ),
    )


def headline_metrics(counts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the key metrics for the hiring decision, one ``metric`` and ``value`` per row."""
    in_queue = in_audited_queue(settings)
    resolver = F.col("agent_team")
    tickets = sum_or_zero("tickets")
    queue_tickets = sum_if(in_queue, "tickets")
    is_misrouted = in_queue & ~F.col("true_category").eqNullSafe(
        settings.audited_category
    )
    resolver_slug = "_".join(settings.suspected_resolver.lower().split())
    transfer_metrics = _transfer_aggregates(settings)
    del transfer_metrics["queue_tickets"], transfer_metrics["months"]
    metrics = {
        "tickets": tickets,
        "months": F.size(F.collect_set("month")),
        "queue_tickets": queue_tickets,
        "queue_share_pct": percent(queue_tickets, tickets),
        "queue_misrouted_pct": percent(sum_if(is_misrouted, "tickets"), queue_tickets),
        f"queue_resolved_by_{resolver_slug}_pct": percent(
            sum_if(in_queue & (resolver == settings.suspected_resolver), "tickets"),
            sum_if(in_queue & resolver.isNotNull(), "tickets"),
        ),
        "tag_agreement_pct": percent(
            sum_if(F.col("category") == F.col("true_category"), "tickets"), tickets
        ),
        **transfer_metrics,
        "hire_cost_per_quarter": F.lit(
            settings.hires * settings.yearly_cost_per_hire / _QUARTERS_PER_YEAR
        ),
    }
    summary = counts.agg(
        *(expr.cast("double").alias(name) for name, expr in metrics.items())
    )
    return summary.select(
        explode_cases({name: F.col(name) for name in metrics}, "metric", "value")
    )


def misrouting_word_lift(
    labelled: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the audited queue's misrouted and correctly routed tickets containing each word, and compute its lift.

    ``lift`` is the word's likelihood ratio in misrouted versus correctly routed tickets, with add-one smoothing.
    """
    is_correct = F.col("label") == settings.audited_category
    # Append an empty-string sentinel token to every ticket so that its aggregated row holds the totals.
    word = F.explode(F.array_append(F.array_distinct(tokenize("text")), "")).alias(
        "word"
    )
    word_counts = materialise(
        labelled.filter(in_audited_queue(settings))
        .select("label", word)
        .groupBy("word")
        .agg(
            F.count_if(~is_correct).alias("misrouted"),
            F.count_if(is_correct).alias("correct"),
        )
        .filter(F.col("misrouted") + F.col("correct") >= _MIN_TICKETS_PER_WORD)
    )

    def smoothed_share(column: str) -> Column:
        return (F.col(column) + 1) / (
            word_counts.filter(F.col("word") == "").select(column).scalar() + 2
        )

    lift = smoothed_share("misrouted") / smoothed_share("correct")
    return word_counts.filter(F.col("word") != "").withColumn("lift", lift)


def _transfer_aggregates(settings: Settings) -> dict[str, Column]:
    """Build aggregate expressions over tickets with a known transfer count."""
    in_queue = in_audited_queue(settings)
    queue_tickets = sum_if(in_queue, "known_tickets")
    queue_transfers = sum_if(in_queue, "transfers")
    other_rate = ratio(
        sum_if(~in_queue, "transfers"), sum_if(~in_queue, "known_tickets")
    )
    excess_transfers = queue_transfers - other_rate * queue_tickets
    month_count = F.size(
        F.collect_set(F.when(F.col("known_tickets") > 0, F.col("month")))
    ).cast("bigint")
    excess_per_quarter = ratio(excess_transfers, month_count) * _MONTHS_PER_QUARTER
    return {
        "queue_tickets": queue_tickets,
        "queue_rate": ratio(queue_transfers, queue_tickets),
        "other_rate": other_rate,
        "excess_transfers": excess_transfers,
        "months": month_count,
        "excess_per_quarter": excess_per_quarter,
        "cost_per_quarter": excess_per_quarter * settings.cost_per_transfer,
    }
