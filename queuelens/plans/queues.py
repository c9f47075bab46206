"""Jobs that audit the intake bot's routing. True categories come from cached labels, falling back to tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators import routing
from queuelens.operators.volumes import materialise_counts
from queuelens.plans.desk import DeskContext
from queuelens.settings import DEFAULTS, Settings
from queuelens.sources.reports import write_matrix


def ticket_owners(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Determine which team should own each ticket and whether the bot misrouted it."""
    tickets = DeskContext(spark, data_dir, settings).tickets_with("true_owner")
    is_misrouted = (F.col("assigned_team") != F.col("true_owner")).alias("wrong_queue")
    return tickets.select(
        "ticket_id", "assigned_team", "true_category", "true_owner", is_misrouted
    )


def queue_by_true_category(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the audited queue's tickets by true category."""
    counts = DeskContext(spark, data_dir, settings).counts(
        "assigned_team", "true_category"
    )
    return routing.queue_shares(counts, "true_category", settings)


def queue_by_resolver(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the audited queue's tickets by resolving team to check for misrouting without labels."""
    counts = DeskContext(spark, data_dir, settings).counts(
        "assigned_team", "agent_team"
    )
    return routing.queue_shares(counts, "agent_team", settings)


def misroute_by_queue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each queue's ticket count and misrouting rate, with and without labels."""
    return routing.misrouting_rates(
        DeskContext(spark, data_dir, settings).counts(
            "assigned_team", "agent_team", "true_owner"
        )
    )


def routing_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ticket counts and transfer costs by assigned queue and resolving team."""
    return routing.add_transfer_costs(
        DeskContext(spark, data_dir, settings).counts("assigned_team", "agent_team"),
        settings,
    )


def tag_crosstab(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cross-tabulate the bot's tag against the true category; write in wide format and return in long format."""
    desk = DeskContext(spark, data_dir, settings, output_dir)
    counts = materialise_counts(desk.counts("category", "true_category"))
    write_matrix(counts, desk.report("tag_crosstab"), "category", "true_category")
    return routing.tag_crosstab(counts)


def tag_routing_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether tag and channel determine the queue, which would make reports by queue circular."""
    return routing.teams_per_tag(
        DeskContext(spark, data_dir, settings).counts(
            "category", "channel", "assigned_team"
        )
    )


def monthly_tag_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the agreement rate between the bot's tag and the message-based label, by month and channel."""
    desk = DeskContext(spark, data_dir, settings)
    return routing.monthly_tag_agreement(desk.dated, desk.valid_labels)


def transfer_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the audited queue's excess transfer cost per quarter, using all other queues' rate as the baseline."""
    return routing.excess_transfer_cost(
        DeskContext(spark, data_dir, settings).counts("month", "assigned_team"),
        settings,
    )


def routing_fix_savings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the transfers avoided and cost saved per queue by routing on true category."""
    return routing.routing_fix_savings(
        DeskContext(spark, data_dir, settings).counts("assigned_team", "true_owner"),
        settings,
    )


def misroute_trigger_words(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find words associated with tickets misrouted to the audited queue, to help fix the bot."""
    desk = DeskContext(spark, data_dir, settings)
    return routing.misrouting_word_lift(
        desk.with_text(desk.kept.join(desk.valid_labels, "ticket_id")), settings
    )
