"""Data quality jobs that audit the raw export and the roster before they are used for reporting."""

from pyspark.sql import DataFrame, SparkSession

from queuelens.operators import duplicates, quality, roster
from queuelens.plans.desk import DeskContext
from queuelens.settings import DEFAULTS, Settings
from queuelens.sources.reports import announce
from queuelens.sources.stages import write_table


def cleaning_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows dropped by cleaning and the remaining data quality issues."""
    desk = DeskContext(spark, data_dir, settings)
    return quality.cleaning_counters(
        desk.tickets, roster.join_roster(desk.timed, desk.roster), settings
    )


def clock_fix_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how the legacy timestamp correction affects resolution times per source system."""
    return quality.clock_fix_effect(
        DeskContext(spark, data_dir, settings).kept, settings
    )


def cutoff_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how including rows from before the reporting period would distort each queue's share."""
    return quality.cutoff_effect(
        DeskContext(spark, data_dir, settings).tickets, settings
    )


def missing_value_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile missing values by field and source system so they are not mistaken for zeros."""
    return quality.missing_values(DeskContext(spark, data_dir, settings).tickets)


def duplicate_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the raw rows flagged by each of three duplicate detection rules and report counts per rule."""
    desk = DeskContext(spark, data_dir, settings, output_dir)
    suspected_duplicates = write_table(
        duplicates.find_suspected_duplicates(desk.tickets, settings),
        desk.output("suspected_duplicates"),
    )
    announce(
        duplicates.count_per_rule(suspected_duplicates),
        desk.report("duplicates_per_rule"),
        "rule",
    )
    return suspected_duplicates


def duplicate_ticket_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster tickets that were resent or copied between systems into one duplicate group per contact."""
    return duplicates.find_duplicate_groups(
        DeskContext(spark, data_dir, settings).tickets, settings
    )


def roster_match_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List tickets excluded from the resolving-team view because no roster assignment matches, with the reason."""
    desk = DeskContext(spark, data_dir, settings)
    return roster.find_uncovered_tickets(desk.kept, desk.roster)


def roster_overlaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find overlapping assignments and count the tickets whose team depends on which takes precedence."""
    desk = DeskContext(spark, data_dir, settings)
    return roster.find_overlapping_assignments(desk.roster, desk.kept)
