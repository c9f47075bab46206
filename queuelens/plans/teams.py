"""Team workload and staffing jobs. True categories come from cached labels, falling back to tags."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from queuelens.operators import cleaning, roster, staffing, volumes, workload
from queuelens.plans.desk import DeskContext
from queuelens.policy import CHARTED_TEAMS
from queuelens.session import run_concurrently
from queuelens.settings import DEFAULTS, Settings
from queuelens.sources.reports import write_matrix, write_report


def team_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare tickets per agent per month by bot-assigned team, resolving team and true owner."""
    desk = DeskContext(spark, data_dir, settings)
    return workload.team_load(
        desk.counts("month", *workload.LENSES.values()), desk.roster
    )


def monthly_team_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track monthly load per agent to identify where volume has outgrown headcount."""
    desk = DeskContext(spark, data_dir, settings)
    return workload.monthly_team_load(
        desk.counts("month", *workload.LENSES.values()), desk.roster
    )


def recent_team_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare load per agent over the latest months, for the teams that are comparable on volume."""
    return workload.recent_load(
        _compute_recent_totals(DeskContext(spark, data_dir, settings))
    )


def comparable_team_findings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return the comparable teams' load for the full and recent periods, with the months covered."""
    desk = DeskContext(spark, data_dir, settings, output_dir)
    return write_comparable_loads(
        desk,
        volumes.materialise_counts(desk.counts("month", *workload.LENSES.values())),
    )


def shift_cover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report minimum daily staffing, recent load and SLA breaches per team and shift, to inform reassignments."""
    desk = DeskContext(spark, data_dir, settings)
    return workload.shift_cover(
        cleaning.enrich_tickets(desk.kept, desk.roster, desk.channels, settings),
        desk.roster,
        settings,
    )


def ownership_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the effect on recent load of assigning order changes to frontline instead of logistics."""
    desk = DeskContext(spark, data_dir, settings)
    counts = desk.counts("month", "true_category", "channel")
    return workload.ownership_sensitivity(
        counts, desk.roster, desk.categories, desk.channels, settings
    )


def staffing_scenarios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate each team's recent load after hiring two agents or moving two between teams."""
    return staffing.evaluate_staffing_scenarios(
        _compute_recent_totals(DeskContext(spark, data_dir, settings))
    )


def hire_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Greedily allocate each hire to the team with the highest load, under each of two attribution methods."""
    return staffing.allocate_hires(
        _compute_recent_totals(DeskContext(spark, data_dir, settings)), settings.hires
    )


def monthly_headcount(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each team's monthly headcount and its average over the period."""
    desk = DeskContext(spark, data_dir, settings)
    return roster.monthly_headcount(desk.dated, desk.roster)


def agent_monthly_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show how evenly each team's tickets are distributed across its agents, per month."""
    return workload.agent_monthly_load(
        DeskContext(spark, data_dir, settings).counts("month", "agent_team", "agent_id")
    )


def handle_time_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare teams by handling time rather than by ticket count."""
    desk = DeskContext(spark, data_dir, settings)
    return workload.handle_time_load(
        roster.join_roster(desk.timed, desk.roster), desk.roster
    )


def monthly_volume_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count monthly tickets by tag, true category and team attribution; write five wide tables, return long format."""
    desk = DeskContext(spark, data_dir, settings, output_dir)
    counts = volumes.materialise_counts(
        desk.counts("month", *volumes.MONTHLY_DIMENSIONS)
    )
    write_monthly_tables(desk, counts)
    return volumes.compute_monthly_volumes(counts)


def monthly_by_true_owner(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot monthly ticket counts by true owner for charting, with one column per team."""
    return volumes.pivot_monthly_by_owner(
        DeskContext(spark, data_dir, settings).counts("month", "true_owner"),
        CHARTED_TEAMS,
    )


def daily_open_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track how many tickets each queue has open at the end of each day."""
    return volumes.compute_daily_backlog(DeskContext(spark, data_dir, settings).timed)


def write_comparable_loads(desk: DeskContext, counts: DataFrame) -> DataFrame:
    """Write the comparable teams' load for both periods as a single findings report and return it."""
    loads = workload.comparable_loads(counts, desk.roster, desk.settings)
    write_report(loads, desk.report("findings/comparable_teams"), "period", "team")
    return loads


def write_monthly_tables(desk: DeskContext, counts: DataFrame) -> None:
    """Write one wide table per dimension, with a row per month and a column per value."""

    def write_monthly_table(dimension: str) -> None:
        write_matrix(counts, desk.report(f"monthly_by_{dimension}"), "month", dimension)

    run_concurrently(
        desk.spark,
        *(
            partial(write_monthly_table, dimension)
            for dimension in volumes.MONTHLY_DIMENSIONS
        ),
    )


def _compute_recent_totals(desk: DeskContext) -> DataFrame:
    return workload.recent_totals(
        desk.counts("month", "agent_team", "true_owner"), desk.roster, desk.settings
    )
