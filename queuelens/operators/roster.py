"""Point-in-time joins, headcounts and data quality checks for the agent roster."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.clock import month_of
from queuelens.functions.names import quoted_columns
from queuelens.functions.numbers import sum_or_zero
from queuelens.scaling.bounds import global_window
from queuelens.scaling.joins import join_lookup

_ASSIGNMENT_COLUMNS = ("site", "team", "shift", "tier")


def join_roster(tickets: DataFrame, roster: DataFrame) -> DataFrame:
    """Add the resolving agent's site, team, shift and tier as of the ticket's creation.

    If assignments overlap, the first in roster order is used. Unmatched tickets are kept with nulls. Each
    agent's assignments are joined as one array to avoid join fan-out and shuffling tickets by agent.
    """
    joined = _join_assignments(tickets, roster).withColumn(
        "_chosen", F.get(_covering_assignments(), 0)
    )
    attributes = (f"_chosen.{name} AS agent_{name}" for name in _ASSIGNMENT_COLUMNS)
    return joined.selectExpr(*quoted_columns(tickets), *attributes)


def flag_invalid_assignments(roster: DataFrame) -> DataFrame:
    """Add ``problem``: the reason an assignment cannot map tickets to a team, or null if it is valid."""
    problem = (
        F.when(F.col("from_date").isNull(), "no_start")
        .when(F.col("to_date") < F.col("from_date"), "ends_before_start")
        .when(F.col("team").isNull(), "no_team")
    )
    return roster.withColumn("problem", problem)


def find_uncovered_tickets(tickets: DataFrame, roster: DataFrame) -> DataFrame:
    """Return tickets not covered by any assignment, each with a ``reason``.

    An assignment ends at 00:00 on its last day, so tickets created later that day are reported as ``last_day``.
    """
    created_at = F.col("created_at")

    def ends_on_creation_date(assignment: Column) -> Column:
        is_same_day = F.to_date(assignment["to_date"]) == F.to_date(created_at)
        return (assignment["from_date"] <= created_at) & is_same_day

    reason = (
        F.when(F.col("agent_id").isNull(), "no_agent")
        .when(F.col("_assignments").isNull(), "unknown_agent")
        .when(F.exists("_assignments", ends_on_creation_date), "last_day")
        .otherwise("outside_assignments")
    )
    uncovered = _join_assignments(tickets, roster).filter(
        F.get(_covering_assignments(), 0).isNull()
    )
    return uncovered.select(
        "ticket_id", "agent_id", "created_at", reason.alias("reason")
    )


def find_overlapping_assignments(roster: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return each agent's overlapping assignment pairs, with the number of tickets created during the overlap.

    Tickets are pre-aggregated by their set of covering assignments, so only counts are joined to the overlaps.
    """
    dated_assignments = roster.filter(F.col("from_date").isNotNull())
    overlaps = (
        dated_assignments.alias("first")
        .join(dated_assignments.alias("second"), "agent_id")
        .select(
            F.col("first.roster_seq").alias("first_seq"),
            F.col("second.roster_seq").alias("second_seq"),
            "agent_id",
            F.col("first.team").alias("first_team"),
            F.col("second.team").alias("second_team"),
            F.greatest("first.from_date", "second.from_date").alias("overlap_from"),
            F.least("first.to_date", "second.to_date").alias("overlap_to"),
        )
        .filter(F.col("first_seq") < F.col("second_seq"))
        .filter(
            F.col("overlap_to").isNull()
            | (F.col("overlap_from") <= F.col("overlap_to"))
        )
    )
    ticket_counts = (
        _join_assignments(tickets, roster)
        .groupBy(
            F.col("agent_id").alias("agent"),
            _covering_assignments()["roster_seq"].alias("covering"),
        )
        .agg(F.count("*").alias("tickets"))
    )
    covered_by_both = [
        F.array_contains("covering", F.col(seq_column))
        for seq_column in ("first_seq", "second_seq")
    ]
    joined = overlaps.join(
        ticket_counts, [F.col("agent_id") == F.col("agent"), *covered_by_both], "left"
    )
    return joined.groupBy(*overlaps.columns).agg(
        sum_or_zero("tickets").alias("tickets")
    )


def monthly_headcount(tickets: DataFrame, roster: DataFrame) -> DataFrame:
    """Count distinct ``agents`` per team for each month with tickets, including zeros, and add the team average."""
    months_and_teams = tickets.select("month").unionByName(
        roster.select("team"), allowMissingColumns=True
    )
    period = F.collect_set("month").over(global_window()).alias("period")
    teams = (
        months_and_teams.distinct()
        .select("team", period)
        .filter(F.col("team").isNotNull())
    )
    grouped = _agents_on_duty(teams, roster).groupBy("team", "month")
    avg_agents = F.avg("agents").over(Window.partitionBy("team"))
    headcount = grouped.agg(F.count_distinct("agent_id").alias("agents"))
    return headcount.withColumn("avg_agents", avg_agents).filter(
        F.col("avg_agents") > 0
    )


def add_headcount(teams: DataFrame, roster: DataFrame) -> DataFrame:
    """Replace ``period``, an array of months, with its length (``months``) and mean headcount (``agents``).

    Months without agents count as zero. ``agents`` is null for teams with no agents in the entire period.
    """
    month_count = F.size("period")
    agent_months = F.nullif(F.count_distinct("month", "agent_id"), F.lit(0))
    grouped = _agents_on_duty(teams, roster).groupBy(*teams.columns)
    return (
        grouped.agg((agent_months / month_count).alias("agents"))
        .withColumn("months", month_count)
        .drop("period")
    )


def add_shift_coverage(shifts: DataFrame, roster: DataFrame) -> DataFrame:
    """Add mean monthly headcount, minimum daily headcount and uncovered days per team and shift over ``period``."""
    first_day = F.to_date(F.concat("month", F.lit("-01")))
    calendar_days = F.explode(F.sequence(first_day, F.last_day(first_day)))
    assignment_days = _agents_on_duty(shifts, roster, "shift").withColumn(
        "day", calendar_days
    )
    start = F.col("day").cast("timestamp_ntz")
    active_agent_id = F.when(
        start.between(F.col("from_date"), F.coalesce("to_date", start)),
        F.col("agent_id"),
    )
    daily_headcount = assignment_days.groupBy(*shifts.columns, "day").agg(
        F.count_distinct("agent_id").alias("that_month"),
        F.count_distinct(active_agent_id).alias("that_day"),
    )
    return daily_headcount.groupBy(*shifts.columns).agg(
        F.avg(F.when(F.dayofmonth("day") == 1, F.col("that_month"))).alias(
            "avg_agents"
        ),
        F.min("that_day").alias("min_agents"),
        F.count_if(F.col("that_day") == 0).alias("uncovered_days"),
    )


def _agents_on_duty(teams: DataFrame, roster: DataFrame, *extra_keys: str) -> DataFrame:
    """Explode each team's ``period`` into months and left join the assignments that overlap each ``month``."""
    join_keys = (F.col(name).alias(f"_{name}") for name in ("team", *extra_keys))
    assignments = roster.select(*join_keys, "agent_id", "from_date", "to_date")
    keys_match = [
        F.col("team") == F.col("_team"),
        *(F.col(name).eqNullSafe(F.col(f"_{name}")) for name in extra_keys),
    ]
    is_active = F.col("month").between(
        month_of("from_date"), F.coalesce(month_of("to_date"), "month")
    )
    return teams.withColumn("month", F.explode("period")).join(
        assignments, [*keys_match, is_active], "left"
    )


def _join_assignments(tickets: DataFrame, roster: DataFrame) -> DataFrame:
    assignment = F.struct("roster_seq", "from_date", "to_date", *_ASSIGNMENT_COLUMNS)
    agent_assignments = roster.groupBy("agent_id").agg(
        F.sort_array(F.collect_list(assignment)).alias("_assignments")
    )
    return join_lookup(tickets, agent_assignments, ["agent_id"], spread_by="ticket_id")


def _covering_assignments() -> Column:
    """Return the assignments active at ``created_at``.

    Both bounds are inclusive. A null ``to_date`` is open-ended and a null ``from_date`` never matches.
    """
    created_at = F.col("created_at")
    return F.filter(
        "_assignments",
        lambda x: created_at.between(
            x["from_date"], F.coalesce(x["to_date"], created_at)
        ),
    )
