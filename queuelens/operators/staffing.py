"""Model the effect of hiring or reassigning agents on recent workload, using ``workload.recent_totals`` as input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.lookups import map_lookup, explode_cases
from queuelens.functions.numbers import round_one_decimal
from queuelens.operators.workload import RECENT_LENSES, per_agent_month
from queuelens.policy import STAFFING_SCENARIOS


def evaluate_staffing_scenarios(
    totals: DataFrame, scenarios: Mapping[str, Mapping[str, int]] = STAFFING_SCENARIOS
) -> DataFrame:
    """Compute each staffed team's true-owner load before and after each scenario's headcount change."""
    changes = {
        name: F.coalesce(map_lookup("team", deltas, "int"), F.lit(0))
        for name, deltas in scenarios.items()
    }
    team_scenarios = totals.dropna(subset="agents").select(
        "*", explode_cases(changes, "scenario", "agent_change")
    )
    agents_after = F.col("agents") + F.col("agent_change")
    return team_scenarios.select(
        "scenario",
        "team",
        F.col("true_owner").alias("tickets"),
        "agent_change",
        agents_after.alias("agents_after"),
        round_one_decimal(per_agent_month("true_owner")).alias("load_before"),
        F.when(
            agents_after > 0,
            round_one_decimal(per_agent_month("true_owner", agents_after)),
        ).alias("load_after"),
    )


def allocate_hires(totals: DataFrame, hires: int) -> DataFrame:
    """Greedily allocate each hire to the team with the highest current load, separately for each ``lens``.

    A team's load decreases monotonically with each hire, so greedy allocation is equivalent to ranking the
    loads that teams would have after 0, 1, 2, ... hires and taking the highest. This avoids a loop.
    """
    lenses = explode_cases(
        {lens: F.col(lens) for lens in RECENT_LENSES}, "lens", "tickets"
    )
    agents = F.col("agents") + F.col("earlier_hires")
    rank_window = Window.partitionBy("lens").orderBy(
        F.desc("load_before"), "team", "earlier_hires"
    )
    return (
        totals.dropna(subset="agents")
        .select("*", lenses)
        .withColumn("earlier_hires", F.explode(F.sequence(F.lit(0), F.lit(hires))))
        .withColumn("load_before", per_agent_month("tickets", agents))
        .withColumn("hire_no", F.row_number().over(rank_window))
        .filter(F.col("hire_no") <= hires)
        .select(
            "lens",
            "hire_no",
            "team",
            "load_before",
            per_agent_month("tickets", agents + 1).alias("load_after"),
        )
    )
