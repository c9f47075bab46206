"""Policy lookups inlined as map literals, which avoids a join and its skew on hot channel or category keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.policy import Category, Channel


def map_lookup(
    column: str, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up the column's value in ``mapping``, returning null for a null or missing key."""
    entries = [
        F.lit(item)
        for key, value in mapping.items()
        if value is not None
        for item in (key, value)
    ]
    return F.try_element_at(
        F.create_map(*entries).cast(f"map<string,{value_type}>"), F.col(column)
    )


def explode_cases(
    cases: Mapping[str, Column], key_alias: str, value_alias: str
) -> Column:
    """Explode each row into one row per case, with the case in the ``key_alias`` and ``value_alias`` columns."""
    entries = [item for key, column in cases.items() for item in (F.lit(key), column)]
    return F.explode(F.create_map(*entries)).alias(key_alias, value_alias)


def sla_target(channels: Sequence[Channel]) -> Column:
    """Return the first-response SLA for the row's ``channel``, in minutes."""
    return map_lookup(
        "channel", {entry.channel: entry.sla_minutes for entry in channels}, "int"
    )


def owning_team(
    category_column: str, categories: Sequence[Category], channels: Sequence[Channel]
) -> Column:
    """Return the category's owning team, falling back to the frontline team for the row's ``channel``, then null."""
    return F.coalesce(
        map_lookup(
            category_column, {entry.label: entry.owner_team for entry in categories}
        ),
        map_lookup(
            "channel", {entry.channel: entry.frontline_team for entry in channels}
        ),
    )
