"""Extract labels, retry statistics and token usage from the model call log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.numbers import ratio, sum_or_zero, sum_if
from queuelens.functions.replies import reply_entries
from queuelens.policy import INVALID
from queuelens.settings import DEFAULTS, Settings

LEDGER_COUNTERS = ("prompt_tokens", "completion_tokens", "calls", "tickets")


def decode_replies(calls: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return a validated ``label`` and its ``status`` per call and requested ticket, without a shuffle.

    The status distinguishes an invalid label (``off_taxonomy``), an omitted ticket (``missing``) and an
    unusable reply (``failed``). The last entry for an id is used; ids that were not requested are ignored.
    """
    position = F.array_position(F.col("entries.id"), F.col("ticket_id")).cast("int")
    category = F.get("entries", position - 1)["category"]
    status = (
        F.when(F.col("entries").isNull(), "failed")
        .when(position == 0, "missing")
        .when(category.isin(*labels), "ok")
        .otherwise("off_taxonomy")
    )
    return (
        calls.withColumn("entries", F.reverse(reply_entries("reply_text")))
        .withColumn(
            "ticket_id", F.explode(F.array_distinct(F.array_compact("ticket_ids")))
        )
        .withColumns(
            {
                "label": F.when(status == "ok", category).otherwise(INVALID),
                "status": status,
            }
        )
        .select("call_id", "ticket_id", "prompt_version", "label", "status")
    )


def latest_answers(calls: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the label from the latest usable reply per prompt version and ticket, or INVALID if there is none."""
    recency = F.struct(F.col("status") != "failed", "call_id")
    answers = decode_replies(calls, labels).groupBy("prompt_version", "ticket_id")
    return answers.agg(F.max_by("label", recency).alias("label"))


def audit_retries(calls: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarise each request's attempts, failure types, and the tokens and backoff time spent on failed attempts."""
    attempts = calls.select(
        "call_id",
        "request_id",
        F.isnotnull("reply_text").alias("replied"),
        reply_entries("reply_text").isNull().alias("failed"),
        (_token_count("prompt_tokens") + _token_count("completion_tokens")).alias(
            "tokens"
        ),
        (F.col("attempt").cast("bigint") * settings.backoff_seconds).alias("wait"),
    ).distinct()
    failed = F.col("failed")
    return attempts.groupBy("request_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(~F.col("replied")).alias("no_reply"),
        F.count_if(F.col("replied") & failed).alias("bad_replies"),
        F.bool_or(~failed).alias("succeeded"),
        F.sum("tokens").alias("tokens"),
        sum_if(failed, "tokens").alias("wasted_tokens"),
        sum_if(failed, "wait").alias("backoff_seconds"),
    )


def usage_per_call(calls: DataFrame) -> DataFrame:
    """Compute each call's contribution to the usage ledger counters.

    A call is billed if it reports token usage, even with an unusable reply. Tickets count on the first attempt only.
    """
    return calls.select(
        "call_id",
        "prompt_version",
        F.to_date("sent_at").alias("day"),
        _token_count("prompt_tokens").alias("prompt_tokens"),
        _token_count("completion_tokens").alias("completion_tokens"),
        F.isnotnull("token_usage").cast("bigint").alias("calls"),
        F.when(F.col("attempt") == 1, F.size("ticket_ids"))
        .otherwise(0)
        .cast("bigint")
        .alias("tickets"),
    )


def build_usage_ledger(prompts: DataFrame, usage: DataFrame) -> DataFrame:
    """Add each prompt version's ``usage_per_call`` totals to its opening balances, if any of its calls were billed."""
    ledger = F.try_parse_json("ledger_json")
    opening_balances = prompts.select(
        "prompt_version",
        *(
            F.try_variant_get(ledger, f"$.{name}", "bigint").alias(name)
            for name in LEDGER_COUNTERS
        ),
    )
    sum_exprs = [sum_or_zero(name).alias(name) for name in LEDGER_COUNTERS]
    logged_usage = usage.groupBy("prompt_version").agg(*sum_exprs)
    billed_usage = logged_usage.withColumn(
        "tickets", F.when(F.col("calls") > 0, F.col("tickets"))
    )
    return (
        opening_balances.unionByName(billed_usage)
        .groupBy("prompt_version")
        .agg(*sum_exprs)
    )


def token_cost(settings: Settings = DEFAULTS) -> Column:
    """Return the list price in USD of a row's ``prompt_tokens`` and ``completion_tokens``."""
    prompt_cost = settings.prompt_token_price * F.col("prompt_tokens")
    return (
        prompt_cost + settings.completion_token_price * F.col("completion_tokens")
    ) / 1_000_000


def labelling_cost(
    ledger: DataFrame, tickets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each prompt version's cost to date, cost per ticket and projected monthly cost to label all tickets."""
    monthly_volume = tickets.groupBy("month").count().select(F.avg("count")).scalar()
    return (
        ledger.withColumn("cost_usd", token_cost(settings))
        .withColumns(
            {
                "usd_per_ticket": ratio("cost_usd", "tickets"),
                "tickets_per_month": monthly_volume,
            }
        )
        .withColumn(
            "usd_per_month", F.col("usd_per_ticket") * F.col("tickets_per_month")
        )
        .withColumn(
            "rupees_per_month", F.col("usd_per_month") * settings.rupees_per_dollar
        )
        .drop(*LEDGER_COUNTERS)
    )


def _token_count(token_type: str) -> Column:
    return F.coalesce(F.col("token_usage")[token_type], F.lit(0))
