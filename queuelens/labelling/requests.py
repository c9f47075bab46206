"""Build batched language model requests and summarise the labelling backlog."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.functions.numbers import sum_if
from queuelens.scaling.ordering import add_row_index


def render_prompt(template: str, labels: Sequence[str]) -> str:
    """The prompt with a bulleted list of the labels for each ``{categories}``; other braces stay."""
    return template.replace("{categories}", "\n".join(f"- {label}" for label in labels))


def build_requests(messages: DataFrame, tickets_per_request: int) -> DataFrame:
    """Batch prepared messages in ingestion order into rows of ``request_no``, ``ticket_ids`` and JSON ``payload``."""
    indexed = add_row_index(
        messages.select("ingest_seq", "ticket_id", "text"),
        ["ingest_seq", "ticket_id"],
        "place",
    )
    item = F.struct(F.col("ticket_id").alias("id"), "text").alias("item")
    batches = indexed.groupBy(
        (F.floor(F.col("place") / tickets_per_request) + 1).alias("request_no")
    ).agg(F.sort_array(F.collect_list(F.struct("place", item)))["item"].alias("items"))
    return batches.select(
        "request_no",
        F.col("items.id").alias("ticket_ids"),
        F.to_json("items").alias("payload"),
    )


def build_requests_per_partition(
    messages: DataFrame, tickets_per_request: int
) -> DataFrame:
    """Batch like ``build_requests`` without a shuffle. Omits ``request_no`` and sorts only within each partition."""

    def split_into_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = [*range(0, len(batch), tickets_per_request), len(batch)]
            items = pa.StructArray.from_arrays(batch.columns, ["id", "text"])
            yield pa.record_batch({"items": pa.ListArray.from_arrays(offsets, items)})

    sorted_messages = messages.sortWithinPartitions("ingest_seq", "ticket_id").select(
        "ticket_id", "text"
    )
    batches = sorted_messages.mapInArrow(
        split_into_requests, "items array<struct<id:string,text:string>>"
    )
    return batches.select(
        F.col("items.id").alias("ticket_ids"), F.to_json("items").alias("payload")
    )


def summarise_backlog(
    tickets: DataFrame, cache: DataFrame, versions: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Count tickets with a valid, invalid or missing cached label per prompt version and month."""
    states = F.sort_array(
        F.collect_list(F.struct("prompt_version", F.col("label").isin(*labels)))
    )
    is_valid = F.try_element_at(F.map_from_entries("states"), F.col("prompt_version"))
    return (
        tickets.join(
            cache.groupBy("ticket_id").agg(states.alias("states")), "ticket_id", "left"
        )
        .groupBy("month", "states")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "prompt_version", F.explode(F.lit(list(versions)).cast("array<string>"))
        )
        .groupBy("prompt_version", "month")
        .agg(
            F.sum("n").alias("tickets"),
            sum_if(is_valid, "n").alias("cached_valid"),
            sum_if(~is_valid, "n").alias("cached_invalid"),
            sum_if(is_valid.isNull(), "n").alias("uncached"),
        )
    )
