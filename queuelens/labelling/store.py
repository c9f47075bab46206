"""Persistent storage for labels, model calls and usage, to avoid duplicate charges and double counting."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators.calls import (
    LEDGER_COUNTERS,
    build_usage_ledger,
    usage_per_call,
)
from queuelens.sources import files, schemas
from queuelens.sources.stages import append, write_table
from queuelens.sources.tables import read_or_empty

_USAGE_SCHEMA = {
    "call_id": "bigint",
    "prompt_version": "string",
    "day": "date",
    **dict.fromkeys(LEDGER_COUNTERS, "bigint"),
}


class LabelStore:
    """A directory containing the label cache, the model call log and the usage ledger.

    Labels, calls and usage are append-only, so an interruption never loses saved data.
    The ledger is derived from them and can always be rebuilt. Only one job may use a store at a time.
    """

    def __init__(self, spark: SparkSession, store_dir: str, labels: Sequence[str]):
        self._spark = spark
        self._cache = f"{store_dir}/label_cache"
        self._calls = f"{store_dir}/model_calls"
        self._imported_usage = f"{store_dir}/imported_usage"
        self._ledger = f"{store_dir}/usage_ledger"
        self.labels = labels

    def has_labels(self) -> bool:
        """Return whether any run has saved labels to this store."""
        return files.exists(self._spark, self._cache)

    def cached(self, prompt_version: str | None = None) -> DataFrame:
        """Return one cached ``label`` per prompt version and ticket, or per ticket for the given version."""
        entries = self._entries()
        preferred_label = F.min_by(
            "label", F.struct(self._is_invalid(), "label")
        ).alias("label")
        if prompt_version is None:
            return entries.groupBy("ticket_id", "prompt_version").agg(preferred_label)
        return (
            entries.filter(F.col("prompt_version") == prompt_version)
            .groupBy("ticket_id")
            .agg(preferred_label)
        )

    def merged_with(self, *sources: DataFrame) -> DataFrame:
        """Preview the cache after an ``upsert`` without writing. ``is_change`` flags labels taken from the sources."""
        ranked_sources = [
            source.select(*schemas.LABEL_CACHE, F.lit(rank).alias("rank"))
            for rank, source in enumerate([self._entries(), *sources])
        ]
        preferred = F.min(F.struct(self._is_invalid(), "rank", "label"))
        candidates = reduce(DataFrame.union, ranked_sources).groupBy(
            "ticket_id", "prompt_version"
        )
        return candidates.agg(
            preferred["label"].alias("label"),
            (preferred["rank"] > 0).alias("is_change"),
        )

    def upsert(self, *sources: DataFrame) -> None:
        """Insert new labels and supersede invalid cached labels with valid ones. A valid label is never replaced.

        If sources conflict, the first valid label takes precedence, or the first label if none is valid.
        """
        can_skip_merge = len(sources) == 1 and not self.has_labels()
        self.add(
            sources[0]
            if can_skip_merge
            else self.merged_with(*sources).filter("is_change")
        )

    def add(self, entries: DataFrame) -> None:
        """Append labels without reading the cache. The tickets must not already have a valid label."""
        append(
            entries.select(*schemas.LABEL_CACHE).write.partitionBy("prompt_version"),
            self._cache,
        )

    def calls(self) -> DataFrame:
        """Return all model calls logged by labelling runs on this store."""
        return read_or_empty(self._spark, self._calls, schemas.MODEL_CALLS)

    def last_wave(self) -> DataFrame | None:
        """Return the calls in the latest committed ``wave`` partition, or None if there is none."""
        markers = files.glob_paths(self._spark, f"{self._calls}/wave=*/_SUCCESS")
        waves = [
            int(marker.removesuffix("/_SUCCESS").rpartition("=")[2])
            for marker in markers
        ]
        return (
            read_or_empty(
                self._spark, f"{self._calls}/wave={max(waves)}", schemas.MODEL_CALLS
            )
            if waves
            else None
        )

    def log_calls(self, calls: DataFrame, first_request_id: int) -> DataFrame:
        """Write the calls to a ``wave`` partition and read them back, so downstream actions do not repeat them."""
        return write_table(
            calls.select(*schemas.MODEL_CALLS), f"{self._calls}/wave={first_request_id}"
        )

    def import_usage(self, calls: DataFrame) -> None:
        """Append usage for calls made outside this store, skipping previously imported call ids."""
        existing_usage = read_or_empty(self._spark, self._imported_usage, _USAGE_SCHEMA)
        new_usage = (
            usage_per_call(calls)
            .dropDuplicates(["call_id"])
            .join(existing_usage, "call_id", "left_anti")
        )
        append(new_usage.write, self._imported_usage)

    def write_ledger(self, prompts: DataFrame) -> DataFrame:
        """Write cumulative usage per prompt version as JSON and read it back."""
        usage = read_or_empty(
            self._spark, self._imported_usage, _USAGE_SCHEMA
        ).unionByName(usage_per_call(self.calls()))
        ledger = build_usage_ledger(prompts, usage)
        ledger.write.partitionBy("prompt_version").json(self._ledger, mode="overwrite")
        return (
            self._spark.read.schema(ledger.schema)
            .json(self._ledger)
            .select(*ledger.columns)
        )

    def _entries(self) -> DataFrame:
        return read_or_empty(self._spark, self._cache, schemas.LABEL_CACHE)

    def _is_invalid(self) -> Column:
        return ~F.col("label").isin(*self.labels)
