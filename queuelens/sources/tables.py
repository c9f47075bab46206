"""Readers for the input folder, which holds one ``<name>.parquet`` or ``<name>.csv`` file or folder per table."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.errors import InputError
from queuelens.policy import (
    GOLD_SETS,
    STANDARD_CATEGORIES,
    STANDARD_CHANNELS,
    Category,
    Channel,
    NoteRule,
)
from queuelens.scaling.bounds import collect_bounded
from queuelens.sources import files, schemas
from queuelens.sources.csv_tables import read_csv_table
from queuelens.sources.schemas import Schema, validate_schema, to_ddl


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any query plan."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(dtype).alias(name) for name, dtype in schema.items())
        )
        .limit(0)
    )


def read_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


class Tables:
    """The tables in an input folder, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def locate(self, name: str) -> str | None:
        """Return the path of a table, or None if it does not exist."""
        candidates = (
            f"{self.data_dir}/{name}.{suffix}" for suffix in ("parquet", "csv")
        )
        return next(
            (path for path in candidates if files.exists(self.spark, path)), None
        )

    def read(
        self, name: str, schema: Schema, required: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the ``schema`` columns present in a table. The ``required`` columns (default: all) must exist."""
        df = self.read_checked(name, schema, required)
        return df.select(*(column for column in schema if column in df.columns))

    def read_checked(
        self, name: str, schema: Schema, required: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a table and validate it against ``schema``, keeping any extra columns."""
        path = self._path(name)
        if path.endswith(".csv"):
            return read_csv_table(self.spark, path, schema, required or schema)
        return validate_schema(
            self.spark.read.parquet(path), schema, required or schema, path
        )

    def reopen_policy(self) -> None:
        """Invalidate the cached roster, categories, labels and channels, since their sources may have changed."""
        for name in ("roster", "categories", "labels", "channels"):
            vars(self).pop(name, None)

    @cached_property
    def tickets(self) -> DataFrame:
        """The raw helpdesk export, before filtering and deduplication."""
        return self.read("tickets", schemas.TICKETS, schemas.REQUIRED_TICKET_COLUMNS)

    @cached_property
    def roster(self) -> DataFrame:
        """One row per assignment of an agent to a team."""
        return self.read("agents", schemas.AGENTS)

    @cached_property
    def exports(self) -> DataFrame:
        """Newer ticket exports awaiting ingestion, one CSV file per row."""
        return self.read("ticket_exports", schemas.TICKET_EXPORTS)

    @cached_property
    def orders(self) -> DataFrame:
        """Shop orders. Rows with the same ``order_id`` are duplicates."""
        return self.read("shop_orders", schemas.SHOP_ORDERS)

    @cached_property
    def products(self) -> DataFrame:
        """The product name of each SKU."""
        return self.read("products", schemas.PRODUCTS)

    @cached_property
    def prompts(self) -> DataFrame:
        """Text and prior usage per prompt version. Falls back to ``prompts/<version>.txt`` if there is no table."""
        prompt_glob = f"{self.data_dir}/prompts/*.txt"
        if self.locate("prompts") or not files.glob_paths(self.spark, prompt_glob):
            return self.read("prompts", schemas.PROMPTS)
        version = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
        texts_df = self.spark.read.text(prompt_glob, wholetext=True)
        return texts_df.select(version, "value", F.lit(None).cast("string")).toDF(
            *schemas.PROMPTS
        )

    @cached_property
    def model_calls(self) -> DataFrame:
        """The log of labelling attempts. Rows with the same ``call_id`` are duplicates."""
        return self.read("model_calls", schemas.MODEL_CALLS)

    @cached_property
    def label_cache(self) -> DataFrame:
        """Cached labels from previous LLM calls; empty if there are none yet."""
        return self._optional("label_cache", schemas.LABEL_CACHE)

    @cached_property
    def reviewed(self) -> DataFrame:
        """Manually reviewed labels, unioned with any corrected ``review_dev`` or ``review_test`` sheet."""
        df = self._optional("reviewed_labels", schemas.REVIEWED_LABELS)
        for gold_set in GOLD_SETS:
            if self.locate(f"review_{gold_set}"):
                sheet_df = self.read(f"review_{gold_set}", schemas.REVIEW_SHEET)
                df = df.unionByName(
                    sheet_df.select(
                        *schemas.REVIEW_SHEET, F.lit(gold_set).alias("gold_set")
                    )
                )
        return df

    @cached_property
    def categories(self) -> list[Category]:
        """The taxonomy in prompt order."""
        if not self.locate("categories"):
            return STANDARD_CATEGORIES
        rows = collect_bounded(
            self.read("categories", schemas.CATEGORIES), "categories"
        )
        rows.sort(key=lambda row: (row.list_order, row.label))
        return [Category(row.label, row.owner_team) for row in rows]

    @cached_property
    def labels(self) -> list[str]:
        """The valid labels in prompt order."""
        return [category.label for category in self.categories]

    @cached_property
    def channels(self) -> list[Channel]:
        """The SLA and frontline team for each channel."""
        if not self.locate("channels"):
            return STANDARD_CHANNELS
        rows = collect_bounded(self.read("channels", schemas.CHANNELS), "channels")
        return [
            Channel(row.channel, row.sla_minutes, row.frontline_team) for row in rows
        ]

    @cached_property
    def note_rules(self) -> list[NoteRule]:
        """The keyword rules for closing notes, sorted by ``rule_order``."""
        rows = collect_bounded(
            self.read("note_rules", schemas.NOTE_RULES), "note rules"
        )
        return sorted(
            NoteRule(row.rule_order, row.label, row.note_pattern) for row in rows
        )

    @cached_property
    def prompt_texts(self) -> dict[str, str]:
        """The prompt templates by version."""
        return dict(
            collect_bounded(
                self.prompts.select("prompt_version", "prompt_text"), "prompts"
            )
        )

    def _path(self, name: str) -> str:
        path = self.locate(name)
        if path is None:
            raise InputError(
                f"{self.data_dir} holds neither {name}.parquet nor {name}.csv"
            )
        return path

    def _optional(self, name: str, schema: Schema) -> DataFrame:
        return (
            self.read(name, schema).select(*schema)
            if self.locate(name)
            else empty_table(self.spark, schema)
        )
