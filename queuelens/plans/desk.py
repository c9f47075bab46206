"""Shared job context: input tables, common derived views and output paths."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from queuelens.functions.text import prepare_message
from queuelens.labelling.store import LabelStore
from queuelens.operators import cleaning, ownership
from queuelens.operators.roster import join_roster
from queuelens.operators.sampling import sample_ticket_rows
from queuelens.operators.volumes import count_tickets
from queuelens.settings import DEFAULTS, Settings
from queuelens.sources.scratch import new_output_folder
from queuelens.sources.tables import Tables

CLEAN_STAGE = "clean_tickets"
LABELLED_STAGE = "labelled_tickets"
CLASSIFIER = "classifier"


class DeskContext(Tables):
    """Data and run settings for a single support desk."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        output_dir: str | None = None,
    ):
        super().__init__(spark, data_dir)
        self.settings = settings
        self._output_dir = output_dir

    @cached_property
    def output_dir(self) -> str:
        """The output directory for this run."""
        return str(self._output_dir or new_output_folder(self.spark)).rstrip("/")

    def output(self, name: str) -> str:
        """Return the path of an output table."""
        return f"{self.output_dir}/{name}"

    def report(self, name: str) -> str:
        """Return the path of a CSV report."""
        return self.output(f"reports/{name}")

    @cached_property
    def kept(self) -> DataFrame:
        """Raw tickets in the reporting period, deduplicated to one row per ticket."""
        return cleaning.filter_and_deduplicate_tickets(self.tickets, self.settings)

    @cached_property
    def dated(self) -> DataFrame:
        """Deduplicated in-period tickets with a ``month`` column."""
        return cleaning.add_month(self.kept)

    @cached_property
    def timed(self) -> DataFrame:
        """Deduplicated in-period tickets with local timestamps, month and durations."""
        return cleaning.add_timings(self.kept, self.settings)

    @cached_property
    def store(self) -> LabelStore:
        """The store for labels, model calls and the usage ledger in the output directory."""
        return LabelStore(self.spark, self.output_dir, self.labels)

    @cached_property
    def all_labels(self) -> DataFrame:
        """The input label cache, merged with any labels that earlier runs stored in the output directory."""
        has_store = self._output_dir is not None and self.store.has_labels()
        return (
            self.store.merged_with(self.label_cache).drop("is_change")
            if has_store
            else self.label_cache
        )

    @cached_property
    def cached_labels(self) -> DataFrame:
        """Cached labels for the configured prompt version."""
        return ownership.get_labels_for_version(
            self.all_labels, self.settings.prompt_version
        )

    @cached_property
    def valid_labels(self) -> DataFrame:
        """Cached labels that are in the taxonomy."""
        return ownership.filter_valid_labels(self.cached_labels, self.labels)

    @cached_property
    def gold(self) -> DataFrame:
        """Manually reviewed rows with a valid gold label."""
        return ownership.filter_valid_labels(self.reviewed, self.labels, "gold_label")

    def sample(
        self, size: int, seed: int, without: DataFrame | None = None
    ) -> DataFrame:
        """Return a deterministic sample of deduplicated in-period tickets, excluding those in ``without``."""
        in_period = self.tickets.filter(cleaning.in_period(self.settings))
        return cleaning.filter_and_deduplicate_tickets(
            sample_ticket_rows(in_period, size, seed, without), self.settings
        )

    def with_text(self, tickets: DataFrame) -> DataFrame:
        """Add ``text``, the preprocessed customer message."""
        return tickets.withColumn(
            "text", prepare_message("customer_message", self.settings.message_chars)
        )

    def with_owner(self, df: DataFrame) -> DataFrame:
        """Add ``true_owner`` using this desk's ownership policy."""
        return ownership.add_true_owner(
            df, self.categories, self.channels, self.settings.require_owner
        )

    def tickets_with(self, *columns: str) -> DataFrame:
        """Return ``dated`` tickets with the requested columns, joining the roster and labels only when required."""
        tickets = self.dated
        if {"true_category", "true_owner"} & set(columns):
            tickets = ownership.add_true_category(tickets, self.valid_labels)
        if "true_owner" in columns:
            tickets = self.with_owner(tickets)
        if "agent_team" in columns:
            tickets = join_roster(tickets, self.roster)
        return tickets

    def counts(self, *dimensions: str) -> DataFrame:
        """Count tickets grouped by any of the columns available from ``tickets_with``."""
        return count_tickets(self.tickets_with(*dimensions), *dimensions)
