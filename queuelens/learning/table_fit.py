"""Distributed training for vocabularies too large to broadcast, with coefficient slices in one materialised table.

Term ``index`` maps to row ``index // num_slices`` of slice ``index % num_slices``, spreading frequent terms across all
slices. The serialised text batches are partitioned into groups once. In each pass, a slice sends every group only the
rows that group needs and receives their gradients. A slice's state row holds its full optimiser history, so sums and
inner products are computed within a task.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.learning.descent import minimise
from queuelens.learning.slices import Slice
from queuelens.learning.tiles import Batch, total_loss
from queuelens.scaling.bounds import collect_bounded
from queuelens.session import MemoryTrimmer, unless_configured
from queuelens.settings import Settings
from queuelens.sources.scratch import bulky, materialise, release

_COEFFICIENTS_PER_SLICE = 196_608
_BATCHES_PER_GROUP = 8
_SINGLE_ROW_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.batchSize": "1"}
_MESSAGE_SCHEMA = "receiver long, sender long, content binary"
_STATE_SCHEMA = "slice long, packed binary, wanted binary, totals array<double>"


def fit_in_slices(
    batches: DataFrame, vocab_size: int, priors: np.ndarray, settings: Settings
) -> DataFrame:
    """Fit and materialise ``coefficients`` per term ``index``. Rows at index ``vocab_size`` sum to the intercept's."""
    stored = materialise(
        bulky(
            batches.select("packed", F.monotonically_increasing_id().alias("batch")),
            "packed",
        )
    )
    count = stored.count()
    num_groups = max(
        math.ceil(count / _BATCHES_PER_GROUP),
        min(count, stored.sparkSession.sparkContext.defaultParallelism),
    )
    num_slices = max(
        num_groups, math.ceil(vocab_size * len(priors) / _COEFFICIENTS_PER_SLICE)
    )
    grouped = _assign_groups_round_robin(stored, num_groups)

    def send_column_sums(group: pa.Table) -> pa.Table:
        group_batches, columns, slice_indices = _deserialise_group(group, num_slices)
        sums = sum(
            np.bincount(batch.columns, batch.column_sums, len(columns))
            for batch in group_batches
        )
        return _serialise_messages(
            group["group"][0],
            [
                (np.append(columns[idx[:-1]] // num_slices, -1), sums[idx])
                for idx in slice_indices
            ],
        )

    def initialise_slice(messages: pa.Table) -> pa.Table:
        slice_id = messages["receiver"][0].as_py()
        payloads = _deserialise_messages(messages)
        sums = np.zeros(len(range(slice_id, vocab_size, num_slices)) + 1)
        for rows, column_sums in payloads.values():
            sums[rows] += column_sums
        rows_by_group = {group_id: rows for group_id, (rows, _) in payloads.items()}
        return _serialise_state(
            slice_id, Slice.start(sums, priors, slice_id == 0), rows_by_group, loss=0.0
        )

    def extract_coefficients(
        states: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for slice_id, coef_slice, _ in _deserialise_states(states):
            coefficients = pa.array(
                list(coef_slice.uncentre(coef_slice.track.point).astype(float))
            )
            yield pa.record_batch(
                {
                    "index": [*range(slice_id, vocab_size, num_slices), vocab_size],
                    "coefficients": coefficients,
                }
            )

    try:
        with unless_configured(stored.sparkSession, _SINGLE_ROW_CACHE_CONF):
            grouped.persist(StorageLevel.DISK_ONLY).count()
        init_messages = grouped.groupBy("group").applyInArrow(
            send_column_sums, _MESSAGE_SCHEMA
        )
        state = materialise(
            bulky(
                init_messages.groupBy("receiver").applyInArrow(
                    initialise_slice, _STATE_SCHEMA
                ),
                "packed",
            )
        )
        initial = _Position(
            grouped,
            num_groups,
            num_slices,
            MemoryTrimmer(stored.sparkSession),
            settings.loss_weight,
            state,
        )
        solution = minimise(initial, settings.fit_tolerance, settings.max_iterations)
    finally:
        grouped.unpersist()
    fitted = materialise(
        solution.state.mapInArrow(
            extract_coefficients, "index long, coefficients array<double>"
        )
    )
    release(stored, solution.state)
    return fitted


@dataclass(frozen=True)
class _Position:
    grouped: DataFrame
    groups: int
    slices: int
    memory: MemoryTrimmer
    loss_weight: float
    state: DataFrame
    value: float = math.inf
    products: np.ndarray | None = None

    def step(self, weights: np.ndarray) -> "_Position":
        num_slices = self.slices
        loss_weight = self.loss_weight

        def send_coefficients(
            states: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for slice_id, coef_slice, rows_by_group in _deserialise_states(states):
                coefficients = coef_slice.uncentre(coef_slice.track.ahead(weights))
                yield from _serialise_messages(
                    slice_id,
                    [coefficients[rows] for rows in rows_by_group.values()],
                    rows_by_group,
                ).to_batches()

        def compute_gradients(group: pa.Table, messages: pa.Table) -> pa.Table:
            group_batches, columns, slice_indices = _deserialise_group(
                group, num_slices
            )
            payloads = _deserialise_messages(messages)
            coefficients = np.zeros((len(columns), payloads[0].shape[1]), np.float32)
            for slice_id, idx in enumerate(slice_indices):
                coefficients[idx] += payloads[slice_id]
            loss, gradients = total_loss(group_batches, coefficients)
            return _serialise_messages(
                group["group"][0],
                [
                    (loss_weight * loss, loss_weight * gradients[idx])
                    for idx in slice_indices
                ],
            )

        def update_slice(state: pa.Table, messages: pa.Table) -> pa.Table:
            ((slice_id, coef_slice, rows_by_group),) = _deserialise_states(
                state.to_batches()
            )
            loss = 0.0
            gradients = np.zeros_like(coef_slice.track.point)
            for group_id, (group_loss, group_gradients) in _deserialise_messages(
                messages
            ).items():
                loss += group_loss
                gradients[rows_by_group[group_id]] += group_gradients
            return _serialise_state(
                slice_id,
                coef_slice.moved(coef_slice.track.ahead(weights), gradients),
                rows_by_group,
                loss,
            )

        coef_messages = self.state.mapInArrow(
            send_coefficients, _MESSAGE_SCHEMA
        ).repartition(self.groups, "receiver")
        grad_messages = (
            self.grouped.groupBy("group")
            .cogroup(coef_messages.groupBy("receiver"))
            .applyInArrow(compute_gradients, _MESSAGE_SCHEMA)
        )
        state = (
            self.state.groupBy("slice")
            .cogroup(grad_messages.groupBy("receiver"))
            .applyInArrow(update_slice, _STATE_SCHEMA)
        )
        state = materialise(bulky(state, "packed"))
        totals = state.select(F.posexplode("totals")).groupBy("pos").sum("col")
        objective, *inner_products = (
            total for _, total in sorted(collect_bounded(totals, "inner products"))
        )
        self.memory.trim()
        return replace(
            self, state=state, value=objective, products=np.array(inner_products)
        )

    def discard(self) -> None:
        release(self.state)


def _assign_groups_round_robin(batches: DataFrame, num_groups: int) -> DataFrame:
    """Assign each batch a ``group`` round-robin to avoid skew. Only batch ids pass through the global window."""
    group_id = F.row_number().over(Window.orderBy("batch")).cast("long") % num_groups
    assigned = batches.join(
        F.broadcast(batches.select("batch", group_id.alias("group"))), "batch"
    ).select("group", "packed")
    return assigned.repartition(num_groups, "group").sortWithinPartitions("group")


def _deserialise_group(
    group: pa.Table, num_slices: int
) -> tuple[Iterator[Batch], np.ndarray, list[np.ndarray]]:
    """Return a group's reindexed batches, its term indices, and each slice's positions in them (intercept last)."""

    def iter_batches() -> Iterator[Batch]:
        return (Batch.from_bytes(packed.as_buffer()) for packed in group["packed"])

    columns = np.sort(
        pa.chunked_array([batch.columns for batch in iter_batches()]).unique()
    )
    order = np.argsort(columns[:-1] % num_slices, kind="stable")
    slice_indices = np.split(
        order, np.searchsorted(columns[order] % num_slices, np.arange(1, num_slices))
    )
    group_batches = (
        batch._replace(columns=np.searchsorted(columns, batch.columns))
        for batch in iter_batches()
    )
    return group_batches, columns, [np.append(idx, -1) for idx in slice_indices]


def _serialise_state(
    slice_id: int, coef_slice: Slice, rows_by_group: dict, loss: float
) -> pa.Table:
    row = {
        "slice": slice_id,
        "packed": coef_slice.to_bytes(),
        "wanted": pickle.dumps(rows_by_group),
    }
    return pa.Table.from_pylist(
        [row | {"totals": [coef_slice.value(loss), *coef_slice.track.products()]}]
    )


def _deserialise_states(
    states: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Slice, dict]]:
    """Yield each slice's id, the deserialised slice, and the row indices that each group needs from it."""
    for batch in states:
        for slice_id, packed, rows_by_group in zip(
            batch["slice"], batch["packed"], batch["wanted"]
        ):
            yield slice_id.as_py(), Slice.from_bytes(packed.as_buffer()), pickle.loads(
                rows_by_group.as_buffer()
            )


def _serialise_messages(
    sender: int, payloads: list, receivers: Iterable[int] | None = None
) -> pa.Table:
    routing_columns = {
        "receiver": list(receivers or range(len(payloads))),
        "sender": pa.repeat(sender, len(payloads)),
    }
    return pa.table(routing_columns | {"content": list(map(pickle.dumps, payloads))})


def _deserialise_messages(messages: pa.Table) -> dict:
    return {
        message["sender"]: pickle.loads(message["content"])
        for message in messages.sort_by("sender").to_pylist()
    }
