"""Send cache misses to the model from the executors in waves (batches of requests), checkpointing after each."""

import logging
import time
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from queuelens.errors import InputError
from queuelens.functions.lookups import map_lookup
from queuelens.labelling.attempts import ACCESS_DENIED_MESSAGE, send_sequentially
from queuelens.labelling.models import Model
from queuelens.labelling.requests import build_requests_per_partition
from queuelens.labelling.store import LabelStore
from queuelens.operators.calls import latest_answers
from queuelens.operators.ownership import filter_valid_labels
from queuelens.settings import DEFAULTS, Settings
from queuelens.sources import schemas
from queuelens.sources.scratch import materialise, release

log = logging.getLogger(__name__)

_ATTEMPT_COLUMNS = (
    "attempt",
    "sent_at",
    "ticket_ids",
    "reply_text",
    "failure",
    "token_usage",
)
_ATTEMPT_SCHEMA = {
    "request_no": "bigint",
    **{name: schemas.MODEL_CALLS[name] for name in _ATTEMPT_COLUMNS},
}
_ATTEMPTS_PER_BATCH = 1000
_INITIAL_REQUESTS_PER_TASK = 20


def label_uncached_messages(
    messages: DataFrame,
    model: Model,
    system_prompt: str,
    store: LabelStore,
    settings: Settings = DEFAULTS,
) -> None:
    """Request labels for prepared messages that are missing from the cache and save them to the store.

    A small first wave measures throughput, and later waves are sized to take ``seconds_between_saves``. After an
    interruption or executor loss, at most the requests of the in-flight wave are resent.
    """
    last_request_id = last_call_id = 0
    if (calls := store.last_wave()) is not None:
        # An earlier run may have stopped between logging its last wave and caching the labels.
        store.upsert(_extract_labels(calls, store, settings)[0])
        last_request_id, last_call_id = calls.agg(
            F.max("request_id"), F.max("call_id")
        ).first()
    id_columns = {
        "call_id": last_call_id
        + (F.col("request_no") - 1) * (settings.max_attempts + 1)
        + F.col("attempt")
        + 1,
        "request_id": last_request_id + F.col("request_no"),
        "prompt_version": F.lit(settings.prompt_version),
    }

    cache_misses = find_cache_misses(
        messages, store.cached(settings.prompt_version), store.labels, settings
    )
    queue = _RequestQueue(
        build_requests_per_partition(cache_misses, settings.tickets_per_request)
    )
    default_parallelism = messages.sparkSession.sparkContext.defaultParallelism
    num_tasks = settings.concurrent_requests or (
        1 if settings.pause_seconds else default_parallelism
    )
    sent = 0
    requests_per_task = _INITIAL_REQUESTS_PER_TASK
    while sent < queue.size:
        started = time.monotonic()
        count = min(
            num_tasks * min(requests_per_task, settings.requests_between_saves),
            queue.size - sent,
        )
        attempts = _send_requests(
            queue.between(sent, sent + count),
            min(num_tasks, count),
            model,
            system_prompt,
            settings,
        )
        calls = store.log_calls(
            attempts.withColumns(id_columns),
            first_request_id=last_request_id + sent + 1,
        )
        new_labels, abort_reason = _extract_labels(calls, store, settings)
        store.add(new_labels)
        if abort_reason:
            raise InputError(abort_reason)
        sent += count
        requests_per_task = max(
            1,
            int(
                settings.seconds_between_saves
                * count
                / num_tasks
                / (time.monotonic() - started)
            ),
        )
        log.info("Saved the answers to %d of %d requests", sent, queue.size)
    release(queue.table)


def find_cache_misses(
    messages: DataFrame, cached: DataFrame, labels: Sequence[str], settings: Settings
) -> DataFrame:
    """Return the messages that still need labelling, given the prompt version's ``cached`` labels."""
    reusable_labels = (
        filter_valid_labels(cached, labels) if settings.retry_invalid_labels else cached
    )
    return messages.join(reusable_labels, "ticket_id", "left_anti")


class _RequestQueue:
    """Requests materialised by partition and numbered globally, so each wave reads only the partitions it needs."""

    def __init__(self, requests: DataFrame):
        position_columns = {
            "part": F.spark_partition_id().cast("string"),
            "place": F.monotonically_increasing_id(),
        }
        self.table = materialise(requests.withColumns(position_columns), "part")
        self._parts = sorted(
            self.table.groupBy("part").agg(F.min("place"), F.count("*")).collect()
        )
        *self._starts, self.size = accumulate(
            (count for _, _, count in self._parts), initial=0
        )

    def between(self, start_exclusive: int, end_inclusive: int) -> DataFrame:
        offsets = {
            partition: partition_start + 1 - first_row_id
            for (partition, first_row_id, count), partition_start in zip(
                self._parts, self._starts
            )
            if start_exclusive < partition_start + count
            and partition_start < end_inclusive
        }
        requests = self.table.where(F.col("part").isin(*offsets))
        numbered = requests.withColumn(
            "request_no", F.col("place") + map_lookup("part", offsets, "bigint")
        )
        return numbered.where(
            F.col("request_no").between(start_exclusive + 1, end_inclusive)
        )


def _extract_labels(
    calls: DataFrame, store: LabelStore, settings: Settings
) -> tuple[DataFrame, str | None]:
    """Return a wave's labels and the reason to abort, if any. On abort, tickets without a reply stay unlabelled."""
    abort_reason, failure, reply_count, request_count = calls.agg(
        F.max(
            F.when(F.col("failure").startswith(ACCESS_DENIED_MESSAGE), F.col("failure"))
        ),
        F.max("failure"),
        F.count_if(F.isnull("failure")),
        F.count_if(F.col("attempt") == 1),
    ).first()
    if (
        not abort_reason
        and not reply_count
        and request_count >= settings.max_unanswered_requests
    ):
        abort_reason = f"{ACCESS_DENIED_MESSAGE}: {request_count} requests in a row failed, one with {failure}"
    return (
        latest_answers(
            calls.where(F.isnull("failure")) if abort_reason else calls, store.labels
        ),
        abort_reason,
    )


def _send_requests(
    requests: DataFrame,
    num_tasks: int,
    model: Model,
    system_prompt: str,
    settings: Settings,
) -> DataFrame:
    """Return one row per attempt. Evaluating the result makes billed calls, so it must be written exactly once."""
    schema = StructType.fromDDL(schemas.to_ddl(_ATTEMPT_SCHEMA))
    arrow_schema = to_arrow_schema(schema)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_requests = (
            request for batch in batches for request in batch.to_pylist()
        )
        attempts = send_sequentially(pending_requests, model, system_prompt, settings)
        while rows := list(islice(attempts, _ATTEMPTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    partitioned = requests.repartitionById(
        num_tasks, (F.col("request_no") % num_tasks).cast("int")
    )
    return partitioned.select("request_no", "ticket_ids", "payload").mapInArrow(
        send_partition, schema
    )
