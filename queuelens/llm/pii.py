"""Pseudonymise personal data and secrets with surrogates that are consistent and unique across a corpus."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from queuelens.errors import InputError
from queuelens.llm.entities import find_mentions, replace_mentions
from queuelens.llm.frames import pack_row
from queuelens.llm.surrogates import (
    Entity,
    fingerprint,
    resolve_entity,
    generate_surrogate,
    apply_original_format,
)
from queuelens.llm.texts import slices
from queuelens.scaling.joins import join_lookup
from queuelens.scaling.ordering import keep_first_per_key
from queuelens.sources.scratch import materialise, release

_MAX_ATTEMPTS = 64
_ENTITY_COLUMNS = list(Entity._fields)
_DETECTIONS_SCHEMA = pa.schema(
    {
        "text_hash": pa.int64(),
        "kind": pa.string(),
        "digest": pa.binary(),
        "shape": pa.string(),
    }
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_REWRITTEN_SCHEMA = pa.schema({"text": pa.string(), "spans": _SPANS_TYPE})


def replace_personal_data(
    docs: DataFrame,
    key: str,
    text_column: str = "text",
    spans_column: str | None = None,
) -> DataFrame:
    """Replace names, e-mail and IP addresses, secrets, and phone, card, account and social security numbers.

    For a given secret ``key``, an entity maps to the same surrogate in every document. Surrogates are unique within
    each entity kind and never match a real entity in the corpus. Scratch tables store keyed digests, never raw values.

    All rows and other columns are preserved regardless of column names, and no id column is required. Null, empty and
    PII-free texts are unchanged, and identical texts stay identical. If set, ``spans_column`` holds the ``kind``,
    ``start`` and ``end`` of each surrogate, in code points of the new text, and overwrites any column of that name.
    """
    if not key:
        raise InputError("Surrogates need a secret key.")
    key_bytes = key.encode()
    rows = docs.select(
        pack_row(docs),
        F.col(text_column).alias("text"),
        F.xxhash64(text_column).alias("text_hash"),
    )

    def detect_in_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _detect_entities(batch[span], key_bytes)
                for span in slices(batch["text"])
            )

    @F.arrow_udf(from_arrow_schema(_REWRITTEN_SCHEMA))
    def pseudonymise(texts: pa.Array, retries: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _pseudonymise_texts(texts[span], retries[span], key_bytes)
                for span in slices(texts)
            ]
        )

    detections = materialise(
        rows.drop("row").mapInArrow(
            detect_in_batches, from_arrow_schema(_DETECTIONS_SCHEMA)
        )
    )
    retried_entities = _resolve_collisions(detections, key_bytes)
    # Nearly all entities keep their first surrogate, which tasks compute locally. Only retried entities need a lookup.
    retries = (
        join_lookup(detections, retried_entities, _ENTITY_COLUMNS, "text_hash")
        .dropna(subset="attempt")
        .groupBy("text_hash")
    )
    retries = materialise(
        retries.agg(
            F.collect_set(F.struct(*_ENTITY_COLUMNS, "attempt")).alias("retries")
        )
    )
    release(detections, retried_entities)

    rewritten = join_lookup(rows.drop("text"), retries, ["text_hash"], "row").select(
        "row",
        pseudonymise.asNondeterministic()(F.col("row")[text_column], "retries").alias(
            "new"
        ),
    )
    row = F.col("row").withField(
        text_column, F.coalesce("new.text", F.col("row")[text_column])
    )
    row = row.withField(spans_column, F.col("new.spans")) if spans_column else row
    return rewritten.select(row.alias("row")).select("row.*")


def _detect_entities(batch: pa.RecordBatch, key: bytes) -> pa.RecordBatch:
    text_hashes = batch["text_hash"].to_pylist()
    detections = {
        (text_hashes[row_index], *resolve_entity(key, kind, gender, text[start:end]))
        for row_index, text, mentions in find_mentions(batch["text"])
        for start, end, kind, gender in mentions
    }
    return pa.RecordBatch.from_struct_array(
        pa.array(sorted(detections), pa.struct(_DETECTIONS_SCHEMA))
    )


def _resolve_collisions(detections: DataFrame, key: bytes) -> DataFrame:
    """Return a materialised table of entities whose first surrogate collided, with the ``attempt`` that succeeded.

    Each iteration generates a candidate surrogate for every pending entity. If several entities have the same unused
    candidate, it is assigned to the first in digest order.
    """

    @F.arrow_udf("binary")
    def hash_candidates(
        kinds: pa.Array, digests: pa.Array, shapes: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        entity_attempts = zip(
            map(Entity, kinds.to_pylist(), digests.to_pylist(), shapes.to_pylist()),
            attempts.to_pylist(),
        )
        return pa.array(
            [
                fingerprint(key, entity.kind, generate_surrogate(key, entity, n))
                for entity, n in entity_attempts
            ],
            pa.binary(),
        )

    entities = materialise(detections.select(*_ENTITY_COLUMNS).distinct())
    pending = entities
    reserved = entities.select(F.col("digest").alias("surrogate"))
    scratch_tables = [entities]
    retried_entities = entities.limit(0).withColumn("attempt", F.lit(0))
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.withColumn("attempt", F.lit(attempt)).withColumn(
            "surrogate", hash_candidates(*_ENTITY_COLUMNS, "attempt")
        )
        candidates = materialise(candidates)
        collisions = reserved.join(candidates, "surrogate", "left_semi")
        assigned = materialise(
            keep_first_per_key(
                candidates.join(collisions, "surrogate", "left_anti"),
                ["surrogate"],
                _ENTITY_COLUMNS,
            )
        )
        scratch_tables += candidates, assigned
        if attempt:
            retried_entities = retried_entities.unionByName(assigned.drop("surrogate"))
        if assigned.count() == candidates.count():
            retried_entities = materialise(retried_entities)
            release(*scratch_tables)
            return retried_entities
        pending = candidates.join(assigned, _ENTITY_COLUMNS, "left_anti").select(
            *_ENTITY_COLUMNS
        )
        reserved = reserved.unionByName(assigned.select("surrogate"))
    raise InputError(
        "The corpus holds so many entities of one format that no distinct surrogates are left."
    )


def _pseudonymise_texts(
    texts: pa.Array, retries: pa.Array, key: bytes
) -> pa.StructArray:
    """Return each row's rewritten text and spans. Unchanged texts are null to avoid sending them back to the JVM."""
    results = [(None, [])] * len(texts)
    for row_index, text, mentions in find_mentions(texts):
        attempts = {
            Entity(*map(retry.get, _ENTITY_COLUMNS)): retry["attempt"]
            for retry in retries[row_index].as_py() or ()
        }
        surrogates, spans, shift = [], [], 0
        for start, end, kind, gender in mentions:
            entity = resolve_entity(key, kind, gender, text[start:end])
            surrogates.append(
                apply_original_format(
                    kind,
                    text[start:end],
                    generate_surrogate(key, entity, attempts.get(entity, 0)),
                )
            )
            spans.append((kind, start + shift, start + shift + len(surrogates[-1])))
            shift = spans[-1][2] - end
        results[row_index] = replace_mentions(text, mentions, surrogates), spans
    return pa.array(results, pa.struct(_REWRITTEN_SCHEMA))
