"""Mix data sources using a curriculum of weights that change during training.

Integrating a source's weights gives its cumulative token demand at each training position. Its documents are
reshuffled each epoch and concatenated, and each is placed where the demand reaches the document's midpoint.

Sources stay in DataFrames throughout, so there is no limit on their number. Null is treated as a regular source.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.errors import InputError
from queuelens.llm.frames import pack_row, add_cumulative_offset
from queuelens.scaling.joins import join_lookup
from queuelens.scaling.ordering import add_row_index
from queuelens.sources.scratch import materialise


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def compute_document_sizes(
    docs: DataFrame,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return a materialised ``(id, source, size)`` table, the only document data needed to plan a mix.

    Sizes are summed per id and source, including null keys. Null and negative sizes count as 0.
    """
    sizes = docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        size.alias("size"),
    )
    return materialise(
        sizes.groupBy("id", "source").agg(
            F.sum(F.greatest("size", F.lit(0))).alias("size")
        )
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, source_size, weight)``, assigning weights round-robin in code point order, nulls last."""
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("last", F.isnull("source"))
    )
    weight = F.lit([float(value) for value in weights])[
        (F.col("place") % len(weights)).cast("int")
    ]
    return add_row_index(sources, ["last", "source"], "place").select(
        "source", "source_size", weight.alias("weight")
    )


def compute_capped_targets(
    sources: DataFrame, epochs: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column that allocates ``epochs`` times the total ``source_size`` in proportion to ``weight``.

    Targets are capped at ``max_epochs`` times the source size; the excess is redistributed until all caps are met.
    """
    sources = materialise(
        sources.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        remaining = F.sum("source_size") * float(epochs) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        num_capped, next_scale = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight))),
        ).first()
        if num_capped <= prev_num_capped or next_scale is None:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale, prev_num_capped = next_scale, num_capped


def build_ramp_schedule(targets: DataFrame) -> DataFrame:
    """Build a linear schedule that starts near the sources' natural proportions and averages to their targets.

    The slope is limited so that no weight becomes negative.
    """
    total_size, total_target = targets.agg(
        F.sum("source_size"), F.sum("target")
    ).first()
    target = F.col("target")
    surplus = (
        F.col("source_size") * ((total_target or 0.0) / (total_size or 1)) - target
    )
    slope = targets.agg(
        F.least(F.min(F.when(surplus > 0, target / surplus)), F.lit(1.0))
    ).first()[0]
    return targets.select(
        "source",
        F.array(target + surplus * slope, target - surplus * slope).alias("weights"),
    )


def assign_training_positions(
    sizes: DataFrame,
    schedule: DataFrame,
    budget: float,
    knots: Sequence[float] = (0.0, 1.0),
    seed: int = 0,
) -> DataFrame:
    """Return ``(id, source, size, epoch, position)`` for each document occurrence in a run of ``budget`` tokens.

    ``schedule`` has one row per source with its ``weights`` at the ``knots``, which increase from 0 to 1 over the run.
    Weights are normalised at each knot and linearly interpolated between knots. Null, missing and negative weights
    count as 0, as do sources absent from the schedule. Weights from duplicate rows are summed.

    Documents are never split, so a source deviates from its demand by at most half a document. An exhausted source
    starts a new epoch. Documents of size 0 are never selected. The order depends only on the ids and ``seed``.
    """
    if (
        len(knots) < 2
        or (knots[0], knots[-1]) != (0, 1)
        or any(a >= b for a, b in itertools.pairwise(knots))
    ):
        raise InputError("The knots of a schedule must rise from 0 to 1.")
    knot_positions = [float(knot * budget) for knot in knots]
    docs = sizes.filter(F.col("size") > 0).withColumn("key", null_safe_key("source"))
    source_sizes = docs.groupBy("key").agg(F.sum("size").alias("supply"))
    curves = materialise(
        _build_demand_curves(schedule, knot_positions).join(source_sizes, "key")
    )

    total_demand = F.element_at("demand", -1)
    last_epoch = F.floor((total_demand - 0.25) / F.col("supply")).cast("int")
    doc_epochs = join_lookup(docs, curves, ["key"], "id").filter(last_epoch >= 0)
    doc_epochs = doc_epochs.select(
        *docs.columns, F.explode(F.sequence(F.lit(0), last_epoch)).alias("epoch")
    )
    offsets = join_lookup(
        add_cumulative_offset(
            doc_epochs, ["key", "epoch"], F.col("size"), ["id", "epoch"], seed
        ),
        curves,
        ["key"],
        "id",
    )
    offsets = offsets.withColumn(
        "middle", F.col("epoch") * F.col("supply") + F.col("offset") + F.col("size") / 2
    )
    selected = offsets.filter(F.col("middle") < total_demand)
    return selected.select(
        "id",
        "source",
        "size",
        "epoch",
        _invert_demand_curve(F.col("middle"), knot_positions).alias("position"),
    )


def sort_in_training_order(
    docs: DataFrame,
    positions: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, once per occurrence, globally sorted by position, id and source.

    Documents not selected for the mix are dropped. Extra columns are preserved, and empty input returns no rows.
    """
    doc_positions = positions.groupBy(null_safe_key("id", "source").alias("key"))
    doc_positions = materialise(
        doc_positions.agg(F.collect_list("position").alias("at"))
    )
    packed = docs.select(
        pack_row(docs), null_safe_key(id_column, source_column).alias("key")
    )
    exploded = join_lookup(packed, doc_positions, ["key"], "key").select(
        "row", "key", F.explode("at").alias("position")
    )
    return exploded.orderBy("position", "key").select("row.*")


def null_safe_key(*columns: str) -> Column:
    """Build a null-safe join key, where nulls match only other nulls."""
    return F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))


def _build_demand_curves(
    schedule: DataFrame, knot_positions: Sequence[float]
) -> DataFrame:
    """Compute each source's normalised weights (``shares``) and their cumulative integral (``demand``) at each knot."""
    columns = [f"weight_{knot}" for knot in range(len(knot_positions))]
    weights = (
        F.greatest(F.get("weights", knot).cast("double"), F.lit(0.0))
        for knot in range(len(knot_positions))
    )
    sources = (
        schedule.groupBy(null_safe_key("source"))
        .agg(*map(F.sum, weights))
        .toDF("key", *columns)
    )
    shares = [
        F.col(name) / (total or 1.0)
        for name, total in zip(columns, sources.agg(*map(F.sum, columns)).first())
    ]
    areas = [
        (a + b) * ((end - start) / 2)
        for a, b, start, end in zip(
            shares, shares[1:], knot_positions, knot_positions[1:]
        )
    ]
    demand = itertools.accumulate(areas, initial=F.lit(0.0))
    return sources.select(
        "key", F.array(*shares).alias("shares"), F.array(*demand).alias("demand")
    )


def _invert_demand_curve(tokens: Column, knot_positions: Sequence[float]) -> Column:
    """Solve for the position where a source's demand, which is quadratic between knots, reaches ``tokens``."""
    roots = []
    for knot, (start, end) in enumerate(itertools.pairwise(knot_positions)):
        share = F.col("shares")[knot]
        remaining = tokens - F.col("demand")[knot]
        slope = F.try_divide(F.col("shares")[knot + 1] - share, F.lit(end - start))
        share_at_root = F.sqrt(
            F.greatest(share * share + 2 * slope * remaining, F.lit(0.0))
        )
        offset = F.coalesce(
            F.try_divide(2 * remaining, share + share_at_root), F.lit(0.0)
        )
        roots.append(F.when(tokens < F.col("demand")[knot + 1], start + offset))
    return F.coalesce(*roots)
