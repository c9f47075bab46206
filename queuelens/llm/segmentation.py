"""Sample distinct SentencePiece segmentations of each text, and decode piece ids back to text.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k samples them without replacement
(Kool et al., 2019). An A* search finds the top k while drawing noise only for the branches it visits. A branch's key is
its maximum perturbed score, which is itself a Gumbel variable, truncated at the parent's key.
"""

import heapq
import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuelens.errors import InputError
from queuelens.llm.lattice import NO_EDGE, Lattice
from queuelens.llm.pieces import PieceModel
from queuelens.llm.texts import to_list_array, slices

_SAMPLE_SCHEMA = "sample int, ids array<int>, log_prob double, log_inclusion double, lossless boolean"


class _Branch(NamedTuple):
    """The set of segmentations that follow ``path`` up to byte offset ``place``, then take an edge not in ``tried``."""

    negated_key: float
    number: int
    path: np.ndarray | None = None
    place: int = 0
    tried: tuple[int, ...] = ()


def sample_segmentations(
    docs: DataFrame,
    model: PieceModel,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each full text (all of them if fewer), one per row in input order.

    The output has the key, ``sample`` (zero-based), ``ids``, ``log_prob``, ``log_inclusion`` and ``lossless``, which is
    true if the ids decode to exactly the input text. ``log_inclusion`` is the log inclusion probability, so
    ``exp(log_prob - log_inclusion)`` is an unbiased importance weight. A lower ``alpha`` gives more diverse samples.

    Sampling depends only on key, text and ``seed``, so duplicate rows get identical samples. Null keys are allowed. A
    null or empty text has one segmentation with no ids. Other columns are ignored, and empty input yields no rows.
    """
    if samples < 1:
        raise InputError("Ask for at least one sample.")
    rows = docs.select(
        F.col(key_column).alias("key"),
        F.coalesce(text_column, F.lit("")).alias("text"),
        F.xxhash64(key_column, F.lit(seed)).alias("seed"),
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in slices(batch["text"]):
                yield _encode_batch(batch[span], model, samples, alpha)

    schema = StructType([rows.schema["key"], *StructType.fromDDL(_SAMPLE_SCHEMA)])
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key_column)


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text, returning null if the array is null or contains a null."""

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return model.decode(batch)

    return decode(ids)


def _encode_batch(
    batch: pa.RecordBatch, model: PieceModel, samples: int, alpha: float
) -> pa.RecordBatch:
    lattice = Lattice(model, model.normalise(batch["text"]), alpha)
    spans = list(map(slice, lattice.offsets, lattice.offsets[1:]))
    rngs = [
        np.random.default_rng(seed)
        for seed in batch["seed"].to_numpy().view(np.uint64).tolist()
    ]
    uniforms = np.empty(lattice.offsets[-1])
    walks = []
    for _ in range(samples):
        for rng, span in zip(rngs, spans):
            rng.random(out=uniforms[span])
        walks.append(lattice.walk(uniforms))

    results = [
        (row_index, sample_index, *sample)
        for row_index, (rng, span) in enumerate(zip(rngs, spans))
        for sample_index, sample in enumerate(
            _gumbel_top_k_search(lattice, [walk[span] for walk in walks], rng)
        )
    ]
    row_indices, sample_indices, pieces, log_probs, log_inclusions = map(
        list, zip(*results)
    )
    ids = to_list_array(pieces, np.int32)
    return pa.record_batch(
        {
            "key": batch["key"].take(row_indices),
            "sample": pa.array(sample_indices, pa.int32()),
            "ids": ids,
            "log_prob": log_probs,
            "log_inclusion": log_inclusions,
            "lossless": pc.equal(model.decode(ids), batch["text"].take(row_indices)),
        }
    )


def _gumbel_top_k_search(
    lattice: Lattice, walks: list[np.ndarray], rng: np.random.Generator
) -> list[tuple]:
    """Return the ids, log-probability and log inclusion probability of one text's Gumbel top-k segmentations.

    A branch's best segmentation shares the branch's key and is an ordinary sample from it. The search therefore takes
    it directly from one of the random ``walks`` and queues the branches that diverge from that path.
    """
    counter, results = itertools.count(), []
    heap = [_Branch(-rng.gumbel(), next(counter))]
    while heap and len(results) < len(walks):
        branch = heapq.heappop(heap)
        path = walks[len(results)]
        untried_log_prob = (
            _resample_from_branch(lattice, branch, path, rng) if branch.tried else None
        )
        (offsets,) = (path != NO_EDGE).nonzero()
        edges = path.take(offsets).astype(np.intp)
        prefix_log_probs = np.zeros(len(offsets) + 1)
        lattice.log_prob.take(edges).cumsum(out=prefix_log_probs[1:])
        results.append((lattice.piece.take(edges), float(prefix_log_probs[-1])))

        start = offsets.searchsorted(branch.place)
        fork_log_probs = prefix_log_probs[start:-1] + lattice.log_other.take(
            edges[start:]
        )
        if branch.tried:
            fork_log_probs[0] = prefix_log_probs[start] + untried_log_prob
        perturbed_scores = fork_log_probs - np.log(
            rng.standard_exponential(len(fork_log_probs))
        )
        # Queue at most one branch per remaining sample, plus one to determine the threshold.
        for _ in range(
            min(
                len(walks) - len(results) + 1,
                np.count_nonzero(fork_log_probs > -np.inf),
            )
        ):
            fork_index = perturbed_scores.argmax()
            tried_edges = (
                *(branch.tried if fork_index == 0 else ()),
                edges[start + fork_index],
            )
            negated_key = np.logaddexp(
                branch.negated_key, -perturbed_scores[fork_index]
            )
            heapq.heappush(
                heap,
                _Branch(
                    negated_key,
                    next(counter),
                    path,
                    offsets[start + fork_index],
                    tried_edges,
                ),
            )
            perturbed_scores[fork_index] = -np.inf
    threshold = -heap[0].negated_key if heap else -math.inf
    return [
        (ids, log_prob, _log_inclusion(log_prob - threshold))
        for ids, log_prob in results
    ]


def _resample_from_branch(
    lattice: Lattice, branch: _Branch, path: np.ndarray, rng: np.random.Generator
) -> float:
    """Convert the unconstrained sample ``path`` in place into a sample from ``branch``.

    Copies the branch's prefix, then resamples from the fork to the end of that word. Returns the total log-probability
    of the edges that remain untried at the fork.
    """

    def get_untried_edges(node: int, tried_edges: tuple[int, ...]) -> list[int]:
        return [
            edge
            for edge in range(lattice.first[node], lattice.first[node + 1])
            if edge not in tried_edges
        ]

    offset = branch.place
    fork_node = lattice.source[branch.tried[0]]
    path[:offset] = branch.path[:offset]
    path[offset : offset + lattice.remaining[fork_node]] = NO_EDGE
    node = fork_node
    while node:
        edges = get_untried_edges(node, branch.tried)
        path[offset] = edge = edges[
            (lattice.log_prob[edges] + rng.gumbel(size=len(edges))).argmax()
        ]
        offset, node = offset + lattice.length[edge], lattice.target[edge]
    return np.logaddexp.reduce(
        lattice.log_prob[
            get_untried_edges(fork_node, (*branch.tried, path[branch.place]))
        ]
    )


def _log_inclusion(margin: float) -> float:
    """Return the log-probability that a score ``margin`` above the threshold exceeds it after adding Gumbel noise."""
    return (
        float(margin)
        if margin < -36
        else math.log(-math.expm1(-math.exp(min(margin, 7))))
    )
