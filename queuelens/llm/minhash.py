"""Compute word n-gram sets, MinHash LSH buckets and exact set intersection sizes."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from queuelens.errors import InputError
from queuelens.llm.texts import (
    combine_hashes,
    hash_ngrams,
    hash_words,
    to_list_array,
    row_offsets,
    slices,
)

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two texts are a candidate pair if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, permutations: int
    ) -> "Banding":
        """Return the most selective banding within ``permutations`` that achieves ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise InputError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(permutations, 0, -1):
            if cls(permutations // rows, rows).recall(threshold) >= recall:
                match_prob = threshold**rows
                return cls(
                    (
                        math.ceil(math.log1p(-recall) / math.log1p(-match_prob))
                        if match_prob < 1
                        else 1
                    ),
                    rows,
                )
        raise InputError(
            f"{permutations} permutations cannot reach a recall of {recall} at {threshold}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity matches in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def compute_sketches(
    texts: pa.Array, n: int, banding: Banding, seed: int, include_sets: bool
) -> pa.StructArray:
    """Return each text's ``size`` (n-gram count), ``buckets`` (one hash per band) and, optionally, ``ngrams`` set."""
    sketches = []
    for batch in (texts[span] for span in slices(texts)):
        ngrams, rows = hash_ngrams(*hash_words(batch), n)
        offsets = row_offsets(rows, len(batch))
        fields = {
            "size": np.diff(offsets),
            "buckets": _compute_lsh_buckets(ngrams, offsets, banding, seed),
        }
        if include_sets:
            sorted_ngrams = (
                np.sort(ngrams[start:end].view(np.int64))
                for start, end in zip(offsets, offsets[1:])
            )
            distinct = [
                np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
                for hashes in sorted_ngrams
            ]
            fields["ngrams"] = to_list_array(distinct, np.int64)
        sketches.append(pa.record_batch(fields).to_struct_array())
    return pa.concat_arrays(sketches)


def intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the ``left`` and ``right`` sets. Counts for self-pairs are not valid.

    Multiplies the incidence matrices, restricted to n-grams that occur in more than one set.
    """
    ngrams = sets.flatten().to_numpy()
    order = np.argsort(ngrams)
    equals_next = np.diff(ngrams[order]) == 0
    is_repeat = np.append(False, equals_next)
    is_shared = is_repeat | np.append(equals_next, False)
    rows = pc.list_parent_indices(sets).to_numpy()[order[is_shared]]
    columns = np.cumsum(~is_repeat[is_shared]) - 1

    counts = np.zeros((len(left), len(right)))
    splits = np.flatnonzero(np.diff(columns // _COLUMN_BATCH_SIZE)) + 1
    for batch_rows, batch_columns in zip(
        np.split(rows, splits), np.split(columns % _COLUMN_BATCH_SIZE, splits)
    ):
        incidence = np.zeros((len(sets), batch_columns.max(initial=0) + 1), np.float32)
        incidence[batch_rows, batch_columns] = 1
        counts += incidence[left] @ incidence[right].T
    return counts


def _compute_lsh_buckets(
    ngrams: np.ndarray, offsets: np.ndarray, banding: Banding, seed: int
) -> pa.ListArray:
    has_ngrams = np.diff(offsets) > 0
    starts = offsets[:-1][has_ngrams]
    hashes = ngrams.astype(np.uint32)
    factors, shifts = np.random.default_rng(seed).integers(
        1 << 32, size=(2, banding.rows * banding.bands), dtype="u4"
    )
    signatures = np.empty((len(factors), len(starts)), np.uint32)
    permuted = np.empty_like(hashes)
    for row, factor, shift in zip(signatures, factors | 1, shifts):
        np.multiply(hashes, factor, out=permuted)
        permuted += shift
        np.minimum.reduceat(permuted, starts, out=row)
    band_hashes = combine_hashes(
        signatures.reshape(banding.rows, banding.bands, len(starts))
    ).view(np.int64)
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(has_ngrams)) * banding.bands, band_hashes.T.ravel()
    )
