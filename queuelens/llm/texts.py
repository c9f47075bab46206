"""Array helpers for processing the texts in an Arrow batch."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 1024 * 1024

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about 1 MiB to bound the size of intermediate arrays."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and row index of each whitespace-delimited word, in order."""
    return hash_parts(pc.utf8_split_whitespace(texts))


def hash_parts(parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and row index of each non-empty string in the lists, in order."""
    flattened = parts.flatten()
    encoded = flattened.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    non_empty = pc.binary_length(flattened).to_numpy() > 0
    return (
        hashes[encoded.indices.to_numpy()[non_empty]],
        pc.list_parent_indices(parts).to_numpy()[non_empty],
    )


def hash_ngrams(
    word_hashes: np.ndarray, row_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of each word n-gram. A non-empty row with under ``n`` words yields one n-gram."""
    positions = np.arange(len(word_hashes)) + row_indices * (n - 1)
    padded = np.zeros(positions.max(initial=0) + n, np.uint64)
    padded[positions] = word_hashes
    is_ngram_start = (padded[positions + n - 1] != 0) | (
        np.diff(row_indices, prepend=-1) > 0
    )
    ngram_hashes = combine_hashes(np.lib.stride_tricks.sliding_window_view(padded, n).T)
    return ngram_hashes[positions[is_ngram_start]], row_indices[is_ngram_start]


def combine_hashes(hash_arrays: np.ndarray) -> np.ndarray:
    """Combine unsigned hashes along the first axis, in order, into well-mixed 64-bit hashes."""
    combined = np.zeros(hash_arrays.shape[1:], np.uint64)
    for hashes in hash_arrays:
        combined += hashes
        combined *= _GOLDEN
    combined = (combined ^ (combined >> 30)) * _FIRST
    combined = (combined ^ (combined >> 27)) * _SECOND
    return combined ^ (combined >> 31)


def row_offsets(row_indices: np.ndarray, num_rows: int) -> np.ndarray:
    """Return each row's start offset in the sorted ``row_indices``, followed by the end offset of the last row."""
    return np.searchsorted(row_indices, np.arange(num_rows + 1))


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array with one list per input array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *arrays], dtype=dtype)
    )
