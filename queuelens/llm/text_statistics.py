"""Language-agnostic, document-level statistics for separating prose from low-quality text."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.llm.texts import (
    combine_hashes,
    hash_ngrams,
    hash_parts,
    hash_words,
    row_offsets,
    slices,
)

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "upper_share",
    "letter_share",
    "digit_share",
    "stop_share",
    "symbol_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)
_CHARACTER_CLASSES = _UPPER, _LETTER, _DIGIT, _SPACE, _STOP, _SYMBOL = range(6)
# Any long text repeats most of its words, so repeats are counted only within windows of this many words.
_WINDOW_WORDS = 100


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``STATISTICS``. Character shares exclude whitespace. All fields are 0 for null or empty text."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_statistics(texts[span].fill_null("")) for span in slices(texts)]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into every expression and filter that reads a field.
    return statistics.asNondeterministic()(text)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    num_rows = len(texts)
    char_counts = _count_character_classes(texts)
    non_space_chars = char_counts.sum(axis=0) - char_counts[_SPACE]
    hashes, row_indices = hash_words(texts)
    words, _, top_word_counts = _compute_frequency_stats(hashes, row_indices, num_rows)
    window_ids = (
        np.arange(len(row_indices)) - row_offsets(row_indices, num_rows)[row_indices]
    ) // _WINDOW_WORDS
    _, distinct_words, _ = _compute_frequency_stats(
        combine_hashes(np.stack([hashes, window_ids.astype(np.uint64)])),
        row_indices,
        num_rows,
    )
    trigrams, distinct_trigrams, _ = _compute_frequency_stats(
        *hash_ngrams(hashes, row_indices, 3), num_rows
    )
    lines, distinct_lines, _ = _compute_frequency_stats(
        *hash_parts(pc.split_pattern(texts, "\n")), num_rows
    )
    consecutive_repeats = np.bincount(
        row_indices[1:][
            (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
        ],
        minlength=num_rows,
    )
    fractions = {
        "words": (words, 1),
        "word_length": (non_space_chars, words),
        "line_length": (words, lines),
        "upper_share": (char_counts[_UPPER], non_space_chars),
        "letter_share": (char_counts[_UPPER] + char_counts[_LETTER], non_space_chars),
        "digit_share": (char_counts[_DIGIT], non_space_chars),
        "stop_share": (char_counts[_STOP], non_space_chars),
        "symbol_share": (char_counts[_SYMBOL], non_space_chars),
        "top_word_share": (top_word_counts, words),
        "doubled_word_share": (consecutive_repeats, words),
        "repeated_word_share": (words - distinct_words, words),
        "repeated_trigram_share": (trigrams - distinct_trigrams, trigrams),
        "repeated_line_share": (lines - distinct_lines, lines),
    }
    values = [
        numerator / np.maximum(denominator, 1)
        for numerator, denominator in map(fractions.get, STATISTICS)
    ]
    return pa.StructArray.from_arrays(values, STATISTICS)


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Return character counts as a matrix with one row per character class and one column per text."""
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.int32
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(distinct_code_points.max(initial=0) + 1, np.int8)
    class_lookup[distinct_code_points] = [
        _classify_character(chr(code_point)) for code_point in distinct_code_points
    ]
    bin_indices = np.repeat(
        np.arange(len(texts)) * len(_CHARACTER_CLASSES),
        pc.utf8_length(texts).to_numpy(),
    )
    bin_indices += class_lookup[code_points]
    return (
        np.bincount(bin_indices, minlength=len(texts) * len(_CHARACTER_CLASSES))
        .reshape(-1, len(_CHARACTER_CLASSES))
        .T
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in ".,;:。，、،।":
        return _STOP
    if character.isupper():
        return _UPPER
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SYMBOL
    )


def _compute_frequency_stats(
    hashes: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item count, distinct item count and highest item frequency for each text."""
    row_bits = max(num_rows, 1).bit_length()
    keys = np.sort(
        (row_indices.astype(np.uint64) << (64 - row_bits)) | (hashes >> row_bits)
    )
    run_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    max_frequency = np.zeros(num_rows, np.int64)
    np.maximum.at(
        max_frequency, row_indices[run_starts], np.diff(run_starts, append=len(keys))
    )
    return (
        np.bincount(row_indices, minlength=num_rows),
        np.bincount(row_indices[run_starts], minlength=num_rows),
        max_frequency,
    )
