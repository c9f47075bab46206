"""Tests for segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

import math
import os
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from queuelens.errors import InputError
from queuelens.llm.pieces import DEFAULT_MODEL, PieceModel
from queuelens.llm.segmentation import decode_pieces, sample_segmentations
from tests.llm.corpora import DOCS_SCHEMA, generate_text, add_conflicting_columns

TEXTS = [
    "Hello  world",
    " leading\tand\ntrailing  ",
    "naïve ﬁ 語彙 𐍈\0",
    "<s> ▁ <0x41>",
    "a" * 3000,
    generate_text(0, 40_000),
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def enumerate_segmentations(processor, text: str, alpha: float) -> dict[tuple, float]:
    """Return every segmentation with its probability under Zipf's law. All characters must be in the vocabulary."""

    def segment(suffix: str) -> list[tuple]:
        prefixes = (
            (processor.piece_to_id(suffix[:end]), end)
            for end in range(1, len(suffix) + 1)
        )
        return (
            [
                (piece_id, *tail)
                for piece_id, end in prefixes
                if piece_id
                for tail in segment(suffix[end:])
            ]
            if suffix
            else [()]
        )

    harmonic = sum(1 / rank for rank in range(1, len(processor) + 1))
    segmentations = segment(processor.normalize(text))
    weights = {
        ids: math.prod((harmonic * (piece_id + 1)) ** -alpha for piece_id in ids)
        for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_returns_each_segmentation_once_when_sample_size_exceeds_total(
    spark, model, processor
):
    exact_probs = enumerate_segmentations(processor, "the  cat", 0.5)
    rows = sample_segmentations(
        spark.createDataFrame([(1, "the  cat")], DOCS_SCHEMA), model, samples=1000
    ).collect()
    assert sorted(row["sample"] for row in rows) == list(range(len(exact_probs)))
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        exact_probs
    )
    assert {row.log_inclusion for row in rows} == {0}


def test_samples_without_replacement_with_unbiased_weights(spark, model, processor):
    exact_probs = enumerate_segmentations(processor, "to be", 0.1)
    num_docs = 20_000
    docs = spark.range(num_docs).selectExpr("id AS doc_id", "'to be' AS text")
    rows = sample_segmentations(docs, model, samples=3, alpha=0.1).toArrow().to_pylist()

    counts = Counter((row["sample"], tuple(row["ids"])) for row in rows)
    estimates = Counter()
    for row in rows:
        estimates[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / num_docs
        )
    assert len({(row["doc_id"], *row["ids"]) for row in rows}) == 3 * num_docs
    for ids, prob in exact_probs.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in exact_probs.items()
            if first_ids != ids
        )
        assert (counts[0, ids] / num_docs, counts[1, ids] / num_docs) == pytest.approx(
            (prob, second_draw_prob), abs=0.012
        )
        assert estimates[ids] == pytest.approx(prob, abs=0.012)


def test_every_sample_decodes_to_original_text(spark, model, processor):
    encoded = sample_segmentations(
        spark.createDataFrame(list(enumerate(TEXTS)), DOCS_SCHEMA), model, samples=3
    )
    rows = encoded.withColumn("decoded", decode_pieces("ids", model)).collect()
    assert len({(row.doc_id, *row.ids) for row in rows}) == 3 * len(TEXTS)
    for row in rows:
        assert (
            row.lossless
            and row.decoded == processor.decode(row.ids) == TEXTS[row.doc_id]
        )
        assert -math.inf < row.log_prob < 0 and -math.inf < row.log_inclusion <= 0


def test_sampling_depends_on_key_and_seed_but_not_on_partitioning(spark, model):
    docs = spark.createDataFrame(
        [(key, generate_text(1, 80)) for key in (1, 2, 2, None)] + [(3, None), (4, "")],
        DOCS_SCHEMA,
    )

    def count_samples(df, seed=0) -> Counter:
        return Counter(
            (row[0], row[1], *row.ids)
            for row in sample_segmentations(df, model, seed=seed).collect()
        )

    baseline = count_samples(docs.coalesce(1))
    assert (
        baseline
        == count_samples(add_conflicting_columns(docs).repartition(5))
        != count_samples(docs, seed=1)
    )
    assert len({sample[2:] for sample in baseline}) == 7
    assert {
        sample: count for sample, count in baseline.items() if sample[0] in (3, 4)
    } == {(3, 0): 1, (4, 0): 1}
    assert [count for sample, count in baseline.items() if sample[0] == 2] == [2, 2]


def test_unknown_character_is_one_unk_piece_and_flagged_lossy_without_byte_fallback(
    spark, model, processor
):
    no_fallback_model = replace(
        model, has_bytes=False, fallback=np.zeros(256, np.int32), normaliser=processor
    )
    row = sample_segmentations(
        spark.createDataFrame([(1, "a 𐍈")], DOCS_SCHEMA), no_fallback_model
    ).first()
    assert row.ids.count(processor.unk_id()) == 1 and not row.lossless


def test_decode_handles_nulls_empty_arrays_control_ids_and_invalid_utf8(
    spark, model, processor
):
    id_lists = [None, [], [1, 264, 2], [264, None], [processor.piece_to_id("<0xFF>")]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    assert [
        row[0] for row in df.select(decode_pieces(F.col("ids"), model)).collect()
    ] == [None, "", "a", None, "�"]


def test_missing_model_error_includes_file_name(tmp_path):
    with pytest.raises(InputError, match="absent.model"):
        PieceModel.load(str(tmp_path / "absent.model"))
