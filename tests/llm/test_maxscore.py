"""Test MaxScore top-k retrieval against brute-force scoring."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from queuelens.llm.maxscore import InvertedIndex, PostingList, exact_top_k, quantise
from tests.llm.corpora import add_conflicting_columns

VECTORS = st.dictionaries(st.integers(0, 7), st.integers(-4, 4), max_size=8)
SPARSE_VECTOR_SCHEMA = pa.schema(
    {"id": pa.int64(), "terms": pa.list_(pa.int64()), "weights": pa.list_(pa.int64())}
)


def to_arrow_table(vectors: list[dict]) -> pa.Table:
    return pa.table(
        [
            range(len(vectors)),
            [[*vector] for vector in vectors],
            [[*vector.values()] for vector in vectors],
        ],
        SPARSE_VECTOR_SCHEMA,
    )


def brute_force_top_k(
    vectors: list[dict], query: dict, k: int, skip: int | None
) -> list[tuple[int, int]]:
    scores = [
        sum(weight * vector.get(term, 0) for term, weight in query.items())
        for vector in vectors
    ]
    return sorted(
        (hit for hit in enumerate(scores) if hit[0] != skip), key=lambda hit: -hit[1]
    )[:k]


def top(
    vectors: list[dict], query: dict, k: int, skip: int | None = None
) -> list[tuple[int, int]]:
    terms, weights = np.array([[*query], [*query.values()]], np.int64)
    return list(
        zip(*InvertedIndex(to_arrow_table(vectors)).top(terms, weights, k, skip))
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(VECTORS, max_size=40),
    VECTORS,
    st.integers(1, 6),
    st.none() | st.integers(0, 5),
)
def test_shard_top_k_matches_brute_force_with_ties_and_negative_weights(
    vectors, query, k, skip
):
    assert top(vectors, query, k, skip) == brute_force_top_k(vectors, query, k, skip)


def test_frequent_low_weight_term_is_probed_only_for_top_k_candidates():
    vectors = [{0: 1, 1: 50 + row} if row % 100 == 0 else {0: 1} for row in range(2000)]
    with mock.patch.object(
        PostingList, "probe", autospec=True, side_effect=PostingList.probe
    ) as probe:
        assert top(vectors, {0: 1, 1: 1}, 3) == [
            (1900, 1951),
            (1800, 1851),
            (1700, 1751),
        ]
    assert 0 < sum(len(call.args[1]) for call in probe.call_args_list) < 20


def test_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        top([{0: 2**40}], {0: 2**40}, 1)


def test_top_k_across_shards_and_query_blocks_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [
        {int(term): int(rng.integers(-3, 4)) for term in rng.integers(12, size=5)}
        for _ in range(150)
    ]
    vectors[::3] = [{1: 3, 2: 3}] * 50
    corpus = add_conflicting_columns(spark.createDataFrame(to_arrow_table(vectors)))
    top_k_df = exact_top_k(
        corpus, corpus.filter("id % 5 = 0"), 4, shard_rows=20, query_block=8
    )
    assert sorted(map(tuple, top_k_df.collect())) == [
        (query_id, rank, *hit)
        for query_id in range(0, 150, 5)
        for rank, hit in enumerate(
            brute_force_top_k(vectors, vectors[query_id], 4, query_id), 1
        )
    ]


def test_excludes_invalid_vectors_but_keeps_zero_vectors(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, [0.0, 0.0]),
        (2, []),
        (3, [-1.0, 1.0]),
        (3, [-1.0, 1.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = quantise(
        spark.createDataFrame(
            valid_rows + invalid_rows, "vec_id long, embedding array<float>"
        ),
        256,
    )
    top_k_df = exact_top_k(vectors, vectors.filter("id = 0"), 5)
    assert sorted(map(tuple, top_k_df.collect())) == [
        (0, 1, 1, 0),
        (0, 2, 2, 0),
        (0, 3, 3, -128 * 256 - 256),
    ]
