"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools

import pytest

from queuelens.errors import InputError
from queuelens.llm import jaccard_join
from queuelens.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from queuelens.llm.minhash import Banding
from tests.llm.corpora import (
    DOCS_SCHEMA,
    replace_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_by_key

SMALL_BLOCK_SETTINGS = SimilarityConfig(block_texts=7, block_ngrams=20_000)


def shingles(text: str | None) -> set:
    words = (text or "").split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_similar_pairs(texts: list) -> dict[tuple[int, int], float]:
    pairs = itertools.combinations(enumerate(map(shingles, texts)), 2)
    similarities = {
        (i, j): len(a & b) / (len(a) + len(b) - len(a & b))
        for (i, a), (j, b) in pairs
        if a and b
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


@pytest.fixture(scope="module")
def texts() -> list:
    edit_chain = list(
        itertools.accumulate(
            range(8),
            lambda text, step: replace_words(text, step, 3),
            initial=generate_text(2, 200),
        )
    )
    unique_words = [f"w{number}" for number in range(54)]
    return [
        *(replace_words(generate_text(1, 150), seed, seed % 5) for seed in range(60)),
        *edit_chain,
        *(
            generate_text(3, 80) + " " + generate_text(seed, 25)
            for seed in range(100, 125)
        ),
        *(" ".join(unique_words[:length]) for length in (54, 44, 43)),
        *(
            generate_text(4, 30_000),
            replace_words(generate_text(4, 30_000), 0, 100),
            generate_text(4, 20_000) + " " + generate_text(5, 10_000),
        ),
        *("two words", "two\n words ", "Two words", None, None, "", " \n"),
    ]


def test_banding_maximises_rows_per_band_for_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 128)
    assert banding == Banding(bands=24, rows=5)
    assert (
        banding.recall(0.8)
        >= 0.9999
        > max(Banding(23, 5).recall(0.8), Banding(128 // 6, 6).recall(0.8))
    )
    with pytest.raises(InputError):
        Banding.for_recall(0.1, 0.9999, 8)


def test_clusters_and_link_counts_match_brute_force(spark, texts):
    links, cluster_ids = brute_force_similar_pairs(texts), list(range(len(texts)))
    for i, j in links:
        min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
        cluster_ids = [
            min_id if cluster_id == max_id else cluster_id for cluster_id in cluster_ids
        ]

    docs = add_conflicting_columns(
        spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    )
    actual = collect_by_key(
        cluster_near_duplicates(docs, SMALL_BLOCK_SETTINGS),
        "doc_id",
        "class_id",
        "n_links",
    )

    assert 0.8 in links.values()
    assert actual == {
        doc_id: (cluster_ids[doc_id], sum(doc_id in pair for pair in links))
        for doc_id in range(len(texts))
    }
    assert sorted(
        row.doc_id for row in drop_near_duplicates(docs, SMALL_BLOCK_SETTINGS).collect()
    ) == sorted({*cluster_ids})


def test_deduplicating_a_large_cluster_scales_linearly(spark, monkeypatch):
    tile_sizes, make_tiles = [], jaccard_join._tiles

    def record_tile_sizes(*args):
        tile_sizes.extend(row["count"] for row in make_tiles(*args).count().collect())
        return make_tiles(*args)

    monkeypatch.setattr(jaccard_join, "_tiles", record_tile_sizes)
    text = generate_text(1, 200)
    docs = spark.createDataFrame(
        [(doc_id, f"{text} copy{doc_id}") for doc_id in range(2000)], DOCS_SCHEMA
    )
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            docs, SimilarityConfig(block_texts=20)
        ).collect()
    ] == [0]
    assert max(tile_sizes) < 50 and sum(tile_sizes) < 3 * 2000


def test_returns_each_similar_pair_of_distinct_texts_once(spark, texts):
    pairs, members = find_similar_pairs(
        spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA), SMALL_BLOCK_SETTINGS
    )
    text_ids = {
        doc_id: texts.index(text) if shingles(text) else doc_id
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_key(members, "id", "text_id") == text_ids
    expected = [
        (i, j, jaccard)
        for (i, j), jaccard in brute_force_similar_pairs(texts).items()
        if (text_ids[i], text_ids[j]) == (i, j)
    ]
    assert sorted(map(tuple, pairs.collect())) == expected


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (6, replace_words(text_a, 0, 1)),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame([*rows, (8, None), (9, None), (10, "")], DOCS_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (8, None),
        (9, None),
        (10, ""),
    ]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )
