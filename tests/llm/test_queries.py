"""Tests for all queries on empty tables, two queries against reference SQL, and each pipeline stage."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from queuelens.llm import queries, statements
from queuelens.llm.pieces import PieceModel
from queuelens.llm.segmentation import decode_pieces
from queuelens.scaling import bounds
from queuelens.session import run_concurrently
from queuelens.sources.scratch import materialise
from tests.llm.corpora import replace_words, generate_text, add_conflicting_columns
from tests.support import assert_same_rows, submit_test_jobs

EXPECTED_SCHEMAS = {
    "nearest_embeddings": "query_id:bigint,rank:int,vec_id:bigint,score:double",
    "surrogate_documents": "doc_id:bigint,text:string,entities:array<struct<kind:string,start:int,end:int>>",
    "page_main_texts": "page_id:bigint,url:string,text:string,n_chars:bigint",
    "near_duplicate_classes": "doc_id:bigint,class_id:bigint,n_links:bigint",
    "quality_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "document_shards": "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    "sampled_segmentations": "doc_id:bigint,sample:int,ids:array<int>,log_prob:double,log_inclusion:double",
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    "top_quantised_matches": "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    "archived_pages": "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint",
    "pipeline": "doc_id:bigint,sample:int,ids:array<int>",
}


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, small_desk, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ("documents", "labels", "embeddings", "pages"):
        pq.write_table(
            pq.read_schema(f"{small_desk}/{table}.parquet").empty_table(),
            data_dir / f"{table}.parquet",
        )
    jobs = vars(queries) | {"pipeline": corpus_pipeline.run}
    return submit_test_jobs(
        request, lambda name: materialise(jobs[name](spark, str(data_dir)))
    )


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(on_empty_tables, name):
    result = on_empty_tables[name].result()
    assert (
        result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[name]}")
        and result.isEmpty()
    )


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (
            queries.top_quantised_matches,
            statements.TOP_QUANTISED_MATCHES_SQL,
            "embeddings",
        ),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL, "pages"),
    ],
    ids=["matches", "archive"],
)
def test_query_matches_reference_sql_with_duplicates_and_nulls(
    spark, small_desk, tmp_path, query, statement, table
):
    key_col, value_col = {
        "embeddings": ("vec_id", "embedding"),
        "pages": ("page_id", "html"),
    }[table]
    source = f"'{small_desk}/{table}.parquet'"
    duplicates_sql = f"SELECT * REPLACE ({key_col} + 1000 AS {key_col}, if({key_col} % 7 = 0, NULL, {value_col}) AS {value_col}) FROM {source}"
    with duckdb.connect() as conn:
        conn.sql(f"CREATE TABLE {table} AS FROM {source} UNION ALL {duplicates_sql}")
        conn.table(table).write_parquet(f"{tmp_path}/{table}.parquet")
        assert_same_rows(
            query(spark, str(tmp_path)).toArrow(), conn.sql(statement).to_arrow_table()
        )


def test_results_are_unchanged_when_lookups_exceed_broadcast_threshold(
    spark, small_desk, monkeypatch
):
    jobs = (
        queries.near_duplicate_classes,
        queries.surrogate_documents,
        queries.document_shards,
        queries.source_mix,
    )

    def collect_results() -> list:
        return run_concurrently(
            spark,
            *(lambda job=job: sorted(job(spark, small_desk).collect()) for job in jobs),
        )

    broadcast_results = collect_results()
    monkeypatch.setattr(bounds, "BROADCAST_BYTES", 0)
    assert collect_results() == broadcast_results


def test_each_pipeline_stage_applies_its_transformation(spark, tmp_path):
    # Synthetic data: low-quality uppercase text, duplicates and an email address.
    texts = {
        doc_id: (
            generate_text(doc_id, 90).upper()
            if doc_id % 4 == 0
            else generate_text(doc_id, 90)
        )
        for doc_id in range(120)
    }
    texts |= {
        200: texts[1],
        201: replace_words(texts[2], 0, 1),
        202: generate_text(202, 90) + " jo@example.org",
        203: None,
        204: "",
    }
    texts[205] = generate_text(205, 20_000)
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)],
        "doc_id long, quality int",
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    stage_dfs = [
        add_conflicting_columns(spark.createDataFrame([*rows, rows[3]], schema))
    ]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], str(tmp_path))))

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:-1])
    raw, filtered, deduplicated, anonymised, mixed, encoded = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert {*raw - filtered} - {203, 204} == {*range(0, 120, 4)}
    assert (
        filtered - deduplicated == {3: 1, 200: 1, 201: 1} and anonymised == deduplicated
    )
    anonymised_texts = {row.doc_id: row.text for row in stage_dfs[3].collect()}
    assert [
        doc_id
        for doc_id in anonymised_texts
        if anonymised_texts[doc_id] != texts[doc_id]
    ] == [202] and "jo@example" not in anonymised_texts[202]
    assert {*mixed.values()} == {1, 2} and mixed.keys() <= anonymised.keys() - {
        203,
        204,
    }
    assert encoded == mixed + mixed
    decoded = (
        stage_dfs[-1]
        .select("doc_id", decode_pieces("ids", PieceModel.load()))
        .collect()
    )
    assert all(text == anonymised_texts[doc_id] for doc_id, text in decoded)


def test_arrow_batch_size_is_limited_unless_set_in_session_config(spark, spark_config):
    spark_config({queries.BATCH_BYTES_OPTION: "32m"})
    texts = spark.range(100, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )

    def get_max_batch_rows() -> int:
        queries.limit_arrow_batch_size(spark)
        batch_sizes = texts.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n long",
        )
        return max(row.n for row in batch_sizes.collect())

    assert get_max_batch_rows() == 100
    spark.conf.unset(queries.BATCH_BYTES_OPTION)
    assert get_max_batch_rows() <= 22
