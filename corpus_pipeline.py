"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, PII replacement, mixing, encoding.

Each stage takes ``(spark, docs, sf_dir)`` and is materialised as Parquet before the next one reads it. All stages but
the last preserve their input columns, including any extra ones. Every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm import jaccard_join, mixing, pii, quality, queries, segmentation
from queuelens.llm.pieces import PieceModel
from queuelens.sources.scratch import materialise, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the rule ensemble. Null text is treated as empty."""
    queries.limit_arrow_batch_size(spark)
    return quality.filter_by_quality(
        docs,
        queries.train_quality_classifier(spark, docs, sf_dir),
        queries.QUALITY_THRESHOLD,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group. Documents with no words are all kept."""
    queries.limit_arrow_batch_size(spark)
    return jaccard_join.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. No rows are dropped."""
    queries.limit_arrow_batch_size(spark)
    replaced = pii.replace_personal_data(docs, queries.get_surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in curriculum order, one row per occurrence in the mix. Documents with no words are excluded."""
    _, _, positions = queries.plan_curriculum(docs)
    return mixing.sort_in_training_order(docs, positions)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct encodings per row (one if no other exists) and verify each with a round-trip decode."""
    queries.limit_arrow_batch_size(spark)
    return segmentation.sample_segmentations(docs, PieceModel.load())


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final materialised result."""
    docs = queries.read_table(spark, sf_dir, "documents", "doc_id")
    for _, stage in PIPELINE_STAGES:
        previous_docs = docs
        docs = materialise(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
