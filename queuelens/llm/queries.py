"""Queries that run the corpus operators with production parameters on a folder of Parquet tables.

The folder contains ``documents (doc_id, text, source, ...)``, ``labels (doc_id, quality)``,
``embeddings (vec_id, embedding)`` and ``pages (page_id, url, html)``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm import (
    jaccard_join,
    main_text,
    maxscore,
    mixing,
    nearest,
    pii,
    quality,
    segmentation,
    sharding,
    warc,
)
from queuelens.llm.frames import text_digest
from queuelens.llm.pieces import PieceModel
from queuelens.scaling.bounds import repartition_if_small
from queuelens.scaling.joins import join_lookup
from queuelens.sources.scratch import materialise, new_scratch_path

QUALITY_THRESHOLD = 0.3
SURROGATE_KEY_OPTION = "spark.queuelens.surrogate.secret"
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

_LOG = logging.getLogger(__name__)
_DEFAULT_PUBLIC_KEY = "a public key for trial runs"


def read_table(spark: SparkSession, folder: str, name: str, key: str) -> DataFrame:
    """Read a Parquet table, repartitioning by ``key`` if it is too small to use all cores."""
    return repartition_if_small(spark.read.parquet(f"{folder}/{name}.parquet"), key)


def read_texts(spark: SparkSession, folder: str, name: str, key: str) -> DataFrame:
    """Read a text table and limit the Arrow batch size for processing in Python workers."""
    limit_arrow_batch_size(spark)
    return read_table(spark, folder, name, key)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MiB for the rest of the session, unless a size is already configured.

    Each task holds several copies of a batch outside the JVM heap, and Spark's default limit is 64 MiB.
    """
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, "2m")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector, excluding self-matches."""
    vectors = nearest.prepare_vectors(read_table(spark, sf_dir, "embeddings", "vec_id"))
    neighbours = nearest.find_nearest_neighbours(
        nearest.build_index(vectors), vectors.filter(F.col("id") % 20 == 0), k=20
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def surrogate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the spans of its surrogates."""
    docs = read_texts(spark, sf_dir, "documents", "doc_id").select("doc_id", "text")
    pseudonymised = pii.replace_personal_data(
        docs, get_surrogate_key(spark), spans_column="entities"
    )
    return pseudonymised.withColumn("n_entities", F.size("entities"))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    pages = main_text.extract_main_text(read_texts(spark, sf_dir, "pages", "page_id"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity 0.8 on five-word shingles."""
    return jaccard_join.cluster_near_duplicates(
        read_texts(spark, sf_dir, "documents", "doc_id")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out of training."""
    docs = read_texts(spark, sf_dir, "documents", "doc_id")
    scored = quality.score_quality(docs, train_quality_classifier(spark, docs, sf_dir))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating identical texts."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        text_digest("text").alias("digest"),
    )
    docs = materialise(docs)
    assignments = sharding.assign_shards(
        docs, sharding.link_equal_keys(docs, "digest"), shards=40
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded_docs = assignments.join(docs.select("doc_id", "text_crc32"), "doc_id")
    return sharded_docs.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the curriculum uses from each document, ordered by first training position."""
    sizes, targets, positions = plan_curriculum(
        read_table(spark, sf_dir, "documents", "doc_id")
    )
    usage = positions.groupBy("id").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    sizes, targets = (
        table.withColumn("source", mixing.null_safe_key("source"))
        for table in (sizes, targets)
    )
    mixed = (
        join_lookup(sizes, targets, ["source"], "id")
        .join(usage, "id", "left")
        .fillna(0, "taken")
    )
    columns = (
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        "taken",
        "first_position",
    )
    return mixed.select(*columns).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def top_quantised_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact top 5 matches by integer inner product for every 50th vector, after scaling components by 256."""
    vectors = maxscore.quantise(
        read_table(spark, sf_dir, "embeddings", "vec_id"), scale=256
    )
    return maxscore.exact_top_k(
        vectors, vectors.filter(F.col("id") % 50 == 0), k=5
    ).withColumnRenamed("id", "vec_id")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record metadata.

    Revisit records report the payload size of the response they refer to.
    """
    folder = new_scratch_path(spark)
    index = warc.write_archives(read_texts(spark, sf_dir, "pages", "page_id"), folder)
    records = warc.read_records(index, folder).withColumn(
        "payload_bytes", F.octet_length("payload").cast("long")
    )
    records = materialise(records.drop("url", "payload"))
    revisited = records.select(
        F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("revisited_bytes"),
    )
    revisited = materialise(
        revisited.join(records.select("refers_to").distinct(), "refers_to")
    )
    payload_bytes = F.coalesce("payload_bytes", "revisited_bytes").alias(
        "payload_bytes"
    )
    resolved = join_lookup(records, revisited, ["refers_to"], "page_id")
    return resolved.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings per document, with their scores and a lossless round-trip flag."""
    return segmentation.sample_segmentations(
        read_texts(spark, sf_dir, "documents", "doc_id"), PieceModel.load()
    )


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, folder: str
) -> quality.RuleEnsemble:
    """Train the quality classifier on ``docs`` using the labels in ``folder``, excluding held-out documents."""
    return quality.fit_quality_rules(
        docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~_is_held_out())
    )


def plan_curriculum(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document word counts, per-source targets and training positions.

    Source weights cycle through 5, 2 and 1. The total budget is 1.5 epochs, with each source capped at 2 epochs.
    """
    sizes = mixing.compute_document_sizes(docs, mixing.word_count("text"))
    targets = mixing.compute_capped_targets(
        mixing.assign_cyclic_weights(sizes, (5, 2, 1)), epochs=1.5, max_epochs=2
    )
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    return (
        sizes,
        targets,
        mixing.assign_training_positions(
            sizes, mixing.build_ramp_schedule(targets), budget
        ),
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate secret. If unset, use a public key that lets anyone verify a guessed original."""
    key = spark.conf.get(SURROGATE_KEY_OPTION, None)
    if not key:
        _LOG.warning(
            "%s is not set, so surrogates are made with a public key.",
            SURROGATE_KEY_OPTION,
        )
    return key or _DEFAULT_PUBLIC_KEY


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
