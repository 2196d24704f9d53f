"""Training-data jobs over a folder of tables, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    archive, credentials, decontamination, extraction, lexical, neighbours, overlap, packing, passages, quality, sharding,
    simhash,
)
from marketlens.session import ship_python_package
from marketlens.sources.tables import table_path

SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_python_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the fixed rules' spans, and all spans."""
    found = credentials.find_secrets(_table(spark, data_dir, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"] != credentials.LEARNED)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
        for kind in credentials.RULES
    ]
    digest = F.sha2(F.encode(credentials.span_list(fixed), "UTF-8"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, credentials.span_list(F.col("spans")).alias("spans"))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps, with their scores."""
    documents, labels = (_table(spark, data_dir, name) for name in ("documents", "labels"))
    return quality.good(quality.score_quality(documents, labels))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among eight, its place there, and its shard among nine."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), SHARDS)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain benchmark items, with those items and the greatest coverage."""
    documents, benchmark = (_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    pairs = decontamination.benchmark_matches(documents, benchmark)
    # A document's list is no longer than the benchmark.
    return pairs.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("coverage").alias("coverage")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record in the web archive, read back from the archive files."""
    return archive.archive_pages(_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive",
        "record_offset",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_text(_table(spark, data_dir, "pages"))


def shared_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that documents share."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def best_documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its terms."""
    return lexical.ranked_documents(*(_table(spark, data_dir, name) for name in ("documents", "benchmark")))


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and group of documents with nearly the same shingles."""
    return overlap.linked_documents(_table(spark, data_dir, "documents"))
