"""Trader-log search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import search as Q
from marketlens.operators import text_search as T
from marketlens.operators import vector_index as V
from marketlens.session import ship_python_package, storage_for
from marketlens.sources.tables import read_table

ABSENT_IDS = ["L-999", ""]


def search_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top-k trader logs for every search request."""
    return Q.search_logs(read_table(spark, data_dir, "trader_logs"), read_table(spark, data_dir, "log_queries"))


def search_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-k trader logs for every search request by the words of its text."""
    return T.search_log_text(read_table(spark, data_dir, "trader_logs"), read_table(spark, data_dir, "log_queries"))


def search_logs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top-k trader logs through a stored index, which takes in the logs that it lacks.

    Vectors of different lengths have indexes of their own.
    """
    ship_python_package(spark)
    logs, queries = read_table(spark, data_dir, "trader_logs"), Q.resolved_queries(read_table(spark, data_dir, "log_queries"))
    found = Q.first_ids(Q.unique_logs(logs), queries.where(F.col("embedding").isNull()))
    asked = queries.select("query_id", "k", V.unit(F.col("embedding")).alias("vector")).where(F.col("vector").isNotNull())
    texts = logs.groupBy("log_id").agg(F.first("content").alias("content"))
    for row in asked.select(F.size("vector").alias("length")).distinct().collect():
        index = storage_for(spark, data_dir, "log_index", f"length-{row['length']}")
        V.add_logs(logs.where(F.size("embedding") == row["length"]), index)
        hits = V.search(asked.where(F.size("vector") == row["length"]), index)
        found = found.unionByName(hits.join(texts, "log_id").select(*Q.HIT_COLUMNS))
    return found


def get_logs(spark: SparkSession, data_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Look up logs by id; by default every stored id plus ids that never exist."""
    logs = read_table(spark, data_dir, "trader_logs")
    if ids is None:
        extra = spark.createDataFrame([(i,) for i in ABSENT_IDS], "log_id string")
        wanted = logs.select("log_id").unionByName(extra)
    else:
        wanted = spark.createDataFrame([(i,) for i in ids], "log_id string")
    return Q.get_logs(logs, wanted).withColumn("score", F.col("score").cast("double"))
