"""Input tables as Parquet files named ``<table>.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the input tables this library reads.  Selecting them explicitly
# keeps each scan's ReadSchema to what the job uses.
TABLE_COLUMNS = {
    "trade_ticks": ["trade_id", "provider", "product_id", "trade_time", "price", "size", "side", "received_at"],
    "exchange_candles": [
        "provider", "product_id", "granularity", "start", "low", "high", "open", "close", "volume", "fetched_at",
    ],
    "collect_messages": ["message_id", "sent_at", "received_at", "body"],
    "prompt_requests": ["message_id", "sent_at", "received_at", "body"],
    "task_messages": ["message_id", "sent_at", "received_at", "body"],
    "bucket_lines": ["object_key", "line_no", "line", "last_modified"],
    "trader_logs": ["log_id", "content", "embedding", "product_id", "created_at"],
    "log_queries": ["query_id", "query_text", "embedding", "top_k"],
    "model_evaluations": ["evaluation_id", "provider", "product_id", "model_version", "evaluated_at", "val_auc"],
    "prompt_catalog": ["prompt_type", "version", "description", "template", "needs_indicators"],
    "model_clients": ["client_name", "style", "model_name", "temperature", "max_tokens", "system_prompt"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, projected to its known columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df
