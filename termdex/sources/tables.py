"""Readers for the engine's input tables, each with a declared schema.

Every reader takes the folder that holds the tables (``<name>.parquet``)
and applies the schema at read time, so no inference job runs and a column
missing from a file fails loudly instead of shifting the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "file_lines": (
        "path STRING, line_offset BIGINT, line STRING, modified_at TIMESTAMP, listed_at TIMESTAMP"
    ),
    "index_lines": (
        "index_name STRING, shard STRING, line_no BIGINT, line STRING, built_at TIMESTAMP"
    ),
    "search_requests": (
        "request_id BIGINT, submitted_at TIMESTAMP, received_at TIMESTAMP, user_id BIGINT, "
        "mode STRING, index_name STRING, args STRING"
    ),
    "doc_changes": (
        "change_id BIGINT, doc_id BIGINT, version BIGINT, op STRING, changed_at TIMESTAMP, "
        "captured_at TIMESTAMP, lang STRING, title STRING, body STRING"
    ),
    "keyword_lists": (
        "list_id BIGINT, position INT, keyword STRING, list_name STRING, created_at TIMESTAMP"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main corpus ``(doc_id, text, ...)``, one row per document."""
    return read_table(spark, tables_dir, "documents")


def conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A corpus whose documents (``conv_id``) span many rows (turns)."""
    return read_table(spark, tables_dir, "conversations")


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "benchmark")


def file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text files as a loader delivered them, one row per line."""
    return read_table(spark, tables_dir, "file_lines")


def index_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text index files of earlier builds, one row per line."""
    return read_table(spark, tables_dir, "index_lines")


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests")


def doc_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_changes")


def keyword_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "keyword_lists")
