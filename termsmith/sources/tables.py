"""Typed input tables.

Each table of a collection lives as ``<folder>/<name>.parquet``.  The
schemas are declared here so jobs never depend on inference, and a scan
reads only the columns a job selects (Parquet column pruning) and skips row
groups by pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "articles": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "corpus_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "article_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]),
    "search_log": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("client", T.StringType()),
    ]),
    "query_batch": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("k", T.IntegerType()),
    ]),
    "judgments": T.StructType([
        T.StructField("judgment_id", T.LongType()),
        T.StructField("query_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("judge_id", T.LongType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("judged_at", T.TimestampType()),
    ]),
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
    "benchmark": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of a collection folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
