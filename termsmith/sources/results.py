"""Result tables: search answers stored for later reading.

Rows carry their ``rank``, so order survives storage without relying on
file order.  The table is written to the folder the caller names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("label", T.StringType()),
])


def write_results(results: DataFrame, folder: str) -> None:
    """Store (query_id, query_text, rank, doc_id, score, title, url, label) rows."""
    (results.select(*RESULT_SCHEMA.fieldNames())
     .repartition("query_id").sortWithinPartitions("query_id", "rank")
     .write.mode("overwrite").parquet(folder))


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RESULT_SCHEMA).parquet(folder)
