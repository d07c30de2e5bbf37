"""Running counts of searched query terms over a streaming search log.

Retried searches are dropped by streaming deduplication on ``query_id``;
each remaining search contributes its distinct cleaned terms.  The counts
are a streaming aggregation whose state holds one row per term; after each
micro-batch the full counts table is rewritten from that state (complete
output mode), which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsmith.functions.text import clean_text, tokens
from termsmith.sources.tables import SCHEMAS
from termsmith.streaming.common import run

COUNTS_SCHEMA = "term string, n_searches long, n_occurrences long"


def count_terms_stream(spark: SparkSession, log_dir: str, counts_dir: str, checkpoint_dir: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(SCHEMAS["search_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    searches = (reader.parquet(log_dir).dropDuplicates(["query_id"])
                .filter(F.col("query_text").isNotNull()))
    toks = tokens(clean_text("query_text"))
    per_search = (searches.select(toks.alias("toks"))
                  .select("toks", F.explode(F.array_distinct("toks")).alias("term"))
                  .select("term", F.size(F.filter("toks", lambda t: t == F.col("term"))).alias("occ")))
    counts = per_search.groupBy("term").agg(
        F.count("*").alias("n_searches"), F.sum("occ").cast("long").alias("n_occurrences"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_dir)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(store)
              .option("checkpointLocation", checkpoint_dir))
    return run(writer, available_now)


def read_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    return spark.read.schema(COUNTS_SCHEMA).parquet(counts_dir)
