"""Hourly search volume of a log that is still growing.

The stream stores the few columns that the counts need, under each batch's id.
Windows are counted when they are read, by the rule of
:func:`termsmith.operators.logs.hourly_volume`: they cover every search that
has landed, the latest hours and very late arrivals included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsmith.operators import logs
from termsmith.sources.tables import SCHEMAS
from termsmith.streaming.common import run, write_batch_partition

ARRIVALS_SCHEMA = "query_id long, session_id long, issued_at timestamp, received_at timestamp, batch_id long"


def volume_stream(spark: SparkSession, log_dir: str, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None):
    """Store the arrivals of searches landing in ``log_dir``."""
    reader = spark.readStream.schema(SCHEMAS["search_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.parquet(log_dir).select("query_id", "session_id", "issued_at", "received_at")

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.distinct(), out_dir, batch_id)

    writer = arrivals.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    return run(writer, available_now)


def read_volume(spark: SparkSession, out_dir: str, grace_hours: int = 1) -> DataFrame:
    """Searches per hour of issue, counted once each, from all that has landed."""
    return logs.hourly_volume(spark.read.schema(ARRIVALS_SCHEMA).parquet(out_dir).drop("batch_id"), grace_hours)
