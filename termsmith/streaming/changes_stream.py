"""Keep the index current while the change log streams in.

Each micro-batch of change rows becomes a segment of the index
(:func:`termsmith.sources.index_segments.apply_changes`), so a batch writes
only the documents it changes.  Segments keep each document's applied version,
so changes delivered twice or late never apply twice or override a newer
change.  Many segments are merged into one, which keeps reading fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsmith.sources import index_segments
from termsmith.sources.tables import SCHEMAS
from termsmith.streaming.common import run

#: Segments that may be in force before they are merged.
MOST_SEGMENTS = 20


def index_changes_stream(spark: SparkSession, changes_dir: str, index_dir: str, checkpoint_dir: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Apply change-log files landing in ``changes_dir`` to the index in ``index_dir``.

    The folder holds an index of segments, which
    :func:`termsmith.sources.index_segments.update_segments` starts and
    :func:`termsmith.sources.index_segments.open_segments` reads.
    """
    reader = spark.readStream.schema(SCHEMAS["article_changes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(changes_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        index_segments.apply_changes(spark, index_dir, batch)
        if sum(r.in_force for r in index_segments.segment_history(spark, index_dir)) > MOST_SEGMENTS:
            index_segments.merge_segments(spark, index_dir)

    writer = log.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return run(writer, available_now)
