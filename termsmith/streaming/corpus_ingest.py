"""Ingest JSON-lines corpus files continuously as they land in a folder.

Each micro-batch holds whole new files.  Lines are numbered within their
files, parsed and validated like the batch ingest
(:mod:`termsmith.sources.json_lines`); rejects and the distinct cleaned
texts and metadata pairs of valid lines are written under the batch id.
The texts and metadata tables are upserted from the stored pairs whenever the
number of batches has doubled, so that all upserts together read and write a
few times the corpus, however many batches it comes in.  Readers take the ids
that landed since from their pairs: an id seen in a later file changes its row
at once.  A batch run again after a failure rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsmith.functions.text import clean_text
from termsmith.operators import documents
from termsmith.sources import json_lines
from termsmith.streaming.common import run, write_batch_partition

REJECTS_SCHEMA = "file_name string, line_no long, raw string, reason string, batch_id long"


def _sub(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def _merged_texts(pairs: DataFrame) -> DataFrame:
    return (pairs.select("doc_id", "text").distinct().groupBy("doc_id")
            .agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")))


#: Each upserted table with its columns, the table of its pairs, and how an id's pairs make its row.
UPSERTED = {
    "texts": ("doc_id long, text string", "text_pairs", "doc_id long, text string", _merged_texts),
    "metadata": ("doc_id long, title string, url string, label string", "meta_pairs", "doc_id long, title string, url string",
                 documents.document_metadata),
}


def _pairs(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    _, pairs, columns, _ = UPSERTED[name]
    return spark.read.schema(f"{columns}, batch_id long").parquet(_sub(out_dir, pairs))


def _upsert(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Bring the texts and metadata tables up to date with all batches to ``batch_id``."""
    for name, (*_, merge) in UPSERTED.items():
        pairs = _pairs(spark, out_dir, name).where(F.col("batch_id") <= batch_id).drop("batch_id")
        write_batch_partition(merge(pairs), _sub(out_dir, name), batch_id)


def _current(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """An upserted table with everything that has landed."""
    columns, *_, merge = UPSERTED[name]
    tables = spark.read.schema(f"{columns}, batch_id long").parquet(_sub(out_dir, name))
    last = F.lit(tables.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0])
    pairs = _pairs(spark, out_dir, name)
    later = pairs.where(F.col("batch_id") > last).select("doc_id").distinct()
    upserted = tables.where(F.col("batch_id") == last).drop("batch_id").join(later, "doc_id", "left_anti")
    return upserted.unionByName(merge(pairs.drop("batch_id").join(later, "doc_id", "left_semi")))


def ingest_stream(spark: SparkSession, corpus_dir: str, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None):
    """Watch ``corpus_dir`` and maintain texts, metadata and rejects in ``out_dir``."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(corpus_dir).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"))

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = json_lines.lines_with_numbers(
            batch.withColumn("_seq", F.monotonically_increasing_id()), corpus_dir)
        parsed = json_lines.parse_lines(lines).cache()
        try:
            write_batch_partition(json_lines.rejects(parsed), _sub(out_dir, "rejects"), batch_id)
            valid = json_lines.valid_records(parsed)
            texts = valid.filter(F.col("text").isNotNull()).select("doc_id", clean_text("text").alias("text"))
            write_batch_partition(texts.distinct(), _sub(out_dir, "text_pairs"), batch_id)
            named = valid.filter(F.col("title").isNotNull() & F.col("url").isNotNull())
            write_batch_partition(named.select("doc_id", "title", "url").distinct(), _sub(out_dir, "meta_pairs"), batch_id)
            if (batch_id + 1).bit_count() == 1:
                _upsert(spark, out_dir, batch_id)
        finally:
            parsed.unpersist()

    writer = raw.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return run(writer, available_now)


def read_texts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _current(spark, out_dir, "texts")


def read_metadata(spark: SparkSession, out_dir: str) -> DataFrame:
    return _current(spark, out_dir, "metadata")


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(REJECTS_SCHEMA).parquet(_sub(out_dir, "rejects")).drop("batch_id")
