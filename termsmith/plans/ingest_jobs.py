"""Ingest a JSON-lines corpus: validate lines, store texts, metadata, rejects.

Input is a table of physical lines (file_name, line_no, line), either read
from a corpus folder with :func:`termsmith.sources.json_lines.read_corpus_folder`
or given as a table.  Output tables are stored in one folder and published
together once all are complete:

* ``texts``    (doc_id, text)                  one cleaned, merged text per id
* ``metadata`` (doc_id, title, url, label)     smallest (title, url) per id
* ``rejects``  (file_name, line_no, raw, reason)

``index_json_corpus`` continues into the full index (doc_freq, vocabulary,
postings, vectors) in the same folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from termsmith.operators import documents
from termsmith.session import scratch_path
from termsmith.sources import index_store, json_lines
from termsmith.sources.tables import read_table

REJECT_SCHEMA = "file_name string, line_no long, raw string, reason string"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def parse_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus line as a typed record with its position and a parse status."""
    return json_lines.corpus_records(json_lines.parse_lines(_lines(spark, tables_dir)))


def read_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(index_store.published_path(spark, folder, "rejects"))


def corpus_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines that cannot be fully indexed or labelled, with the first reason."""
    folder = out_dir or scratch_path(spark, "corpus")
    new = index_store.NewVersion(spark, folder)
    new.write("rejects", json_lines.rejects(json_lines.parse_lines(_lines(spark, tables_dir))))
    new.publish()
    return read_rejects(spark, folder)


def ingest_lines(spark: SparkSession, lines: DataFrame, folder: str, with_index: bool = False):
    """Validate corpus lines and store texts, metadata and rejects in ``folder``.

    Lines are parsed once and kept (memory, then disk) for the three
    outputs.  With ``with_index`` the full index is built as well.
    Returns the stored index, or None without it.
    """
    new = index_store.NewVersion(spark, folder)
    parsed = json_lines.parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new.write("rejects", json_lines.rejects(parsed))
        valid = json_lines.valid_records(parsed)
        texts = documents.distinct_texts(valid.select("doc_id", "text"))
        metadata = documents.document_metadata(valid.select("doc_id", "title", "url"))
        if with_index:
            return index_store.write_index_tables(new, texts, metadata)
        new.write("texts", documents.merged_texts(valid.select("doc_id", "text")))
        new.write("metadata", metadata)
        new.publish()
    finally:
        parsed.unpersist()
    return None


def ingest_json_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the corpus lines, store texts, metadata and rejects; return texts."""
    folder = out_dir or scratch_path(spark, "corpus")
    ingest_lines(spark, _lines(spark, tables_dir), folder)
    return index_store.read_index_table(spark, folder, "texts")


def ingest_json_folder(spark: SparkSession, corpus_dir: str, out_dir: str,
                       with_index: bool = True) -> None:
    """Ingest (and by default index) every JSON-lines file under ``corpus_dir``."""
    ingest_lines(spark, json_lines.read_corpus_folder(spark, corpus_dir), out_dir, with_index)


def index_json_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole indexing job from corpus lines to a stored index; return its postings."""
    folder = out_dir or scratch_path(spark, "index")
    index = ingest_lines(spark, _lines(spark, tables_dir), folder, with_index=True)
    return index.postings
