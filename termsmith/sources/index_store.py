"""The stored index: versions of Parquet tables, switched in one step.

An index folder holds ``versions/<version>/<table>`` for the tables ``texts``,
``metadata``, ``doc_freq``, ``vocabulary``, ``postings`` and ``vectors`` (and
others that jobs keep beside them), and ``published``: small files that name
the version in force of each table.  A job writes whole new tables beside the
old ones and then adds one such file.  A job that stops earlier changes nothing
for readers and can simply run again, and searches under way go on reading the
version they opened.  Nothing is ever removed here: delete versions that no
longer are in force by age.  One job at a time may write to a folder.

Postings are range-partitioned and sorted by (term, doc_id) before writing:
each Parquet row group then covers a narrow band of terms, and a lookup of a
few terms (``term IN (...)``, pushed into the scan) skips the rest of the
table by row-group statistics.  The table is never partitioned into one
folder per term, which would make millions of tiny files.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsmith.operators import documents, terms
from termsmith.operators.index import Index, consistency_report

INDEX_TABLES = ("texts", "metadata", "doc_freq", "vocabulary", "postings", "vectors")

INDEX_SCHEMAS: dict[str, T.StructType] = {
    "texts": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
    "metadata": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("label", T.StringType()),
    ]),
    "doc_freq": T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("df", T.LongType()),
    ]),
    "vocabulary": T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("term_id", T.LongType()),
        T.StructField("df", T.LongType()),
    ]),
    "postings": T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("term_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("tf", T.LongType()),
        T.StructField("df", T.LongType()),
        T.StructField("weight", T.DoubleType()),
    ]),
    "vectors": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("vector", T.MapType(T.LongType(), T.DoubleType())),
    ]),
}


PUBLISHED_SCHEMA = "step long, table string, version string"


class IndexValidationError(RuntimeError):
    """A new index failed a consistency check and was not published."""


def published_versions(spark: SparkSession, folder: str) -> dict[str, tuple[int, str]]:
    """The latest step and version of each table of ``folder``; empty for a new folder."""
    try:
        steps = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{folder.rstrip('/')}/published")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = steps.groupBy("table").agg(F.max(F.struct("step", "version")).alias("last"))
    return {r.table: (r.last.step, r.last.version) for r in latest.collect()}


def published_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where the version in force of a table lies."""
    versions = published_versions(spark, folder)
    if name not in versions:
        raise FileNotFoundError(f"{folder} has no published table {name}")
    return table_path(folder, versions[name][1], name)


def table_path(folder: str, version: str, name: str) -> str:
    """Where a version's table lies, published or not."""
    return f"{folder.rstrip('/')}/versions/{version}/{name}"


class NewVersion:
    """Tables written beside the published ones, which readers see from ``publish`` on."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.version = spark, folder, uuid.uuid4().hex
        self.tables: dict[str, DataFrame] = {}

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Store a table; returns it as stored."""
        if name in INDEX_SCHEMAS:
            rows = rows.select(*INDEX_SCHEMAS[name].fieldNames())
        path = table_path(self.folder, self.version, name)
        rows.write.parquet(path)
        self.tables[name] = self.spark.read.schema(INDEX_SCHEMAS.get(name, rows.schema)).parquet(path)
        return self.tables[name]

    def write_postings(self, postings: DataFrame) -> DataFrame:
        """Store postings clustered by term so term lookups skip row groups."""
        ordered = postings.repartitionByRange("term", "doc_id").sortWithinPartitions("term", "doc_id")
        return self.write("postings", ordered)

    def publish(self) -> None:
        """Put all tables of this version in force at once, by adding a single file."""
        step = 1 + max((step for step, _ in published_versions(self.spark, self.folder).values()), default=0)
        rows = [(step, name, self.version) for name in self.tables]
        self.spark.createDataFrame(rows, PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder.rstrip('/')}/published")

    def publish_index(self) -> Index:
        """Check that the index tables agree with each other, then publish them."""
        index = Index(**{name: self.tables[name] for name in INDEX_TABLES})
        failed = [r.check for r in consistency_report(index).collect() if not r.ok]
        if failed:
            raise IndexValidationError(f"the new index of {self.folder} failed checks: {', '.join(failed)}")
        self.publish()
        return index


def read_index_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored index table, read with its declared schema."""
    return spark.read.schema(INDEX_SCHEMAS[name]).parquet(published_path(spark, folder, name))


def load_index(spark: SparkSession, folder: str) -> Index:
    """Open the published index for searching; writes nothing."""
    versions = published_versions(spark, folder)
    if missing := set(INDEX_TABLES) - set(versions):
        raise FileNotFoundError(f"{folder} has no published index: {', '.join(sorted(missing))} missing")
    return Index(**{name: spark.read.schema(INDEX_SCHEMAS[name]).parquet(table_path(folder, versions[name][1], name)) for name in INDEX_TABLES})


def write_index_tables(new: NewVersion, distinct_texts: DataFrame, metadata: DataFrame) -> Index:
    """Build, store and publish an index from distinct cleaned texts per id.

    The texts table (one joined text per id) is written first, and term
    counts are taken from it: its tokens are exactly the tokens of the
    id's texts, so the corpus text is deduplicated and shuffled once.  Term
    counts feed three tables, so they are persisted for the duration of the
    build (spilling to disk as needed; lost blocks are recomputed from the
    stored texts).  Each later table is derived from the one stored before
    it: vocabulary from counts, postings from counts and the stored
    vocabulary, vectors from the stored postings.  Returns the stored
    index, opened for reading.
    """
    merged = (distinct_texts.groupBy("doc_id")
              .agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")))
    counts = terms.term_counts(new.write("texts", merged)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vocab = new.write("vocabulary", terms.vocabulary(terms.document_frequency(counts)))
        new.write("doc_freq", vocab)
        postings = new.write_postings(terms.term_weights(counts, vocab))
    finally:
        counts.unpersist()
    new.write("vectors", terms.document_vectors(postings))
    new.write("metadata", metadata)
    return new.publish_index()


def write_index(spark: SparkSession, corpus: DataFrame, folder: str) -> Index:
    """Index a collection (doc_id, title, url, text) into ``folder``.

    Readers see the old index until the new one is complete and valid.
    Anything else in ``folder`` is left as it is.
    """
    return write_index_tables(NewVersion(spark, folder), documents.distinct_texts(corpus),
                              documents.document_metadata(corpus))
