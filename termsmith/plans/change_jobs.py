"""Jobs that bring the collection and its index up to date with the change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsmith.operators import changes, documents, terms
from termsmith.session import scratch_path
from termsmith.sources import index_segments, index_store
from termsmith.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 4, 15, 0, 0, 0)
RELEASES = (dt.datetime(2026, 4, 1), dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1))
CORPUS_TABLE = "corpus"
CORPUS_SCHEMA = ("doc_id long, title string, url string, text string, version_at timestamp, "
                 "version_id long, deleted boolean")


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = changes.latest_fetch(read_table(spark, tables_dir, "articles"))
    return latest.select(*changes.CORPUS_COLUMNS)


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMA).parquet(index_store.published_path(spark, folder, CORPUS_TABLE))


def write_corpus(spark: SparkSession, collection: DataFrame, folder: str) -> DataFrame:
    """Store and publish the corpus table of ``folder``; returns it as stored."""
    new = index_store.NewVersion(spark, folder)
    stored = new.write(CORPUS_TABLE, collection)
    new.publish()
    return stored


def upsert_changes(spark: SparkSession, folder: str, change_log: DataFrame) -> DataFrame:
    """Apply a batch of changes to the stored corpus table of ``folder``.

    The new table takes the old one's place once it is complete, so a stopped
    job can run again.  Re-applying the same changes leaves the table unchanged.
    """
    return write_corpus(spark, changes.apply_changes(read_corpus(spark, folder), change_log), folder)


def apply_article_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The articles collection with the change log merged in (latest change wins)."""
    folder = out_dir or scratch_path(spark, "corpus")
    write_corpus(spark, changes.versioned(_base(spark, tables_dir)), folder)
    current = upsert_changes(spark, folder, read_table(spark, tables_dir, "article_changes"))
    return changes.live(current)


def corpus_snapshot_as_of(spark: SparkSession, tables_dir: str,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The collection as it stood at ``as_of`` (a UTC time)."""
    t = F.timestamp_micros(F.lit(int((as_of.replace(tzinfo=dt.timezone.utc)).timestamp() * 1_000_000)))
    return changes.snapshot_as_of(read_table(spark, tables_dir, "articles"),
                                  read_table(spark, tables_dir, "article_changes"), t)


def build_versioned_index(spark: SparkSession, base: DataFrame, folder: str) -> None:
    """Store a base collection and its index in ``folder``, ready for updates."""
    new = index_store.NewVersion(spark, folder)
    corpus = changes.live(new.write(CORPUS_TABLE, changes.versioned(base)))
    index_store.write_index_tables(new, documents.distinct_texts(corpus), documents.document_metadata(corpus))


def update_index(spark: SparkSession, folder: str, change_log: DataFrame) -> None:
    """Bring the index in ``folder`` up to date with a batch of changes.

    Only changed documents are cleaned and counted again: texts and term counts
    of untouched documents are taken from the stored index.  Document
    frequencies, ids and weights are then derived from the combined counts,
    so the result equals a rebuild from the updated collection.  The corpus
    and all index tables change together, at the end: a job that stops before
    that leaves the old ones in force and can run again.
    """
    new = index_store.NewVersion(spark, folder)
    before = read_corpus(spark, folder)
    after = new.write(CORPUS_TABLE, changes.apply_changes(before, change_log))
    old_version = before.select("doc_id", F.col("version_id").alias("_old"), F.col("deleted").alias("_old_del"))
    touched = (after.join(old_version, "doc_id", "left")
               .filter(~(F.col("version_id").eqNullSafe(F.col("_old")))
                       | ~(F.col("deleted").eqNullSafe(F.col("_old_del"))))
               .select("doc_id").checkpoint())
    kept = (index_store.read_index_table(spark, folder, "postings").select("doc_id", "term", "tf")
            .join(touched, "doc_id", "left_anti"))
    fresh_docs = changes.live(after).join(touched, "doc_id", "left_semi")
    fresh = terms.term_counts(documents.distinct_texts(fresh_docs.select("doc_id", "text")))
    counts = kept.unionByName(fresh).checkpoint()
    new.write("metadata", documents.document_metadata(changes.live(after).select("doc_id", "title", "url")))
    texts = index_store.read_index_table(spark, folder, "texts").join(touched, "doc_id", "left_anti")
    new.write("texts", texts.unionByName(documents.merged_texts(fresh_docs).select("doc_id", "text")))
    vocab = new.write("vocabulary", terms.vocabulary(terms.document_frequency(counts)))
    new.write("doc_freq", vocab)
    postings = new.write_postings(terms.term_weights(counts, vocab))
    new.write("vectors", terms.document_vectors(postings))
    new.publish_index()


def incremental_index_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index the articles, then update it with the change log; return the postings."""
    folder = out_dir or scratch_path(spark, "index")
    build_versioned_index(spark, _base(spark, tables_dir), folder)
    update_index(spark, folder, read_table(spark, tables_dir, "article_changes"))
    return index_store.read_index_table(spark, folder, "postings")


def publish_index_versions(spark: SparkSession, tables_dir: str, cutoffs: tuple[dt.datetime, ...] = RELEASES,
                           out_dir: str | None = None) -> DataFrame:
    """Release the index as the collection stood at each of ``cutoffs`` (UTC times), one after the other.

    Each release is written beside the live index as a segment of changed
    documents, checked, and published in one step; one that fails its checks
    raises an error and the live index stays.  A run that stopped goes on in the
    same ``out_dir`` after its last release.  Result: the size of the index at
    each release, and how many documents came, went or changed.
    """
    folder = out_dir or scratch_path(spark, "releases")
    utc = [c.replace(tzinfo=dt.timezone.utc) for c in sorted(set(cutoffs))]
    done = len(index_segments.segment_history(spark, folder))
    for cutoff in utc[done:]:
        index_segments.update_segments(spark, folder, corpus_snapshot_as_of(spark, tables_dir, cutoff), cutoff)
    released = spark.read.schema(index_segments.SEGMENTS_SCHEMA).parquet(index_store.published_path(spark, folder, index_segments.SEGMENTS))
    return released.select(F.col("segment").alias("version"), "as_of", "n_docs", "n_terms", "n_postings", "n_added", "n_removed", "n_changed")
