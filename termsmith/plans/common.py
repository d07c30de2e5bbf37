"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsmith.operators import documents, terms
from termsmith.session import checkpoint_root
from termsmith.sources.tables import read_table


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "articles")


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned texts per doc_id of the articles table."""
    return documents.distinct_texts(articles(spark, tables_dir).select("doc_id", "text"))


def article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, term, tf) of the articles collection."""
    return terms.term_counts(article_texts(spark, tables_dir))


def article_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, term_id, doc_id, tf, df, weight) of the articles collection."""
    counts = article_counts(spark, tables_dir)
    vocab = terms.vocabulary(terms.document_frequency(counts))
    return terms.term_weights(counts, vocab)


def article_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.document_metadata(
        articles(spark, tables_dir).select("doc_id", "title", "url"))


class LiveIndex:
    """The index of the articles, or of another collection, computed for one job.

    Search jobs run a few small actions (document count, padding ids) before
    the main query; the term counts and postings they derive from are
    written once to the checkpoint folder, so the collection is tokenized
    only once per job and a lost executor does not send the job back to the
    raw text.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, corpus: DataFrame | None = None):
        checkpoint_root(spark)
        corpus = articles(spark, tables_dir) if corpus is None else corpus
        self.counts = terms.term_counts(documents.distinct_texts(corpus.select("doc_id", "text"))).checkpoint()
        self.doc_freq = terms.document_frequency(self.counts)
        self.vocabulary = terms.vocabulary(self.doc_freq)
        # Postings are kept hash-partitioned by document: scoring joins them
        # with broadcast query terms, and the per-(query, document) sums then
        # need no shuffle.  A document's postings are bounded by its distinct
        # terms, so this partitioning has no hot keys.  The partition count is
        # fixed (the session's shuffle partitions) rather than left to
        # adaptive coalescing, which would size it by the postings alone and
        # leave the much larger scoring work to a handful of tasks.
        n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Scoring needs no term ids, so none are given out here.
        self.postings = (self.counts.join(self.doc_freq, "term")
                         .withColumn("weight", F.col("tf") / F.col("df"))
                         .repartition(n_parts, "doc_id").checkpoint())
        self.docs = terms.indexed_documents(self.counts)
        self.metadata = documents.document_metadata(corpus.select("doc_id", "title", "url"))
