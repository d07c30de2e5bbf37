"""Jobs that shape the articles collection into documents, terms and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsmith.functions.text import clean_text, tokens
from termsmith.operators import documents, terms
from termsmith.plans.common import (
    article_counts,
    article_postings,
    article_texts,
    articles,
)
from termsmith.sources.tables import read_table


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every logged query text with the rule documents are indexed by."""
    log = read_table(spark, tables_dir, "search_log")
    return (log.filter(F.col("query_text").isNotNull())
            .select("query_id", "query_text", clean_text("query_text").alias("clean_text")))


def document_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned body text of every article row that has one."""
    return documents.document_text(articles(spark, tables_dir).select("doc_id", "text"))


def document_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One title, URL and label per document id."""
    return documents.document_metadata(articles(spark, tables_dir).select("doc_id", "title", "url"))


def merge_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One searchable text per document id, from all of its fetches."""
    return documents.merged_texts(articles(spark, tables_dir).select("doc_id", "text"))


def merge_duplicate_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen title and URL of ids fetched with several different ones."""
    return documents.duplicate_metadata(articles(spark, tables_dir).select("doc_id", "title", "url"))


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every document with its position."""
    return terms.positioned_tokens(article_texts(spark, tables_dir))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, term, tf)."""
    return article_counts(spark, tables_dir).select("doc_id", "term", "tf")


def distinct_document_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term once per document containing it."""
    return article_counts(spark, tables_dir).select("doc_id", "term")


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, df)."""
    return terms.document_frequency(article_counts(spark, tables_dir))


def term_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, term_id): ids 1..V in binary term order."""
    return terms.dense_ids(article_counts(spark, tables_dir).select("term"))


def term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting with tf, df and weight = tf / df."""
    return article_postings(spark, tables_dir)


def document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's sparse vector, one row per entry."""
    return terms.flatten_vectors(terms.document_vectors(article_postings(spark, tables_dir)))


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens, distinct terms and characters of every document with a text.

    Computed from the distinct texts of each id without joining them: the
    joined text has the texts' lengths plus one separator between each two.
    """
    texts = article_texts(spark, tables_dir)
    sizes = (texts.groupBy("doc_id")
             .agg(F.sum(F.size(tokens("text"))).cast("long").alias("n_tokens"),
                  (F.sum(F.length("text")) + F.count("*") - 1).cast("long").alias("n_chars")))
    distinct_terms = terms.term_counts(texts).groupBy("doc_id").agg(F.count("*").alias("n_distinct"))
    return (sizes.join(distinct_terms, "doc_id", "left")
            .select("doc_id", "n_tokens",
                    F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                    "n_chars"))


def collection_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: total occurrences, documents, and the largest in-document count."""
    return (article_counts(spark, tables_dir).groupBy("term")
            .agg(F.sum("tf").cast("long").alias("cf"), F.count("*").alias("df"),
                 F.max("tf").alias("max_tf")))


def top_terms_by_df(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` terms found in the most documents, with their share of documents."""
    counts = article_counts(spark, tables_dir)
    n_indexed = counts.select("doc_id").distinct().count()
    top = terms.document_frequency(counts).orderBy(F.desc("df"), F.asc("term")).limit(n)
    order = Window.orderBy(F.desc("df"), F.asc("term"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "term", "df",
                      (F.col("df") / F.lit(float(max(n_indexed, 1)))).alias("share"))


def index_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of collection and index sizes."""
    rows = articles(spark, tables_dir)
    raw = rows.agg(F.count("*").alias("n_rows"),
                   F.countDistinct("doc_id").alias("n_doc_ids"),
                   F.countDistinct(F.when(F.col("text").isNotNull(), F.col("doc_id"))).alias("n_with_text")
                   ).first()
    counts = article_counts(spark, tables_dir)
    postings = counts.agg(F.count("*").alias("n_postings"),
                          F.coalesce(F.sum("tf"), F.lit(0)).cast("long").alias("n_tokens"),
                          F.countDistinct("doc_id").alias("n_indexed")).first()
    df = terms.document_frequency(counts).agg(
        F.count("*").alias("n_terms"), F.max("df").alias("max_df")).first()
    schema = ("n_rows long, n_doc_ids long, n_with_text long, n_indexed long, n_tokens long, "
              "n_postings long, n_terms long, max_df long")
    return spark.createDataFrame([(raw.n_rows, raw.n_doc_ids, raw.n_with_text, postings.n_indexed,
                                   postings.n_tokens, postings.n_postings, df.n_terms, df.max_df)],
                                 schema)
