"""Search jobs over the articles collection: single queries, batches, logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsmith.operators import search, terms
from termsmith.operators.index import Index
from termsmith.plans.common import (
    LiveIndex,
    article_counts,
    article_metadata,
    article_postings,
)
from termsmith.sources import index_store
from termsmith.sources.results import read_results, write_results
from termsmith.sources.tables import read_table
from termsmith.session import scratch_path

DEFAULT_QUERY = "solar kettle descaling"


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "query_batch")


def _docs(counts: DataFrame) -> DataFrame:
    return terms.indexed_documents(counts)


def query_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of every benchmark query with their in-query counts."""
    return search.query_term_counts(_batch(spark, tables_dir))


def encode_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark query terms with their vocabulary ids (NULL when unknown)."""
    counts = article_counts(spark, tables_dir)
    vocab = terms.dense_ids(counts.select("term"))
    qt = search.query_term_counts(_batch(spark, tables_dir))
    return qt.join(vocab, "term", "left").select("query_id", "term", "qtf", "term_id")


def match_query_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared terms of every benchmark query and document, with their weights."""
    qt = search.query_term_counts(_batch(spark, tables_dir))
    return search.match_terms(qt, article_postings(spark, tables_dir))


def relevance_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document sharing a term with a benchmark query."""
    return _batch_scores(spark, tables_dir)[1]


def _batch_scores(spark: SparkSession, tables_dir: str):
    batch = _batch(spark, tables_dir)
    live = LiveIndex(spark, tables_dir)
    asked = search.query_term_counts(batch)
    scores = search.relevance_scores(asked, search.dealt_by_matches(asked, live.postings), n_terms=asked.count())
    return batch, scores, live.docs


def rank_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indexed document ranked for every benchmark query."""
    batch, scores, docs = _batch_scores(spark, tables_dir)
    return search.rank_all(scores, batch, docs)


def top_k_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first k documents of each benchmark query's ranking."""
    batch, scores, docs = _batch_scores(spark, tables_dir)
    return search.top_k(scores, batch.select("query_id", "k"), docs)


def score_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal scores within each benchmark query's top k."""
    return search.score_groups(top_k_documents(spark, tables_dir))


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-k hits of the benchmark queries with titles, URLs and labels."""
    hits = top_k_documents(spark, tables_dir)
    return search.attach_labels(hits, article_metadata(spark, tables_dir)).select(
        "query_id", "rank", "doc_id", "score", "title", "url", "label")


def _live_index(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    live = LiveIndex(spark, tables_dir)
    return live.postings, live.docs, live.metadata


def search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every benchmark query, each with its own k, in one job."""
    postings, docs, metadata = _live_index(spark, tables_dir)
    return search.search(_batch(spark, tables_dir), postings, docs, metadata)


def search_single(spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY,
                  k: int = 3) -> DataFrame:
    """Answer one free-text query with its k best documents.

    The query's terms are known when the plan is built, so postings are
    filtered by ``term IN (...)`` before the join.
    """
    postings, docs, metadata = _live_index(spark, tables_dir)
    query = spark.createDataFrame([(0, q, k)], "query_id long, query_text string, k int")
    q_terms = [r.term for r in search.query_term_counts(query).collect()]
    postings = postings.filter(F.col("term").isin(q_terms)) if q_terms else postings.limit(0)
    return search.search(query, postings, docs, metadata).drop("query_id")


def search_index(spark: SparkSession, index: Index, queries: DataFrame,
                 literal_terms_limit: int = 10_000) -> DataFrame:
    """Search a (stored) index for a table of (query_id, query_text, k).

    When the batch has at most ``literal_terms_limit`` distinct terms, they
    are pushed into the postings scan as ``term IN (...)`` so only the row
    groups holding them are read; larger batches join the whole table.  The
    postings read are then hash-partitioned by document (the session's
    shuffle partitions): that moves each needed posting once, and the
    per-(query, document) sums that follow need no further shuffle - far
    cheaper than shuffling the matched rows, which repeat a posting for
    every query containing its term.
    """
    q_terms = search.query_term_counts(queries).select("term").distinct()
    postings = index.postings
    wanted = [r.term for r in q_terms.limit(literal_terms_limit + 1).collect()]
    if len(wanted) <= literal_terms_limit:
        postings = postings.filter(F.col("term").isin(wanted)) if wanted else postings.limit(0)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    postings = postings.select("term", "doc_id", "weight").repartition(n_parts, "doc_id")
    return search.search(queries, postings, index.documents(), index.metadata)


def build_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Build and store the articles index; return the stored postings.

    Writes the texts, metadata, doc_freq, vocabulary, postings and vectors
    tables into ``index_dir`` (a new folder under the checkpoint root when
    not given), replacing only those table folders.
    """
    folder = index_dir or scratch_path(spark, "index")
    corpus = read_table(spark, tables_dir, "articles").select("doc_id", "title", "url", "text")
    return index_store.write_index(spark, corpus, folder).postings


def search_stored_index(spark: SparkSession, tables_dir: str,
                        index_dir: str | None = None) -> DataFrame:
    """Answer the benchmark queries from a stored index, reading it only.

    With no ``index_dir`` the articles index is first built into a new
    folder; the search itself never writes.
    """
    if index_dir is None:
        index_dir = scratch_path(spark, "index")
        build_index(spark, tables_dir, index_dir)
    index = index_store.load_index(spark, index_dir)
    return search_index(spark, index, _batch(spark, tables_dir))


def write_search_results(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Store the benchmark answers with each query's text; return them read back."""
    out_dir = out_dir or scratch_path(spark, "results")
    batch = _batch(spark, tables_dir)
    results = search_batch(spark, tables_dir).join(batch.select("query_id", "query_text"), "query_id")
    write_results(results, out_dir)
    return read_results(spark, out_dir)


def term_postings_lookup(spark: SparkSession, tables_dir: str,
                         lookup: tuple[str, ...] = ("solar", "kettle", "descaling", "the"),
                         index_dir: str | None = None) -> DataFrame:
    """Postings of a few terms, read from the stored index by row-group skipping."""
    if index_dir is None:
        index_dir = scratch_path(spark, "index")
        build_index(spark, tables_dir, index_dir)
    postings = index_store.read_index_table(spark, index_dir, "postings")
    return (postings.filter(F.col("term").isin(list(lookup)))
            .select("term", "doc_id", "tf", "df", "weight"))


def query_term_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many terms of each benchmark query the index knows and what they reach."""
    batch = _batch(spark, tables_dir)
    qt = search.query_term_counts(batch)
    postings = article_postings(spark, tables_dir)
    counts = article_counts(spark, tables_dir)
    doc_freq = terms.document_frequency(counts)
    known = (qt.join(doc_freq, "term", "left").groupBy("query_id")
             .agg(F.count("*").alias("n_terms"), F.count("df").alias("n_known"),
                  F.max("df").alias("max_df")))
    reach = (search.match_terms(qt, postings).select("query_id", "doc_id").distinct()
             .groupBy("query_id").agg(F.count("*").alias("n_matching_docs")))
    return (batch.select("query_id").join(known, "query_id", "left").join(reach, "query_id", "left")
            .select("query_id",
                    F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
                    F.coalesce("n_known", F.lit(0)).cast("long").alias("n_known"),
                    F.coalesce("n_matching_docs", F.lit(0)).cast("long").alias("n_matching_docs"),
                    F.col("max_df").cast("long").alias("max_df")))
