"""The search index of a collection as a set of lazy DataFrames.

``build_index`` only declares the plan; nothing runs until a table is
written or read.  Every table derives from one shuffle of term counts, which
Spark reuses across the branches of one plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.functions.text import tokens
from termsmith.operators import documents, terms


@dataclass
class Index:
    """Tables of a search index.

    texts      (doc_id, text)                            one searchable text per id
    metadata   (doc_id, title, url, label)               display data per id
    doc_freq   (term, df)
    vocabulary (term, term_id, df)
    postings   (term, term_id, doc_id, tf, df, weight)   one row per (term, doc)
    vectors    (doc_id, vector map<term_id, weight>)
    """

    texts: DataFrame
    metadata: DataFrame
    doc_freq: DataFrame
    vocabulary: DataFrame
    postings: DataFrame
    vectors: DataFrame

    def documents(self) -> DataFrame:
        """(doc_id) of every ranked document: those with at least one term."""
        return self.vectors.select("doc_id")


def index_from_texts(distinct_texts: DataFrame, metadata: DataFrame,
                     merged: DataFrame | None = None) -> Index:
    """Index of documents given as distinct cleaned texts per id."""
    counts = terms.term_counts(distinct_texts)
    doc_freq = terms.document_frequency(counts)
    vocab = terms.vocabulary(doc_freq)
    postings = terms.term_weights(counts, vocab)
    vectors = terms.document_vectors(postings)
    if merged is None:
        merged = (distinct_texts.groupBy("doc_id")
                  .agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")))
    return Index(texts=merged.select("doc_id", "text"), metadata=metadata,
                 doc_freq=doc_freq, vocabulary=vocab, postings=postings, vectors=vectors)


def build_index(corpus: DataFrame) -> Index:
    """Index of a collection with columns doc_id, title, url, text."""
    return index_from_texts(documents.distinct_texts(corpus),
                            documents.document_metadata(corpus),
                            documents.merged_texts(corpus))


def consistency_report(index: Index) -> DataFrame:
    """(check, actual, expected, ok) for the sums and counts that must agree between an index's tables."""
    p = index.postings.agg(
        F.count("*").alias("rows"), F.coalesce(F.sum("tf"), F.lit(0)).cast("long").alias("tf_sum"),
        F.count(F.when(~F.col("weight").eqNullSafe(F.col("tf") / F.col("df")), 1)).alias("bad_weight")).first()
    n_tokens = index.texts.agg(F.coalesce(F.sum(F.size(tokens("text"))), F.lit(0)).cast("long")).first()[0]
    df_sum = index.doc_freq.agg(F.coalesce(F.sum("df"), F.lit(0)).cast("long")).first()[0]
    v = index.vocabulary.agg(F.count("*").alias("n"), F.coalesce(F.max("term_id"), F.lit(0)).alias("max_id")).first()
    vec = index.vectors.agg(F.count("*").alias("docs"),
                            F.coalesce(F.sum(F.size("vector")), F.lit(0)).cast("long").alias("entries")).first()
    out_of_range = index.postings.filter((F.col("df") < 1) | (F.col("df") > F.lit(vec.docs))).count()
    checks = [
        ("tf_sum_equals_tokens", p.tf_sum, n_tokens),
        ("df_sum_equals_postings", df_sum, p.rows),
        ("df_in_range", out_of_range, 0),
        ("term_ids_dense", v.max_id, v.n),
        ("weight_is_tf_over_df", p.bad_weight, 0),
        ("vectors_match_postings", vec.entries, p.rows),
    ]
    return index.postings.sparkSession.createDataFrame(
        [(c, int(a), int(e), int(a) == int(e)) for c, a, e in checks], "check string, actual long, expected long, ok boolean")
