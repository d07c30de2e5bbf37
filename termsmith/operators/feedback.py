"""Pseudo-relevance feedback: expand queries with terms of their best hits.

Round 0 weighs each query term by its count.  Each round takes a query's
top documents with a positive score, sums each term's weights over them,
and adds ``alpha * sum / n_docs`` to the weight of every term already in the
query and of the ``n_terms`` new terms with the largest sums (ties by term);
then the query is scored again.  A query none of whose documents scores
above zero is left unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsmith.functions.scoring import ordered_sum
from termsmith.operators.best_hits import best_scores
from termsmith.session import checkpoint_root


def expand_once(weights: DataFrame, postings: DataFrame, n_docs: int = 5, n_terms: int = 10,
                alpha: float = 0.5) -> DataFrame:
    """One feedback round over (query_id, term, qw) weights."""
    asked = weights.filter(F.col("query_id").isNotNull()).withColumn("k", F.lit(n_docs))
    scores = best_scores(asked, postings, weights.count(), "qw").filter(F.col("score") > 0)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("doc_id"))
    top_docs = (scores.withColumn("r", F.row_number().over(best))
                .filter(F.col("r") <= n_docs).select("query_id", "doc_id"))
    sums = (top_docs.join(postings.select("doc_id", "term", "weight"), "doc_id")
            .groupBy("query_id", "term").agg(ordered_sum("doc_id", "weight").alias("sw")))
    fresh = sums.join(weights.select("query_id", "term"), ["query_id", "term"], "left_anti")
    by_sum = Window.partitionBy("query_id").orderBy(F.desc("sw"), F.asc("term"))
    chosen = (fresh.withColumn("r", F.row_number().over(by_sum)).filter(F.col("r") <= n_terms)
              .select("query_id", "term", "sw"))
    existing = weights.join(sums, ["query_id", "term"], "left")
    bump = F.lit(alpha) * F.coalesce(F.col("sw"), F.lit(0.0)) / F.lit(float(n_docs))
    return (existing.select("query_id", "term", (F.col("qw") + bump).alias("qw"))
            .unionByName(chosen.select("query_id", "term", (F.lit(0.0) + bump).alias("qw"))))


def expand(weights: DataFrame, postings: DataFrame, rounds: int = 2, **kw) -> DataFrame:
    """``rounds`` feedback rounds; the weights are checkpointed after each."""
    checkpoint_root(weights.sparkSession)
    for _ in range(rounds):
        weights = expand_once(weights, postings, **kw).checkpoint()
    return weights
