"""Approximate counts in fixed memory: sketches over very large inputs.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) where a
  few percent of error is fine, and a bucketed bottom-k sketch where small
  groups must come out exact (:func:`bottom_k_distinct`).
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``):
  with accuracy A the rank error is at most N / A.
* Per-term document frequencies use a count-min sketch built as a Spark
  aggregation: each (document, term) pair adds one to ``depth`` counters,
  one per row at a hashed column; a term's estimate is the smallest of its
  counters.  Estimates never fall below the true count, and with width
  ``ceil(e / eps)`` each exceeds it by more than ``eps`` times the number of
  pairs with probability at most ``exp(-depth)``.  The sketch is a table of
  ``depth * width`` counters, however large the vocabulary.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_min_width(n_pairs: int, n_docs: int, error_docs_fraction: float) -> int:
    """Sketch width so the error bound is ``error_docs_fraction`` of the documents.

    The count-min bound is relative to the sketch's total count (here the
    number of (document, term) pairs), so the width scales with the average
    number of distinct terms per document, not with the vocabulary.
    """
    if n_pairs == 0 or n_docs == 0:
        return 1
    eps = error_docs_fraction * n_docs / n_pairs
    return max(1, math.ceil(math.e / eps))


def _cells(terms: DataFrame, depth: int, width: int) -> DataFrame:
    """(term, row, col): the counters a term maps to, one per row."""
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    return terms.select("term", rows).withColumn(
        "col", F.pmod(F.xxhash64(F.col("row"), F.col("term")), F.lit(width)))


def count_min_document_frequency(doc_terms: DataFrame, depth: int, width: int) -> DataFrame:
    """(term, df_est) for every distinct term of (doc_id, term) pairs.

    The counter table is built by a grouped count over hashed cells; each
    term then reads its counters with a join on (row, col) and keeps the
    minimum.
    """
    sketch = _cells(doc_terms.select("term"), depth, width).groupBy("row", "col").agg(
        F.count("*").alias("counter"))
    terms = doc_terms.select("term").distinct()
    return (_cells(terms, depth, width).join(sketch, ["row", "col"])
            .groupBy("term").agg(F.min("counter").alias("df_est")))


def approx_quantiles(values: DataFrame, col: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """(q, value, n): approximate quantiles of a column with the exact count."""
    agg = values.agg(F.percentile_approx(col, list(qs), accuracy).alias("v"), F.count(col).alias("n"))
    return agg.select(F.posexplode("v").alias("i", "value"), "n").select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"), F.col("n").cast("long").alias("n"))


def bottom_k_distinct(rows: DataFrame, group_col: str, value_col: str, buckets: int = 64,
                      per_bucket: int = 256) -> DataFrame:
    """(group, estimate): distinct values per group from a bucketed bottom-k sketch.

    Values are hashed to 64 bits; the top bits pick one of ``buckets``
    buckets and each bucket keeps only its ``per_bucket`` smallest hashes.
    A bucket holding fewer than that is counted exactly; a full one is
    estimated as ``(per_bucket - 1) / u`` with ``u`` the largest kept hash
    scaled to (0, 1].  Small groups are therefore counted exactly and large
    ones within about ``1 / sqrt(buckets * per_bucket)`` relative error.
    The per-bucket cap is a literal, so Spark keeps at most that many rows
    per bucket on the map side (window group limit).
    """
    bits = 64 - int(math.log2(buckets))
    h = F.xxhash64(F.col(value_col))
    hashed = rows.select(
        F.col(group_col).alias("g"),
        F.shiftrightunsigned(h, bits).alias("b"),
        (h.bitwiseAND(F.lit((1 << bits) - 1))).alias("u")).dropDuplicates(["g", "b", "u"])
    order = Window.partitionBy("g", "b").orderBy("u")
    kept = hashed.withColumn("r", F.row_number().over(order)).filter(F.col("r") <= per_bucket)
    per = kept.groupBy("g", "b").agg(F.count("*").alias("n"), F.max("u").alias("u"))
    est = F.when(F.col("n") < per_bucket, F.col("n").cast("double")).otherwise(
        F.lit(float(per_bucket - 1)) * F.lit(float(1 << bits)) / (F.col("u").cast("double") + 1.0))
    return per.groupBy("g").agg(F.round(F.sum(est)).cast("long").alias("estimate")) \
        .withColumnRenamed("g", group_col)
