"""BM25: a second relevance function over the same postings.

The engine's own weight ``tf / df`` grows without limit with repetition and
favours long documents.  BM25 lets repetition saturate and compares a
document's length with the mean.  A BM25 score is, like the engine's own, a sum
over shared terms of the query's count times a weight fixed by term and
document, so :func:`termsmith.operators.search.rank_queries` ranks by either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scores are rounded to this many decimals before they are compared.
SCORE_DECIMALS = 9


def bm25_postings(postings: DataFrame, saturation: float = 1.2, length_share: float = 0.75) -> DataFrame:
    """(term, doc_id, weight): postings (term, doc_id, tf, df) weighted by BM25.

    ``saturation`` says how soon repeating a term stops helping, and
    ``length_share`` how much of the weight depends on the document's length.
    Lengths are summed per document: postings that are partitioned by document
    are not shuffled again.  An empty index gives no rows.
    """
    lengths = postings.groupBy("doc_id").agg(F.sum("tf").alias("_length"))
    size = lengths.agg(F.count("*").alias("n_docs"), F.avg("_length").alias("mean_length")).first()
    rarity = F.log(1 + (size.n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    relative_length = F.col("_length") / F.lit(size.mean_length)
    damping = saturation * (1 - length_share + length_share * relative_length)
    weight = rarity * (saturation + 1) * F.col("tf") / (F.col("tf") + damping)
    return postings.join(lengths, "doc_id").select("term", "doc_id", weight.alias("weight"))
