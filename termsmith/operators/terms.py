"""Terms, counts, vocabulary and weights: the inverted index.

Definitions, for a term t and a document d:

* ``tf(t, d)``  - occurrences of t in d's searchable text;
* ``df(t)``     - documents containing t;
* ``weight``    - ``tf / df`` as a double (no logarithm, no corpus size, no
  length normalization);
* ``term_id``   - the term's position 1..V in ascending binary order.

Everything starts from the distinct cleaned texts of each document
(:func:`termsmith.operators.documents.distinct_texts`).  A document's tokens
are the tokens of those texts taken together, so counts never need the
joined text: tokens are exploded where the text lives and counted with a
partial aggregation, which also spreads a document with very many texts
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsmith.functions.text import tokens

# Term ids are assigned per bucket of terms sharing their first characters.
# Terms hold only the 65 characters [A-Za-z0-9_'-], so there are at most
# 65 + 65**2 + 65**3 = 278,915 buckets: a table small enough to number with
# one running sum and to broadcast, whatever the size of the vocabulary.
ID_BUCKET_CHARS = 3

# A bucket holding more distinct terms than this (one common prefix) is
# split again on its next ID_BUCKET_CHARS characters, so no single task
# numbers a large share of the vocabulary.
HEAVY_BUCKET_TERMS = 1_000_000


def token_rows(texts: DataFrame) -> DataFrame:
    """(doc_id, term): one row per token occurrence of cleaned texts."""
    return texts.select("doc_id", F.explode(tokens("text")).alias("term"))


def positioned_tokens(texts: DataFrame) -> DataFrame:
    """(doc_id, position, term) over a document's joined text, from 1.

    The texts of a document are taken in binary order; each text's first
    position follows the token counts of the texts before it, a running sum
    kept on the row.
    """
    before = Window.partitionBy("doc_id").orderBy("text").rowsBetween(
        Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.size(tokens("text"))).over(before), F.lit(0))
    return (texts.select("doc_id", "text", offset.alias("offset"))
            .select("doc_id", "offset", F.posexplode(tokens("text")).alias("pos", "term"))
            .select("doc_id", (F.col("offset") + F.col("pos") + 1).cast("int").alias("position"),
                    "term"))


def term_counts(texts: DataFrame) -> DataFrame:
    """(doc_id, term, tf): occurrences of every term in every document."""
    return token_rows(texts).groupBy("doc_id", "term").agg(F.count("*").alias("tf"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """(term, df): documents containing each term.

    Each (doc_id, term) row of ``counts`` is distinct, so df is a row count;
    the partial aggregation keeps a term found in most documents cheap.
    """
    return counts.groupBy("term").agg(F.count("*").alias("df"))


def dense_ids(values: DataFrame, col: str = "term", id_col: str = "term_id",
              heavy_bucket: int = HEAVY_BUCKET_TERMS) -> DataFrame:
    """Number the distinct strings of ``col`` 1..V in ascending binary order.

    A single global ``row_number`` would send the whole vocabulary to one
    task.  Instead strings are bucketed by their first characters; bucket
    sizes (a table bounded by the alphabet, see ``ID_BUCKET_CHARS``) give
    each bucket its offset by a running sum, and ``row_number`` runs within
    each bucket in parallel.  A bucket with more than ``heavy_bucket``
    strings is split on its next characters, with offsets inside the bucket
    from a running sum partitioned by bucket.  Bucket and sub-bucket order
    agree with string order (all strings of a bucket share its prefix), so
    the ids equal a global numbering.
    """
    keyed = values.select(col).distinct().withColumn(
        "_b1", F.substring(col, 1, ID_BUCKET_CHARS))
    sizes = keyed.groupBy("_b1").agg(F.count("*").alias("_n1"))
    running = Window.orderBy("_b1").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b1", "_n1", F.coalesce(F.sum("_n1").over(running), F.lit(0)).alias("_o1"))
    split = keyed.join(F.broadcast(offsets), "_b1").withColumn(
        "_b2", F.when(F.col("_n1") > heavy_bucket,
                      F.substring(col, ID_BUCKET_CHARS + 1, ID_BUCKET_CHARS)).otherwise(F.lit("")))
    # One row per light bucket and per sub-bucket of a heavy one; its size
    # is not bounded by the alphabet, so the join is left to adaptive
    # execution rather than forced to broadcast.
    sub_sizes = split.groupBy("_b1", "_b2").agg(F.count("*").alias("_n2"))
    running_in_bucket = Window.partitionBy("_b1").orderBy("_b2").rowsBetween(Window.unboundedPreceding, -1)
    sub_offsets = sub_sizes.select(
        "_b1", "_b2", F.coalesce(F.sum("_n2").over(running_in_bucket), F.lit(0)).alias("_o2"))
    within = Window.partitionBy("_b1", "_b2").orderBy(col)
    return (split.join(sub_offsets, ["_b1", "_b2"])
            .select(col, (F.col("_o1") + F.col("_o2") + F.row_number().over(within)).cast("long").alias(id_col)))


def number_in_order(values: DataFrame, col: str, pos_col: str = "_pos") -> DataFrame:
    """Number the distinct values of a sortable column 1..N in ascending order.

    The values are range-partitioned and checkpointed (so the partitioning
    is fixed); each partition's size gives it an offset by a running sum over
    one row per partition, and rows are numbered within their partition.  No
    step gathers the values in one task.
    """
    from termsmith.session import checkpoint_root
    checkpoint_root(values.sparkSession)
    ordered = (values.select(col).distinct().repartitionByRange(col)
               .withColumn("_part", F.spark_partition_id()).checkpoint())
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(col)
    return (ordered.join(F.broadcast(offsets), "_part")
            .select(col, (F.col("_offset") + F.row_number().over(within)).cast("long").alias(pos_col)))


def vocabulary(doc_freq: DataFrame) -> DataFrame:
    """(term, term_id, df): the dictionary, ids 1..V in binary term order."""
    return dense_ids(doc_freq.select("term")).join(doc_freq, "term").select("term", "term_id", "df")


def term_weights(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """(term, term_id, doc_id, tf, df, weight): one posting per (term, doc_id).

    The join is on term; a term present in most documents makes one join
    key very large, which adaptive execution splits across tasks (skew
    join) rather than leaving to one.
    """
    return (counts.join(vocab, "term")
            .select("term", "term_id", "doc_id", "tf", "df",
                    (F.col("tf") / F.col("df")).cast("double").alias("weight")))


def document_vectors(postings: DataFrame) -> DataFrame:
    """(doc_id, vector): each document's weights as a map term_id -> weight.

    Entries are sorted by term id.  A vector is as long as the document has
    distinct terms.
    """
    entries = F.array_sort(F.collect_list(F.struct("term_id", "weight")))
    return postings.groupBy("doc_id").agg(F.map_from_entries(entries).alias("vector"))


def flatten_vectors(vectors: DataFrame) -> DataFrame:
    """(doc_id, term_id, weight, n_terms): one row per vector entry."""
    return vectors.select(
        "doc_id", F.size("vector").cast("long").alias("n_terms"),
        F.explode("vector").alias("term_id", "weight"),
    ).select("doc_id", "term_id", "weight", "n_terms")


def indexed_documents(counts: DataFrame) -> DataFrame:
    """(doc_id): documents with at least one term, the ones that are ranked."""
    return counts.select("doc_id").distinct()
