"""Searchable texts and display metadata of a document collection.

A collection is any DataFrame with ``doc_id`` and some of ``text``,
``title`` and ``url``; the same id may occur on several rows (refetches,
repeated deliveries).  Only body text is searched; titles and URLs are shown
with results.

Repeated ids are resolved without gathering raw rows: texts are cleaned
first and deduplicated per id, so identical deliveries and copies collapse
in the map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.functions.text import clean_text


def document_text(corpus: DataFrame) -> DataFrame:
    """(doc_id, text): every row with a text, cleaned; repeated rows stay."""
    return (corpus.filter(F.col("text").isNotNull())
            .select("doc_id", clean_text("text").alias("text")))


def distinct_texts(corpus: DataFrame) -> DataFrame:
    """(doc_id, text): the distinct cleaned texts of each document.

    A document's searchable text is the space-joined, sorted list of these,
    so its terms are exactly the terms of these rows taken together; index
    jobs work from this table and never build the joined string.
    """
    return document_text(corpus).dropDuplicates(["doc_id", "text"])


def merged_texts(corpus: DataFrame) -> DataFrame:
    """(doc_id, text, n_texts): one searchable text per document.

    The distinct cleaned texts of an id, sorted in binary order and joined
    with one space.  The joined text is the output row itself, so it is the
    one place the texts of an id meet in one task.
    """
    return (distinct_texts(corpus)
            .groupBy("doc_id")
            .agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"),
                 F.count("*").alias("n_texts")))


def _pairs(corpus: DataFrame) -> DataFrame:
    return (corpus.filter(F.col("title").isNotNull() & F.col("url").isNotNull())
            .select("doc_id", "title", "url"))


def document_metadata(corpus: DataFrame) -> DataFrame:
    """(doc_id, title, url, label): one display label per document.

    Of the rows with both a title and a URL, the smallest (title, url) pair
    in binary order wins; ``min`` of a struct aggregates partially on the map
    side, so a document fetched very often costs no more than any other.
    Values are kept exactly as stored, tabs and newlines included.
    """
    best = _pairs(corpus).groupBy("doc_id").agg(F.min(F.struct("title", "url")).alias("p"))
    return best.select(
        "doc_id",
        F.col("p.title").alias("title"),
        F.col("p.url").alias("url"),
        F.concat_ws(" ", "p.title", "p.url").alias("label"),
    )


def duplicate_metadata(corpus: DataFrame) -> DataFrame:
    """(doc_id, title, url, n_pairs) for ids with several distinct (title, url)."""
    per_pair = _pairs(corpus).dropDuplicates(["doc_id", "title", "url"])
    merged = per_pair.groupBy("doc_id").agg(
        F.min(F.struct("title", "url")).alias("p"),
        F.count("*").alias("n_pairs"))
    return (merged.filter(F.col("n_pairs") > 1)
            .select("doc_id", F.col("p.title").alias("title"),
                    F.col("p.url").alias("url"), "n_pairs"))
