"""BM25 scores and quality measures worked out by hand on small made-up rows."""

import math

import pytest

from termsmith.operators import search, terms
from termsmith.operators.bm25 import bm25_postings

QUERY = "query_id long, query_text string, k int"


@pytest.fixture
def postings(spark):
    counts = terms.term_counts(spark.createDataFrame([(1, "a a b"), (2, "b")], "doc_id long, text string"))
    return counts.join(terms.document_frequency(counts), "term")


def test_bm25_by_hand(spark, postings):
    # Two documents of 3 and 1 tokens, 2 on average; "a" stands in one of them, "b" in both.
    weights = {(r.doc_id, r.term): r.weight for r in bm25_postings(postings).collect()}
    assert weights == pytest.approx({
        (1, "a"): math.log(2) * 2.2 * 2 / (2 + 1.2 * 1.375),
        (1, "b"): math.log(1.2) * 2.2 / (1 + 1.2 * 1.375),
        (2, "b"): math.log(1.2) * 2.2 / (1 + 1.2 * 0.625)})


def test_rankings_by_bm25(spark, postings):
    queries = spark.createDataFrame([(1, "b", 1), (2, "a a b", 0), (3, "unknown", 5), (4, None, 1)], QUERY)
    docs = terms.indexed_documents(postings)
    ranked = search.rank_queries(queries, bm25_postings(postings), docs, decimals=9).collect()
    assert {(r.query_id, r["rank"]): r.doc_id for r in ranked} == {(1, 1): 2, (2, 1): 1, (2, 2): 2, (3, 1): 1, (3, 2): 2}
    scores = {(r.query_id, r.doc_id): r.score for r in ranked}
    assert scores[2, 1] == round(2 * math.log(2) * 4.4 / 3.65 + math.log(1.2) * 2.2 / 2.65, 9)
    assert scores[3, 1] == 0


def test_no_postings(spark, postings):
    assert bm25_postings(postings.limit(0)).count() == 0
