"""Best matches by blocks of documents, against all matches."""

from __future__ import annotations

from termsmith.operators import feedback, search


def test_short_rankings_do_not_list_every_match(spark, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("a row for every match")

    monkeypatch.setattr(search, "relevance_scores", refuse)
    postings = spark.createDataFrame([("the", doc, 1.0) for doc in range(9)], "term string, doc_id long, weight double")
    queries = spark.createDataFrame([(1, "the", 2), (2, "none", 1)], "query_id long, query_text string, k int")
    ranked = search.rank_queries(queries, postings, postings.select("doc_id"))
    assert sorted(map(tuple, ranked.collect())) == [(1, 1, 0, 1.0), (1, 2, 1, 1.0), (2, 1, 0, 0.0)]


def test_rounding_keeps_the_smallest_ids_of_equal_scores(spark, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("a row for every match")

    monkeypatch.setattr(search, "relevance_scores", refuse)
    # Larger ids score higher by less than the rounding shows, so the smallest ids win.
    postings = spark.createDataFrame([("the", doc, 1.0 + (doc % 4) * 1e-12) for doc in range(40)], "term string, doc_id long, weight double")
    queries = spark.createDataFrame([(1, "the", 3)], "query_id long, query_text string, k int")
    ranked = search.rank_queries(queries, postings, postings.select("doc_id"), decimals=9)
    assert sorted(map(tuple, ranked.collect())) == [(1, 1, 0, 1.0), (1, 2, 1, 1.0), (1, 3, 2, 1.0)]


def test_feedback_does_not_list_every_match(spark, monkeypatch):
    held = spark.createDataFrame([("the", doc, 1.0 + doc) for doc in range(9)] + [("kettle", 8, 4.0)], "term string, doc_id long, weight double")
    weights = spark.createDataFrame([(1, "the", 1.0), (2, "none", 1.0)], "query_id long, term string, qw double")
    limits = spark.createDataFrame([(1, 2), (2, 1)], "query_id long, k int")

    def refuse(*_, **__):
        raise AssertionError("a row for every match")

    monkeypatch.setattr(search, "relevance_scores", refuse)
    expanded = feedback.expand(weights, held, rounds=1, n_docs=1)
    assert sorted(map(tuple, expanded.collect())) == [(1, "kettle", 2.0), (1, "the", 5.5), (2, "none", 1.0)]
    ranked = search.rank_weighted(expanded, limits, held, held.select("doc_id").distinct(), "qw")
    assert sorted(map(tuple, ranked.collect())) == [(1, 1, 8, 57.5), (1, 2, 7, 44.0), (2, 1, 0, 0.0)]
