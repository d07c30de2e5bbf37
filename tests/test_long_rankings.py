"""Rankings of the whole collection, which are as long as it."""

from __future__ import annotations

from termsmith.operators import search, terms


def test_whole_rankings_are_not_padded_through_the_driver(spark, monkeypatch):
    monkeypatch.setattr(search, "PAD_LITERAL_LIMIT", 2)
    monkeypatch.setattr(search, "BOUNDED_K", 2)
    docs = spark.createDataFrame([(n,) for n in (5, 3, 9, 1)], "doc_id long")
    scores = spark.createDataFrame([(7, 9, 0.5), (7, 3, 0.5), (8, 1, 2.0)], "query_id long, doc_id long, score double")
    limits = spark.createDataFrame([(7, 0), (8, 3), (6, 1)], "query_id long, k int")
    ranked = search.top_k(scores, limits, docs)
    assert sorted(map(tuple, ranked.collect())) == [
        (6, 1, 1, 0.0),
        (7, 1, 3, 0.5), (7, 2, 9, 0.5), (7, 3, 1, 0.0), (7, 4, 5, 0.0),
        (8, 1, 1, 2.0), (8, 2, 3, 0.0), (8, 3, 5, 0.0),
    ]
    # One padding row for each query and document must never be sent whole to every task.
    assert "Generate explode" not in ranked._jdf.queryExecution().executedPlan().toString()


def test_searches_for_a_few_results_are_not_gathered_in_the_driver(spark):
    counts = terms.term_counts(spark.createDataFrame([(1, "a b"), (2, "a c"), (3, "b")], "doc_id long, text string"))
    postings = terms.term_weights(counts, terms.vocabulary(terms.document_frequency(counts)))
    searches = spark.range(100).selectExpr("id AS query_id", "if(id % 2 = 0, 'a', 'b c') AS query_text", "2 AS k")
    hits = search.rank_queries(searches, postings, terms.indexed_documents(counts))
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [key" not in plan and "BroadcastHashJoin [query_id" not in plan
    assert sorted(map(tuple, hits.filter("query_id < 2").collect())) == [(0, 1, 1, 0.5), (0, 2, 2, 0.5), (1, 1, 2, 1.0), (1, 2, 1, 0.5)]


def test_more_matches_are_scored_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(search, "TASK_MATCHES", 50)
    postings = spark.range(100).selectExpr("explode(array('a', 'b')) AS term", "id AS doc_id", "1D AS weight")
    asked = spark.range(10).selectExpr("id AS query_id", "'a' AS term", "2 AS qtf")
    dealt = search.dealt_by_matches(asked, postings)
    assert dealt.rdd.getNumPartitions() == 21
    scores = search.relevance_scores(asked, dealt, n_terms=10)
    assert {tuple(r) for r in scores.collect()} == {(query, doc, 2.0) for query in range(10) for doc in range(100)}
