"""A five-document corpus whose index and rankings are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from termsmith.operators import documents, search, terms
from termsmith.operators.index import build_index
from termsmith.sources import index_store

CORPUS = [
    (1, "One", "https://example.org/1", "big data is big"),
    (2, "Two", "https://example.org/2", "Big data, big ideas!"),
    (3, "Three", "https://example.org/3", "what is data"),
    (4, "Four", "https://example.org/4", "spark engine"),
    (5, "Five", "https://example.org/5", "data data data"),
]

INDEX = {
    "Big": (1, 1, {2: 1.0}),
    "big": (2, 2, {1: 1.0, 2: 0.5}),
    "data": (3, 4, {1: 0.25, 2: 0.25, 3: 0.25, 5: 0.75}),
    "engine": (4, 1, {4: 1.0}),
    "ideas": (5, 1, {2: 1.0}),
    "is": (6, 2, {1: 0.5, 3: 0.5}),
    "spark": (7, 1, {4: 1.0}),
    "what": (8, 1, {3: 1.0}),
}

QUERIES = [
    ("what is big data", 3, [(1, 1.75), (3, 1.75), (2, 0.75)]),
    ("big big", 2, [(1, 2.0), (2, 1.0)]),
    ("Big", 3, [(2, 1.0), (1, 0.0), (3, 0.0)]),
    ("spark zebra", 1, [(4, 1.0)]),
    ("?!", 2, [(1, 0.0), (2, 0.0)]),
    ("Five", 1, [(1, 0.0)]),
    ("is", 0, [(1, 0.5), (3, 0.5), (2, 0.0), (4, 0.0), (5, 0.0)]),
    ("data", 9, [(5, 0.75), (1, 0.25), (2, 0.25), (3, 0.25), (4, 0.0)]),
]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(CORPUS, "doc_id long, title string, url string, text string")


@pytest.fixture(scope="module")
def index(corpus):
    return build_index(corpus)


def test_postings(index):
    rows = index.postings.collect()
    got = {}
    for r in rows:
        tid, df, w = got.setdefault(r.term, (r.term_id, r.df, {}))
        assert (tid, df) == (r.term_id, r.df)
        w[r.doc_id] = r.weight
        assert r.weight == r.tf / r.df
    assert got == INDEX


def test_vectors_and_labels(index):
    vec = {r.doc_id: dict(r.vector) for r in index.vectors.collect()}
    assert vec[3] == {3: 0.25, 6: 0.5, 8: 1.0}
    labels = {r.doc_id: r.label for r in index.metadata.collect()}
    assert labels[1] == "One https://example.org/1"


def _queries(spark, items):
    return spark.createDataFrame([(i, q, k) for i, (q, k, _) in enumerate(items)],
                                 "query_id long, query_text string, k int")


def test_every_query_as_one_batch(spark, index):
    res = search.search(_queries(spark, QUERIES), index.postings, index.documents(), index.metadata)
    got = {}
    for r in res.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, r.score))
    for i, (_, _, want) in enumerate(QUERIES):
        assert got[i] == want, QUERIES[i]


@pytest.mark.parametrize("item", QUERIES, ids=[q for q, _, _ in QUERIES])
def test_each_query_alone(spark, index, item):
    res = search.search(_queries(spark, [item]), index.postings, index.documents(), index.metadata)
    assert [(r.doc_id, r.score) for r in res.orderBy("rank").collect()] == item[2]


def test_doubling_a_query_doubles_its_scores(spark, index):
    q = spark.createDataFrame([(1, "what is big data"), (2, "what what is is big big data data")],
                              "query_id long, query_text string")
    scores = search.relevance_scores(search.query_term_counts(q), index.postings)
    by = {}
    for r in scores.collect():
        by.setdefault(r.doc_id, {})[r.query_id] = r.score
    assert all(v[2] == 2 * v[1] for v in by.values())


def test_top_k_is_a_prefix_of_the_full_ranking(spark, index):
    q = spark.createDataFrame([(1, "data is"), (2, "ideas")], "query_id long, query_text string")
    scores = search.relevance_scores(search.query_term_counts(q), index.postings)
    full = search.rank_all(scores, q, index.documents()).collect()
    for k in (1, 2, 3):
        head = search.top_k(scores, q.select("query_id", F.lit(k).alias("k")), index.documents()).collect()
        assert sorted(head) == sorted(r for r in full if r.rank <= k)


def test_repartitioning_changes_nothing(corpus):
    a = terms.term_counts(documents.distinct_texts(corpus)).collect()
    b = terms.term_counts(documents.distinct_texts(corpus.repartition(7))).collect()
    assert sorted(a) == sorted(b)


def test_write_twice_keeps_other_files_and_search_writes_nothing(spark, corpus, tmp_path):
    folder = str(tmp_path / "index")
    index_store.write_index(spark, corpus, folder)
    (tmp_path / "index" / "README.txt").write_text("kept")
    index_store.write_index(spark, corpus, folder)
    assert (tmp_path / "index" / "README.txt").read_text() == "kept"
    before = sorted((p.relative_to(tmp_path), p.stat().st_mtime_ns) for p in (tmp_path / "index").rglob("*"))
    idx = index_store.load_index(spark, folder)
    res = search.search(_queries(spark, QUERIES[:1]), idx.postings, idx.documents(), idx.metadata)
    assert [r.doc_id for r in res.orderBy("rank").collect()] == [1, 3, 2]
    after = sorted((p.relative_to(tmp_path), p.stat().st_mtime_ns) for p in (tmp_path / "index").rglob("*"))
    assert before == after
