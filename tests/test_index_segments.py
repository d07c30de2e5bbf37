"""An index kept in segments equals a rebuild, and survives stops and broken updates.

The documents are made up for the test.
"""

import datetime as dt
import random

import pytest

from termsmith.operators import changes, search, terms
from termsmith.operators.index import build_index
from termsmith.sources import index_segments, index_store
from termsmith.sources.tables import SCHEMAS
from termsmith.streaming import changes_stream

DOCS = "doc_id long, title string, url string, text string"


def as_set(frame, *columns):
    return {tuple(r) for r in frame.select(*columns).collect()}


def assert_equals_rebuild(spark, folder, docs):
    stored, fresh = index_segments.open_segments(spark, folder), build_index(docs)
    columns = ("term", "term_id", "doc_id", "tf", "df", "weight")
    assert as_set(stored.index().postings, *columns) == as_set(fresh.postings, *columns)
    assert as_set(stored.metadata(), "doc_id", "title", "url", "label") == as_set(fresh.metadata, "doc_id", "title", "url", "label")


def test_updates_equal_rebuilds(spark, tmp_path):
    rng, folder = random.Random(4), str(tmp_path / "index")
    text = lambda: rng.choice([None, "", "!", *(" ".join(rng.choices("abcdefgh", k=rng.randrange(1, 9))) for _ in range(9))])
    rows = {n: (n, f"t{n}", rng.choice([None, "u"]), text()) for n in range(30)}
    for round_ in range(3):
        docs = spark.createDataFrame(list(rows.values()), DOCS)
        index_segments.update_segments(spark, folder, docs)
        for n in rng.sample(sorted(rows), 5):
            del rows[n]
        rows |= {n: (n, "new", "u", text()) for n in rng.sample(range(40), 8)}
    assert_equals_rebuild(spark, folder, docs)
    index_segments.merge_segments(spark, folder)
    assert [r.in_force for r in index_segments.segment_history(spark, folder)] == [False, False, True]
    assert_equals_rebuild(spark, folder, docs)


def test_an_update_writes_only_changed_documents(spark, tmp_path):
    folder = str(tmp_path / "index")
    rows = [(n, "t", "u", f"common word{n}") for n in range(50)]
    first = index_segments.update_segments(spark, folder, spark.createDataFrame(rows, DOCS))
    assert (first.n_docs, first.n_terms, first.n_postings, first.n_added) == (50, 51, 100, 50)
    rows[7] = (7, "t", "u", "common common")
    rows[8] = (8, "other title", "u", "common word8")
    second = index_segments.update_segments(spark, folder, spark.createDataFrame(rows[:-1], DOCS))
    assert (second.n_docs, second.n_terms, second.n_postings) == (49, 49, 97)
    assert (second.n_added, second.n_removed, second.n_changed) == (0, 1, 1)
    written = spark.read.parquet(index_store.table_path(folder, second.version, "segment_documents"))
    assert as_set(written, "doc_id", "removed") == {(7, False), (8, False), (49, True)}
    live = index_segments.open_segments(spark, folder)
    query = spark.createDataFrame([(1, "common", 1)], "query_id long, query_text string, k int")
    hits = search.search(query, live.postings(), terms.indexed_documents(live.counts), live.metadata()).collect()
    assert [(r.doc_id, r.score) for r in hits] == [(7, 2 / 49)]


def test_a_broken_update_is_refused_and_can_run_again(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "index")
    before, after = (spark.createDataFrame([(1, "t", "u", words), (2, "t", "u", "b c")], DOCS) for words in ("a b", "a d d"))
    index_segments.update_segments(spark, folder, before)
    count = terms.term_counts
    with monkeypatch.context() as broken:
        broken.setattr(terms, "term_counts", lambda texts: count(texts).where("term <> 'd'"))
        with pytest.raises(index_store.IndexValidationError, match="tf_sum_equals_tokens"):
            index_segments.update_segments(spark, folder, after)
    assert_equals_rebuild(spark, folder, before)
    index_segments.update_segments(spark, folder, after)
    assert_equals_rebuild(spark, folder, after)
    index_segments.update_segments(spark, folder, after.limit(0))
    assert_equals_rebuild(spark, folder, after.limit(0))


def test_streamed_changes_equal_a_rebuild_whenever_they_come(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes_stream, "MOST_SEGMENTS", 2)
    folder, landing, ckpt = (str(tmp_path / n) for n in ("index", "landing", "ckpt"))
    rng, days = random.Random(5), [dt.datetime(2026, 3, 1) + dt.timedelta(days=n) for n in range(60)]
    rows = [(n, f"t{n}", "u", " ".join(rng.choices("abcdefgh", k=5))) for n in range(20)]
    log = [(n, rng.randrange(25), "delete", None, None, None, day) if n % 4 == 0 else
           (n, rng.randrange(25), "upsert", "new", "u", rng.choice([None, "a b i", "i j j", "c"]), day) for n, day in enumerate(days)]
    rng.shuffle(log)
    index_segments.update_segments(spark, folder, spark.createDataFrame(rows, DOCS))
    for batch in (log[:20], log[10:40], log[40:], log[:20]):
        spark.createDataFrame(batch, SCHEMAS["article_changes"]).coalesce(1).write.mode("append").parquet(landing)
        changes_stream.index_changes_stream(spark, landing, folder, ckpt)
    after = changes.live(changes.apply_changes(changes.versioned(spark.createDataFrame(rows, DOCS)), spark.createDataFrame(log, SCHEMAS["article_changes"])))
    assert_equals_rebuild(spark, folder, after)
    history = index_segments.segment_history(spark, folder)
    docs = terms.indexed_documents(build_index(after).postings).count()
    assert (len(history), sum(r.in_force for r in history), history[-1].n_docs) == (4, 2, docs)
    written = spark.read.parquet(index_store.table_path(folder, history[-1].version, "segment_documents"))
    assert written.count() < 20
