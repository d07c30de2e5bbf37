"""Stream jobs resume from their checkpoint without losing or repeating work.

The log rows are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from termsmith.operators import search
from termsmith.sources import index_store
from termsmith.sources.tables import SCHEMAS
from termsmith.streaming import corpus_ingest, term_counts, volume_stream

CORPUS = [
    (1, "One", "u1", "big data is big"),
    (2, "Two", "u2", "Big data, big ideas!"),
    (3, "Three", "u3", "what is data"),
    (4, "Four", "u4", "spark engine"),
]
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def log_rows(first_id, texts, minutes):
    return [(first_id + i, 7, T0 + dt.timedelta(minutes=minutes + i), T0 + dt.timedelta(minutes=minutes + i),
             text, k, "web") for i, (text, k) in enumerate(texts)]


@pytest.fixture(scope="module")
def index_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stream") / "index")
    corpus = spark.createDataFrame(CORPUS, "doc_id long, title string, url string, text string")
    index_store.write_index(spark, corpus, folder)
    return folder


def land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMAS["search_log"]).coalesce(1).write.mode("append").parquet(folder)


def test_term_count_stream_ignores_retries(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "counts", "ckpt"))
    rows = log_rows(1, [("big big data", 3), ("data", 3), (None, 3)], 0)
    land(spark, rows, landing)
    term_counts.count_terms_stream(spark, landing, out, ckpt)
    land(spark, rows[:2], landing)
    term_counts.count_terms_stream(spark, landing, out, ckpt)
    got = {r.term: (r.n_searches, r.n_occurrences) for r in term_counts.read_counts(spark, out).collect()}
    assert got == {"big": (1, 2), "data": (2, 2)}


def test_one_search_for_everything_leaves_others_of_its_text_short(spark, index_dir, monkeypatch):
    monkeypatch.setattr(search, "BOUNDED_K", 2)
    index = index_store.load_index(spark, index_dir)
    asked = spark.createDataFrame([(i, "big data", 2) for i in range(20)] + [(99, "data big", 0)], "query_id long, query_text string, k int")
    ranked = {}
    for r in search.search(asked, index.postings, index.documents(), index.metadata).collect():
        ranked.setdefault(r.query_id, {})[r["rank"]] = r.doc_id
    assert sorted(ranked[99]) == [1, 2, 3, 4]
    assert all(ranked[i] == {n: ranked[99][n] for n in (1, 2)} for i in range(20))


def test_corpus_ingest_rewrites_its_tables_less_often_than_files_land(spark, tmp_path):
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ckpt")
    landing.mkdir()
    for i in range(6):  # the lines are made up for the test; id 0 gets another text in every file
        lines = [{"id": n, "title": f"t{n}", "url": f"u{i}", "text": f"text {i}"} for n in (0, i + 1)]
        (landing / f"{i}.jsonl").write_text("".join(json.dumps(line) + "\n" for line in lines))
        corpus_ingest.ingest_stream(spark, str(landing), out, ckpt)
        texts = {r.doc_id: r.text for r in corpus_ingest.read_texts(spark, out).collect()}
        assert texts == {0: " ".join(f"text {n}" for n in range(i + 1))} | {n + 1: f"text {n}" for n in range(i + 1)}
    urls = {r.doc_id: r.url for r in corpus_ingest.read_metadata(spark, out).collect()}
    assert urls == {0: "u0"} | {n + 1: f"u{n}" for n in range(6)}
    assert sorted(p.name for p in (tmp_path / "out" / "texts").glob("batch_id=*")) == ["batch_id=0", "batch_id=1", "batch_id=3"]
