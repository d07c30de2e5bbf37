"""Index and corpus updates that stop half-way, or would publish a broken index.

The documents are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termsmith.operators import changes, terms
from termsmith.plans import change_jobs
from termsmith.sources import index_store

BASE = "doc_id long, title string, url string, text string, version_at timestamp"
LOG = "change_id long, doc_id long, op string, title string, url string, text string, changed_at timestamp"


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(n, f"t{n}", f"u{n}", f"common word{n}", dt.datetime(2026, 3, 1)) for n in range(5)]
    change_jobs.build_versioned_index(spark, spark.createDataFrame(rows, BASE), str(tmp_path / "index"))
    return str(tmp_path / "index")


@pytest.fixture
def log(spark):
    day = dt.datetime(2026, 3, 2)
    return spark.createDataFrame([(1, 0, "upsert", "t0", "u0", "fresh fresh", day), (2, 1, "delete", None, None, None, day)], LOG)


def postings(spark, folder):
    rows = index_store.read_index_table(spark, folder, "postings").collect()
    return {(r.doc_id, r.term): (r.tf, r.df, r.weight) for r in rows}


OLD = {(n, "common"): (1, 5, 0.2) for n in range(5)} | {(n, f"word{n}"): (1, 1, 1.0) for n in range(5)}
NEW = {(n, "common"): (1, 3, 1 / 3) for n in (2, 3, 4)} | {(n, f"word{n}"): (1, 1, 1.0) for n in (2, 3, 4)} | {(0, "fresh"): (2, 1, 2.0)}


def test_an_update_stopped_while_writing_postings_can_run_again(spark, folder, log, monkeypatch):
    weights = terms.term_weights
    with monkeypatch.context() as stop:
        stop.setattr(terms, "term_weights", lambda *a: weights(*a).withColumn("weight", F.when(F.col("doc_id") == 3, F.raise_error(F.lit("stopped")).cast("double")).otherwise(F.col("weight"))))
        with pytest.raises(Exception, match="stopped"):
            change_jobs.update_index(spark, folder, log)
    assert postings(spark, folder) == OLD
    change_jobs.update_index(spark, folder, log)
    assert postings(spark, folder) == NEW
    change_jobs.update_index(spark, folder, log)
    assert postings(spark, folder) == NEW


def test_a_corpus_update_stopped_while_writing_can_run_again(spark, folder, log, monkeypatch):
    before = sorted(change_jobs.read_corpus(spark, folder).collect())
    apply = changes.apply_changes
    with monkeypatch.context() as stop:
        stop.setattr(changes, "apply_changes", lambda *a: apply(*a).withColumn("url", F.when(F.col("doc_id") == 3, F.raise_error(F.lit("stopped")).cast("string")).otherwise(F.col("url"))))
        with pytest.raises(Exception, match="stopped"):
            change_jobs.upsert_changes(spark, folder, log)
    assert sorted(change_jobs.read_corpus(spark, folder).collect()) == before
    after = changes.live(change_jobs.upsert_changes(spark, folder, log)).collect()
    assert {r.doc_id: r.text for r in after} == {0: "fresh fresh", 2: "common word2", 3: "common word3", 4: "common word4"}


def test_a_broken_index_is_refused_and_the_old_one_stays(spark, folder, log, monkeypatch):
    weights = terms.term_weights
    monkeypatch.setattr(terms, "term_weights", lambda *a: weights(*a).where("doc_id <> 3"))
    with pytest.raises(index_store.IndexValidationError, match="tf_sum_equals_tokens"):
        change_jobs.update_index(spark, folder, log)
    assert postings(spark, folder) == OLD


def test_a_folder_without_an_index_says_so(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no published index"):
        index_store.load_index(spark, str(tmp_path))
