"""Change-log merging: latest change wins, re-delivery is harmless."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termsmith.operators import changes

T0 = dt.datetime(2026, 3, 1)


def ts(h):
    return T0 + dt.timedelta(hours=h)


@pytest.fixture(scope="module")
def frames(spark):
    articles = spark.createDataFrame([
        (1, "a", "u1", "one", ts(0)), (1, "b", "u1", "one again", ts(5)), (1, "a", "u1", "tie", ts(5)),
        (2, "t2", "u2", "two", ts(1)), (3, "t3", "u3", "three", ts(1)),
    ], "doc_id long, title string, url string, text string, fetched_at timestamp")
    log = spark.createDataFrame([
        (10, 2, "upsert", "t2x", "u2", "two new", ts(10)),
        (11, 2, "upsert", "t2y", "u2", "two late older", ts(8)),
        (12, 3, "delete", None, None, None, ts(9)),
        (13, 4, "upsert", "t4", None, "four", ts(9)),
        (14, 5, "delete", None, None, None, ts(9)),
        (10, 2, "upsert", "t2x", "u2", "two new", ts(10)),
        (15, 2, "upsert", "t2z", "u2", "same time bigger id", ts(10)),
    ], "change_id long, doc_id long, op string, title string, url string, text string, changed_at timestamp")
    return articles, log


def test_latest_change_wins(frames):
    articles, log = frames
    base = changes.versioned(changes.latest_fetch(articles).select(*changes.CORPUS_COLUMNS))
    merged = {r.doc_id: (r.title, r.text) for r in changes.live(changes.apply_changes(base, log)).collect()}
    assert merged == {1: ("a", "tie"), 2: ("t2z", "same time bigger id"), 4: ("t4", "four")}


def test_applying_twice_changes_nothing(frames):
    articles, log = frames
    base = changes.versioned(changes.latest_fetch(articles).select(*changes.CORPUS_COLUMNS))
    once = changes.apply_changes(base, log)
    twice = changes.apply_changes(once, log)
    late_old = log.filter(F.col("change_id") == 11)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(changes.apply_changes(once, late_old).collect()) == sorted(once.collect())


def test_snapshot_as_of(frames):
    articles, log = frames
    snap = changes.snapshot_as_of(articles, log, F.lit(ts(9)).cast("timestamp"))
    got = {r.doc_id: r.text for r in snap.collect()}
    assert got == {1: "tie", 2: "two late older", 4: "four"}
