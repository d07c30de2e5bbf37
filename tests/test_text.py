"""Text cleaning and tokenization rules."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termsmith.functions.text import clean_text, query_key, tokens

CASES = [
    ("Hello,  World!", ["Hello", "World"]),
    ("it's a well-known snake_case", ["it's", "a", "well-known", "snake_case"]),
    ("end.Start", ["endStart"]),
    ("U.S.A. 3.14", ["USA", "314"]),
    ("café naïve", ["caf", "nave"]),
    ("a\tb\nc\u000bd", ["a", "b", "c", "d"]),
    ("a b", ["ab"]),
    ("a & b", ["a", "b"]),
    ("Big big BIG", ["Big", "big", "BIG"]),
    ("! a", ["a"]),
    ("! ?", []),
    ("日本語", []),
    ("", []),
    ("“quoted” — dash", ["quoted", "dash"]),
    ("x\r\n\x0c y", ["x", "y"]),
]


def reference_clean(s: str) -> str:
    kept = re.sub(r"[^A-Za-z0-9_'\x09-\x0d\x20-]", "", s)
    return re.sub(r"[\x09-\x0d\x20]+", " ", kept).strip(" ")


@pytest.fixture(scope="module")
def cleaned(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(CASES)], "i int, s string")
    rows = df.select("i", clean_text("s").alias("c"), tokens(clean_text("s")).alias("t")).collect()
    return {r.i: (r.c, r.t) for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_tokens(cleaned, i):
    assert cleaned[i][1] == CASES[i][1]


def test_null_stays_null(spark):
    row = spark.createDataFrame([(None,)], "s string").select(clean_text("s").alias("c")).first()
    assert row.c is None


def test_query_key_sorts_terms_and_keeps_counts(spark):
    rows = spark.createDataFrame([("big Big  big!",), ("?!",)], "s string").select(query_key("s").alias("k")).collect()
    assert [r.k for r in rows] == ["Big big big", ""]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=0x2FFF), max_size=40),
                min_size=200, max_size=200))
def test_cleaning_matches_rule_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    once = df.select("i", "s", clean_text("s").alias("c"))
    rows = once.select("i", "s", "c", clean_text("c").alias("cc")).collect()
    for r in rows:
        assert r.c == reference_clean(r.s)
        assert r.cc == r.c
        assert "  " not in r.c
