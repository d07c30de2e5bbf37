"""Dense term ids: bucketed numbering equals one global numbering in binary order."""

import pytest

from termsmith.operators import terms

# Strings sharing long prefixes, strings that are prefixes of others, strings
# of three characters or fewer, repeats and multibyte characters (whose UTF-8
# bytes decide the order).
WORDS = [
    "solar", "solar", "sola", "sol", "so", "s", "solarium", "solaria", "solid", "soliloquy",
    "sold", "soldier", "sole", "a", "ab", "abc", "abcd", "abcde", "abcdef", "abcdefg",
    "abcdeg", "abcdz", "abd", "zz", "z", "é", "éa", "e", "ez", "ß", "00", "0", "007", "1a",
    "kettle", "kettles", "kettled", "ketch", "ke", "k", "_x", "-x", "'x", "x'", "x-", "x_",
]


def brute_force(words):
    ordered = sorted(set(words), key=lambda w: w.encode("utf-8"))
    return {w: i + 1 for i, w in enumerate(ordered)}


@pytest.mark.parametrize("heavy_bucket", [0, 1, 2, 1_000_000])
def test_dense_ids_match_a_global_numbering(spark, heavy_bucket):
    df = spark.createDataFrame([(w,) for w in WORDS], "term string")
    got = {r.term: r.term_id for r in terms.dense_ids(df, heavy_bucket=heavy_bucket).collect()}
    assert got == brute_force(WORDS)


def test_heavy_buckets_are_numbered_in_several_partitions(spark):
    # Made-up terms: one prefix holds most of the vocabulary.
    words = [f"pre{i:05d}" for i in range(3000)] + ["pra", "prf", "zed"]
    df = spark.createDataFrame([(w,) for w in words], "term string")
    got = {r.term: r.term_id for r in terms.dense_ids(df, heavy_bucket=100).collect()}
    assert got == brute_force(words)
