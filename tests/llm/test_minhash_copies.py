import numpy as np
import pytest

from termsmith.llm import set_links
from termsmith.llm.minhash_copies import KEPT_BITS, MINIMA, kept_bits, minhash_copies, minima, most_apart
from tests.llm.test_shingle_join import by_brute_force, made_up_corpus


@pytest.mark.parametrize("block", [set_links.BLOCK_ELEMENTS, 2000])
def test_same_components_as_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(set_links.links, "__defaults__", (block,))
    rows = made_up_corpus(3)
    found = minhash_copies(spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, kept string"), shingle_words=3)
    expected = by_brute_force(rows, 80)
    assert sorted(map(tuple, found.collect())) == [(*row, row[0] == row[2]) for row in expected]


def test_kept_bits_estimate_the_similarity():
    rng = np.random.default_rng(4)
    for shared in (0, 600, 900, 1000):
        both = rng.integers(-(1 << 63), 1 << 63, 2000 - shared)
        a, b = kept_bits(minima([np.sort(both[:1000]), np.sort(both[1000 - shared :])])).view(np.uint64).reshape(2, KEPT_BITS, -1)
        apart = np.bitwise_count((a[0] ^ b[0]) | (a[1] ^ b[1])).sum()
        assert abs(1 - apart / MINIMA / 0.75 - shared / (2000 - shared)) < 0.2
        assert shared < 1000 or apart == 0
    assert MINIMA * 0.75 * 0.2 < most_apart(80) < MINIMA * 0.75 / 2


def test_repeated_rows_rows_without_id_and_empty_table(spark):
    rows = spark.createDataFrame([(3, "a b c d e"), (3, "a b c d e"), (4, "A b c d e"), (None, "a b c d e"), (None, "x y"), (None, None)], "doc_id long, text string")
    found = sorted(map(tuple, minhash_copies(rows).collect()), key=str)
    assert found == [(3, 1, 3, True), (3, 1, 3, True), (4, 1, 3, False), (None, 0, None, True), (None, 1, 3, False), (None, 1, None, True)]
    assert minhash_copies(rows.limit(0)).count() == 0
