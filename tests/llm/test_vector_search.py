import random

import pytest

from termsmith.llm import vector_search
from termsmith.llm.vector_search import largest_products


def by_brute_force(vectors, queries, k):
    for query in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1))


@pytest.mark.parametrize("spread", [3, 10**8])
def test_same_finds_as_comparing_all(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    rng = random.Random(spread)
    centres = [[rng.randint(-spread, spread) * 4 for _ in range(6)] for _ in range(5)]
    vectors = {i: [x + rng.randint(-spread, spread) for x in rng.choice(centres)] for i in range(600)}
    vectors |= {i: vectors[7] for i in range(600, 800)}
    rows = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, vector array<long>, score int")
    found = largest_products(rows, rows.where("vec_id % 20 = 0"), k=15)
    assert sorted(map(tuple, found.collect())) == sorted(by_brute_force(vectors, range(0, 800, 20), 15))


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, [2, 1]), (1, [2, 1]), (2, [1]), (3, None), (4, [1, None]), (None, [1, 1]), (5, [])], "vec_id long, vector array<long>")
    found = largest_products(rows, rows.where("vec_id < 5"), k=3)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 2), (1, 2, 5, 0), (2, 1, 1, 2), (2, 2, 5, 0)]
    assert largest_products(rows.limit(0), rows).count() == 0
