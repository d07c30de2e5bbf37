import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from termsmith.llm.target_resampling import draw_like, ranked

DOCUMENT = "doc_id long, text string, score string"


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def drawn(documents, target, percent=25):
    """Every document's row, straight from the definitions."""
    of_documents = {i: features(text) for i, text in documents}
    s, t = Counter(b for _, f in of_documents.values() for b in f), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = {}
    for i, (n_words, buckets) in of_documents.items():
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(able[: len(able) * percent // 100], 1):
        rows[i][4] = rank
    return {i: tuple(row) for i, row in rows.items()}


@pytest.mark.parametrize("head_size", [0, 3, 1000])
def test_draw_equals_its_definition_whatever_the_size_of_the_head(spark, head_size):
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "Of", "ÀB", "naïve", "x1", "日本", "well-known", "a" * 70, f"rare{rng.randrange(500)}"])
    documents = [(i, " ".join(word() for _ in range(rng.choice([5, 25, 60])))) for i in range(120)]
    documents += [(500, None), (501, ""), (502, "--- !!"), (503, "one"), (504, "the of " * 3000), (505, documents[0][1])]
    target = ["the of the of naïve", None, "x1 x1 well-known"]
    found = draw_like(spark.createDataFrame([(*d, "x") for d in documents], DOCUMENT), spark.createDataFrame([(t,) for t in target], "text string"), head_size=head_size)
    assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == drawn(documents, target)


def test_draw_prefers_texts_like_the_target(spark):
    rng = random.Random(6)
    text = lambda kind: " ".join(f"{kind}{rng.randrange(40)}" for _ in range(50))
    documents = spark.createDataFrame([(i, text("ab"[i % 2]), "x") for i in range(400)], DOCUMENT)
    found = draw_like(documents, spark.createDataFrame([(text("a"),) for _ in range(20)], "text string")).where("rank is not null").collect()
    assert len(found) == 100 and sum(r.doc_id % 2 == 0 for r in found) > 75


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    words = " ".join(map(str, range(30)))
    rows = [(1, words, "x")] * 4 + [(None, words, "x")] * 4
    target = spark.createDataFrame([], "text string")
    found = draw_like(spark.createDataFrame(rows, DOCUMENT), target, percent=100).collect()
    assert sorted(r["rank"] for r in found) == list(range(1, 9))
    assert draw_like(spark.createDataFrame([], DOCUMENT), target).count() == 0


def test_ranks_over_many_partitions(spark):
    rows = spark.range(5000).selectExpr("id", "id % 7 as score").repartition(11)
    found = sorted((r["rank"], r.score, r.id) for r in ranked(rows, "score", "id").collect())
    assert [rank for rank, *_ in found] == list(range(1, 5001)) and found == sorted(found, key=lambda r: r[1:])
