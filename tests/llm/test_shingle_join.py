import random
import re

import pytest

from termsmith.llm import shingle_join
from termsmith.llm.shingle_join import near_copies


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def by_brute_force(rows, percent=90):
    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(sets):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((doc_id, len(s), least[find(i)]) for i, (doc_id, s) in enumerate(sets))


def made_up_corpus(seed):
    """Unrelated texts that share a passage, and families of copies with ever more words changed."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = [" ".join(passage + rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(60)]
    for _ in range(5):
        base = rng.choices(vocabulary, k=rng.choice([12, 40, 150, 400]))
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append((" " if rng.random() < 0.5 else "\n").join(copy).capitalize())
    texts += [None, "", " \t ", "one", "One", "one two", "two one", "one two three", "é à ü", "É à ü"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_same_components_as_comparing_all_pairs(spark, seed):
    rows = made_up_corpus(seed)
    found = near_copies(spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, component_id string"))
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows)


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(3, "a b c d"), (3, "a b c d"), (4, "A b c d")], "doc_id long, text string")
    assert sorted(map(tuple, near_copies(rows).collect())) == [(3, 2, 3), (3, 2, 3), (4, 2, 3)]
    assert near_copies(rows.limit(0)).count() == 0


def test_long_copies_of_different_lengths(spark):
    words = [f"w{i}" for i in range(1100)]
    rows = [(i, " ".join(words[:n])) for i, n in enumerate([1100, 1040, 1020, 900, 530, 510, 460, 300])]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows)


def test_long_texts_with_shared_passages_are_not_compared_whole(spark, monkeypatch):
    passages = [" ".join(f"p{p}w{i}" for i in range(1000)) for p in range(4)]
    rows = [(4 * a + b, f"{passages[a]} {passages[b]}") for a in range(4) for b in range(a + 1, 4)]
    compared, whole_sets = [], shingle_join.whole_sets

    def noted(documents, wanted, shingle_words):
        compared.extend(wanted.select("node").collect())
        return whole_sets(documents, wanted, shingle_words)

    monkeypatch.setattr(shingle_join, "whole_sets", noted)
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 80, 5).collect()
    assert all(row.doc_id == row.component_id for row in found) and len(found) == 6
    assert not compared
