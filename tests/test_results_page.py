"""Phrases, snippets and spelling against plain Python on small made-up rows."""

import random

import pytest

from termsmith.operators import spelling

QUERY = "query_id long, query_text string"
TEXT = "doc_id long, text string"


def by_brute_force(queries, texts):
    found = {}
    for query_id, query in queries:
        wanted = query.split()
        for doc_id, text in texts:
            words = text.split()
            n = sum(words[i : i + len(wanted)] == wanted for i in range(len(words) - len(wanted) + 1)) if wanted else 0
            if n:
                found[query_id, doc_id] = n
    return found


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_all_terms(spark):
    rng = random.Random(9)
    known = list({"".join(rng.choices("abC", k=rng.choice([1, 2, 3, 5, 6, 8, 12, 13, 14, 15, 16, 17, 30]))) for _ in range(150)})
    frequency = {term: rng.randrange(1, 4) for term in known}

    def changed(term):
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(term) + 1)
            term = term[:at] + rng.choice(["", "a", "B", "x"]) + term[at + rng.randrange(2) :]
        return term or "z"

    searched = {changed(rng.choice(known)) for _ in range(300)}
    expected = {}
    for term in searched - frequency.keys():
        near = min((edits(term.lower(), other.lower()), -df, other) for other, df in frequency.items())
        expected[term] = (near[2], near[0], -near[1]) if near[0] <= (1 if len(term) < 6 else 2) else (None, None, None)
    found = spelling.suggest_terms(spark.createDataFrame([(t,) for t in searched], "term string"), spark.createDataFrame(list(frequency.items()), "term string, df long"))
    assert {r.term: (r.suggestion, r.distance, r.df) for r in found.collect()} == expected
