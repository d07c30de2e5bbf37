import re
from collections import Counter
from itertools import permutations

import pytest

from termsmith.llm.filter_audit import audit_orders, judge_documents, may_repeat, repeat_sketch

DOCUMENT = "doc_id long, text string, lang string, failed string"


def failures(doc_id, text, rows):
    """The failed filters of one document, straight from their definitions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": doc_id is not None and any(other is not None and other < doc_id and (t or "") == text for other, t, *_ in rows),
    }
    return {name for name, failed in tests.items() if failed}


def expected(rows, labels):
    judged = [(doc_id, lang or "", failures(doc_id, text, rows)) for doc_id, text, lang, _ in rows]
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    found, shapley = {}, Counter()
    for part in {p for _, p, _ in judged}:
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                rest = [(i, f) for i, p, f in judged if p == part and not f & set(order[: step - 1])]
                removed = [i for i, f in rest if name in f]
                failing = sum(name in f for _, p, f in judged if p == part)
                alone = sum(f == {name} for _, p, f in judged if p == part)
                found[part, order, step] = [len(rest) - len(removed), len(removed), failing - len(removed), alone, len(good & set(removed)), len(toxic & set(removed))]
                shapley[part, name] += len(removed)
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def documents():
    long = " ".join(f"word{i}" for i in range(120))
    texts = [long, long, long + " ", "word " * 150, long.upper(), long + " 5%", None, "", "Short", "é" * 9 + "A", long, "a|b", long.upper(), "\t\n"]
    langs = ["en", "en", "de", None, "", "de", "en", "en", "de", "en", None, "en", "de", "en"]
    rows = [(20 - i, text, lang, "x") for i, (text, lang) in enumerate(zip(texts, langs, strict=True))]
    return rows + [(None, long, "en", "x"), (None, "new", "en", "x")]


def test_audit_equals_running_the_filters_in_every_order(spark):
    rows = documents()
    labels = [(20, 1, 0), (19, 1, 1), (14, 0, 1), (13, None, None), (12, 1, 0), (99, 1, 1)]
    judged = judge_documents(spark.createDataFrame(rows, DOCUMENT))
    found = audit_orders(judged, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == expected(rows, labels)
    assert len(found) == 600 * len({r.part for r in found})


def test_repeated_rows_are_no_duplicates_of_themselves(spark):
    judged = judge_documents(spark.createDataFrame([(1, "#", "en", "x")] * 3 + [(2, "#", "en", "x")], DOCUMENT)).collect()
    assert sorted((r.doc_id, r.failed & 16) for r in judged) == [(1, 0), (1, 0), (1, 0), (2, 16)]


@pytest.mark.parametrize("rows", [1, 3])
def test_sketch_keeps_all_repeats_and_clears_most_others(spark, rows):
    digests = spark.range(1500).selectExpr("id", "xxhash64(if(id < 300, id % 100, id)) digest")
    kept = {r.id for r in may_repeat(digests, repeat_sketch(digests, rows), rows).collect()}
    assert set(range(300)) <= kept and len(kept) < 330


def test_a_full_sketch_changes_no_result(spark):
    rows = spark.range(3000).selectExpr("id doc_id", "if(id % 10 = 0, 'same', string(id)) text", "'en' lang")
    found = judge_documents(rows, max_sketch_rows=1)
    assert {r.doc_id for r in found.where("failed >= 16").collect()} == set(range(10, 3000, 10))


def test_empty_tables(spark):
    judged = judge_documents(spark.createDataFrame([], DOCUMENT))
    assert audit_orders(judged, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
