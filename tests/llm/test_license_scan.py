from termsmith.llm.license_scan import TEMPLATES, find_licenses


def test_notices_and_their_places(spark):
    mit = TEMPLATES["MIT notice"]
    changed = mit.replace("free of charge", "at no cost").replace("merge, ", "")
    texts = {
        1: "Été. Licensed under the Apache License, Version 2.0.\nMore text",
        2: f"Some words\n{changed}\nReleased under the MIT License. The end",
        3: "He was licensed under the old rules of the trade.",
        4: None,
        5: "",
        6: TEMPLATES["Apache-2.0 notice"].upper(),
    }
    rows = spark.createDataFrame([(i, t, 0.5) for i, t in texts.items()], "doc_id long, text string, coverage double")
    found = sorted(map(tuple, find_licenses(rows).collect()))
    assert [(f[0], f[1]) for f in found] == [(1, "Apache-2.0 line"), (2, "MIT line"), (2, "MIT notice"), (6, "Apache-2.0 notice")]
    assert texts[1][found[0][3] : found[0][4]] == "Licensed under the Apache License, Version 2.0"
    assert texts[2][found[2][3] : found[2][4]] == changed[:-1]
    assert 0.9 < found[2][2] < 1 == found[3][2]
    assert find_licenses(rows.limit(0)).count() == 0


def test_look_alikes_are_told_apart(spark):
    names = [*TEMPLATES]
    rows = spark.createDataFrame([(i, f"Some words before. {TEMPLATES[name]} Some words after.") for i, name in enumerate(names)], "doc_id long, text string")
    found = [(names[r.doc_id], r.license, r.coverage) for r in find_licenses(rows).collect()]
    assert sorted(found) == sorted((name, name, 1.0) for name in names)
    assert {"BSD-3-Clause notice", "GPL-2.0 notice", "LGPL-2.1 notice", "AGPL-3.0 notice", "CC-BY-SA-4.0 line"} <= set(names)
