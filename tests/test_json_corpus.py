"""A dirty JSON-lines corpus spread over two files.

The records are made up for the test; some lines are deliberately broken.
"""

import pytest

from termsmith.plans import ingest_jobs
from termsmith.sources import index_store, json_lines

FILE_A = [
    '{"id": 0, "title": "Zero", "url": "u0", "text": "real zero"}',
    '{"id": "1", "title": "Quoted", "url": "u1", "text": "quoted id", "extra": true}',
    '{"id": 2, "url": "u2", "text": "no title"}',
    '{"id": 3, "title": "No text", "url": "u3"}',
    '{"id": 4, "title": "Empty", "url": "u4", "text": "!!!"}',
    '{"id": 7, "title": "B", "url": "u7b", "text": "gamma delta"}',
    '',
]
FILE_B = [
    '{"id": 5, "title": "Tab\\there", "url": "u5", "text": 42}',
    '{"id": 6, "title":',
    '{"id": 7, "title": "A", "url": "u7a", "text": "alpha beta"}',
    '[{"id": 8, "title": "Array", "url": "u8", "text": "wrapped"}]',
    '{"id": 9.7, "title": "Fraction", "url": "u9", "text": "bad id"}',
    '{"id": "abc", "title": "Letters", "url": "u10", "text": "bad id"}',
    '  {"id": 11, "title": "Padded", "url": "u11", "text": "spaces around"}  ',
    '{"id": 12} trailing',
    '{"id": 99999999999999999999, "title": "Huge", "url": "u12", "text": "too big"}',
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    (root / "part").mkdir()
    (root / "a.jsonl").write_text("\n".join(FILE_A) + "\n")
    (root / "part" / "b.jsonl").write_text("\n".join(FILE_B) + "\n")
    return str(root)


@pytest.fixture(scope="module")
def ingested(spark, corpus_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("out") / "index")
    ingest_jobs.ingest_json_folder(spark, corpus_dir, out)
    return out


def test_lines_keep_file_and_number(spark, corpus_dir):
    rows = json_lines.read_corpus_folder(spark, corpus_dir).collect()
    got = {(r.file_name, r.line_no): r.line for r in rows}
    want = {("a.jsonl", i + 1): line for i, line in enumerate(FILE_A)}
    want.update({("part/b.jsonl", i + 1): line for i, line in enumerate(FILE_B)})
    assert got == want


def test_rejects(spark, ingested):
    rows = ingest_jobs.read_rejects(spark, ingested).collect()
    got = {(r.file_name, r.line_no): r.reason for r in rows}
    assert got == {
        ("a.jsonl", 3): "missing_metadata",
        ("a.jsonl", 4): "missing_text",
        ("a.jsonl", 7): "malformed_json",
        ("part/b.jsonl", 2): "malformed_json",
        ("part/b.jsonl", 4): "malformed_json",
        ("part/b.jsonl", 5): "bad_id",
        ("part/b.jsonl", 6): "bad_id",
        ("part/b.jsonl", 8): "malformed_json",
        ("part/b.jsonl", 9): "bad_id",
    }
    assert all(r.raw is not None for r in rows)


def test_texts_and_metadata(spark, ingested):
    texts = {r.doc_id: r.text for r in index_store.read_index_table(spark, ingested, "texts").collect()}
    assert texts == {0: "real zero", 1: "quoted id", 2: "no title", 4: "", 5: "42",
                     7: "alpha beta gamma delta", 11: "spaces around"}
    meta = {r.doc_id: (r.title, r.url, r.label)
            for r in index_store.read_index_table(spark, ingested, "metadata").collect()}
    assert sorted(meta) == [0, 1, 3, 4, 5, 7, 11]
    assert meta[7] == ("A", "u7a", "A u7a")
    assert meta[5][0] == "Tab\there"


def test_index_skips_documents_without_terms(spark, ingested):
    vectors = {r.doc_id for r in index_store.read_index_table(spark, ingested, "vectors").collect()}
    assert vectors == {0, 1, 2, 5, 7, 11}
    vocab = {r.term for r in index_store.read_index_table(spark, ingested, "vocabulary").collect()}
    assert "error" not in vocab and "42" in vocab


@pytest.mark.parametrize("number", ["1.50", "1e3", "-0", "12345678901234567890123456789012345678901234567", "-2.5E-7", "42"])
def test_number_texts_keep_their_digits(spark, number):
    line = '{"id": 1, "n": [3, "4\\" 5", {"text": 6}], "title": "a \\\\", "url": "7", "text": %s}' % number
    row = json_lines.parse_lines(spark.createDataFrame([("f", 1, line)], "file_name string, line_no long, line string")).first()
    assert (row.ok, row.doc_id, row.title, row.url, row.text) == (True, 1, "a \\", "7", number)


def test_content_after_the_object_is_malformed(spark):
    good = '{"id": 1, "title": "t", "url": "u", "text": "x"}'
    lines = [good, f" {good}\t", f"{good}] junk", f"{good}]", f"{good}, 1", f"{good},", f"{good} {good}", f'{good}, "x"] [', f"[{good}]", "", None]
    rows = json_lines.parse_lines(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string").selectExpr("'f' as file_name", "*")).collect()
    assert {r.line_no for r in rows if r.ok} == {0, 1}
    assert {r.reason for r in rows if not r.ok} == {"malformed_json"}


def test_ids_are_whole_numbers_in_ascii_digits(spark):
    ids = ["5", "-5", '"5"', '"-5"', '"5\\n"', '" 5"', '"+5"', "5.0", "5e0", '"\u0665"', "9223372036854775808", '"9223372036854775807"', "null"]
    lines = [(n, '{"id": %s, "title": "t", "url": "u", "text": "x"}' % value) for n, value in enumerate(ids)]
    rows = json_lines.parse_lines(spark.createDataFrame(lines, "line_no long, line string").selectExpr("'f' as file_name", "*")).collect()
    assert {r.line_no: r.doc_id for r in rows if r.ok} == {0: 5, 1: -5, 2: 5, 3: -5, 11: 2**63 - 1}
