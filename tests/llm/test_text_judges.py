import random

from termsmith.llm.language_id import identify_languages, learn_languages
from termsmith.llm.line_quality import line_quality
from termsmith.llm.quality_classifier import learn_quality, score_quality


def made_up_text(rng, letters, n=40):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_languages_of_held_out_and_odd_texts(spark):
    rng, letters = random.Random(1), {"aa": "abcdefgh", "bb": "efghijkl"}
    learned = [(i, made_up_text(rng, letters[lang]), lang) for i in range(60) for lang in letters]
    trees = learn_languages(spark.createDataFrame([*learned, (99, None, "cc"), (98, "text", None)], "doc_id long, text string, lang string"))
    texts = [(made_up_text(rng, letters[lang]), lang) for _ in range(20) for lang in letters] + [(None, "und"), ("", "und"), ("12 !", "und")]
    found = identify_languages(spark.createDataFrame([(*t, 5) for t in texts], "text string, lang string, score int"), trees).collect()
    assert len(found) == len(texts) and all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)


def test_shared_lines_stay_in_their_first_document(spark):
    rng = random.Random(2)
    shared = made_up_text(rng, "abcdefgh", 30)
    rows = [(i, f"{shared}\n{made_up_text(rng, 'abcdefgh', 10)}", "host", "x") for i in range(6)] + [(6, shared, "other", "x"), (7, None, None, "x")]
    found = {r.doc_id: r for r in line_quality(spark.createDataFrame(rows, "doc_id long, text string, source string, line string"), max_documents=5).collect()}
    assert [found[i].kept for i in range(8)] == [True, False, False, False, False, False, True, False]
    assert found[1].n_lost_words == 30 and found[7].base_failed


def test_removed_lines_are_missing_from_the_text(spark):
    shared = "All rights  reserved here"
    text = lambda i: f"{shared}\n\nown line {i}\n{shared.upper()}\r\nend {i}\n"
    rows = [(i, text(i), "host") for i in range(4)] + [(4, None, "host"), (5, "", "host"), (6, shared, "other")]
    found = line_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=3).collect()
    assert {r.doc_id: r.text for r in found} == {0: text(0), **{i: f"\nown line {i}\nend {i}\n" for i in (1, 2, 3)}, 4: None, 5: "", 6: shared}
    assert {r.n_lost_words for r in found if r.doc_id in (1, 2, 3)} == {8}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    text = lambda good: made_up_text(rng, "abcdefgh") if good else made_up_text(rng, "ABCDEFGH").replace(" ", "!! ")
    rows = spark.createDataFrame([(i, text(i % 4)) for i in range(800)], "doc_id long, text string")
    network = learn_quality(rows, rows.where("doc_id % 4 > 1"))
    new = spark.createDataFrame([(i % 4, text(i % 4)) for i in range(80)] + [(None, None)], "score long, text string").selectExpr("score as truth", "text")
    found = score_quality(new, network).collect()
    assert sum(r.predicted == (r.truth > 0) for r in found if r.truth is not None) >= 76
