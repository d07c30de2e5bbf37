import random

from termsmith.llm import queries

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def rows_of(spark, texts):
    return spark.createDataFrame([(doc_id, text, "en", f"source{i}", len(text or "")) for i, (doc_id, text) in enumerate(texts)], DOCUMENT)


def changed_copy(words, at):
    return " ".join([*words[:at], "changed", *words[at + 1 :]])


def test_one_changed_word_in_55_makes_a_near_copy(spark):
    words = [f"w{i}" for i in range(55)]
    docs = rows_of(spark, [(1, " ".join(words)), (2, changed_copy(words, 30)), (3, " ".join(words[::-1]))])
    assert sorted(r.doc_id for r in queries.keep_one_of_near_copies(spark, docs, "").collect()) == [1, 3]


def test_packed_pieces_hold_the_whole_texts(spark):
    texts = {1: "é" * 9000, 2: "short", 3: None, 4: "x" * 8192}
    placed = queries.pack_texts(spark, rows_of(spark, texts.items()), "").collect()
    joined = {i: b"".join(bytes(p.bytes) for p in sorted(placed, key=lambda p: p.piece) if p.doc_id == i) for i in texts}
    assert joined == {i: (text or "").encode() for i, text in texts.items()}
    last = {p.doc_id: p.piece for p in sorted(placed, key=lambda p: p.piece)}
    assert all(len(p.bytes) == p.size - (p.piece == last[p.doc_id]) for p in placed)


def test_texts_in_a_language_never_learned_are_dropped(spark):
    rng = random.Random(7)
    prose = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(60))
    known = [(i, prose(letters), lang, "s", 1) for i in range(0, 400, 2) for letters, lang in [(("abcdefgh", "aa"), ("efghijkl", "bb"))[i % 4 // 2]]]
    other = [(1001, "Все люди рождаются свободными и равными в своем достоинстве и правах", None, "s", 1), (1002, prose("qrstuvwxyz"), None, "s", 1)]
    kept = queries.keep_known_languages(spark, spark.createDataFrame(known + other, DOCUMENT), "").collect()
    assert sorted(r.doc_id for r in kept) == [row[0] for row in known]


def test_near_copies_of_different_sources_never_share_a_sequence(spark):
    words = [f"w{i}" for i in range(55)]
    docs = rows_of(spark, [(1, " ".join(words)), (2, changed_copy(words, 10)), (3, changed_copy(words, 30))] + [(i, f"text {i}") for i in range(4, 9)])
    placed = {r.doc_id: r.sequence for r in queries.pack_texts(spark, docs, "").collect()}
    assert len(placed) == 8 and len({placed[i] for i in (1, 2, 3)}) == 3 == len(set(placed.values()))


def test_rows_without_an_id_and_repeated_rows(spark):
    words = " ".join(f"w{i}" for i in range(30))
    docs = rows_of(spark, [(None, "no copy of this"), (None, words), (5, words), (4, words), (4, words), (7, "twice the same"), (7, "twice the same"), (7, "another text"), (None, "ab cd"), (None, "ab cd")])
    kept = queries.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "ab cd"), (0, "no copy of this"), (4, words), (7, "another text"), (7, "twice the same")]


def test_masking_keeps_to_the_row(spark):
    # The addresses are made up for this test.
    docs = rows_of(spark, [(None, "mail a.b@c.example.com"), (7, "mail d.e@f.example.com now"), (7, "nothing here")])
    masked = queries.mask_private_data(spark, docs, "").collect()
    assert sorted((r.text, r.n_chars) for r in masked) == [("mail <email>", 12), ("mail <email> now", 16), ("nothing here", 12)]
