import random
import re

from termsmith.llm.private_data import find_private_data, labelled_by_patterns, learn_spans, pattern_spans, tagged_spans

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def by_plain_patterns(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    keep = [lambda m: True, lambda m: all(int(p) <= 255 for p in m[0].split(".")), lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m)), lambda m: 10 <= len(digits(m)) <= 15]
    return sorted((m.start(), k, m.end()) for k in range(4) for m in re.finditer(PATTERNS[k], text) if keep[k](m))


def test_patterns_agree_with_their_plain_form():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices("ab1290@@..-+% ()\n", k=rng.randint(0, 60)))
        assert pattern_spans(text) == by_plain_patterns(text)
    assert pattern_spans("4072374829496490 4111 1111 1111 1111") == by_plain_patterns("4072374829496490 4111 1111 1111 1111")
    pattern_spans("a" * 300_000 + "1" * 300_000 + "@" * 1000 + "+1" + " " * 300_000)  # no quadratic time


def made_up_texts(n, seed):
    """Invented prose with invented addresses and numbers."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))
    number = lambda k: "".join(rng.choices("0123456789", k=k))
    for _ in range(n):
        data = rng.choice([f"{word()}.{number(2)}@{word()}.example.com", ".".join(str(rng.randint(1, 255)) for _ in range(4)), f"+1 ({number(3)}) 555-{number(4)}", f"version {number(1)}.{number(1)}", f"key={number(6)}"])
        yield " ".join([*(word() for _ in range(rng.randint(0, 30))), data, *(word() for _ in range(rng.randint(0, 30)))])


def test_tagger_finds_held_out_spans(spark):
    rows = spark.createDataFrame(list(enumerate(made_up_texts(900, 1))), "doc_id long, text string")
    tagger = learn_spans(labelled_by_patterns(rows))
    right = wrong = whole = 0
    for text in made_up_texts(200, 2):
        expected = set(pattern_spans(text))
        found = set(tagged_spans(tagger, text, [], [m.start() for m in re.finditer("[0-9@]", text)]))
        right, wrong, whole = right + len(found & expected), wrong + len(found - expected), whole + len(expected)
    assert right >= 0.8 * whole and wrong <= 0.05 * whole
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "é mail a.b@c.example.com now", "x")], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in find_private_data(odd, tagger).collect()}
    assert (found[3].spans, found[3].masked, found[3].n_email) == ("email:7:24", "é mail <email> now", 1)
    assert found[1].spans == found[2].spans == "" and found[1].base_sha256 == found[2].base_sha256


def test_rare_spans_are_learned_among_many_numbers(spark):
    # All numbers and addresses are made up for this test.
    numbers = " ".join(str(i * 7919) for i in range(40_000))
    rows = [(0, numbers), *((i, f"row {i} of {i * 31}") for i in range(1, 6000)), (6000, "write to a.b@c.example.com")]
    labelled = labelled_by_patterns(spark.createDataFrame(rows, "doc_id long, text string"), max_texts=50)
    assert [r.text for r in labelled.where("size(starts) > 0").collect()] == [rows[-1][1]] and labelled.count() < 150
    long = spark.createDataFrame([(numbers, [], [], []), (rows[-1][1], [9], [0], [26])], labelled.schema)
    assert learn_spans(long) is not None


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert learn_spans(labelled_by_patterns(none)) is None
    assert find_private_data(none, None).count() == 0
