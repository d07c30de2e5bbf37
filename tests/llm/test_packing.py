import random
from collections import defaultdict

from termsmith.llm.packing import pack, pack_lot


def best_fit(sizes, sources, clusters, capacity):
    """Room left in the chosen sequence for each piece, found by looking at all of them."""
    sequences, rooms = [], []
    for size, source, cluster in zip(sizes, sources, clusters):
        fits = [s for s in sequences if s["room"] >= size and (source is None or source not in s["sources"]) and (cluster is None or cluster not in s["clusters"])]
        if not fits:
            sequences.append({"room": capacity, "sources": set(), "clusters": set()})
            fits = sequences[-1:]
        chosen = min(fits, key=lambda s: s["room"])
        chosen["room"] -= size
        chosen["sources"].add(source)
        chosen["clusters"].add(cluster)
        rooms.append(chosen["room"])
    return rooms


def test_every_piece_takes_the_tightest_fit():
    rng = random.Random(5)
    for capacity in (10, 64, 100):
        sizes = sorted((rng.randint(0, capacity) for _ in range(300)), reverse=True)
        sources = [rng.choice(["hot", "hot", None, *range(30)]) for _ in sizes]
        clusters = [rng.choice([None, None, *range(100)]) for _ in sizes]
        _, places = pack_lot(sizes, sources, clusters, capacity)
        rooms = [capacity - place - size for place, size in zip(places, sizes)]
        first = next((i for i, pair in enumerate(zip(rooms, best_fit(sizes, sources, clusters, capacity))) if pair[0] != pair[1]), None)
        assert first is None or sizes[first] == sizes[first - 1]  # equally tight sequences may differ in what they hold


def test_whole_documents_are_packed_without_conflicts(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([None, 0, 5, 40, 250, 100, 1000]), rng.choice(["hot", "hot", None, "a", "b"]), rng.choice([None, 1, 2])) for i in range(400)]
    rows += rows[:5]
    placed = pack(spark.createDataFrame(rows, "doc_id long, size int, source string, cluster int"), 100).collect()
    whole, held = defaultdict(int), defaultdict(list)
    about = {row[0]: row for row in rows}
    for p in placed:
        whole[p.doc_id] += p.size
        held[p.sequence].append(p)
        assert p.first == 100 * p.piece
    assert whole == {i: (about[i][1] or 0) * (2 if i < 5 else 1) for i in about}
    for pieces in held.values():
        pieces.sort(key=lambda p: (p.place, p.size))
        assert all(a.place + a.size == b.place for a, b in zip(pieces, pieces[1:])) and sum(p.size for p in pieces) <= 100
        for k in (2, 3):
            values = [about[p.doc_id][k] for p in pieces if about[p.doc_id][k] is not None]
            assert len(values) == len(set(values))


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, size int, source string, cluster int")).count() == 0
