from termsmith.operators.components import connected_components


def components(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_a_long_chain_is_one_component(spark):
    found = components(spark, [(i * 7919 % 1000, (i + 1) * 7919 % 1000) for i in range(999)])
    assert found == dict.fromkeys(range(1000), 0)


def test_stars_loops_and_repeats(spark):
    edges = [(5, 5), (9, 8), (8, 9), (9, 8), (None, 3)] + [(100, i) for i in range(20, 40)]
    expected = {5: 5, 8: 8, 9: 8} | dict.fromkeys([*range(20, 40), 100], 20)
    assert components(spark, edges) == expected


def test_no_edges(spark):
    assert components(spark, []) == {}
