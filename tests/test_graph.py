"""Connected components: chains, hubs, repeated links and loops."""

import random

from wakeline.operators.graph import connected_components


def components(spark, pairs):
    edges = spark.createDataFrame(pairs, "a long, b long")
    rows = connected_components(edges).collect()
    found = {r.node: r.component for r in rows}
    assert len(found) == len(rows)
    return found


def test_long_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    for nodes in (list(range(1000)), order):
        found = components(spark, list(zip(nodes, nodes[1:])))
        assert found == dict.fromkeys(range(1000), 0)


def test_hub_loops_repeats_and_nulls(spark):
    pairs = [(99, i) for i in range(10, 60)] + [(7, 7), (3, 2), (2, 3), (3, 2), (None, 4), (5, None)]
    found = components(spark, pairs)
    assert found == {**dict.fromkeys([*range(10, 60), 99], 10), 2: 2, 3: 2}


def test_no_links(spark):
    assert components(spark, []) == {}
    assert components(spark, [(1, 1)]) == {}
