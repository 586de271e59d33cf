import random
from itertools import pairwise

from cartlake.operators.components import connected_components
from tests.support import make_df, rows


def brute_force_components(edges):
    """Return each node with its component's minimum node and size, merging sets edge by edge."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def test_chains_stars_cycles_and_self_loops_match_brute_force(spark):
    rng = random.Random(1)
    chain = list(pairwise(range(400)))
    star = [(1000, leaf) for leaf in range(900, 1300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    edges = chain + star + random_edges + [(5000, 5000), (6001, 6000), (6000, 6001)]
    assert rows(
        connected_components(make_df(spark, "a int, b int", edges))
    ) == brute_force_components(edges)


def test_empty_graph_has_no_components(spark):
    assert rows(connected_components(make_df(spark, "a string, b string", []))) == []
