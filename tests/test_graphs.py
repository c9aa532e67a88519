"""Test tree traversal and connected components against plain Python reference implementations."""

from random import Random

import pytest

from orgdata.operators import hierarchy
from orgdata.operators.components import connected_components
from tests.support import assert_rows, make_df


def make_parent_graph_with_cycles():
    """Build a random parent map plus a chain, cycle and tail that each need several iterations."""
    rng = Random(7)
    ids = [f"n{number:03d}" for number in range(150)]
    parents = {
        node: rng.choice([*rng.sample(ids, 18), None, "missing"]) for node in ids
    }
    parents |= {f"chain{n}": f"chain{n - 1}" if n else None for n in range(130)}
    parents |= {f"ring{n}": f"ring{(n + 1) % 70}" for n in range(70)}
    parents |= {f"a{n:03d}": f"a{n + 1:03d}" if n < 89 else "ring40" for n in range(90)}
    return parents | {"self": "self"}


PARENTS = make_parent_graph_with_cycles()


def walk_ancestors(node):
    path = []
    while node in PARENTS and node not in path:
        path.append(node)
        node = PARENTS[node]
    return path, node


@pytest.fixture(scope="module")
def nodes(spark):
    return make_df(spark, "id string, parent string", PARENTS.items())


def test_ancestor_paths(nodes):
    walks = map(walk_ancestors, PARENTS)
    expected = [(path[0], tuple(path), end is None, end in path) for path, end in walks]
    assert_rows(hierarchy.build_ancestor_paths(nodes), expected)


def test_find_unreachable_nodes(nodes):
    expected = []
    for node in PARENTS:
        path, end = walk_ancestors(node)
        if end in path:
            cycle = path[path.index(end) :]
            expected.append(
                (node, "cycle" if node in cycle else "below_cycle", min(cycle))
            )
        elif end is not None:
            expected.append(
                (node, "orphan" if path == [node] else "below_orphan", path[-1])
            )
    assert_rows(hierarchy.find_unreachable_nodes(nodes), expected)


def test_inherit_down_tree(spark, nodes):
    rng = Random(3)
    values = [
        (rng.choice(list(PARENTS)), rng.choice(["x", "y", None])) for _ in range(200)
    ]
    expected = set()
    for node in PARENTS:
        path, end = walk_ancestors(node)
        inherited = {None}
        for ancestor in reversed(path):
            assigned = {value for node_id, value in values if node_id == ancestor} or {
                None
            }
            inherited = assigned - {None} | (inherited if None in assigned else set())
        expected |= {(node, value) for value in inherited if end is None}
    values_df = make_df(spark, "id string, value string", values)
    assert_rows(hierarchy.inherit_down_tree(nodes, values_df), expected)


def test_connected_components(spark):
    rng = Random(5)
    chain = rng.sample(range(1000, 1100), 100)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    edges += [
        *zip(chain, chain[1:], strict=False),
        *[(2999, 2000 + n) for n in range(80)],
    ]

    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    edges_df = make_df(spark, "a int, b int", [*edges, (5000, 5000), (5001, None)])
    assert_rows(
        connected_components(edges_df),
        [(node, min(members)) for node, members in components.items()],
    )
