"""Check graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from shiftpay.operators import graphs
from tests.support import make_dataframe, to_tuples


def test_connected_components_of_chains_stars_and_random_edges(spark, monkeypatch):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(500)] + [(1000, n) for n in range(1001, 1300)]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(220)] + [
        (7, 8),
        (3000, 3000),
    ]
    expected_components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = expected_components[src] | expected_components[dst]
        expected_components.update(dict.fromkeys(merged, merged))

    contract_calls = []
    original_contract = graphs._contract
    monkeypatch.setattr(
        graphs,
        "_contract",
        lambda *args: contract_calls.append(1) or original_contract(*args),
    )
    actual_components = defaultdict(set)
    for node, label in to_tuples(
        graphs.connected_components(make_dataframe(spark, "one int, other int", edges))
    ):
        actual_components[label].add(node)
    assert set(map(frozenset, actual_components.values())) == set(
        map(frozenset, expected_components.values())
    )
    assert len(contract_calls) < 16


def circle(start_node: int, length: int) -> dict[int, int]:
    return {start_node + n: start_node + (n + 1) % length for n in range(length)}


@pytest.mark.parametrize(
    "parents",
    [
        {n: n - 1 for n in range(70)} | {100: None, 101: 100, 102: 100},
        circle(0, 1) | circle(10, 2) | circle(20, 3) | circle(30, 16) | circle(50, 45),
        circle(0, 5) | {n: n - 1 for n in range(5, 40)},
        {n: random.Random(n).randrange(310) for n in range(300)},
    ],
    ids=["trees", "circles", "circle with a tail", "random"],
)
def test_subtree_totals(spark, parents):
    expected = Counter()
    for start_node in parents:
        node, visited = start_node, set()
        while node in parents and node not in visited:
            visited.add(node)
            node = parents[node]
        expected.update(dict.fromkeys(visited, start_node + 1))
    nodes = make_dataframe(
        spark,
        "node int, parent int, pay int",
        [(n, p, n + 1) for n, p in parents.items()],
    )
    assert dict(to_tuples(graphs.subtree_totals(nodes, ["pay"]))) == expected
