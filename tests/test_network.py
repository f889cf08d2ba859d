"""Tests for shortest paths in the route network, checked against an in-memory breadth-first search."""

import random

from tarmac.jobs.reports import legs_from_hubs
from tarmac.operators.graph import shortest_paths
from tarmac.workspace import create_local_dataframe
from tests.support import rows_of, write_tables


def test_shortest_paths_match_reference_bfs_on_cyclic_graphs(spark):
    rng, expected = random.Random(9), []
    edges = [
        (graph, rng.randrange(25), rng.choice([*range(30), None]))
        for graph in "ab"
        for _ in range(70)
    ]
    for graph in "abc":
        visited, frontier, hops = {0: (0, None)}, {0}, 0
        while frontier:
            hops += 1
            out_edges = sorted(
                (src, dst)
                for graph_id, src, dst in edges
                if graph_id == graph and src in frontier and dst is not None
            )
            frontier = {
                dst
                for src, dst in out_edges
                if visited.setdefault(dst, (hops, src))[0] == hops
            }
        expected += [
            (graph, node, *hops_and_parent) for node, hops_and_parent in visited.items()
        ]
    sources = create_local_dataframe(
        spark, [(graph, 0) for graph in "abcc"], "graph string, node int"
    )
    result = shortest_paths(
        create_local_dataframe(spark, edges, "graph string, node int, target int"),
        sources,
        ["graph"],
    )
    assert len(expected) > 30 and rows_of(result) == sorted(expected)


def test_legs_from_hubs_uses_only_routes_flown_by_same_carrier(spark, tmp_path):
    legs = [
        ("AA", *route, 0) for route in ("HB", "HA", "AC", "BC", "CH", "CD", "HB", "ZH")
    ]
    legs += [
        ("AA", "H", "D", 1),
        ("AA", "H", None, 0),
        ("BB", "H", "D", None),
        ("BB", "D", "Z", 0),
    ]
    flights = [
        dict(zip(("unique_carrier", "origin", "dest", "cancelled"), leg, strict=True))
        for leg in legs
    ]
    assert rows_of(
        legs_from_hubs(spark, write_tables(tmp_path, {"flights": flights}))
    ) == [
        ("AA", "H", "A", 1, "H"),
        ("AA", "H", "B", 1, "H"),
        ("AA", "H", "C", 2, "A"),
        ("AA", "H", "D", 3, "C"),
        ("AA", "H", "H", 0, None),
        ("BB", "D", "D", 0, None),
        ("BB", "D", "Z", 1, "D"),
    ]
