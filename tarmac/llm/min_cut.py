"""Optimal binary labelling of a graph using max-flow/min-cut."""

from collections.abc import Sequence

Edge = tuple[int, int, int]


def label_by_min_cut(gains: Sequence[int], edges: Sequence[Edge]) -> list[bool]:
    """Return a mask of the node set that maximises total gain minus the weight of the cut edges.

    A positive gain is the capacity from the source to a node; a negative gain gives the capacity from the node
    to the sink. Edges (a, b, weight) are undirected. Ties are broken in favour of the smallest set.
    """
    weighted_degrees = [0] * len(gains)
    for a, b, weight in edges:
        weighted_degrees[a] += weight
        weighted_degrees[b] += weight
    # If a node's absolute gain exceeds its weighted degree, its label is fixed regardless of its neighbours.
    is_fixed = [
        abs(gain) > degree for gain, degree in zip(gains, weighted_degrees, strict=True)
    ]
    excess = {node: gain for node, gain in enumerate(gains) if not is_fixed[node]}
    residual: dict[int, dict[int, int]] = {node: {} for node in excess}
    for a, b, weight in edges:
        for node, neighbour in ((a, b), (b, a)):
            if is_fixed[node]:
                continue
            if is_fixed[neighbour]:
                excess[node] += weight if gains[neighbour] > 0 else -weight
            else:
                residual[node][neighbour] = residual[node].get(neighbour, 0) + weight
    source_side = _maximum_flow(excess, residual)
    return [
        gain > 0 if is_fixed[node] else node in source_side
        for node, gain in enumerate(gains)
    ]


def _maximum_flow(
    excess: dict[int, int], residual: dict[int, dict[int, int]]
) -> dict[int, int]:
    """Run Dinic's algorithm from excess to deficit nodes. Return the levels of nodes still reachable from the source."""
    while True:
        sources = [node for node, amount in excess.items() if amount > 0]
        level, queue = dict.fromkeys(sources, 0), list(sources)
        for node in queue:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in level:
                    level[neighbour] = level[node] + 1
                    queue.append(neighbour)
        if all(excess[node] >= 0 for node in level):
            return level
        level_graph = {
            node: [
                neighbour
                for neighbour in residual[node]
                if level.get(neighbour) == level[node] + 1
            ]
            for node in level
        }
        for source in sources:
            _push_blocking_flow(source, excess, residual, level_graph)


def _push_blocking_flow(
    source: int, excess: dict, residual: dict, level_graph: dict
) -> None:
    """Push the source's excess along the level graph until none is left or every path is blocked."""
    path = [source]
    while path and excess[source]:
        node = path[-1]
        if excess[node] < 0:
            path_edges = list(zip(path, path[1:], strict=False))
            bottleneck = min(
                excess[source], -excess[node], *(residual[a][b] for a, b in path_edges)
            )
            for a, b in path_edges:
                residual[a][b] -= bottleneck
                residual[b][a] += bottleneck
            excess[source] -= bottleneck
            excess[node] += bottleneck
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
