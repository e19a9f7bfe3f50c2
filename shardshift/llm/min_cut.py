"""Binary labelling of a small graph by max-flow/min-cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[int]:
    """Return the nodes on the source side of the minimum cut, breaking ties by the smallest source side.

    :param terminals: per node, the capacity from the source if positive, and to the sink if negative.
    :param edges: undirected edges as ``(node, node, capacity)``.

    Each phase builds a breadth-first forest from all nodes with excess supply, and pushes flow along it to every
    node with remaining sink capacity. When no more flow can be pushed, the forest is the source side.
    """
    excess = list(terminals)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    while True:
        reachable = [node for node, capacity in enumerate(excess) if capacity > 0]
        parents = dict.fromkeys(reachable)
        for node in reachable:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    reachable.append(neighbour)
        if all(excess[node] >= 0 for node in reachable):
            return sorted(reachable)
        _push_flow(
            [(parent, node) for node, parent in parents.items() if parent is not None],
            residual,
            excess,
        )


def _push_flow(
    forest: list[tuple[int, int]], residual: list[dict[int, int]], excess: list[int]
) -> None:
    """Push the maximum flow along a forest's ``(parent, child)`` edges in linear time. Parents must be listed first.

    Sums each subtree's demand bottom-up, then distributes the roots' excess top-down.
    """
    demand = [-capacity for capacity in excess]
    for parent, node in reversed(forest):
        demand[node] = min(demand[node], residual[parent][node])
        demand[parent] += demand[node]
    for parent, node in forest:
        flow = min(demand[node], max(excess[parent], 0))
        excess[parent] -= flow
        excess[node] += flow
        residual[parent][node] -= flow
        residual[node][parent] += flow
