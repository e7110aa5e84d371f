"""Binary labelling of graph nodes by minimum s-t cut (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_min_cut_source_set(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest node set that maximises total gain minus the weight of the cut edges.

    A positive gain is a capacity from the source, and a negative gain is a capacity to the sink. Each node's
    supply is pushed along shortest augmenting paths. When a search cannot reach the sink, every node it
    visited is permanently assigned to the source side and skipped by later searches.
    """
    supply, source_set = list(gains), set()
    residual = [{} for _ in supply]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    def find_augmenting_path(start: int) -> tuple[int | None, dict]:
        parents, queue = {start: None}, deque([start])
        while queue:
            node = queue.popleft()
            if supply[node] < 0:
                return node, parents
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in parents
                    and neighbour not in source_set
                ):
                    parents[neighbour] = node
                    queue.append(neighbour)
        return None, parents

    for start in range(len(supply)):
        while supply[start] > 0 and start not in source_set:
            end, parents = find_augmenting_path(start)
            if end is None:
                source_set.update(parents)
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(supply[start], -supply[end], *(residual[u][v] for u, v in path))
            supply[start] -= flow
            supply[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_set
