"""Minimum-cost flow for networks that fit in a single process, such as one node per shard."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A directed arc from ``tail`` to ``head`` with a ``capacity`` and a non-negative unit ``cost``."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc in a min-cost max-flow, using successive shortest paths."""
    graph = _ResidualGraph(arcs)
    while sink in (distances := graph.distances(source)):
        graph.saturate_shortest_paths(source, sink, distances)
    return graph.room[1::2]


class _ResidualGraph:
    """A residual graph where edge 2i is arc i and edge 2i + 1 is its reverse.

    ``room`` holds the residual capacities. For a reverse edge, this equals the flow on the arc.
    """

    def __init__(self, arcs: Sequence[Arc]) -> None:
        self.head = [node for arc in arcs for node in (arc.head, arc.tail)]
        self.cost = [cost for arc in arcs for cost in (arc.cost, -arc.cost)]
        self.room = [capacity for arc in arcs for capacity in (arc.capacity, 0)]
        self.leaving = defaultdict(list)
        for edge in range(len(self.head)):
            self.leaving[self.head[edge ^ 1]].append(edge)

    def distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, edge count) from ``source`` to each reachable node."""
        best = {source: (0, 0)}
        queue = deque([(source, (0, 0))])
        while queue:
            node, distance = queue.popleft()
            for edge in self.leaving[node] if distance == best[node] else ():
                head = self.head[edge]
                new_distance = self._extended(distance, edge)
                if self.room[edge] and new_distance < best.get(head, (math.inf, 0)):
                    best[head] = new_distance
                    queue.append((head, new_distance))
        return best

    def saturate_shortest_paths(
        self,
        source: Hashable,
        sink: Hashable,
        distances: dict[Hashable, tuple[int, int]],
    ) -> None:
        """Augment flow along shortest paths until each has a saturated edge."""
        candidate_edges = {
            node: [
                edge
                for edge in reversed(self.leaving[node])
                if distances.get(self.head[edge]) == self._extended(distance, edge)
            ]
            for node, distance in distances.items()
        }
        path: list[int] = []
        while candidate_edges[source]:
            node = self.head[path[-1]] if path else source
            if node == sink:
                bottleneck = min(self.room[edge] for edge in path)
                for edge in path:
                    self.room[edge] -= bottleneck
                    self.room[edge ^ 1] += bottleneck
                path.clear()
            elif not candidate_edges[node]:
                candidate_edges[self.head[path.pop() ^ 1]].pop()
            elif self.room[candidate_edges[node][-1]]:
                path.append(candidate_edges[node][-1])
            else:
                candidate_edges[node].pop()

    def _extended(self, distance: tuple[int, int], edge: int) -> tuple[int, int]:
        return distance[0] + self.cost[edge], distance[1] + 1
