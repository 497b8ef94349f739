"""Mixture planning: compute per-source targets and allocate tokens to meet them.

Both steps use totals aggregated by membership pattern, the set of sources a document belongs to.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Number of times the per-token cost increases during each pass over a pattern.
_COST_STEPS_PER_PASS = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Split the budget by weight, redistributing any excess over ``max_repeats`` * source size."""
    targets = dict.fromkeys(sizes, 0.0)
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    budget_left = Fraction(budget)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            budget_left * active_weights[source] / weight_left,
            max_repeats * sizes[source],
        )
        targets[source] = float(target)
        budget_left = budget_left - target
        weight_left = weight_left - active_weights[source]
    return targets


def allocate_tokens(
    supply: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, Counter[Pattern]]:
    """Allocate tokens from patterns to sources by solving a min-cost max-flow problem.

    Flow into a pattern has a convex cost that increases with the number of passes over it. Flow
    from a pattern to its sources has zero cost and is capped by each source's quota. Since only the
    entry arcs have a cost, successive shortest paths reduces to visiting those arcs in ascending
    cost order and augmenting from each along any residual path.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_repeats * _COST_STEPS_PER_PASS):
        for pattern, size in supply.items():
            start, end = (
                size * boundary // _COST_STEPS_PER_PASS for boundary in (step, step + 1)
            )
            network.push(pattern, end - start)
    return {source: +network.flows[source] for source in quotas}


class _FlowNetwork:
    """Tracks pattern-to-source flows and each source's residual capacity."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.flows: defaultdict[Source, Counter[Pattern]] = defaultdict(Counter)
        self._room = dict(quotas)
        self._dead_ends: set[Source] = set()

    def push(self, pattern: Pattern, tokens: int) -> None:
        while tokens and (path := self._path_to_room(pattern)):
            last_source = path[-1][1]
            reverse_arcs = [(path[i][0], path[i - 1][1]) for i in range(1, len(path))]
            capacities = (
                self.flows[source][arc_pattern] for arc_pattern, source in reverse_arcs
            )
            bottleneck = min(tokens, self._room[last_source], *capacities)
            for arc_pattern, source in path:
                self.flows[source][arc_pattern] += bottleneck
            for arc_pattern, source in reverse_arcs:
                self.flows[source][arc_pattern] -= bottleneck
            self._room[last_source] -= bottleneck
            tokens -= bottleneck

    def _path_to_room(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path by BFS, rerouting existing flow away from saturated sources."""
        queue, visited = deque([(start, [])]), set()
        while queue:
            pattern, path = queue.popleft()
            for source in pattern:
                if source in visited or source in self._dead_ends:
                    continue
                visited.add(source)
                extended_path = [*path, (pattern, source)]
                if self._room[source]:
                    return extended_path
                queue.extend(
                    (next_pattern, extended_path)
                    for next_pattern in +self.flows[source]
                )
        self._dead_ends |= visited
        return []
