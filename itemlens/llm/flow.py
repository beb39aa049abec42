"""Solvers for planning a source mix: capped proportional allocation and minimum-cost flow of word counts."""

from collections import deque
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no share exceeds its cap."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for index in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        shares[index] = min(
            total * weights[index] / remaining_weight, Fraction(caps[index])
        )
        total -= shares[index]
        remaining_weight -= weights[index]
    return shares


def solve_min_cost_flow(
    pool_sizes: Sequence[int],
    sources_by_pool: Sequence[Sequence[int]],
    quotas: Sequence[int],
    epochs: int,
) -> list[dict[int, int]]:
    """Return the number of words that each document pool allocates to each of its sources.

    A pool has one supply arc per epoch, each with the pool's size as its capacity and a higher cost than
    the previous one; arcs from pools to sources have zero cost. Successive shortest paths give the
    minimum-cost maximum flow. A path's cost equals that of its supply arc, so the shortest paths are those
    from the earliest epoch, and the flow is optimal for any convex repetition cost.
    """
    flows = [dict.fromkeys(sources, 0) for sources in sources_by_pool]
    remaining_quotas = list(quotas)
    pools_by_source = [[] for _ in quotas]
    for pool, sources in enumerate(sources_by_pool):
        for source in sources:
            pools_by_source[source].append(pool)

    def find_augmenting_path(start_pool: int) -> list[tuple[int | None, int, int]]:
        """Return (previous source, pool, next source) steps from a source with unmet quota back to ``start_pool``."""
        predecessors = {}
        visited_pools = {start_pool}
        queue = deque([(None, start_pool)])
        while queue:
            prev_source, pool = queue.popleft()
            new_sources = [
                source for source in sources_by_pool[pool] if source not in predecessors
            ]
            predecessors.update(
                (source, (prev_source, pool, source)) for source in new_sources
            )
            if under_quota := [
                source for source in new_sources if remaining_quotas[source]
            ]:
                path = [predecessors[under_quota[0]]]
                while path[-1][0] is not None:
                    path.append(predecessors[path[-1][0]])
                return path
            for source in new_sources:
                next_pools = [
                    other
                    for other in pools_by_source[source]
                    if other not in visited_pools and flows[other][source]
                ]
                visited_pools.update(next_pools)
                queue.extend((source, other) for other in next_pools)
        return []

    for _ in range(epochs):
        for start_pool, supply in enumerate(pool_sizes):
            while supply and (path := find_augmenting_path(start_pool)):
                target = path[0][2]
                bottleneck = min(
                    supply,
                    remaining_quotas[target],
                    *(flows[pool][prev_source] for prev_source, pool, _ in path[:-1]),
                )
                for prev_source, pool, source in path:
                    flows[pool][source] += bottleneck
                    if prev_source is not None:
                        flows[pool][prev_source] -= bottleneck
                supply -= bottleneck
                remaining_quotas[target] -= bottleneck
    return flows
