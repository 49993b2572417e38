"""Min-cost assignment of a few thousand groups to a few hundred centers of equal capacity."""

from __future__ import annotations

import numpy as np

# Costs are quantized to this many steps so that path sums are exact in double precision.
COST_STEPS = 2.0**44


class _ShortestPaths:
    """Each node's minimum ``cost`` to reach a target, and its successor (``following``)."""

    def __init__(self, is_target: np.ndarray, edge_cost: np.ndarray):
        self.cost = np.zeros(len(edge_cost))
        self.following = np.arange(len(edge_cost))
        self.mend(is_target, edge_cost)

    def mend(self, is_target: np.ndarray, edge_cost: np.ndarray) -> None:
        """Recompute paths that lost an edge or their target. Assumes no path has become cheaper."""
        cost = self.cost
        successor = self.following
        nodes = np.arange(len(edge_cost))
        has_valid_edge = (successor != nodes) & (
            edge_cost[nodes, successor] + cost[successor] == cost
        )
        is_stale = ~(is_target | has_valid_edge)
        ancestor = successor
        for _ in range(len(edge_cost).bit_length()):
            is_stale = is_stale | is_stale[ancestor]
            ancestor = ancestor[ancestor]
        stale = nodes[is_stale]
        improved = nodes[~is_stale]
        cost[stale], edge_cost = np.inf, edge_cost[stale]
        while len(improved):
            path_cost = edge_cost[:, improved] + cost[improved]
            min_cost = path_cost.min(axis=1)
            is_better = min_cost < cost[stale]
            via = improved[path_cost[is_better].argmin(axis=1)]
            improved = stale[is_better]
            successor[improved], cost[improved] = via, min_cost[is_better]


def solve_min_cost_flow(
    costs: np.ndarray, sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal flow from each group to each center, and the centers' dual prices.

    ``costs`` are per member, indexed by group and center. The total capacity must fit all members.
    Each group starts at its cheapest center. Any excess then moves along the cheapest path to a
    center with spare capacity (successive shortest paths). An augmentation never makes a path
    cheaper, so only the paths it invalidated are recomputed.
    """
    costs = costs - costs.min(axis=1, keepdims=True)
    unit = costs.max() / COST_STEPS or 1.0
    costs, (n_groups, k) = np.round(costs / unit), costs.shape
    flows = np.zeros((k, n_groups), np.int64)
    flows[costs.argmin(axis=1), np.arange(n_groups)] = sizes
    loads = flows.sum(axis=1)
    # The minimum cost of moving a member between two centers, and the group that achieves it.
    edge_cost = np.full((k, k), np.inf)
    edge_group = np.zeros((k, k), np.int64)

    def update_edges(center: int) -> None:
        if len(assigned := np.flatnonzero(flows[center])):
            move_cost = costs[assigned] - costs[assigned, center, None]
            edge_cost[center], edge_group[center] = (
                move_cost.min(axis=0),
                assigned[move_cost.argmin(axis=0)],
            )

    if loads.max() <= capacity:
        return flows.T, np.zeros(k)
    for center in range(k):
        update_edges(center)
    shortest_paths = _ShortestPaths(loads < capacity, edge_cost)
    while loads.max() > capacity:
        path = [np.where(loads > capacity, shortest_paths.cost, np.inf).argmin()]
        while loads[path[-1]] >= capacity:
            path.append(shortest_paths.following[path[-1]])
        sources = np.array(path[:-1])
        targets = np.array(path[1:])
        groups = edge_group[sources, targets]
        endpoint_limits = loads[path[0]] - capacity, capacity - loads[path[-1]]
        amount = min(*endpoint_limits, flows[sources, groups].min())
        centers_with_new_group = targets[flows[targets, groups] == 0]
        flows[sources, groups] -= amount
        flows[targets, groups] += amount
        loads[[path[0], path[-1]]] += -amount, amount
        for center in {*centers_with_new_group, *sources[flows[sources, groups] == 0]}:
            update_edges(center)
        if loads.min() < capacity:
            shortest_paths.mend(loads < capacity, edge_cost)
    return flows.T, unit * (shortest_paths.cost - shortest_paths.cost.min())


def solve_flow_from_prices(
    costs: np.ndarray, sizes: np.ndarray, capacity: int, prices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Warm-start ``solve_min_cost_flow`` from ``prices``; better prices need fewer augmentations.

    Spare capacity is assigned to a dummy group with zero cost at every center. All centers then
    end up full, so adding the prices to the costs favors no assignment over another.
    """
    if not prices.any():
        return solve_min_cost_flow(costs, sizes, capacity)
    adjusted_costs = np.vstack([costs + prices, prices])
    spare_capacity = capacity * len(prices) - sizes.sum()
    flows, price_deltas = solve_min_cost_flow(
        adjusted_costs, np.append(sizes, spare_capacity), capacity
    )
    prices = prices + price_deltas
    return flows[:-1], prices - prices.min()
