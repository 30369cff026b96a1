"""Cutting-stock solver for packing sequences from a length histogram (Gilmore and Gomory, 1961).

A pattern gives the number of items of each size in one sequence. A linear program (LP) chooses how
often to use each pattern, and column generation adds patterns by solving a knapsack over the dual
prices. Runtime depends on the number of distinct sizes, not on the number of items.
"""

import warnings

import numpy as np

# Stop once the LP solution is proven to be within this relative gap of the optimum.
OPTIMALITY_GAP = 5e-4
# After this many pricing rounds, stop anyway and emit a warning with the proven gap.
MAX_PRICING_ROUNDS = 2000
PIVOTS_PER_PRICING = 24
EPSILON = 1e-9


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, count)`` pairs that satisfy the demand exactly.

    ``sizes`` must be sorted in ascending order. The LP solution is rounded down, and the few
    remaining items are packed greedily, largest first.
    """
    if not len(sizes):
        return []
    patterns, counts = solve_lp_relaxation(sizes, demand, capacity)
    remaining, plan = demand.astype(np.int64), []

    def add_pattern(pattern: np.ndarray, max_count: float) -> None:
        in_pattern = pattern > 0
        count = int(
            min(max_count, (remaining[in_pattern] // pattern[in_pattern]).min())
        )
        if count > 0:
            plan.append((pattern, count))
            remaining[in_pattern] -= count * pattern[in_pattern]

    for pattern, max_count in zip(patterns, counts + 1e-3, strict=True):
        add_pattern(pattern, max_count)
    while remaining.any():
        add_pattern(_fill_largest_first(sizes, remaining, capacity), np.inf)
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and their fractional counts, using revised simplex."""
    # Perturb the demand to prevent the simplex method from cycling.
    perturbed_demand = demand + np.random.default_rng(0).uniform(0, 1e-6, len(sizes))
    basis, counts = _greedy_basis(sizes, perturbed_demand, capacity)
    inverse = np.linalg.inv(basis.T)
    lower_bound = sizes @ demand / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        prices = inverse.sum(axis=0)
        candidates = find_best_patterns(sizes, prices, capacity)
        # Scaling the prices so that no pattern value exceeds 1 gives a lower bound (Farley, 1990).
        lower_bound = max(lower_bound, counts.sum() / (candidates @ prices).max())
        if counts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        for _ in range(PIVOTS_PER_PRICING):
            gains = candidates @ prices - 1
            pattern = candidates[gains.argmax()]
            gain = gains.max()
            if gain <= EPSILON:
                break
            nonzero = np.flatnonzero(pattern)
            direction = inverse[:, nonzero] @ pattern[nonzero]
            eligible_rows = np.flatnonzero(direction > EPSILON)
            leaving = eligible_rows[
                (counts[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = counts[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > EPSILON**2)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            counts = (counts - step * direction).clip(0)
            basis[leaving], inverse[leaving], counts[leaving] = pattern, pivot_row, step
            prices = prices - gain * pivot_row
    else:
        gap = counts.sum() / lower_bound - 1
        warnings.warn(
            f"the packing plan is proven only within {gap:.2%} of the best",
            stacklevel=2,
        )
    return basis, counts


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each size."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    num_fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for limit in range(sizes[0], capacity + 1):
        values = (
            best_values[limit - sizes[: num_fitting[limit]]]
            + prices[: num_fitting[limit]]
        )
        item = values.argmax()
        if values[item] > 0:
            best_values[limit], best_patterns[limit] = (
                values[item],
                best_patterns[limit - sizes[item]],
            )
            best_patterns[limit, item] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial basis of largest-first patterns, using each until a size is exhausted."""
    available = np.full(len(sizes), capacity)
    patterns = []
    counts = []
    for _ in sizes:
        pattern = _fill_largest_first(sizes, available, capacity)
        nonzero = np.flatnonzero(pattern)
        ratios = demand[nonzero] / pattern[nonzero]
        available[nonzero[ratios.argmin()]] = 0
        demand = (demand - ratios.min() * pattern).clip(0)
        patterns.append(pattern)
        counts.append(ratios.min())
    return np.array(patterns), np.array(counts)


def _fill_largest_first(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(available)
    for item in np.flatnonzero(available)[::-1]:
        if sizes[item] <= capacity:
            pattern[item] = min(available[item], capacity // sizes[item])
            capacity -= pattern[item] * sizes[item]
    return pattern
