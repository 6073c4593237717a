"""Plan sequence packing from a length histogram, whose size depends only on the sequence capacity.

A *configuration* is a multiset of piece lengths that fits in one sequence. The configuration linear
program (LP) minimises the total amount of configurations needed to cover the histogram. It is solved
with primal-dual multiplicative weights: a length's dual price rises while it is under-covered, and a
configuration's amount grows while its total price exceeds its cost of one sequence. Column
generation solves a knapsack problem to find the highest-value configurations at the current prices.
This also yields a lower bound, and the solver stops once the optimality gap is small enough.

The fractional solution is rounded iteratively, re-solving the LP for the remaining pieces.
"""

from collections import Counter
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

import numpy as np

# The piece lengths in one sequence, in descending order.
Configuration = tuple[int, ...]

# Optimality gap tolerances: relative to the lower bound, and absolute in sequences.
_RELATIVE_GAP, _ABSOLUTE_GAP = 5e-5, 0.05
_MAX_PRICINGS = 100
_OFFERS_PER_PRICING = 128
_UPDATES_PER_PRICING = 30
# The updates are stable as long as the product of the two step sizes is below one.
_PRICE_RATE, _AMOUNT_RATE = 0.3, 2.5
# A configuration's initial amount and pruning threshold, as fractions of the maximum amount that
# its scarcest length allows.
_NEW_SHARE, _FORGOTTEN_SHARE = 1e-2, 1e-5
# Each rounding pass fixes at least this fraction of the sequences, bounding the number of passes.
_ROUNDED_SHARE = 0.5


class PackingSolution(NamedTuple):
    """A fractional cover of a histogram, with a lower bound on the number of sequences needed."""

    amounts: Counter[Configuration]
    lower_bound: float


def plan_packing(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration needed to pack exactly the given pieces.

    ``histogram[n]`` counts the pieces of length ``n``, and its last index is the capacity. Best-fit
    decreasing is also tried on the pieces remaining after each rounding pass, so the plan is never
    worse than that heuristic.
    """
    solution = solve_configuration_program(histogram)
    lp_objective = solution.amounts.total() - _ABSOLUTE_GAP
    fixed = Counter()
    remaining = histogram.copy()
    best = pack_best_fit_decreasing(Counter(), histogram)
    while (
        remaining.any()
        and fixed.total() + solution.lower_bound < best.total() - 1 + _ABSOLUTE_GAP
    ):
        fixed += _round_solution(solution.amounts, remaining)
        best = min(pack_best_fit_decreasing(fixed, remaining), best, key=Counter.total)
        if _is_near_optimal(best.total(), lp_objective):
            break
        solution = solve_configuration_program(remaining)
    return best


def solve_configuration_program(histogram: np.ndarray) -> PackingSolution:
    """Alternate pricing and weight updates from a greedy cover, and return the best cover found."""
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram).tolist()
    uniform_configs = {n: (n,) * min(capacity // n, int(histogram[n])) for n in lengths}
    amounts = best = _greedy_cover(histogram)
    prices, lower_bound = np.arange(capacity + 1) / capacity, 0.0
    for _ in range(_MAX_PRICINGS if lengths else 0):
        top_lengths = sorted(lengths, key=lambda n: -prices[n] / n)[
            :_OFFERS_PER_PRICING
        ]
        candidates = find_best_configurations(prices, histogram, top_lengths)
        lower_bound = max(
            lower_bound, histogram @ prices / prices[list(candidates[0])].sum()
        )
        if _is_near_optimal(best.total(), lower_bound):
            break
        pool = _ConfigurationPool(
            [*amounts, *candidates, *uniform_configs.values()], histogram
        )
        weights, prices = pool.reweighted(amounts, prices)
        amounts = Counter(
            {config: w for config, w in zip(pool.configurations, weights.tolist()) if w}
        )
        deficit = (histogram - pool.covered(weights)).tolist()
        extra = Counter(
            {
                config: deficit[n] / len(config)
                for n, config in uniform_configs.items()
                if deficit[n] > 0
            }
        )
        best = min(best, amounts + extra, key=Counter.total)
    return PackingSolution(best, lower_bound)


def _is_near_optimal(total: float, lower_bound: float) -> bool:
    """Check the optimality gap. Sequence counts are integers, so the bound can be rounded up."""
    return total <= max(
        ceil(lower_bound - 1e-9) + _ABSOLUTE_GAP, lower_bound * (1 + _RELATIVE_GAP)
    )


def _greedy_cover(histogram: np.ndarray) -> Counter[Configuration]:
    """Build a fractional cover by greedily filling sequences, slightly favouring long pieces."""
    prices = np.arange(len(histogram)) ** 1.02
    uncovered = histogram.astype(float)
    capacity, amounts = len(histogram) - 1, Counter()
    # Pairing two pieces that exactly fill a sequence is always optimal, so skip the knapsack.
    pairs = ((capacity - n, n) for n in range(1, (capacity + 1) // 2))
    while uncovered.any():
        pair = next((pair for pair in pairs if uncovered[list(pair)].all()), None)
        config = (
            pair
            or find_best_configurations(prices, np.ceil(uncovered).astype(np.int64))[0]
        )
        lengths, copies = np.unique(config, return_counts=True)
        amounts[config] = (uncovered[lengths] / copies).min()
        uncovered[lengths] -= amounts[config] * copies
        uncovered[uncovered < 1e-12 * histogram] = 0
    return amounts


class _ConfigurationPool:
    """A sparse matrix of piece counts, indexed by configuration and length."""

    def __init__(self, configurations: list[Configuration], histogram: np.ndarray):
        self.configurations = list(dict.fromkeys(configurations))
        entries = [
            (config_index, length, copies)
            for config_index, config in enumerate(self.configurations)
            for length, copies in Counter(config).items()
        ]
        self._numbers, self._lengths, self._copies = np.array(entries).T.copy()
        self._demand = histogram
        row_offsets = np.searchsorted(
            self._numbers, np.arange(len(self.configurations))
        )
        self._affordable = np.minimum.reduceat(
            histogram[self._lengths] // self._copies, row_offsets
        )

    def covered(self, amounts: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._lengths, self._copies * amounts[self._numbers], len(self._demand)
        )

    def worth(self, prices: np.ndarray) -> np.ndarray:
        return np.bincount(self._numbers, self._copies * prices[self._lengths])

    def reweighted(
        self, prev_amounts: Counter[Configuration], prices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a series of multiplicative weight updates and return the mean amounts and prices."""
        amounts = np.array(
            [prev_amounts[config] for config in self.configurations], float
        )
        is_new = (amounts == 0) & (self.worth(prices) >= 1)
        amounts[is_new] = _NEW_SHARE * self._affordable[is_new]
        # With more distinct lengths, prices stay closer to length / capacity.
        rate_scale = np.sqrt(np.count_nonzero(self._demand))
        price_rate = _PRICE_RATE / rate_scale
        amount_rate = _AMOUNT_RATE * rate_scale
        coverage = self.covered(amounts)
        mean_amounts = 0.0
        mean_prices = 0.0
        for _ in range(_UPDATES_PER_PRICING):
            amounts = amounts * np.exp(
                np.minimum(amount_rate * (self.worth(prices) - 1), 1)
            )
            coverage, prev_coverage = self.covered(amounts), coverage
            # Update prices from the extrapolated coverage, or the primal and dual would oscillate.
            shortage = (
                self._demand - 2 * coverage + prev_coverage
            ) / self._demand.clip(min=1)
            prices = prices * np.exp(price_rate * shortage.clip(-1, 1))
            mean_amounts += amounts / _UPDATES_PER_PRICING
            mean_prices += prices / _UPDATES_PER_PRICING
        return (
            mean_amounts * (mean_amounts > _FORGOTTEN_SHARE * self._affordable),
            mean_prices,
        )


def find_best_configurations(
    prices: np.ndarray, supply: np.ndarray, seed_lengths: Sequence[int] = ()
) -> list[Configuration]:
    """Return the highest-value configuration, then the best completion of each of ``seed_lengths``.

    Solves the bounded knapsack problem by dynamic programming, with binary splitting into bundles
    of 1, 2, 4... pieces.
    """
    capacity, bundles = len(prices) - 1, []
    for length in np.flatnonzero(supply).tolist():
        remaining, copies = min(int(supply[length]), capacity // length), 1
        while remaining:
            copies = min(copies, remaining)
            bundles.append((length, copies))
            remaining, copies = remaining - copies, 2 * copies

    best_values = np.zeros(capacity + 1)
    selected = np.zeros((len(bundles), capacity + 1), bool)
    for selected_row, (length, copies) in zip(selected, bundles):
        size = length * copies
        with_bundle = best_values[:-size] + copies * prices[length]
        without_bundle = best_values[size:]
        np.greater_equal(with_bundle, without_bundle, out=selected_row[size:])
        np.maximum(with_bundle, without_bundle, out=without_bundle)

    def backtrack(*lengths: int) -> Configuration:
        free_space = capacity - sum(lengths)
        n_bundles = len(bundles)
        while len(bundle_indices := np.flatnonzero(selected[:n_bundles, free_space])):
            n_bundles = bundle_indices[-1]
            length, copies = bundles[n_bundles]
            free_space = free_space - length * copies
            lengths = lengths + (length,) * copies
        return tuple(sorted(lengths, reverse=True))

    return [backtrack(), *map(backtrack, seed_lengths)]


def _round_solution(
    amounts: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Allocate the integer parts and round up the largest fractions, updating ``remaining`` in place."""
    allocated = Counter()
    n_needed = _ROUNDED_SHARE * amounts.total()

    def allocate(config: Configuration, count: int) -> int:
        length_counts = Counter(config).items()
        count = min(
            count,
            *(int(remaining[length]) // copies for length, copies in length_counts),
        )
        for length, copies in length_counts:
            remaining[length] -= count * copies
        allocated[config] += count
        return count

    n_needed -= sum(
        allocate(key, int(amount))
        for key, amount in amounts.most_common()
        if amount >= 1
    )
    for config in sorted(amounts, key=lambda key: allocated[key] - amounts[key]):
        if n_needed <= 0:
            break
        n_needed -= allocate(config, 1)
    return +allocated


def pack_best_fit_decreasing(
    fixed: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Add each remaining piece, longest first, to the fullest sequence that it fits in.

    Identical pieces and sequences are processed in bulk, so runtime does not grow with their count.
    """
    capacity = len(remaining) - 1
    remaining_counts = remaining.tolist()
    by_free_space = [Counter() for _ in range(capacity + 1)]
    by_free_space[capacity][()] = sum(remaining_counts)
    for config, count in fixed.items():
        by_free_space[capacity - sum(config)][config] = count

    for length in range(capacity, 0, -1):
        while remaining_counts[length]:
            free_space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            config, n_available = by_free_space[free_space].popitem()
            copies = min(free_space // length, remaining_counts[length])
            n_filled = min(n_available, remaining_counts[length] // copies)
            by_free_space[free_space - copies * length][
                config + (length,) * copies
            ] += n_filled
            remaining_counts[length] -= copies * n_filled
            if n_filled < n_available:
                by_free_space[free_space][config] = n_available - n_filled
    return Counter(
        {key: count for bucket in by_free_space[:-1] for key, count in bucket.items()}
    )
