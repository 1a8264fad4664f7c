"""Subset-sum selection of how many documents of each length to take to meet a token budget."""

from collections.abc import Iterator

import numpy as np

# Tokens of the budget reserved for the knapsack step, unless the longest document requires more.
KNAPSACK_TOKENS = 2**16


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each length to select for ``budget`` tokens.

    ``lengths`` must be ascending, and ``counts`` holds the number of documents available for each.
    Most of a large budget is allocated proportionally, which preserves the length distribution. A bounded
    knapsack then fills the remainder, so its table doesn't grow with the corpus.
    """
    reserve = max(KNAPSACK_TOKENS, 2 * int(lengths.max(initial=0)))
    selected = _allocate_proportionally(lengths, counts, max(budget - reserve, 0))
    return selected + find_nearest_subset(
        lengths, counts - selected, budget - int(selected @ lengths), rng
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate at most ``budget`` tokens proportionally, carrying any remainder over to the next shorter length."""
    selected = np.zeros_like(counts)
    total_tokens = int(lengths @ counts)
    cumulative_tokens = 0
    allocated_tokens = 0
    for index in np.flatnonzero(lengths)[::-1]:
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_tokens += length * count
        selected[index] = quota = min(
            count,
            (cumulative_tokens * budget // total_tokens - allocated_tokens) // length,
        )
        allocated_tokens += quota * length
    return selected


def find_nearest_subset(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the count per length, at most ``counts``, whose total is nearest to ``budget``. Ties go to the lower total.

    The DP table stores the item that first reached each sum, which is enough to reconstruct a subset.
    """
    items = rng.permutation(
        np.array(list(_binary_split_counts(lengths, counts)), np.int64).reshape(-1, 2)
    )
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    reached_by = np.zeros(len(reachable), np.int32)
    for item_id, (index, n_docs) in enumerate(items):
        if reachable[budget]:
            break
        weight = lengths[index] * n_docs
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums] = True
        reached_by[new_sums] = item_id

    sums = np.flatnonzero(reachable)
    remaining = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros_like(counts)
    while remaining:
        index, n_docs = items[reached_by[remaining]]
        selected[index] += n_docs
        remaining -= lengths[index] * n_docs
    return selected


def _binary_split_counts(
    lengths: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Split each length's count into items of 1, 2, 4, ... and a remainder, which can sum to any number up to it."""
    for index in np.flatnonzero(lengths):
        remaining, power_of_two = int(counts[index]), 1
        while remaining:
            yield index, (n_docs := min(power_of_two, remaining))
            remaining = remaining - n_docs
            power_of_two = 2 * power_of_two
