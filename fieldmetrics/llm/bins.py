"""Bin packing within one partition: best-fit decreasing, and lower bounds to measure its optimality gap."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

# The lower bound evaluates step functions with 1 to this many steps.
_MAX_STEPS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and offset in that bin. Equal lengths keep their input order."""
    order = np.argsort(-lengths, kind="stable")
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    num_bins = 0
    assignments = []
    for length in lengths[order].tolist():
        best_fit_idx = bisect_left(residuals, length)
        if best_fit_idx == len(residuals):
            residual, bin_id = capacity, num_bins
            num_bins += 1
        else:
            residual = residuals[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_idx]
        assignments.append((bin_id, capacity - residual))
        if residual > length:
            if not bins_by_residual[residual - length]:
                insort(residuals, residual - length)
            bins_by_residual[residual - length].append(bin_id)
    result = np.empty((len(lengths), 2), np.int64)
    result[order] = np.reshape(assignments, (-1, 2))
    return result[:, 0].copy(), result[:, 1].copy()


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function rescales lengths so that any items that fit in a bin still fit, making
    the rescaled volume a lower bound. This returns the best bound from Fekete and Schepers' family
    ("New classes of fast lower bounds for bin packing problems", 2001). For each threshold, shorter
    items count as zero, items that leave a residual capacity below it count as a full bin, and the
    rest count by their length or a step function of it. Only integer arithmetic is used.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, max(capacity // 2, 1) + 1)
    max_medium_sizes = np.maximum(capacity - thresholds, thresholds - 1)
    full_bins = len(lengths) - counts.cumsum()[max_medium_sizes]

    def compute_bound(scaled_sizes: np.ndarray, scaled_capacity: int) -> int:
        cumulative_volume = (scaled_sizes * counts).cumsum()
        volume = cumulative_volume[max_medium_sizes] - cumulative_volume[thresholds - 1]
        return int((full_bins - (-volume // scaled_capacity)).max())

    best = compute_bound(sizes, capacity)
    for steps in range(1, _MAX_STEPS + 1):
        levels, remainders = np.divmod(sizes * (steps + 1), capacity)
        best = max(
            best,
            compute_bound(
                levels * np.where(remainders == 0, steps, steps + 1),
                steps * (steps + 1),
            ),
        )
    return best
