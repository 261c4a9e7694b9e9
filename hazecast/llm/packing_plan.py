"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) over a histogram of lengths.

Sequences with the same piece lengths are represented as one layout with a count. Plan size and planning
cost therefore depend on the capacity, not on the number of documents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np

# The LP solver stops once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 2e-4
_EPSILON = 1e-9
_PERTURBATION = 1e-8


@dataclass(frozen=True)
class Layout:
    """A group of ``count`` sequences, each with the same ordered ``(length, repeats)`` slots and ``free`` tokens left."""

    count: int
    free: int
    slots: tuple[tuple[int, int], ...] = ()

    def with_slot(self, count: int, length: int, repeats: int = 1) -> Layout:
        return Layout(
            count, self.free - length * repeats, (*self.slots, (length, repeats))
        )


def round_up_lengths(histogram: Mapping[int, int], n_groups: int) -> Counter[int]:
    """Split the lengths, longest first, into equal-size groups and round each up to its group's maximum."""
    group_size = math.ceil(sum(histogram.values()) / n_groups)
    rounded, remaining, group_max = Counter(), 0, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not remaining:
                remaining, group_max = group_size, length
            n_assigned = min(count, remaining)
            rounded[group_max] += n_assigned
            count = count - n_assigned
            remaining = remaining - n_assigned
    return rounded


def _find_best_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack and return one row per size: the highest-value configuration containing it."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(remaining >= 0, best_value[remaining] + prices, 0)
        best_value[capacities] = candidate_values.max(axis=1).clip(min=0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[capacities] >= 0)):
        items = last_item[capacities[active_rows]]
        configurations[active_rows, items] += 1
        capacities[active_rows] -= sizes[items]
    return configurations


def solve_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (rows of counts per size) and fractional bin counts that meet demand in the fewest bins.

    Runs the revised simplex method with column generation (Gilmore and Gomory, 1961) until the optimality gap
    is reached. Demands are slightly perturbed so that every pivot improves the objective, which prevents cycling.
    """
    exact_demand = demand
    demand = demand * (
        1 + np.random.default_rng(0).uniform(1, 2, len(sizes)) * _PERTURBATION
    )
    basis = np.diag(capacity // sizes).astype(np.float64)
    # Only update the inverse incrementally: OpenBLAS can deadlock on a full inversion after the process has forked.
    inverse = np.diag(1 / (capacity // sizes))
    while True:
        bin_counts = inverse @ demand
        prices = inverse.sum(axis=0)
        candidates = _find_best_configurations(sizes, prices, capacity)
        lower_bound = max(
            bin_counts.sum() / (candidates @ prices).max(), sizes @ demand / capacity
        )
        if bin_counts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        for _ in range(len(sizes)):
            values = candidates @ prices
            if values.max() <= 1 + _EPSILON:
                break
            entering = candidates[values.argmax()]
            direction = inverse @ entering
            blocking = np.flatnonzero(direction > math.sqrt(_EPSILON))
            leaving = blocking[
                (
                    np.maximum(bin_counts[blocking], _EPSILON) / direction[blocking]
                ).argmin()
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = bin_counts[leaving] / direction[leaving]
            direction[leaving] -= 1
            inverse -= np.outer(direction, pivot_row)
            bin_counts -= direction * step
            prices -= (values.max() - 1) * pivot_row
            basis[leaving] = entering
    return basis.astype(np.int64), inverse @ exact_demand


def _fill_slot(
    layout: Layout, max_length: int, unassigned: list[list[int]]
) -> Iterator[Layout]:
    """Give each sequence the longest piece up to ``max_length``, consuming the ascending ``[length, count]`` list."""
    needed = layout.count
    while needed and (index := bisect_left(unassigned, [max_length + 1])):
        length, count = unassigned[index - 1]
        n_assigned = min(count, needed)
        unassigned[index - 1 : index] = (
            [[length, count - n_assigned]] if n_assigned < count else []
        )
        needed -= n_assigned
        yield layout.with_slot(n_assigned, length)
    if needed:
        yield replace(layout, count=needed)


def _fill_configurations(
    sizes: np.ndarray,
    configurations: np.ndarray,
    bin_counts: np.ndarray,
    unassigned: list[list[int]],
    capacity: int,
) -> list[Layout]:
    """Round each configuration's bin count down and fill those bins with actual pieces, largest slots first.

    A slot may also use the space that length rounding left in its sequence. This consolidates slack into gaps
    that small pieces can fill, instead of wasting a few tokens per slot.
    """
    slots = [
        sorted(np.repeat(sizes, counts).tolist(), reverse=True)
        for counts in configurations
    ]
    layouts = []
    for slot_sizes, count in sorted(zip(slots, bin_counts.tolist()), reverse=True):
        partial_layouts, reserved = [
            Layout(max(math.floor(count + _EPSILON), 0), capacity)
        ], sum(slot_sizes)
        for size in slot_sizes:
            reserved -= size
            partial_layouts = [
                new
                for old in partial_layouts
                for new in _fill_slot(old, old.free - reserved, unassigned)
            ]
        layouts += [layout for layout in partial_layouts if layout.slots]
    return layouts


def best_fit_decreasing(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new one if none has space."""
    layouts = sorted(layouts, key=lambda layout: layout.free)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(layouts, length, key=lambda layout: layout.free)
            best_fit = (
                layouts.pop(index) if index < len(layouts) else Layout(count, capacity)
            )
            # After receiving a piece, a sequence remains the best fit until no more pieces of this length fit.
            repeats = min(best_fit.free // length, count)
            n_filled = min(best_fit.count, count // repeats)
            count -= n_filled * repeats
            insort(
                layouts,
                best_fit.with_slot(n_filled, length, repeats),
                key=lambda layout: layout.free,
            )
            if best_fit.slots and n_filled < best_fit.count:
                insort(
                    layouts,
                    replace(best_fit, count=best_fit.count - n_filled),
                    key=lambda layout: layout.free,
                )
    return layouts


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[Layout]:
    """Plan layouts holding exactly the pieces in ``histogram``, which maps lengths (up to the capacity) to counts.

    Lengths above ``small_fraction`` of the capacity are rounded up into at most ``n_groups`` groups. The integer
    part of the LP solution for those groups is filled with the actual lengths. Leftover and small pieces are
    then packed by best-fit decreasing.
    """
    large = {
        length: count
        for length, count in histogram.items()
        if small_fraction * capacity < length < capacity
    }
    remaining = {
        length: count for length, count in histogram.items() if length not in large
    }
    if not large:
        return best_fit_decreasing([], remaining, capacity)
    sizes, demand = np.array(list(round_up_lengths(large, n_groups).items())).T
    unassigned = sorted(map(list, large.items()))
    layouts = _fill_configurations(
        sizes,
        *solve_configurations(sizes, demand.astype(np.float64), capacity),
        unassigned,
        capacity,
    )
    return best_fit_decreasing(layouts, remaining | dict(unassigned), capacity)
