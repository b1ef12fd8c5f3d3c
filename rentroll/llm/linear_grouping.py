"""Bin packing from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

Sequences with identical contents are planned together as one run, so time and memory depend on the
capacity and the number of groups rather than the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_PIVOTS_PER_SIZE = 40
_TOLERANCE = 1e-9


class Run(NamedTuple):
    """A set of sequences with the same remaining capacity (`room`) and contents, given as (length, count) pairs."""

    room: int
    sequences: int
    contents: tuple[tuple[int, int], ...] = ()

    def holding(
        self, length: int, items_per_sequence: int, num_sequences: int
    ) -> "Run":
        return Run(
            self.room - length * items_per_sequence,
            num_sequences,
            (*self.contents, (length, items_per_sequence)),
        )


def plan_packing(
    histogram: Mapping[int, int], capacity: int, num_groups: int
) -> list[Run]:
    """Pack `histogram[length]` items of each length from 1 to `capacity`.

    Large items (over a quarter of the capacity) are split into `num_groups` groups of equal cardinality
    and rounded up to their group's maximum length. The rounded sizes are packed by a linear program and
    then replaced with actual lengths. All remaining items are packed by best-fit decreasing.
    """
    large_counts = {
        length: count
        for length, count in histogram.items()
        if capacity < 4 * length < 4 * capacity
    }
    groups = build_equal_size_groups(large_counts, num_groups)
    demands = {
        size: sum(count for _, count in members) for size, members in groups.items()
    }
    runs = []
    for configuration, num_sequences in solve_configuration_lp(demands, capacity):
        config_runs = [Run(capacity, num_sequences)]
        for size in configuration:
            config_runs = [
                sub_run
                for run in config_runs
                for sub_run in _assign_group_members(run, groups[size])
            ]
        runs += [run for run in config_runs if run.contents]

    remaining_counts = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    for members in groups.values():
        for length, count in members:
            remaining_counts[length] += count
    return pack_best_fit_decreasing(runs, remaining_counts, capacity)


def build_equal_size_groups(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Return each group's (length, count) members, keyed by maximum length. Groups with the same key are merged."""
    cardinality = -(-sum(histogram.values()) // num_groups)
    groups: dict[int, deque[tuple[int, int]]] = {}
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                members = groups.setdefault(length, deque())
                free_slots = cardinality
            num_assigned = min(count, free_slots)
            members.append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return groups


def solve_configuration_lp(
    demands: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return the sequence count for each configuration of large sizes, rounded down from the fractional optimum.

    Uses the simplex method with column generation, starting from one size per sequence. At most three
    large sizes fit in a sequence, so pricing checks each pair with the best third size that still fits.
    """
    if not demands:
        return []
    sizes = np.array([0, *sorted(demands)])
    first, second = np.nonzero(np.triu(sizes[:, None] + sizes <= capacity))
    largest_third = (
        np.searchsorted(sizes, capacity - sizes[first] - sizes[second], "right") - 1
    )
    demand_vector = np.array([demands[size] for size in sizes[1:]], float)
    basis = np.eye(len(demand_vector), dtype=int)
    basis_inverse = np.eye(len(demand_vector))
    # Perturb the demands slightly, since equal demands cause degenerate pivots that stall the simplex method.
    solution = demand_vector * (
        1 + 1e-7 * np.random.default_rng(0).random(len(demand_vector))
    )

    for _ in range(_PIVOTS_PER_SIZE * len(demand_vector)):
        dual_prices = np.append(0, basis_inverse.sum(axis=0))
        column_values = (
            dual_prices[first]
            + dual_prices[second]
            + np.maximum.accumulate(dual_prices)[largest_third]
        )
        best = column_values.argmax()
        if column_values[best] <= 1 + _TOLERANCE:
            break
        size_indices = [
            first[best],
            second[best],
            dual_prices[: largest_third[best] + 1].argmax(),
        ]
        column = np.bincount(size_indices, minlength=len(sizes))[1:]
        direction = basis_inverse @ column
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            (solution[candidate_rows] / direction[candidate_rows]).argmin()
        ]
        step = solution[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        solution -= step * direction
        basis_inverse -= np.outer(direction, pivot_row)
        solution[leaving], basis_inverse[leaving], basis[leaving] = (
            step,
            pivot_row,
            column,
        )

    rounded_counts = np.floor(basis_inverse @ demand_vector + 1e-6)
    return [
        (np.repeat(sizes[1:], column).tolist(), int(count))
        for column, count in zip(basis, rounded_counts)
        if count > 0
    ]


def pack_best_fit_decreasing(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Place each item, longest first, in the fullest sequence that fits it, opening a new sequence if none does."""
    runs = sorted(runs)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_fit_idx = bisect_left(runs, (length,))
            is_new = best_fit_idx == len(runs)
            run = Run(capacity, count) if is_new else runs.pop(best_fit_idx)
            items_per_sequence = min(run.room // length, count)
            sequences_used = min(run.sequences, count // items_per_sequence)
            insort(runs, run.holding(length, items_per_sequence, sequences_used))
            if sequences_used < run.sequences and not is_new:
                insort(runs, run._replace(sequences=run.sequences - sequences_used))
            count -= items_per_sequence * sequences_used
    return runs


def _assign_group_members(run: Run, members: deque[tuple[int, int]]) -> list[Run]:
    """Assign one group member to each sequence in the run, splitting the run where the length changes."""
    sub_runs, num_remaining = [], run.sequences
    while num_remaining and members:
        length, count = members.popleft()
        num_assigned = min(count, num_remaining)
        if num_assigned < count:
            members.appendleft((length, count - num_assigned))
        sub_runs.append(run.holding(length, 1, num_assigned))
        num_remaining -= num_assigned
    return (
        [*sub_runs, run._replace(sequences=num_remaining)]
        if num_remaining
        else sub_runs
    )
