"""Histogram-based bin packing with linear grouping (Fernandez de la Vega and Lueker, 1981).

Sequences with the same layout are processed together, so planning time and plan size depend on
the capacity and the number of groups, not on the number of chunks.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from linestate.llm.arrays import changes, lengths_to_offsets

_TOLERANCE = 1e-7
_OPTIMALITY_GAP = 1e-4
_PRICING_ROUNDS = 200


class Layout(NamedTuple):
    """A pattern of (length, copies) ``slots`` and the number of ``sequences`` that use it."""

    sequences: int
    slots: tuple[tuple[int, int], ...]

    def used(self) -> int:
        return sum(length * copies for length, copies in self.slots)


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    min_size = int(sizes.min())
    for block_start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(
            block_start, min(block_start + min_size, capacity - min_size + 1)
        )
        remaining = capacities[:, None] - sizes
        values = np.where(
            remaining >= 0, best_value[np.maximum(remaining, 0)] + dual_prices, 0
        )
        best_value[capacities] = np.maximum(values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes), dtype=np.int64)
    capacities = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[capacities] >= 0)):
        items = last_item[capacities[unfilled]]
        configurations[unfilled, items] += 1
        capacities[unfilled] -= sizes[items]
    return configurations


def optimise_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (rows of copies per size) and their fractional usage counts.

    Solves the configuration LP using the simplex method with column generation (Gilmore and
    Gomory, 1961), stopping once a lower bound shows that the optimality gap is negligible.
    Every iteration meets the demand exactly, so the result is feasible even if stopped early.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / basis.diagonal())
    usage = demand / basis.diagonal()
    lower_bound = (sizes * demand).sum() / capacity
    for _ in range(_PRICING_ROUNDS):
        dual_prices = basis_inv.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        candidate_idx, size_idx = candidates.nonzero()
        copies = candidates[candidate_idx, size_idx]
        gains = np.bincount(candidate_idx, copies * dual_prices[size_idx]) - 1
        lower_bound = max(lower_bound, usage.sum() / (1 + gains.max()))
        if usage.sum() <= lower_bound * (1 + _OPTIMALITY_GAP) + 0.5:
            break
        min_gain = gains.max() / 10
        for _ in sizes:
            entering = candidates[gains.argmax()]
            direction = (basis_inv[:, entering > 0] * entering[entering > 0]).sum(
                axis=1
            )
            eligible = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible[
                ((usage[eligible] + _TOLERANCE) / direction[eligible]).argmin()
            ]
            step = usage[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            usage = np.maximum(usage - step * direction, 0)
            basis_inv -= np.outer(direction, pivot_row)
            basis[leaving], usage[leaving], basis_inv[leaving] = (
                entering,
                step,
                pivot_row,
            )
            gains -= gains.max() * np.bincount(
                candidate_idx, copies * pivot_row[size_idx]
            )
            if gains.max() < min_gain:
                break
    return basis, usage


def _pack_large_chunks(
    counts: np.ndarray, capacity: int, num_groups: int
) -> Iterator[Layout]:
    """Round lengths up within groups, solve the LP, and yield layouts with the actual lengths.

    Chunks are ranked by descending length and split into equal-count groups, each rounded up to
    its maximum length. Fractional usage counts are rounded down, leaving a few chunks unassigned.
    """
    lengths = np.flatnonzero(counts)[::-1]
    first_ranks = lengths_to_offsets(counts[lengths])
    if not (num_chunks := first_ranks[-1]):
        return

    def get_lengths(ranks: np.ndarray) -> np.ndarray:
        return lengths[np.searchsorted(first_ranks, ranks, side="right") - 1]

    group_starts = np.arange(0, num_chunks, -(-num_chunks // num_groups))
    next_rank = group_starts[changes(get_lengths(group_starts))]
    group_ends = np.append(next_rank[1:], num_chunks)
    solution = optimise_configurations(
        get_lengths(next_rank), group_ends - next_rank, capacity
    )
    for copies, usage in zip(*solution):
        group_idx = np.flatnonzero(copies)
        num_sequences = min(
            int(usage + _TOLERANCE),
            *((group_ends - next_rank)[group_idx] // copies[group_idx]),
        )
        slot_ranks = np.concatenate(
            [next_rank[i] + num_sequences * np.arange(copies[i]) for i in group_idx]
        )
        next_rank += num_sequences * copies
        bounds = np.unique(np.clip(first_ranks[:, None] - slot_ranks, 0, num_sequences))
        for start, end in zip(bounds, bounds[1:]):
            slots = tuple(
                (length, 1) for length in get_lengths(slot_ranks + start).tolist()
            )
            yield Layout(int(end - start), slots)


def _pack_best_fit(
    layouts: list[Layout], counts: np.ndarray, capacity: int
) -> list[Layout]:
    """Add chunks to ``layouts`` using best-fit decreasing, opening new sequences as needed."""
    layouts_by_space: dict[int, list[Layout]] = defaultdict(list)
    has_layout = np.zeros(capacity + 1, bool)

    def add_layout(layout: Layout) -> None:
        if layout.sequences and layout.slots:
            free_space = capacity - layout.used()
            layouts_by_space[free_space].append(layout)
            has_layout[free_space] = True

    for layout in layouts:
        add_layout(layout)
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space = length + int(has_layout[length:].argmax())
            if has_layout[free_space]:
                num_sequences, slots = layouts_by_space[free_space].pop()
                has_layout[free_space] = bool(layouts_by_space[free_space])
            else:
                free_space, num_sequences, slots = capacity, remaining, ()
            copies = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // copies)
            add_layout(Layout(num_filled, (*slots, (length, copies))))
            add_layout(Layout(num_sequences - num_filled, slots))
            remaining -= num_filled * copies
    return [
        layout
        for free_space in sorted(layouts_by_space)
        for layout in layouts_by_space[free_space]
    ]


def plan_layouts(
    counts: np.ndarray, num_groups: int, small_chunk_ratio: float
) -> list[Layout]:
    """Plan the packing of ``counts[n]`` chunks of length n into ``len(counts) - 1`` token sequences.

    Chunks no longer than ``small_chunk_ratio`` of the capacity, and chunks that fill an entire
    sequence, skip the LP and are placed by best fit.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    is_large = (lengths > small_chunk_ratio * capacity) & (lengths < capacity)
    layouts = list(_pack_large_chunks(counts * is_large, capacity, num_groups))
    remaining = counts.copy()
    for layout in layouts:
        for length, copies in layout.slots:
            remaining[length] -= layout.sequences * copies
    return _pack_best_fit(layouts, remaining, capacity)


class Placement:
    """Lookup from a chunk's zero-based global rank by length to its sequence ID and offset."""

    def __init__(self, layouts: list[Layout]):
        slots, first_sequence_id = [], 0
        for layout in layouts:
            offset = 0
            for length, copies in layout.slots:
                slots.append(
                    (length, copies, layout.sequences, first_sequence_id, offset)
                )
                offset += length * copies
            first_sequence_id += layout.sequences
        self._slots = np.array(sorted(slots), np.int64).reshape(-1, 5)
        self._first_ranks = lengths_to_offsets(self._slots[:, 1] * self._slots[:, 2])

    def locate(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence ID and token offset for each chunk rank."""
        slot_idx = np.searchsorted(self._first_ranks, ranks, side="right") - 1
        length, copies, _, first_sequence_id, offset = self._slots[slot_idx].T
        sequence_idx, copy_idx = np.divmod(ranks - self._first_ranks[slot_idx], copies)
        return first_sequence_id + sequence_idx, offset + copy_idx * length
