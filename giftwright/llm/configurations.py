"""Bin packing on a length histogram using the configuration linear program (LP).

A *configuration* gives the number of pieces of each size class in a sequence. The LP finds a
fractional combination of configurations that covers every class with the fewest sequences (Gilmore
and Gomory, 1961). It is solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995) and
rounded. Remaining pieces are packed by exact fit or best fit, whichever needs fewer sequences.
Runtime depends on the number of distinct lengths, which is bounded by the capacity, rather than on
the number of pieces.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Lengths are bucketed into this many equal-width classes if there are more distinct lengths.
SIZE_CLASSES = 64
# Pieces up to this fraction of the capacity fill gaps well, so they are excluded from the LP.
FILLER_FRACTION = 1 / 6
# Maximum fraction of any class's demand covered by one solver step.
STEP_SIZE = 0.1
# Decrease in the natural log of a class's price each time its demand is covered.
LEARNING_RATE = 0.25
# Number of times each class is covered during price warm-up, then while recording the solution.
WARMUP_COVERS = 1
RECORDED_COVERS = 2


class Layout(NamedTuple):
    """A packing pattern of ordered ``(length, copies)`` pairs, shared by ``count`` sequences."""

    pieces: tuple[tuple[int, int], ...]
    count: int

    @property
    def tokens(self) -> int:
        """Number of tokens per sequence."""
        return sum(length * copies for length, copies in self.pieces)


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack exactly the pieces in ``histogram``, approximately minimizing the sequence count."""
    remaining = Counter(histogram)
    size_classes = _group_by_size_class(
        [n for n in sorted(remaining) if n > capacity * FILLER_FRACTION], capacity
    )
    class_lengths = list(size_classes.values())
    demand = [sum(remaining[length] for length in lengths) for lengths in class_lengths]
    solution = solve_configuration_program(list(size_classes), demand, capacity)

    layouts = []
    for configuration in sorted(
        solution, key=lambda c: np.dot(c, list(size_classes)), reverse=True
    ):
        slots = [
            class_lengths[class_idx]
            for class_idx, n in enumerate(configuration)
            for _ in range(n)
        ]
        layouts += _allocate_layouts(
            slots[::-1], round(solution[configuration]), remaining
        )
    partial_layouts = [_opened(layout, remaining, capacity) for layout in layouts]
    packings = (
        pack(partial_layouts, remaining, capacity) for pack in (exact_fit, best_fit)
    )
    return min(packings, key=lambda packing: sum(layout.count for layout in packing))


def solve_configuration_program(
    sizes: Sequence[int], demand: Sequence[int], capacity: int
) -> dict[tuple[int, ...], float]:
    """Return the fractional number of sequences per configuration needed to cover the demand.

    Each class has a dual price. Each step adds a small amount of the highest-value configuration
    and scales down its classes' prices, which prioritizes under-covered classes. Over-covered
    classes are masked so a rare class cannot keep the steps small; this bounds the iteration count.
    """
    if not sizes:
        return {}
    knapsack = _KnapsackSolver(sizes, demand, capacity)
    prices = np.divide(sizes, capacity)
    for target_coverage in (WARMUP_COVERS, RECORDED_COVERS):
        solution: dict[tuple[int, ...], float] = defaultdict(float)
        coverage = np.zeros(len(sizes))
        while coverage.min() < target_coverage:
            configuration = knapsack.most_valuable(
                prices * (coverage < target_coverage + 1)
            )
            demand_fractions = np.divide(configuration, demand)
            num_sequences = STEP_SIZE / demand_fractions.max()
            solution[configuration] += num_sequences
            coverage += num_sequences * demand_fractions
            prices *= np.exp(-LEARNING_RATE * num_sequences * demand_fractions)
            prices /= prices.max()
    return {
        configuration: count / coverage.min()
        for configuration, count in solution.items()
    }


def best_fit(
    layouts: Sequence[Layout], left: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack the remaining pieces by best-fit decreasing, opening new sequences as needed."""
    by_slack = sorted((capacity - layout.tokens, layout) for layout in layouts)
    for length, pending in sorted(left.items(), reverse=True):
        while pending:
            idx = bisect_left(by_slack, (length,))
            slack, layout = (
                by_slack.pop(idx)
                if idx < len(by_slack)
                else (capacity, Layout((), pending))
            )
            copies = min(slack // length, pending)
            count = min(layout.count, pending // copies)
            extended = Layout((*layout.pieces, (length, copies)), count)
            insort(by_slack, (slack - copies * length, extended))
            if layout.pieces and count < layout.count:
                insort(by_slack, (slack, Layout(layout.pieces, layout.count - count)))
            pending -= copies * count
    return [layout for _, layout in by_slack]


def exact_fit(
    layouts: Sequence[Layout], left: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Fill sequences, fullest first, exactly to capacity with one or two pieces where possible.

    Best fit leaves gaps that only very short pieces can fill, and those are rare in corpora. Each
    new sequence starts with the longest remaining piece.
    """
    remaining = np.array(
        [left.get(length, 0) for length in range(capacity + 1)], np.int64
    )
    open_layouts = sorted(layouts, key=lambda layout: layout.tokens)
    closed_layouts = []
    while open_layouts or remaining.any():
        layout = (
            open_layouts.pop() if open_layouts else Layout((), int(remaining.sum()))
        )
        slack = capacity - layout.tokens
        fill = (
            layout.pieces and _find_exact_fill(remaining, slack)
        ) or _find_greedy_fill(remaining, slack)
        if not fill:
            closed_layouts.append(layout)
            continue
        count = min(
            layout.count, *(int(remaining[n]) // copies for n, copies in fill.items())
        )
        remaining[list(fill)] -= [copies * count for copies in fill.values()]
        if layout.pieces and count < layout.count:
            open_layouts.append(Layout(layout.pieces, layout.count - count))
        open_layouts.append(Layout((*layout.pieces, *fill.items()), count))
    return closed_layouts


def _find_exact_fill(remaining: np.ndarray, slack: int) -> Mapping[int, int]:
    """Find one piece that fills ``slack``, or else the most balanced pair, to save short pieces."""
    if remaining[slack]:
        return {slack: 1}
    lengths = np.arange(slack // 2 + 1)
    candidates = np.flatnonzero(
        (remaining[lengths] > 0) & (remaining[slack - lengths] > (2 * lengths == slack))
    )
    return (
        Counter([int(candidates[-1]), slack - int(candidates[-1])])
        if len(candidates)
        else {}
    )


def _find_greedy_fill(remaining: np.ndarray, slack: int) -> Mapping[int, int]:
    """Select copies of the longest piece that fits, stopping one short to allow an exact fit."""
    candidates = np.flatnonzero(remaining[: slack + 1])
    if not len(candidates):
        return {}
    length = int(candidates[-1])
    return {length: min(int(remaining[length]), max(slack // length - 1, 1))}


class _KnapsackSolver:
    """Bounded knapsack solver for the pricing step, reduced to 0/1 knapsack by binary splitting."""

    def __init__(
        self, sizes: Sequence[int], demand: Sequence[int], capacity: int
    ) -> None:
        size_gcd = math.gcd(*sizes)
        self._room = capacity // size_gcd
        self._bundles = []
        for class_idx, size in enumerate(sizes):
            available = min(demand[class_idx], capacity // size)
            copies = 1
            while available:
                self._bundles.append((class_idx, copies, copies * size // size_gcd))
                available -= copies
                copies = min(2 * copies, available)

    def most_valuable(self, prices: np.ndarray) -> tuple[int, ...]:
        best_values = np.zeros(self._room + 1)
        take_masks = []
        for class_idx, copies, size in self._bundles:
            candidate_values = best_values[:-size] + copies * prices[class_idx]
            take_masks.append(candidate_values > best_values[size:])
            np.maximum(best_values[size:], candidate_values, out=best_values[size:])
        configuration = [0] * len(prices)
        slack = self._room
        for (class_idx, copies, size), take_mask in zip(
            self._bundles[::-1], take_masks[::-1]
        ):
            if slack >= size and take_mask[slack - size]:
                configuration[class_idx] += copies
                slack -= size
        return tuple(configuration)


def _group_by_size_class(lengths: Sequence[int], capacity: int) -> dict[int, list[int]]:
    """Group ascending lengths by their representative size in the LP."""
    width = capacity // SIZE_CLASSES if len(lengths) > SIZE_CLASSES else 1
    size_classes = defaultdict(list)
    for length in lengths:
        size_classes[min(round(length / width), capacity // width) * width].append(
            length
        )
    return size_classes


def _allocate_layouts(
    slots: Sequence[list[int]], count: int, left: Counter[int]
) -> Iterator[Layout]:
    """Allocate up to ``count`` sequences, giving each slot its class's longest remaining piece."""
    while count:
        selected: Counter[int] = Counter()
        for lengths in slots:
            length = next((n for n in reversed(lengths) if left[n] > selected[n]), None)
            if length is None:
                return
            selected[length] += 1
        num_sequences = min(
            count, *(left[length] // copies for length, copies in selected.items())
        )
        left.subtract(
            {length: copies * num_sequences for length, copies in selected.items()}
        )
        count -= num_sequences
        yield Layout(tuple(selected.items()), num_sequences)


def _opened(layout: Layout, left: Counter[int], capacity: int) -> Layout:
    """Move the shortest piece of an inexact layout back to ``left`` so a better fit can be found.

    That piece is longer than the total size-class rounding error, so the other pieces always fit.
    """
    *longer_pieces, (length, copies) = layout.pieces
    if layout.tokens in (capacity, length):
        return layout
    left[length] += layout.count
    return Layout(
        (*longer_pieces, *[(length, copies - 1)] * (copies > 1)), layout.count
    )
