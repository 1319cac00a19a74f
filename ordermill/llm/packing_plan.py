"""Plan sequences with non-negative least squares histogram packing (Krell et al., 2021).

Runtime and plan size depend only on the context window, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Number of classes that lengths are rounded up into, and maximum pieces per combination.
LENGTH_CLASSES = 256
MAX_PACKING_DEPTH = 3


class Layout(NamedTuple):
    """A layout for ``repeats`` sequences: ``runs`` of (length, count) and free capacity ``room``."""

    room: int
    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_layouts(
    histogram: Mapping[int, int], window: int, max_depth: int = MAX_PACKING_DEPTH
) -> list[Layout]:
    """Return layouts with exactly one slot per piece in ``histogram``, a map of length to count.

    Enumerates all combinations of up to ``max_depth`` length classes that fill a window, then fits
    their repeat counts to the histogram and rounds them. Remaining pieces are packed with best-fit
    decreasing.
    """
    class_width = -(-window // LENGTH_CLASSES)
    n_classes = window // class_width
    lengths_by_class = [[] for _ in range(n_classes + 1)]
    for length in sorted(histogram):
        lengths_by_class[min(-(-length // class_width), n_classes)].append(length)
    class_counts = np.array(
        [sum(map(histogram.get, lengths)) for lengths in lengths_by_class], float
    )

    # Class 0 pads combinations with fewer pieces. Residuals are weighted by token length.
    combinations = np.array(
        [
            (*parts, *[0] * max_depth)[:max_depth]
            for parts in _integer_partitions(n_classes, max_depth)
        ]
    )
    repeats = np.rint(
        fit_repeats(combinations, class_counts, np.arange(n_classes + 1) / n_classes)
    )

    remaining, layouts = Counter(histogram), []
    for index in np.flatnonzero(repeats):
        candidate_lengths = [
            lengths_by_class[class_id] for class_id in combinations[index] if class_id
        ]
        layouts += _fill_combination(
            candidate_lengths, int(repeats[index]), remaining, window
        )
    return _pack_best_fit(layouts, remaining, window)


def fit_repeats(
    combinations: np.ndarray, class_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve for the counts x >= 0 that minimize ``|weights * (A x - class_counts)|``.

    Column j of A counts the occurrences of each class in row j of ``combinations``. The
    Lawson-Hanson active-set method selects no more combinations than there are classes, which keeps
    the rounding error small.
    """
    target = weights * class_counts
    tolerance = 1e-9 * max(target.max(), 1)
    active = np.empty(0, int)
    columns = np.empty((0, len(class_counts)))
    counts = np.empty(0)
    # Converges in a few iterations per class. The limit guards against cycling from rounding errors.
    for _ in range(20 * len(class_counts)):
        gains = (weights * (target - counts @ columns))[combinations].sum(axis=1)
        gains[active] = 0
        if gains[best := gains.argmax()] <= tolerance:
            break
        column = weights * np.bincount(combinations[best], minlength=len(class_counts))
        active = np.append(active, best)
        counts = np.append(counts, 0)
        columns = np.vstack([columns, column])
        while ((solution := _least_squares(columns, target)) < 0).any():
            # Step toward the solution until a count reaches zero, then drop that combination.
            negative_indices = np.flatnonzero(solution < 0)
            step_sizes = counts[negative_indices] / (
                counts[negative_indices] - solution[negative_indices]
            )
            counts = np.maximum(counts + step_sizes.min() * (solution - counts), 0)
            keep_mask = np.arange(len(active)) != negative_indices[step_sizes.argmin()]
            active = active[keep_mask]
            columns = columns[keep_mask]
            counts = counts[keep_mask]
        counts = solution
    return np.bincount(active, counts, len(combinations))


def _least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        columns @ columns.T + 1e-14 * np.eye(len(columns)), columns @ target
    )


def _integer_partitions(
    total: int, max_parts: int, max_value: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield all partitions of ``total`` into at most ``max_parts`` positive integers, largest first."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_value or total), -(-total // max_parts) - 1, -1):
        for rest in _integer_partitions(total - first, max_parts - 1, first):
            yield first, *rest


def _fill_combination(
    candidate_lengths: list[list[int]], repeats: int, remaining: Counter, window: int
) -> Iterator[Layout]:
    """Yield layouts for one combination, consuming each class's longest ``remaining`` pieces first.

    Stops when a class is exhausted, so overestimated repeat counts do not create underfilled sequences.
    """
    while repeats:
        piece_counts = Counter()
        for lengths in candidate_lengths:
            available = [
                length for length in lengths if remaining[length] > piece_counts[length]
            ]
            if not available:
                return
            piece_counts[available[-1]] += 1
        n_sequences = min(
            repeats,
            *(remaining[length] // count for length, count in piece_counts.items()),
        )
        remaining.subtract(
            {length: count * n_sequences for length, count in piece_counts.items()}
        )
        repeats -= n_sequences
        yield Layout(
            window - sum(piece_counts.elements()),
            tuple(piece_counts.items()),
            n_sequences,
        )


def _pack_best_fit(
    layouts: list[Layout], remaining: Counter, window: int
) -> list[Layout]:
    """Pack the remaining pieces with best-fit decreasing, batching sequences that share a layout."""
    layouts = sorted(layouts)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            index = bisect_left(layouts, length, key=lambda layout: layout.room)
            is_new = index == len(layouts)
            free_capacity, runs, repeats = (
                Layout(window, (), count) if is_new else layouts.pop(index)
            )
            per_sequence = min(free_capacity // length, count)
            n_sequences = min(repeats, count // per_sequence)
            count -= per_sequence * n_sequences
            insort(
                layouts,
                Layout(
                    free_capacity - per_sequence * length,
                    (*runs, (length, per_sequence)),
                    n_sequences,
                ),
            )
            if n_sequences < repeats and not is_new:
                insort(layouts, Layout(free_capacity, runs, repeats - n_sequences))
    return layouts
