"""Sequence packing plans built from the histogram of piece lengths (after Krell et al., 2021).

Planning cost and plan size depend on the sequence length, not on the corpus size.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

from cinelake.llm.packing.nnls import solve_repeats


class Layout(NamedTuple):
    """A packing pattern for `repeats` sequences, each with `pieces[length]` pieces per length."""

    pieces: Counter
    repeats: int


class Slot(NamedTuple):
    """The placement of pieces of one `length` with ranks in [`first_rank`, `end_rank`)."""

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_layouts(histogram: Mapping[int, int], window: int) -> list[Layout]:
    """Plan layouts of at most `window` tokens that together cover `histogram` exactly."""
    counts = np.zeros(window + 1)
    counts[list(histogram)] = list(histogram.values())
    combinations = exact_fit_combinations(counts > 0)
    repeats = np.rint(solve_repeats(combinations, counts))
    remaining, layouts = Counter(histogram), []
    for index in sorted(np.flatnonzero(repeats), key=lambda i: -repeats[i]):
        pieces = Counter(int(length) for length in combinations[index] if length)
        layouts.append(_allocate_layout(remaining, pieces, int(repeats[index])))
    while remaining := +remaining:
        layouts.append(
            _allocate_layout(
                remaining, _fill_greedily(remaining, window), remaining.total()
            )
        )
    return [layout for layout in layouts if layout.repeats]


def exact_fit_combinations(length_mask: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three available lengths that exactly fill the window.

    The window size is the last index of `length_mask`.
    """
    window = len(length_mask) - 1
    usable = np.append(True, length_mask[1:])
    shortest, middle = np.mgrid[: window // 3 + 1, : window // 2 + 1].reshape(2, -1)
    longest = window - shortest - middle
    ordered = np.stack([longest, middle, shortest], 1)[
        (shortest <= middle) & (middle <= longest)
    ]
    return ordered[usable[ordered].all(axis=1)]


def assign_slots(layouts: Iterable[Layout]) -> Iterator[Slot]:
    """Number the sequences from 0 and assign them rank ranges for each piece length."""
    ranks, sequence_id = Counter(), 0
    for pieces, repeats in layouts:
        offset = 0
        for length, count in pieces.items():
            first_rank = ranks[length]
            ranks[length] += count * repeats
            yield Slot(length, first_rank, ranks[length], count, sequence_id, offset)
            offset += count * length
        sequence_id += repeats


def _allocate_layout(remaining: Counter, pieces: Counter, max_repeats: int) -> Layout:
    """Allocate `pieces` up to `max_repeats` times, limited by and deducted from `remaining`."""
    repeats = min(
        max_repeats, *(remaining[length] // count for length, count in pieces.items())
    )
    remaining.subtract({length: count * repeats for length, count in pieces.items()})
    return Layout(pieces, repeats)


def _fill_greedily(remaining: Counter, capacity: int) -> Counter:
    """Fill one sequence with the longest remaining pieces that fit."""
    lengths, pieces = sorted(remaining), Counter()
    while num_fitting := bisect_right(lengths, capacity):
        length = lengths.pop(num_fitting - 1)
        pieces[length] = min(remaining[length], capacity // length)
        capacity -= pieces[length] * length
    return pieces
