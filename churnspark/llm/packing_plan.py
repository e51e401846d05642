"""Histogram-based sequence packing (based on Krell et al., 2021).

A pattern is a combination of one to three lengths that fills a sequence exactly. Pattern repeat counts are fitted
to the histogram by non-negative least squares, then rounded. Remaining chunks are packed with best-fit decreasing.
All steps operate on counts, so the cost depends on the sequence length rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_NUM_SWEEPS = 30
# Try rounding repeat counts to nearest, floor and floor minus one, and keep the plan with the fewest sequences.
# In a sparse histogram, a pattern used only once can consume the short chunks needed to pair with a long one.
_ROUNDING_OFFSETS = (0.5, 0.0, -1.0)

PackingPattern = tuple[int, ...]
# The (length, chunk count) pairs for one sequence.
SequenceContent = tuple[tuple[int, int], ...]


class SlotRange(NamedTuple):
    """Maps chunks of ``length``, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Return slot ranges that map every chunk to a sequence by its length and its rank within that length."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    repeat_counts = fit_repeat_counts(counts)

    def build_plan(rounding_offset: float) -> list[tuple[SequenceContent, int]]:
        rounded, remaining = round_repeat_counts(repeat_counts, counts, rounding_offset)
        pattern_groups = [
            (tuple(Counter(pattern).items()), count)
            for pattern, count in sorted(rounded.items())
        ]
        return pattern_groups + pack_best_fit(remaining, capacity)

    best_plan = min(
        map(build_plan, _ROUNDING_OFFSETS),
        key=lambda plan: sum(count for _, count in plan),
    )

    slots, next_rank, n_sequences = [], Counter(), 0
    for content, count in best_plan:
        for length, per_sequence in content:
            end_rank = next_rank[length] + count * per_sequence
            slots.append(
                SlotRange(
                    length, next_rank[length], end_rank, n_sequences, per_sequence
                )
            )
            next_rank[length] = end_rank
        n_sequences += count
    return slots


def enumerate_patterns(counts: np.ndarray) -> list[np.ndarray]:
    """Return all patterns of observed lengths, as one three-row array per longest length. 0 marks an unused slot."""
    capacity = len(counts) - 1
    is_available = np.concatenate([[True], counts[1:] > 0])
    families = []
    for longest in np.flatnonzero(counts)[::-1]:
        remaining = capacity - longest
        second = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        second = second[is_available[second] & is_available[remaining - second]]
        if len(second):
            families.append(
                np.stack([np.full_like(second, longest), second, remaining - second])
            )
    return families


def fit_repeat_counts(counts: np.ndarray) -> dict[PackingPattern, float]:
    """Fit pattern repeat counts to ``counts`` by non-negative least squares.

    Uses coordinate descent with a working set. Each sweep adds the pattern with the steepest gradient from each
    family (patterns with the same longest length), then updates all active patterns. The solution is sparse, so
    rounding error is small.
    """
    families = enumerate_patterns(counts)
    repeat_counts = {}
    residual = counts.astype(float)

    def update_coordinate(pattern: PackingPattern) -> None:
        previous = repeat_counts.pop(pattern, 0.0)
        step = max(
            sum(map(residual.item, pattern)) / sum(map(pattern.count, pattern)),
            -previous,
        )
        for length in pattern:
            residual[length] -= step
        if previous + step > 0:
            repeat_counts[pattern] = previous + step

    for _ in range(_NUM_SWEEPS):
        for family in families:
            update_coordinate(
                tuple(
                    filter(
                        None, family[:, residual[family].sum(axis=0).argmax()].tolist()
                    )
                )
            )
        for pattern in list(repeat_counts):
            update_coordinate(pattern)
    return repeat_counts


def round_repeat_counts(
    repeat_counts: Mapping[PackingPattern, float],
    counts: np.ndarray,
    rounding_offset: float,
) -> tuple[Counter[PackingPattern], dict[int, int]]:
    """Return integer repeat counts capped by the available chunks, and a histogram of the remaining chunks.

    ``rounding_offset`` is added to each count before truncation. Counts are rounded up only after every pattern has
    its rounded-down allocation. Patterns with long chunks go first, because those are the hardest to pack later.
    """
    remaining, rounded = counts.tolist(), Counter()
    for offset in (min(rounding_offset, 0.0), rounding_offset):
        for pattern in sorted(repeat_counts, reverse=True):
            max_repeats = min(
                remaining[length] // pattern.count(length) for length in pattern
            )
            increment = min(
                max(int(repeat_counts[pattern] + offset), 0) - rounded[pattern],
                max_repeats,
            )
            rounded[pattern] += increment
            for length in pattern:
                remaining[length] -= increment
    return +rounded, {length: count for length, count in enumerate(remaining) if count}


def pack_best_fit(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[SequenceContent, int]]:
    """Pack chunks with best-fit decreasing and return (sequence content, sequence count) pairs."""
    groups: dict[int, list[tuple[SequenceContent, int]]] = defaultdict(list)
    groups[capacity].append(((), sum(histogram.values())))
    free_spaces = [capacity]

    def add_group(free_space: int, content: SequenceContent, count: int) -> None:
        if count:
            if not groups[free_space]:
                insort(free_spaces, free_space)
            groups[free_space].append((content, count))

    for length, n_chunks in sorted(histogram.items(), reverse=True):
        while n_chunks:
            free_space = free_spaces[bisect_left(free_spaces, length)]
            content, count = groups[free_space].pop()
            if not groups[free_space]:
                free_spaces.remove(free_space)
            per_sequence = min(free_space // length, n_chunks)
            n_filled = min(count, n_chunks // per_sequence)
            add_group(free_space, content, count - n_filled)
            add_group(
                free_space - per_sequence * length,
                (*content, (length, per_sequence)),
                n_filled,
            )
            n_chunks -= n_filled * per_sequence
    return [
        group
        for free_space in free_spaces
        if free_space < capacity
        for group in groups[free_space]
    ]
