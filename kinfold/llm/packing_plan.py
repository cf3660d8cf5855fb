"""Choose packing patterns and their repeat counts from a histogram of chunk lengths.

The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
Runtime, memory and plan size are bounded by the capacity, regardless of the number of documents.
"""

import bisect
import dataclasses
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

from kinfold.llm import arrays

# A pattern has up to three chunks of any length, or one chunk plus up to this many of equal length.
MAX_EQUAL_PIECES = 7
FIT_SWEEPS = 12
GRADIENT_STEPS = 60


class Recipe(NamedTuple):
    """A layout of (length, chunk count) pairs, used for `repeats` sequences."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


@dataclasses.dataclass(frozen=True)
class Patterns:
    """A sparse matrix: pattern j has `times[i, j]` chunks of `lengths[i, j]` in each of 3 slots."""

    lengths: np.ndarray
    times: np.ndarray

    def __getitem__(self, index: slice | np.ndarray) -> "Patterns":
        return Patterns(self.lengths[:, index], self.times[:, index])

    def demand(self, repeats: np.ndarray, n_bins: int) -> np.ndarray:
        """Return the histogram of chunk lengths required by the given repeat counts."""
        return np.bincount(self.lengths.ravel(), (self.times * repeats).ravel(), n_bins)

    def total(self, values_by_length: np.ndarray) -> np.ndarray:
        """Sum a per-length value over the chunks of each pattern."""
        return (values_by_length[self.lengths] * self.times).sum(axis=0)


def plan_sequences(histogram: np.ndarray) -> tuple[list[Recipe], list[Recipe]]:
    """Return the fitted and residual recipes, which together cover the histogram exactly.

    `histogram[n]` is the number of chunks of length n, up to the capacity. Index 0 is unused.
    """
    patterns = enumerate_patterns(histogram)
    fitted, residual = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return fitted, best_fit_decreasing(residual)


def enumerate_patterns(histogram: np.ndarray) -> Patterns:
    """List all patterns of available lengths that fill a sequence exactly, sorted by last slot."""
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram).astype(np.int16)
    slot_sizes = np.insert(lengths, 0, 0)
    pattern_blocks = []

    def add_patterns(count: int, first: np.ndarray, second: np.ndarray) -> None:
        last = capacity - count * first - second
        rows = np.array(np.broadcast_arrays(count, first, second, last), np.int16)
        pattern_blocks.append(rows[:, histogram[last] > 0])

    for shortest in slot_sizes[slot_sizes <= capacity // 3]:
        add_patterns(
            1,
            shortest,
            slot_sizes[
                (slot_sizes >= shortest) & (slot_sizes <= (capacity - shortest) // 2)
            ],
        )
    for count in range(3, MAX_EQUAL_PIECES + 1):
        is_feasible = (histogram[lengths] >= count) & (
            lengths <= (capacity - 1) // count
        )
        add_patterns(count, lengths[is_feasible], np.int16(0))

    rows = np.concatenate(pattern_blocks, axis=1)
    rows = rows[:, np.argsort(rows[-1], kind="stable")]
    slot_counts = (rows[1:] > 0).astype(np.int8)
    slot_counts[0] *= rows[0]
    return Patterns(rows[1:], slot_counts)


def fit_repeats(patterns: Patterns, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram using non-negative least squares.

    Errors are weighted by length, since leftover short chunks are easy to pack. Each sweep
    activates the pattern with the steepest gradient for each length, then refits the active set.
    This keeps the solution sparse, so rounding the counts loses little.
    """
    weights = (np.arange(len(histogram)) / len(histogram)) ** 2
    repeats = np.zeros(patterns.lengths.shape[1])
    starts = arrays.find_run_starts(patterns.lengths[-1])
    groups = [slice(*bounds) for bounds in zip(starts, [*starts[1:], len(repeats)])]
    curvature = (weights[patterns.lengths] * patterns.times**2).sum(axis=0)
    residual = weights * histogram
    for _ in range(FIT_SWEEPS):
        for group in reversed(groups):
            neg_gradient = patterns[group].total(residual)
            best = group.start + neg_gradient.argmax()
            step = neg_gradient.max() / curvature[best]
            if step > 0:
                repeats[best] += step
                lengths = patterns.lengths[:, best]
                np.add.at(
                    residual,
                    lengths,
                    -step * patterns.times[:, best] * weights[lengths],
                )
        active = np.flatnonzero(repeats)
        repeats[active] = _run_gradient_descent(
            patterns[active], repeats[active], histogram, weights
        )
        residual = weights * (
            histogram - patterns[active].demand(repeats[active], len(histogram))
        )
    return repeats


def _run_gradient_descent(
    patterns: Patterns, repeats: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run projected gradient descent with momentum, limiting step sizes by pattern overlap."""
    n_bins = len(histogram)
    curvature_bound = patterns.total(
        weights * patterns.demand(np.ones(len(repeats)), n_bins)
    )
    lookahead = repeats
    for step in range(GRADIENT_STEPS):
        neg_gradient = patterns.total(
            weights * (histogram - patterns.demand(lookahead, n_bins))
        )
        updated = np.maximum(lookahead + neg_gradient / curvature_bound, 0)
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats


def round_repeats(
    patterns: Patterns, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Recipe], np.ndarray]:
    """Round repeat counts, capping them at what the available chunks allow.

    Returns the recipes and the residual histogram. Patterns with long chunks are allocated first.
    """
    remaining, recipes = histogram.copy(), []
    for index in np.flatnonzero(repeats > 0.5)[::-1]:
        contents = Counter(
            np.repeat(patterns.lengths[:, index], patterns.times[:, index]).tolist()
        )
        max_repeats = min(
            remaining[length] // n_chunks for length, n_chunks in contents.items()
        )
        if count := int(min(round(repeats[index]), max_repeats)):
            recipes.append(Recipe(tuple(contents.items()), count))
            remaining[list(contents)] -= count * np.array(list(contents.values()))
    return recipes, remaining


def best_fit_decreasing(histogram: np.ndarray) -> list[Recipe]:
    """Run best-fit decreasing bin packing on a histogram, filling identical sequences in bulk."""
    capacity = len(histogram) - 1
    recipes_by_space: dict[int, list[Recipe]] = defaultdict(list)
    free_spaces: list[int] = (
        []
    )  # Remaining capacity of each recipe, in ascending order.

    def add_recipe(space: int, recipe: Recipe) -> None:
        if recipe.contents and recipe.repeats:
            recipes_by_space[space].append(recipe)
            bisect.insort(free_spaces, space)

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            if (index := bisect.bisect_left(free_spaces, length)) < len(free_spaces):
                space = free_spaces.pop(index)
                contents, available = recipes_by_space[space].pop()
            else:
                space, contents, available = capacity, (), remaining
            n_chunks = min(space // length, remaining)
            filled = min(available, remaining // n_chunks)
            add_recipe(space, Recipe(contents, available - filled))
            add_recipe(
                space - n_chunks * length,
                Recipe((*contents, (length, n_chunks)), filled),
            )
            remaining -= filled * n_chunks
    return [
        recipe
        for space in sorted(recipes_by_space)
        for recipe in recipes_by_space[space]
    ]
