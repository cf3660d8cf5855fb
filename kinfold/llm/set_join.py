"""Exact set similarity join within a single task.

Implements both skipping techniques from Wang et al., "Leveraging Set Relations in Exact Set
Similarity Join" (2017). Index-level skipping splits posting lists into blocks by set size, sorted
by position, so a block scan stops at the first entry that fails the position filter. Answer-level
skipping derives a set's overlaps from those of a similar, already probed set, adjusting for the few
elements in which they differ.
"""

from collections.abc import Callable, Iterator

import numpy as np

from kinfold.llm import arrays


def prefix_length(size: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the prefix length that guarantees a shared element with every similar set."""
    return size * (100 - threshold_pct) // 100 + 1


class SetIndex:
    """Inverted index over sets concatenated in a flat array. A set's ID is its input position."""

    def __init__(
        self, elements: np.ndarray, sizes: np.ndarray, threshold_pct: int
    ) -> None:
        self.sizes = sizes.astype(np.int64)
        self.percent = threshold_pct
        self.bounds = arrays.offsets(sizes)
        set_ids = np.repeat(np.arange(len(sizes)), sizes)

        # Encode elements by frequency rank, rarest first, and sort each set by rank.
        _, element_ids, counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        by_frequency = np.argsort(counts, kind="stable")
        self.ranks = np.sort(
            set_ids * len(counts) + np.argsort(by_frequency)[element_ids]
        ) % len(counts)
        self.holders = set_ids[np.argsort(self.ranks)]
        self.holder_bounds = arrays.offsets(counts[by_frequency])

        positions = np.arange(len(elements)) - self.bounds[set_ids]
        entries = np.flatnonzero(
            positions < prefix_length(self.sizes, threshold_pct)[set_ids]
        )
        rank = self.ranks[entries]
        size = self.sizes[set_ids[entries]]
        position = positions[entries]
        order = np.lexsort((position, size, rank))
        self.block_starts = arrays.find_run_starts(rank[order], size[order])
        self.block_ranks = rank[order][self.block_starts]
        self.block_sizes = size[order][self.block_starts]
        block_lengths = np.diff(self.block_starts, append=len(entries))
        blocks = np.repeat(np.arange(len(block_lengths)), block_lengths)
        self.entry_keys = blocks << 32 | position[order]
        self.entry_sets = set_ids[entries][order]

    def answers(
        self, probe_mask: np.ndarray, candidate_filter: Callable[[int], np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe's set ID, the IDs of similar sets, and the overlap with each of them.

        Each pair is reported once. `candidate_filter(probe)` returns a mask of the sets that are
        still eligible. It is called just before each probe, so it may depend on earlier results.
        """
        unprocessed = np.ones(len(self.sizes), bool)

        def start_probe(probe: int) -> np.ndarray:
            unprocessed[probe] = False
            eligible = unprocessed & candidate_filter(probe)
            if not eligible.any():
                return np.empty(0, np.int64)
            return np.flatnonzero(self.candidates(probe) & eligible)

        for base_id in np.flatnonzero(probe_mask):
            if not unprocessed[base_id] or not len(
                candidate_ids := start_probe(base_id)
            ):
                continue
            overlap_cache = np.full(len(self.sizes), -1)
            overlap_cache[candidate_ids] = self.count_overlaps(base_id, candidate_ids)
            match_ids, overlaps = self._similar(
                base_id, candidate_ids, overlap_cache[candidate_ids]
            )
            yield base_id, match_ids, overlaps

            for match_id in match_ids[probe_mask[match_ids]]:
                if len(candidate_ids := start_probe(match_id)):
                    uncached_ids = candidate_ids[overlap_cache[candidate_ids] < 0]
                    overlap_cache[uncached_ids] = self.count_overlaps(
                        base_id, uncached_ids
                    )
                    derived = overlap_cache + self.overlap_change(base_id, match_id)
                    yield match_id, *self._similar(
                        match_id, candidate_ids, derived[candidate_ids]
                    )

    def candidates(self, probe: int) -> np.ndarray:
        """Return a mask of the sets that pass the prefix and position filters for the probe."""
        size = self.sizes[probe]
        prefix = self._elements(probe)[: prefix_length(size, self.percent)]
        first_block = np.searchsorted(self.block_ranks, prefix)
        block_counts = (
            np.searchsorted(self.block_ranks, prefix, side="right") - first_block
        )
        blocks = arrays.expand_ranges(first_block, block_counts)
        remaining = size - np.repeat(np.arange(len(prefix)), block_counts)

        other_size = self.block_sizes[blocks]
        min_overlap = -(-self.percent * (size + other_size) // (100 + self.percent))
        viable = (remaining >= min_overlap) & (other_size >= min_overlap)
        blocks = blocks[viable]
        last_position = (other_size - min_overlap)[viable]
        starts = self.block_starts[blocks]
        ends = np.searchsorted(
            self.entry_keys, blocks << 32 | last_position, side="right"
        )
        mask = np.zeros(len(self.sizes), bool)
        mask[self.entry_sets[arrays.expand_ranges(starts, ends - starts)]] = True
        return mask

    def count_overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return a set's intersection size with each of `other_ids`, checking every element."""
        is_member = np.zeros(len(self.holder_bounds), bool)
        is_member[self._elements(set_id)] = True
        return np.array(
            [np.count_nonzero(is_member[self._elements(i)]) for i in other_ids], int
        )

    def overlap_change(self, base_id: int, match_id: int) -> np.ndarray:
        """Return each set's overlap with `match_id` minus its overlap with `base_id`."""

        def difference_overlaps(set_id: int, other_id: int) -> np.ndarray:
            diff = np.setdiff1d(
                self._elements(set_id), self._elements(other_id), assume_unique=True
            )
            starts = self.holder_bounds[diff]
            ends = self.holder_bounds[diff + 1]
            postings = self.holders[arrays.expand_ranges(starts, ends - starts)]
            return np.bincount(postings, minlength=len(self.sizes))

        return difference_overlaps(match_id, base_id) - difference_overlaps(
            base_id, match_id
        )

    def _elements(self, set_id: int) -> np.ndarray:
        return self.ranks[self.bounds[set_id] : self.bounds[set_id + 1]]

    def _similar(
        self, probe: int, candidate_ids: np.ndarray, overlaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        union_sizes = self.sizes[probe] + self.sizes[candidate_ids] - overlaps
        meets_threshold = 100 * overlaps >= self.percent * union_sizes
        return candidate_ids[meets_threshold], overlaps[meets_threshold]
