"""Retrieve all entries of an inverted index that meet a score threshold, using block-max WAND.

See Ding and Suel (2011). Blocks are aligned on entry ids, as in Dimopoulos, Nepomnyachiy and
Suel (2013), so the blocks that could reach the threshold are known before any cursor moves. The
cursors of thousands of queries then advance in lockstep, each query by one pivot per step.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np

from tallyhouse.llm.support.arrays import (
    bounded_slices,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
)

BLOCK_ENTRIES = 4
# Up to this fraction of the threshold, a query's most frequent terms use their posting list's
# maximum as the upper bound for every block, which avoids scanning the longest lists.
COMMON_TERMS_SHARE = 0.1
BOUNDS_AT_ONCE = 1 << 20
# Upper bounds and scores are summed in different orders. Rounding error must not push a bound
# below its score.
_ROUNDING_TOLERANCE = 1e-9

Hits = Iterator[tuple[int, int, float]]


class InvertedIndex:
    """Weighted posting lists by term, with the maximum weight of each list and of each block.

    Term and entry ids start at 0. Retrieval is fastest if the most frequent terms come first.
    """

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self.entries = entries[order]
        self.weights = weights[order]
        self.first_posting = lengths_to_offsets(np.bincount(terms))
        self.list_maxima = np.maximum.reduceat(self.weights, self.first_posting[:-1])
        self.n_blocks = int(entries.max()) // BLOCK_ENTRIES + 1
        self.end = self.n_blocks * BLOCK_ENTRIES
        # Keys are sorted across all posting lists, so one binary search serves all cursors.
        self.posting_keys = terms * self.end + self.entries
        self.block_keys, starts = np.unique(
            self.posting_keys // BLOCK_ENTRIES, return_index=True
        )
        self.blocks = self.block_keys % self.n_blocks
        self.block_maxima = np.maximum.reduceat(self.weights, starts)
        self.first_block = np.searchsorted(starts, self.first_posting)

    def search(self, terms: np.ndarray, lengths: np.ndarray, threshold: float) -> Hits:
        """Yield sorted (query, entry, score) tuples for all scores that meet a positive threshold.

        `terms` holds the concatenated queries, each with sorted distinct terms.
        """
        offsets = lengths_to_offsets(lengths)
        n_bounds = (
            np.diff(lengths_to_offsets(np.diff(self.first_block)[terms])[offsets])
            + self.n_blocks
        )
        for batch in bounded_slices(n_bounds, BOUNDS_AT_ONCE):
            batch_terms = terms[offsets[batch.start] : offsets[batch.stop]]
            queries = run_indices(lengths[batch])
            live = self._live_blocks(
                batch_terms, queries, batch.stop - batch.start, threshold
            )
            for query, *hit in sorted(
                self._block_max_wand(batch_terms, queries, live, threshold)
            ):
                yield batch.start + query, *hit

    def scores(self, terms: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Score the given entries against a single query of distinct terms."""
        keys = terms[:, None] * self.end + entries
        positions = np.searchsorted(self.posting_keys[:-1], keys)
        return (self.weights[positions] * (self.posting_keys[positions] == keys)).sum(0)

    def _live_blocks(
        self, terms: np.ndarray, queries: np.ndarray, n_queries: int, threshold: float
    ) -> np.ndarray:
        """Return a (query, block) mask of the blocks whose upper bound reaches the threshold."""
        maxima = self.list_maxima[terms]
        is_common = _cumsum_by_query(maxima, queries) <= COMMON_TERMS_SHARE * threshold
        common_bounds = np.bincount(queries, maxima * is_common, n_queries)
        n_blocks = np.diff(self.first_block)[terms] * ~is_common
        positions = concat_ranges(self.first_block[terms], n_blocks)
        bins = np.repeat(queries * self.n_blocks, n_blocks) + self.blocks[positions]
        bounds = np.bincount(
            bins, self.block_maxima[positions], n_queries * self.n_blocks
        )
        return (
            bounds.reshape(n_queries, -1) + common_bounds[:, None]
            >= threshold - _ROUNDING_TOLERANCE
        )

    def _block_max_wand(
        self, terms: np.ndarray, queries: np.ndarray, live: np.ndarray, threshold: float
    ) -> Hits:
        """Yield hits by advancing one cursor per query term through the query's live blocks."""
        all_queries = np.arange(len(live))
        min_bound = threshold - _ROUNDING_TOLERANCE
        sum_by_query = partial(np.bincount, minlength=len(live))
        padded_live = np.pad(live, [(0, 0), (0, 1)], constant_values=True)
        live_starts = np.where(
            padded_live, np.arange(0, self.end + 1, BLOCK_ENTRIES), self.end
        )
        next_live = np.minimum.accumulate(live_starts[:, ::-1], axis=1)[:, ::-1]

        def min_entry_by_query(mask: np.ndarray) -> np.ndarray:
            minima = np.full(len(live), self.end)
            np.minimum.at(minima, queries[mask], entries[mask])
            return minima

        targets = next_live[:, 0]
        while (targets < self.end).any():
            terms, queries, positions = self._skip_to(terms, queries, targets)
            entries = self.entries[positions]
            # The pivot is the first entry at which the cumulative list maxima reach the threshold.
            pivots = min_entry_by_query(
                _cumsum_by_query(self.list_maxima[terms], queries) >= min_bound
            )
            pivot = pivots[queries]
            up_to_pivot = (entries <= pivot) & (pivot < self.end)
            block_bounds = self._block_maximum(
                terms[up_to_pivot], pivot[up_to_pivot] // BLOCK_ENTRIES
            )
            is_candidate = sum_by_query(queries[up_to_pivot], block_bounds) >= min_bound
            is_aligned = is_candidate & (min_entry_by_query(up_to_pivot) == pivots)
            should_score = up_to_pivot & is_aligned[queries]
            scores = sum_by_query(
                queries[should_score], self.weights[positions[should_score]]
            )
            hits = np.flatnonzero(scores >= threshold)
            yield from zip(hits.tolist(), pivots[hits].tolist(), scores[hits].tolist())

            block_ends = (pivots // BLOCK_ENTRIES + 1) * BLOCK_ENTRIES
            skip_targets = np.minimum(block_ends, min_entry_by_query(entries > pivot))
            targets = np.where(is_candidate, pivots + is_aligned, skip_targets)
            targets = np.maximum(
                targets, next_live[all_queries, targets // BLOCK_ENTRIES]
            )

    def _skip_to(
        self, terms: np.ndarray, queries: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance the cursors to their query's target, dropping those that are exhausted.

        Returns each remaining cursor's term, query and posting index, sorted by query and entry.
        """
        is_active = (targets < self.end)[queries]
        terms = terms[is_active]
        queries = queries[is_active]
        positions = np.searchsorted(
            self.posting_keys, terms * self.end + targets[queries]
        )
        remaining = np.flatnonzero(positions < self.first_posting[terms + 1])
        # A stable sort keeps a score's summation order independent of the batch's other queries.
        order = np.argsort(
            queries[remaining] * self.end + self.entries[positions[remaining]],
            kind="stable",
        )
        return (
            terms[remaining[order]],
            queries[remaining[order]],
            positions[remaining[order]],
        )

    def _block_maximum(self, terms: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        keys = terms * self.n_blocks + blocks
        positions = np.searchsorted(self.block_keys[:-1], keys)
        return self.block_maxima[positions] * (self.block_keys[positions] == keys)


def _cumsum_by_query(values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of the values within each query. `queries` must be sorted."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return (
        prefix_sums[1:] - prefix_sums[lengths_to_offsets(np.bincount(queries))[queries]]
    )
