"""Counts of symbol runs, which implicitly store the counts of every context along each run.

Within a word, each context extends the previous one by one symbol. The count of a context is
therefore the sum over the runs that share its prefix, which are contiguous once sorted.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.support.arrays import (
    from_byte_planes,
    lengths_to_offsets,
    run_indices,
    take_runs,
    to_byte_planes,
)

RUN_SYMBOLS = 8
PRIOR_COUNT = 0.3
# Quantization step for logits, which are stored in one byte each.
LOGIT_STEP = 1 / 16

# Sort key layout, from high to low bits: context id, symbols, 4-bit length.
_FIRST_SYMBOL = 4 * RUN_SYMBOLS
_CONTEXT = _FIRST_SYMBOL + 4

# A head holds the first symbol, plus 16 to flag a context's first run. Counts that overflow a byte
# are stored separately. Contexts are delta-encoded, so their high bytes are zero.
COMPACT_DTYPES = {
    "contexts": "u1",
    "heads": "u1",
    "tails": "u4",
    "counts": "u1",
    "large": "i8",
}
_OVERFLOW_MARKER = 255


class Runs(NamedTuple):
    """Runs of up to eight symbols following a context. No run of a context is a prefix of another.

    A cell packs a 60-bit context hash and the first symbol. A tail packs up to seven more symbols,
    followed by their count.
    """

    cells: np.ndarray
    tails: np.ndarray

    @classmethod
    def single(cls, cells: np.ndarray) -> "Runs":
        """Create runs of one symbol each."""
        return cls(cells, np.zeros(len(cells), np.uint32))

    @classmethod
    def joined(cls, parts: Iterable["Runs"]) -> "Runs":
        """Concatenate the runs of all parts."""
        return cls(*map(np.concatenate, zip(*parts)))

    @property
    def lengths(self) -> np.ndarray:
        """The number of symbols in each run."""
        return (self.tails & 15).astype(np.int64) + 1

    def take(self, indices: np.ndarray) -> "Runs":
        """Return the runs at the given indices."""
        return Runs(self.cells.take(indices), self.tails.take(indices))

    def decisions(self) -> np.ndarray:
        """Return the four bits of each symbol, flattened in run order."""
        symbols = (self.cells.astype(np.uint32) << 28 | self.tails >> 4).astype(">u4")
        is_used = _IS_USED.take(self.tails & 15, axis=0).ravel()
        return (
            np.unpackbits(symbols.view(np.uint8))
            .view(np.int32)
            .compress(is_used)
            .view(np.int8)
        )

    def unique(self) -> tuple["Runs", np.ndarray]:
        """Return the sorted distinct runs and the inverse indices, like `np.unique`."""
        order = _argsort_by_high_bits(
            self.cells << 60 | self.tails.astype(np.uint64) << 28
        )
        order = order[_argsort_by_high_bits(self.cells[order])]
        cells = self.cells[order]
        if np.any(cells[1:] < cells[:-1]):
            # Occasionally two contexts differ only in their low bits, which needs a full sort.
            order = order[np.argsort(cells, kind="stable")]
            cells = self.cells[order]
        tails = self.tails[order]
        inverse = np.empty(len(order), np.int64)
        is_first = _is_group_start(cells) | _is_group_start(tails)
        inverse[order] = np.cumsum(is_first) - 1
        return Runs(cells.compress(is_first), tails.compress(is_first)), inverse

    def summed(self, counts: np.ndarray) -> tuple["Runs", np.ndarray]:
        """Return the sorted distinct runs and the total count of each."""
        runs, inverse = self.unique()
        return runs, np.bincount(inverse, counts).astype(np.int64)

    def sort_keys(self, contexts: np.ndarray) -> np.ndarray:
        """Return one integer sort key per run, given small integer ids for the contexts."""
        return (
            contexts << _CONTEXT
            | (self.cells & 15).view(np.int64) << _FIRST_SYMBOL
            | self.tails
        )


class Counts(NamedTuple):
    """Sorted distinct runs and their `totals`. The sort `keys` embed indices into `contexts`."""

    contexts: np.ndarray
    keys: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, runs: Runs, counts: np.ndarray) -> "Counts":
        """Sum the counts by run. The runs may be in any order."""
        return cls.of_distinct(*runs.summed(counts))

    @classmethod
    def of_distinct(cls, runs: Runs, totals: np.ndarray) -> "Counts":
        """Build counts from runs that are already sorted and deduplicated."""
        contexts, context_ids = _factorize_consecutive(runs.cells >> 4)
        return cls(contexts, runs.sort_keys(context_ids), totals)

    @classmethod
    def expanded(cls, contexts, heads, tails, counts, large) -> "Counts":
        """Decode the arrays produced by `compact`."""
        context_ids = np.cumsum(heads >> 4, dtype=np.int64) - 1
        keys = (context_ids << 4 | heads & 15) << _FIRST_SYMBOL | tails
        return cls(
            np.cumsum(from_byte_planes(contexts, np.uint64)),
            keys,
            unpack_uint8(counts, large),
        )

    def runs(self, indices: np.ndarray) -> Runs:
        """Return the runs at the given indices."""
        keys = self.keys[indices]
        cells = self.contexts[keys >> _CONTEXT] << 4 | (
            keys >> _FIRST_SYMBOL & 15
        ).view(np.uint64)
        return Runs(cells, keys.astype(np.uint32))

    def compact(self) -> dict[str, np.ndarray]:
        """Encode as `COMPACT_DTYPES` arrays, storing each context once and most counts in a byte."""
        heads = (self.keys >> _FIRST_SYMBOL).astype(np.uint8) & 15
        counts, large = pack_uint8(self.totals)
        return {
            "contexts": to_byte_planes(np.diff(self.contexts, prepend=np.uint64(0))),
            "heads": heads | _is_group_start(self.keys >> _CONTEXT) * np.uint8(16),
            "tails": self.keys.astype(np.uint32),
            "counts": counts,
            "large": large,
        }

    def plus(self, other: "Counts") -> "Counts":
        """Add two sets of counts. Both are sorted, so the stable sort only has to merge them."""
        combined = np.concatenate([self.contexts, other.contexts])
        order = np.argsort(combined, kind="stable")
        context_ids = np.empty(len(combined), np.int64)
        contexts, context_ids[order] = _factorize_consecutive(combined[order])
        keys = np.concatenate(
            [self.keys, other.keys + (len(self.contexts) << _CONTEXT)]
        )
        keys += (context_ids - np.arange(len(combined)) << _CONTEXT)[keys >> _CONTEXT]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        totals = np.concatenate([self.totals, other.totals])[order]
        offsets = _group_offsets(keys)
        return Counts(contexts, keys[offsets[:-1]], _segment_sums(totals, offsets))


def pack_uint8(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack each value into one byte, returning the values that overflow in a separate array."""
    return (
        np.minimum(values, _OVERFLOW_MARKER).astype(np.uint8),
        values[values >= _OVERFLOW_MARKER],
    )


def unpack_uint8(packed: np.ndarray, large: np.ndarray) -> np.ndarray:
    """Decode the arrays produced by `pack_uint8`."""
    values = packed.astype(np.int64)
    values[packed == _OVERFLOW_MARKER] = large
    return values


def run_logits(
    runs: Runs,
    query_indices: np.ndarray,
    observed: Counts,
    held_out: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Return the four decision logits of each symbol in the query runs, packed into one value.

    `query_indices` selects the query runs from the sorted distinct `runs`. `held_out` holds their
    counts and the sizes of the sorted groups they arrive in. Each group's own counts, which are
    included in `observed`, are excluded from its logits.
    """
    context_counts, branches = _trace_branches(runs, observed)
    if held_out is not None:
        queries = runs.take(query_indices)
        return _logits(
            queries,
            *_subtract_group_counts(
                queries, query_indices, context_counts, branches, *held_out
            )
        )
    return take_runs(
        _logits(runs, context_counts, branches), runs.lengths, query_indices
    )


class _BranchPoints(NamedTuple):
    """The next decision at which each run diverges from an observed run with the same prefix.

    `runs` holds the sorted indices of the runs that branch. `splits` are the smallest keys with
    that prefix followed by a 1 bit, and `ones` counts how often that bit was observed.
    """

    runs: np.ndarray
    decisions: np.ndarray
    splits: np.ndarray
    is_one: np.ndarray
    ones: np.ndarray


def _trace_branches(
    runs: Runs, observed: Counts
) -> tuple[np.ndarray, list[_BranchPoints]]:
    """Return the context count of each sorted run, and the runs' successive branch points."""
    contexts, inverse = _factorize_consecutive(runs.cells >> 4)
    context_ids = np.searchsorted(observed.contexts, contexts)
    is_observed = (
        np.append(observed.contexts, np.uint64(1 << 60))[context_ids] == contexts
    )
    offsets = _group_offsets(observed.keys >> _CONTEXT)
    prefix_sums = lengths_to_offsets(observed.totals)
    low, high = (
        offsets[context_ids][inverse],
        offsets[context_ids + is_observed][inverse],
    )
    context_counts = prefix_sums[high] - prefix_sums[low]
    branches = []
    active, keys = np.arange(len(low)), runs.sort_keys(context_ids[inverse])
    while len(active) and len(observed.keys):
        first, last = (
            observed.keys.take(bound, mode="clip") for bound in (low, high - 1)
        )
        bits = _highest_set_bit(first ^ keys | last ^ keys)
        branching = np.flatnonzero(
            (low < high) & (bits >= _FIRST_SYMBOL - 4 * (keys & 15))
        )
        active, keys, bits, low, high = (
            values[branching] for values in (active, keys, bits, low, high)
        )
        splits = (keys >> bits | 1) << bits
        unique_splits, split_ids = _factorize_consecutive(splits)
        middle = np.searchsorted(observed.keys, unique_splits)[split_ids]
        is_one = keys >= splits
        ones = prefix_sums[high] - prefix_sums[middle]
        branches.append(
            _BranchPoints(active, _CONTEXT - 1 - bits, splits, is_one, ones)
        )
        low, high = low + (middle - low) * is_one, middle + (high - middle) * is_one
    return context_counts, branches


def _subtract_group_counts(
    queries: Runs,
    query_indices: np.ndarray,
    context_counts: np.ndarray,
    branches: list[_BranchPoints],
    counts: np.ndarray,
    group_sizes: np.ndarray,
) -> tuple[np.ndarray, Iterator[_BranchPoints]]:
    """Return the `_trace_branches` results at `query_indices`, minus each group's own counts."""
    group_ids = run_indices(group_sizes)

    def sum_over_groups(values: np.ndarray, *keys: np.ndarray) -> np.ndarray:
        offsets = _group_offsets(*keys)
        return _segment_sums(values, offsets).repeat(np.diff(offsets))

    def iter_adjusted_branches() -> Iterator[_BranchPoints]:
        active = np.arange(len(query_indices))
        for branch in branches:
            rows = np.full(len(context_counts), -1)
            rows[branch.runs] = np.arange(len(branch.runs))
            rows = rows[query_indices[active]]
            branching = np.flatnonzero(rows >= 0)
            active, rows = active[branching], rows[branching]
            decisions, splits, is_one, ones = (values[rows] for values in branch[1:])
            ones -= sum_over_groups(counts[active] * is_one, group_ids[active], splits)
            yield _BranchPoints(active, decisions, splits, is_one, ones)

    return (
        context_counts[query_indices]
        - sum_over_groups(counts, group_ids, queries.cells >> 4),
        iter_adjusted_branches(),
    )


def _logits(
    runs: Runs, counts: np.ndarray, branches: Iterable[_BranchPoints]
) -> np.ndarray:
    """Compute the logits of runs from their context `counts` and branch points.

    Between two branch points all remaining observations match the run, so the logit magnitude is
    constant.
    """
    lengths, counts = runs.lengths, counts.copy()
    offsets = 4 * lengths_to_offsets(lengths)
    magnitudes = _LOGIT_MAGNITUDES.take(counts, mode="clip")
    deltas = np.zeros(offsets[-1] + 1, np.int8)
    branch_logits = []
    deltas[offsets[:-1]] = magnitudes
    for branch in branches:
        total = counts[branch.runs]
        positions = offsets[branch.runs] + branch.decisions
        # Where a run diverges from all observed runs, `ones` may still include held-out counts.
        ones = np.minimum(branch.ones, total)
        zeros = total - ones
        branch_logits.append((positions, _quantize_logits(zeros, ones)))
        counts[branch.runs] = total = zeros + (ones - zeros) * branch.is_one
        new_magnitudes = _LOGIT_MAGNITUDES.take(total, mode="clip")
        deltas[positions] += new_magnitudes - magnitudes[branch.runs]
        magnitudes[branch.runs] = new_magnitudes
    deltas[offsets[1:]] -= magnitudes
    logits = np.cumsum(deltas[:-1], dtype=np.int8)
    logits *= 2 * runs.decisions() - 1
    for positions, values in branch_logits:
        logits[positions] = values
    return logits.view(np.int32)


def _quantize_logits(zeros: np.ndarray | int, ones: np.ndarray) -> np.ndarray:
    logits = ones + PRIOR_COUNT
    logits /= zeros + PRIOR_COUNT
    np.log(logits, out=logits)
    logits *= 1 / LOGIT_STEP
    return np.rint(logits, out=logits).clip(-127, 127, out=logits).astype(np.int8)


def _highest_set_bit(values: np.ndarray) -> np.ndarray:
    """Return the index of the highest set bit of values below 2 ** 53 (negative for zero)."""
    return (values.astype(np.float64).view(np.int64) >> 52) - 1023


def _is_group_start(values: np.ndarray) -> np.ndarray:
    """Return whether each value is the first or differs from the previous one."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each group of consecutive equal keys, plus the end offset."""
    return np.flatnonzero(
        np.append(reduce(np.logical_or, map(_is_group_start, keys)), True)
    )


def _factorize_consecutive(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each group of consecutive equal values, and each element's group id."""
    is_first = _is_group_start(values)
    return values.compress(is_first), np.cumsum(is_first) - 1


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _argsort_by_high_bits(keys: np.ndarray) -> np.ndarray:
    """Return the stable sort order of 64-bit keys, ignoring the low bits needed to hold an index.

    Sorting keys with their index embedded is several times faster than `argsort`.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    keys = keys & ~index_mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    return keys.view(np.int64)


# Logit magnitude by count when all observations agree. It saturates for larger counts.
_LOGIT_MAGNITUDES = _quantize_logits(
    0, np.arange(np.ceil(PRIOR_COUNT * np.exp(128 * LOGIT_STEP)))
)
_IS_USED = np.arange(RUN_SYMBOLS) <= np.arange(RUN_SYMBOLS)[:, None]
