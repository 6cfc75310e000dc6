"""Lookup requests from batches to one shard of run counts, and their compact encoding.

The encoding identifies each symbol run by its index among the distinct runs of its wave. This takes
about two bytes, compared with sixteen for the run and its count.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.support.arrays import lengths_to_offsets, run_indices
from tallyhouse.llm.symbol_runs import Counts, Runs, pack_uint8, unpack_uint8

REQUEST_DTYPES = {
    "wave": "u1",
    "batches": "i8",
    "sizes": "i8",
    "gaps": "u1",
    "large_gaps": "u4",
    "times": "u1",
    "large_times": "u4",
}
# Each counted run has a bitmask with one bit per wave, set if the run occurs in that wave.
WAVE_MASK_DTYPE = np.uint16
MAX_WAVES = np.iinfo(WAVE_MASK_DTYPE).bits


class Requests(NamedTuple):
    """The runs requested by `batches`, with their `counts`.

    `places` holds indices into the sorted, distinct `runs`. The indices are grouped by batch and
    sorted within each group, and `sizes` holds the group lengths.
    """

    batches: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    runs: Runs
    places: np.ndarray

    @classmethod
    def recalled(
        cls,
        encoded: Sequence[Sequence[np.ndarray]],
        shard: Counts,
        waves: np.ndarray,
        least: int,
    ) -> "Requests":
        """Decode requests encoded by `note`, dropping those with a count below `least`.

        `waves` holds the wave bitmask of each run in `shard`.
        """
        parts = []
        for (
            (wave,),
            batches,
            sizes,
            gaps,
            large_gaps,
            packed_counts,
            large_counts,
        ) in encoded:
            wave_indices = np.flatnonzero(waves & WAVE_MASK_DTYPE(1) << wave != 0)
            indices = wave_indices[
                np.cumsum(unpack_uint8(gaps, large_gaps))
                - len(wave_indices) * run_indices(sizes)
            ]
            counts = unpack_uint8(packed_counts, large_counts)
            frequent = np.flatnonzero(counts >= least)
            sizes = np.diff(np.searchsorted(frequent, lengths_to_offsets(sizes)))
            parts.append(
                (
                    batches[sizes > 0],
                    sizes[sizes > 0],
                    counts[frequent],
                    indices[frequent],
                )
            )
        batches, sizes, counts, indices = map(np.concatenate, zip(*parts))
        is_requested = np.zeros(len(waves), bool)
        index_map = np.empty(len(waves), np.int64)
        is_requested[indices] = True
        requested_indices = np.flatnonzero(is_requested)
        index_map[requested_indices] = np.arange(len(requested_indices))
        return cls(
            batches, sizes, counts, shard.runs(requested_indices), index_map[indices]
        )

    def note(self, wave: int) -> dict[str, np.ndarray]:
        """Encode the requests as `REQUEST_DTYPES` arrays. They must make up one complete wave."""
        gaps = np.diff(
            self.places + len(self.runs.cells) * run_indices(self.sizes), prepend=0
        )
        arrays = (
            [wave],
            self.batches,
            self.sizes,
            *pack_uint8(gaps),
            *pack_uint8(self.counts),
        )
        return {
            name: np.asarray(values, REQUEST_DTYPES[name])
            for name, values in zip(REQUEST_DTYPES, arrays)
        }

    def summed(self) -> Counts:
        """Sum the counts of each run across all batches."""
        return Counts.of_distinct(
            self.runs, np.bincount(self.places, self.counts).astype(np.int64)
        )


def marked(counts: Counts, waves: np.ndarray | int) -> Counts:
    """Pack wave bitmasks into the low bits of the counts, so that one sum aggregates both."""
    return counts._replace(totals=counts.totals << MAX_WAVES | waves)


def unpack_wave_masks(counts: Counts) -> tuple[Counts, np.ndarray]:
    """Split the values packed by `marked` into counts and wave bitmasks."""
    return counts._replace(totals=counts.totals >> MAX_WAVES), counts.totals.astype(
        WAVE_MASK_DTYPE
    )
