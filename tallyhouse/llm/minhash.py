"""Shingle sets and their b-bit MinHash sketches, in NumPy (Li and König, 2010)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.support.arrays import (
    GOLDEN_RATIO_64,
    from_matrix,
    mix64,
    lengths_to_offsets,
    run_indices,
    to_list_array,
)
from tallyhouse.llm.support.batches import to_struct_array
from tallyhouse.llm.support.words import blank_separated

CELLS_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and sketch computation for near-duplicate detection.

    For a pair with Jaccard similarity exactly at `threshold`, LSH banding and the similarity
    estimate each have a false negative rate of at most `miss_rate`. It falls as similarity rises.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 256
    bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self.n_hashes % 64:
            raise ValueError("the number of hashes must be a multiple of 64")

    @cached_property
    def band_rows(self) -> int:
        """The largest number of hashes per LSH band that satisfies `miss_rate`."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (self.n_hashes // rows)
            for rows in range(1, self.n_hashes + 1)
        }
        return max(
            (rows for rows in miss_rates if miss_rates[rows] <= self.miss_rate),
            default=1,
        )

    @cached_property
    def least_estimate(self) -> float:
        """The estimate cutoff that rejects at most `miss_rate` of the pairs at the threshold."""
        n = self.n_hashes
        p_diff = (1 - self.threshold) * (1 - 2**-self.bits)
        pmf = (
            math.comb(n, k) * p_diff**k * (1 - p_diff) ** (n - k) for k in range(n + 1)
        )
        return self.estimate(sum(cdf < 1 - self.miss_rate for cdf in accumulate(pmf)))

    def estimate(self, n_differing):
        """Estimate Jaccard similarity from the number of differing signature hashes.

        Corrects for random collisions between the low bits of different minima.
        """
        return 1 - n_differing / (self.n_hashes * (1 - 2**-self.bits))

    def is_similar(self, n_shared, left_size, right_size):
        """Return whether the exact Jaccard similarity for these set sizes meets the threshold."""
        ratio = Fraction(self.threshold).limit_denominator()
        return (
            n_shared * ratio.denominator
            >= (left_size + right_size - n_shared) * ratio.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text shorter than `shingle_words` yields one shingle. A text with no words yields none.
        """
        words = blank_separated(texts)
        width = self.shingle_words
        # Zero-pad each text so that short texts still produce a full shingle.
        hashes = np.insert(words.hashes(), np.repeat(words.first[1:], width), 0)
        shingles = np.zeros(len(hashes) - width + 1, np.uint64)
        for offset in range(width):
            shingles = mix64(shingles + hashes[offset : offset + len(shingles)])
        starts = words.first[:-1] + width * np.arange(len(texts))
        ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
        sets = [
            _sorted_distinct(shingles[start:end]) for start, end in zip(starts, ends)
        ]
        return to_list_array(np.concatenate(sets).view(np.int64), list(map(len, sets)))

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's `n_shingles`, shingle set `fingerprint`, `bands` and `signature`.

        The signature is packed in bit planes: the lowest bit of every minimum, then the next bit.
        """
        sets = self.shingle_sets(texts)
        shingles = sets.values.to_numpy()
        sizes = sets.value_lengths().to_numpy()
        offsets = lengths_to_offsets(sizes)
        minima = self._minima(shingles.astype(np.uint32), offsets)
        n_bands = self.n_hashes // self.band_rows
        salted = mix64(
            minima + GOLDEN_RATIO_64 * np.arange(self.n_hashes, dtype=np.uint64)
        )
        bands = (
            salted[:, : n_bands * self.band_rows]
            .reshape(len(texts), n_bands, -1)
            .sum(2)
        )
        bit_planes = np.hstack([minima >> bit & 1 for bit in range(self.bits)])
        return to_struct_array(
            n_shingles=sizes.astype(np.int64),
            fingerprint=[
                blake2b(shingles[start:end], digest_size=16).digest()
                for start, end in zip(offsets, offsets[1:])
            ],
            bands=from_matrix(bands.view(np.int64)),
            signature=from_matrix(np.packbits(bit_planes, axis=1).view(np.int64)),
        )

    def differing_hashes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the differing hashes for every pair of left and right signatures."""
        plane_shape = -1, self.bits, self.n_hashes // 64
        left, right = (
            side.view(np.uint64).reshape(plane_shape) for side in (left, right)
        )
        diff_mask = np.zeros((len(left), len(right), left.shape[2]), np.uint64)
        for bit in range(self.bits):
            diff_mask |= left[:, None, bit] ^ right[None, :, bit]
        return np.bitwise_count(diff_mask).sum(2)

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the minimum of each set under each affine permutation of the 32-bit hashes."""
        seeds = mix64(np.arange(1, self.n_hashes + 1))
        factors = seeds.astype(np.uint32) | 1
        shifts = (seeds >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        minima = np.zeros((len(offsets) - 1, self.n_hashes), np.uint32)
        permuted = np.empty_like(shingles)
        for i, (factor, shift) in enumerate(zip(factors, shifts)):
            np.add(np.multiply(shingles, factor, out=permuted), shift, out=permuted)
            minima[non_empty, i] = np.minimum.reduceat(permuted, offsets[non_empty])
        return minima


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size for every pair of left and right sets.

    Multiplies 0/1 indicator matrices over the elements that occur on both sides.
    """
    elements = [side.flatten().to_numpy() for side in (left, right)]
    common = pd.Index(pd.unique(elements[0])).intersection(
        pd.Index(pd.unique(elements[1]))
    )
    columns = common.get_indexer(np.concatenate(elements))
    rows = run_indices(np.concatenate([left.value_lengths(), right.value_lengths()]))
    counts = np.zeros((len(left), len(right)), np.int64)
    width = CELLS_AT_ONCE // (len(left) + len(right))
    for start in range(0, len(common), width):
        in_chunk = (columns >= start) & (columns < start + width)
        indicator = np.zeros(
            (len(left) + len(right), min(width, len(common) - start)), np.float32
        )
        indicator[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (indicator[: len(left)] @ indicator[len(left) :].T).astype(np.int64)
    return counts


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
