"""Multi-probe LSH (Lv et al., 2007) using 2-stable projections (Datar et al., 2004).

Each hash function quantizes a random projection into equal-width cells. A bucket combines one cell
from each of a table's hash functions. Points must be unit vectors.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from tallyhouse.llm.support.arrays import mix64

MAX_HASHES = 32
MAX_PROBES = 512
# Cell width, in standard deviations of a query's neighbours along a projection.
BUCKET_WIDTH_STDDEVS = 3.0
# Probing a bucket costs about as much as scoring this many candidates.
PROBE_COST = 100
_PROBE_OFFSETS = np.array([0, -1, 1])


@dataclass(frozen=True)
class LshTables:
    """`n_tables` LSH tables with `n_hashes` hash functions each.

    A query probes `n_probes` buckets across all tables. `cosine` is the typical cosine similarity
    between a query and its neighbours. The defaults put every point in one bucket, which makes the
    search exact.
    """

    dimensions: int
    cosine: float = 0.0
    n_tables: int = 1
    n_hashes: int = 0
    n_probes: int = 1
    seed: int = 0

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each point in each table."""
        cells = np.floor(self._positions(points))
        return (self._codes(cells[..., None]).sum((2, 3)) + self._table_codes).view(
            np.int64
        )

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each query, most likely to hold a neighbour first.

        Each hash may be perturbed by one cell. A neighbour's projection is approximately normal,
        which gives each cell a probability, and a bucket's probability is the product over its
        cells. Candidates are extended and pruned one hash at a time, since only the best prefixes
        can lead to the best buckets.
        """
        expected = self._positions(self.cosine * queries)[..., None]
        cells = np.floor(expected) + _PROBE_OFFSETS
        lower, upper = (
            _normal_cdf((cells + edge - expected) * BUCKET_WIDTH_STDDEVS)
            for edge in (0, 1)
        )
        cell_costs = -np.log(upper - lower)
        cell_codes = self._codes(cells)
        costs = np.zeros((len(queries), self.n_tables, 1))
        codes = np.broadcast_to(self._table_codes[:, None], costs.shape)
        for n in range(self.n_hashes):
            costs, codes = self._likeliest(
                (costs[..., None] + cell_costs[:, :, n, None]).reshape(
                    *costs.shape[:2], -1
                ),
                (codes[..., None] + cell_codes[:, :, n, None]).reshape(
                    *costs.shape[:2], -1
                ),
            )
        _, codes = self._likeliest(
            costs.reshape(len(queries), -1), codes.reshape(len(queries), -1)
        )
        return codes.view(np.int64)

    def _likeliest(
        self, costs: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(costs, axis=-1)[..., : self.n_probes]
        return np.take_along_axis(costs, order, -1), np.take_along_axis(
            codes, order, -1
        )

    def _positions(self, points: np.ndarray) -> np.ndarray:
        """Project each point for every table and hash function, in units of cell width."""
        directions, shifts = (part[:, : self.n_hashes] for part in self._projections)
        width = BUCKET_WIDTH_STDDEVS * math.sqrt(max(1 - self.cosine**2, 1e-6))
        return np.einsum("pd,thd->pth", points, directions) / width + shifts

    def _codes(self, cells: np.ndarray) -> np.ndarray:
        hash_ids = np.arange(self.n_tables * MAX_HASHES).reshape(
            self.n_tables, MAX_HASHES, 1
        )
        return mix64(
            cells.astype(np.int64).view(np.uint64)
            + mix64(hash_ids[:, : self.n_hashes] + 1)
        )

    @cached_property
    def _table_codes(self) -> np.ndarray:
        return mix64(np.arange(self.n_tables))

    @cached_property
    def _projections(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        shape = (self.n_tables, MAX_HASHES)
        return rng.normal(size=(*shape, self.dimensions)), rng.random(shape)


def tune_lsh_tables(
    queries: np.ndarray,
    neighbours: list[np.ndarray],
    sample: np.ndarray,
    n_rows: int,
    n_tables: int,
    target_recall: float,
) -> LshTables:
    """Choose the hash and probe counts that reach `target_recall` at the lowest estimated cost.

    `neighbours` holds each query's true neighbours, and `sample` represents all `n_rows` points.
    """
    cosines = np.concatenate(
        [vectors @ query for query, vectors in zip(queries, neighbours)]
    )
    best = LshTables(queries.shape[1])
    best_cost = math.inf
    for n_hashes in range(1, MAX_HASHES + 1):
        tables = LshTables(
            best.dimensions, float(cosines.mean()), n_tables, n_hashes, MAX_PROBES
        )
        probes = tables.probes(queries)
        first_hits = np.concatenate(
            list(map(_first_matching_probe, probes, map(tables.buckets, neighbours)))
        )
        n_probes = int(np.quantile(first_hits, target_recall, method="higher")) + 1
        if n_probes > MAX_PROBES:
            break
        entries = np.sort(tables.buckets(sample), axis=None)
        probed = probes[:, :n_probes]
        n_candidates = np.searchsorted(entries, probed, "right") - np.searchsorted(
            entries, probed
        )
        cost = PROBE_COST * n_probes + n_candidates.sum(1).mean() * n_rows / len(sample)
        if cost < best_cost:
            best = replace(tables, n_probes=n_probes)
            best_cost = cost
    return best


def _first_matching_probe(probes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return the index of the first probe to hit each point, or `MAX_PROBES` if none does."""
    hits = (buckets[:, :, None] == probes).any(1)
    return np.where(hits.any(1), hits.argmax(1), MAX_PROBES)


def _normal_cdf(values: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF with a logistic function."""
    return 1 / (1 + np.exp(-1.702 * values))
