"""Multi-probe p-stable locality-sensitive hashing (LSH) for maximum inner product search.

Rows are scaled into the unit ball and lifted onto the unit sphere with an extra coordinate, which
is zero for queries. On the sphere, the nearest row has the largest inner product. Each hash
quantizes a Gaussian projection into equal-width slots, and a table's bucket is a tuple of slots.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tallyhouse.llm.arrays import splitmix64

# Slot width, in standard deviations of a neighbour's projection.
SLOT_WIDTH = 3.0
PROBE_OFFSETS = np.array([0, -1, 1])

MAX_HASHES, MAX_PROBES = 32, 512

# Approximate cost of looking up and probing a bucket, relative to scoring one candidate.
PROBE_COST = 4


@dataclass(frozen=True)
class LSHConfig:
    """The hash functions of an index and the number of buckets a query probes per table.

    With zero hashes there is a single bucket and the search is exact.
    """

    dimensions: int
    radius: float = 1.0
    """The maximum L2 norm of any row."""
    cosine: float = 0.0
    """The typical cosine similarity between a query and its neighbours on the sphere."""
    tables: int = 1
    hashes: int = 0
    probes: int = 1
    seed: int = 0

    def lift_rows(self, rows: np.ndarray) -> np.ndarray:
        """Map rows onto the unit sphere by scaling them and appending a coordinate."""
        scaled = rows / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def lift_queries(self, queries: np.ndarray) -> np.ndarray:
        """Normalize queries to unit length and append a zero coordinate."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return np.pad(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
        )

    def buckets(self, rows: np.ndarray, table: int) -> np.ndarray:
        """Return each row's bucket key in the given table."""
        keys = np.zeros(len(rows), np.uint64)
        for projections in self._project(self.lift_rows(rows), table):
            keys = _extend_hash(keys, np.floor(projections))
        return keys

    def probe(self, queries: np.ndarray, table: int) -> np.ndarray:
        """Return the buckets most likely to hold each query's neighbours, most probable first.

        A neighbour's projection is normally distributed around ``cosine`` times the query's, which
        gives each slot a probability. A bucket's probability is the product over its hashes, so
        keeping the top ``probes`` after each hash finds exactly the best of all perturbations.
        """
        keys = np.zeros((len(queries), 1), np.uint64)
        bucket_probs = np.ones((len(queries), 1))
        for projections in self._project(
            self.cosine * self.lift_queries(queries), table
        ):
            slots = np.floor(projections)[:, None] + PROBE_OFFSETS
            lower_bounds = (slots - projections[:, None]) * SLOT_WIDTH
            slot_probs = _normal_cdf(lower_bounds + SLOT_WIDTH) - _normal_cdf(
                lower_bounds
            )
            bucket_probs = (bucket_probs[:, :, None] * slot_probs[:, None, :]).reshape(
                len(queries), -1
            )
            top_idx = np.argsort(-bucket_probs, axis=1)[:, : self.probes]
            key_idx, slot_idx = np.divmod(top_idx, len(PROBE_OFFSETS))
            keys = _extend_hash(
                np.take_along_axis(keys, key_idx, 1),
                np.take_along_axis(slots, slot_idx, 1),
            )
            bucket_probs = np.take_along_axis(bucket_probs, top_idx, 1)
        return keys

    def _project(self, points: np.ndarray, table: int) -> np.ndarray:
        """Return the points' random projections in units of slot width, one row per hash."""
        rng = np.random.default_rng([self.seed, table])
        offsets = rng.random((MAX_HASHES, 1))[: self.hashes]
        directions = rng.standard_normal((self.hashes, self.dimensions + 1))
        stddev = np.sqrt(max(1 - self.cosine**2, 1e-4))
        return directions @ points.T / (SLOT_WIDTH * stddev) + offsets


def tune_lsh(
    exact_config: LSHConfig,
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    sample_rows: np.ndarray,
    row_count: int,
    num_tables: int,
    target_recall: float,
) -> LSHConfig:
    """Return the cheapest config that reaches ``target_recall`` on the queries' true neighbours.

    ``neighbours[i]`` belongs to ``queries[query_indices[i]]``, and ``sample_rows`` is drawn from
    ``row_count`` rows. Falls back to ``exact_config`` if no combination of hashes and probes
    reaches the target.
    """
    cosines = (
        exact_config.lift_queries(queries)[query_indices]
        * exact_config.lift_rows(neighbours)
    ).sum(axis=1)
    base_config = replace(
        exact_config, cosine=float(cosines.mean()), tables=num_tables, probes=MAX_PROBES
    )
    best_config, min_cost = exact_config, np.inf
    for num_hashes in range(1, MAX_HASHES + 1):
        trial = replace(base_config, hashes=num_hashes)
        first_hit_rank = np.full(len(neighbours), np.inf)
        bucket_sizes = 0
        for table in range(num_tables):
            probe_keys = trial.probe(queries, table)
            hits = (
                probe_keys[query_indices] == trial.buckets(neighbours, table)[:, None]
            )
            first_hit_rank = np.fmin(
                first_hit_rank, np.where(hits.any(1), hits.argmax(1) + 1, np.inf)
            )
            row_keys = np.sort(trial.buckets(sample_rows, table))
            bucket_sizes += np.searchsorted(
                row_keys, probe_keys, "right"
            ) - np.searchsorted(row_keys, probe_keys)
        num_probes = np.sort(first_hit_rank)[
            int(np.ceil(target_recall * len(first_hit_rank))) - 1
        ]
        if np.isinf(num_probes):
            break
        num_candidates = (
            bucket_sizes[:, : int(num_probes)].sum(axis=1).mean()
            * row_count
            / len(sample_rows)
        )
        if (cost := num_candidates + PROBE_COST * num_tables * num_probes) < min_cost:
            best_config = replace(trial, probes=int(num_probes))
            min_cost = cost
    return best_config


def _extend_hash(keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return splitmix64(keys ^ slots.astype(np.int64).view(np.uint64))


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Evaluate the standard normal CDF using the common tanh approximation."""
    return (1 + np.tanh(0.7978845608 * (z + 0.044715 * z**3))) / 2
