"""Generate candidate pairs of similar sets with an LSH forest over MinHash labels.

A set's label in each tree is a sequence of MinHash values. The first few are hashed together into
its ``root``, and the next ``BRANCHING_FACTOR`` each contribute one byte to its ``path``. Sets with
the same root form a bucket, identified by the ``region`` column. Sorting by label makes the sets
with the longest common prefix adjacent.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from tallyhouse.llm.arrays import (
    bounds,
    hash_columns,
    segment_ids,
    to_list_array,
    run_lengths,
    splitmix64,
)
from tallyhouse.llm.shingles import ShingleSets

BRANCHING_FACTOR = 4
LABELS_TYPE = "array<struct<root: long, path: int>>"
CANDIDATE_SCHEMA = "doc_id long, partner long, depth long, region long"


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest, defined by its tree count, MinHash values per root and maximum sets per leaf."""

    trees: int
    root_depth: int = 4
    leaf_size: int = 6

    @classmethod
    def for_similarity(cls, percent: int, miss_rate: float = 1e-5) -> LSHForest:
        """Size a forest so sets ``percent``% similar share no bucket with probability <= ``miss_rate``."""
        root_depth = 4 if percent >= 65 else 3 if percent >= 50 else 2
        tree_miss_rate = 1 - (percent / 100) ** root_depth
        return cls(
            math.ceil(math.log(miss_rate, tree_miss_rate)) if tree_miss_rate else 1,
            root_depth,
        )

    def labels(self, sets: ShingleSets) -> pa.ListArray:
        """Compute each set's label in every tree, as a column of type ``LABELS_TYPE``."""
        depth = self.root_depth + BRANCHING_FACTOR
        num_sets = len(sets.sizes)
        min_hashes = sets.min_hashes(depth * self.trees).reshape(
            depth, self.trees, num_sets
        )
        min_hashes = min_hashes.swapaxes(1, 2).reshape(depth, -1)
        roots = hash_columns(
            [np.tile(np.arange(self.trees), num_sets), *min_hashes[: self.root_depth]]
        )
        path_bytes = splitmix64(min_hashes[self.root_depth :].T).astype(
            np.uint8, order="C"
        )
        paths = path_bytes.view(">i4").ravel().astype(np.int32)
        labels = pa.StructArray.from_arrays(
            [roots.view(np.int64), paths], ["root", "path"]
        )
        return to_list_array(labels, np.full(num_sets, self.trees))

    def walk(self, labelled_df: DataFrame) -> DataFrame:
        """Sort all trees by label and return candidate pairs as ``CANDIDATE_SCHEMA`` rows.

        A bucket of up to ``leaf_size`` sets is fully resolved: each ``doc_id`` is paired with every
        smaller one as ``partner``, and ``region`` is null. An oversized bucket is split by prefix
        until its nodes fit in a leaf, and yields only the pairs found during that descent, with the
        ``depth`` of their common prefix. Such a bucket is unresolved: its rows carry its root in
        ``region``, and every member has at least one row.

        Partitions and batches ignore bucket boundaries, so a skewed bucket is spread over many tasks.
        The first and last buckets of a batch may span batches, so they are also left unresolved.
        """

        def generate_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield self._findings(*(batch[name].to_numpy() for name in sort_cols))

        sort_cols = ["root", "path", "doc_id"]
        entries = labelled_df.select(inline("labels"), "doc_id")
        sorted_entries = entries.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        return sorted_entries.mapInArrow(generate_candidates, CANDIDATE_SCHEMA)

    def _findings(
        self, roots: np.ndarray, paths: np.ndarray, ids: np.ndarray
    ) -> pa.RecordBatch:
        bucket_sizes = run_lengths(roots)
        bucket_ids = segment_ids(bucket_sizes)
        labels = bucket_ids << 8 * BRANCHING_FACTOR | paths.view(np.uint32)
        is_unresolved = (bucket_sizes[bucket_ids] > self.leaf_size) | np.isin(
            bucket_ids, bucket_ids[[0, -1]]
        )

        # Default to a self-pair, so an unresolved entry with no candidates still produces a row.
        hub_ids = ids.copy()
        hub_depths = np.zeros(len(ids), np.int64)
        is_active = np.ones(len(ids), bool)
        candidates = []
        for depth in range(BRANCHING_FACTOR + 1):
            node_sizes = run_lengths(labels >> 8 * (BRANCHING_FACTOR - depth))
            node_ids = segment_ids(node_sizes)
            is_oversized = node_sizes[node_ids] > self.leaf_size
            candidates.extend(
                self._leaf_pairs(
                    np.flatnonzero(is_active & ~is_oversized), node_ids, labels, ids
                )
            )
            is_active = is_oversized
            min_ids = np.minimum.reduceat(ids, bounds(node_sizes)[:-1])[node_ids]
            has_deeper_hub = is_oversized & (min_ids < ids)
            hub_ids[has_deeper_hub], hub_depths[has_deeper_hub] = (
                min_ids[has_deeper_hub],
                depth,
            )
        candidates.append(
            (
                np.flatnonzero(is_unresolved),
                hub_ids[is_unresolved],
                hub_depths[is_unresolved],
            )
        )

        entry_idx, partner_ids, prefix_lengths = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        return pa.record_batch(
            {
                "doc_id": ids[entry_idx],
                "partner": partner_ids,
                "depth": self.root_depth + prefix_lengths,
                "region": pa.array(roots[entry_idx], mask=~is_unresolved[entry_idx]),
            }
        )

    def _leaf_pairs(
        self,
        entry_idx: np.ndarray,
        node_ids: np.ndarray,
        labels: np.ndarray,
        ids: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all pairs within each leaf as (index of larger id, smaller id, common path prefix length)."""
        for offset in range(1, self.leaf_size):
            right_idx = entry_idx[entry_idx >= offset]
            right_idx = right_idx[node_ids[right_idx - offset] == node_ids[right_idx]]
            left_idx = right_idx - offset
            label_xor = labels[right_idx] ^ labels[left_idx]
            prefix_lengths = np.sum(
                [label_xor >> 8 * level == 0 for level in range(BRANCHING_FACTOR)],
                axis=0,
            )
            larger_idx = np.where(ids[right_idx] > ids[left_idx], right_idx, left_idx)
            yield larger_idx, np.minimum(ids[right_idx], ids[left_idx]), prefix_lengths
