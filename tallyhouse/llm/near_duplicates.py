"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are linked to the one with the smallest id, and only that
   one is indexed in the LSH forest.
2. The forest generates candidate pairs, which are verified against the full shingle sets.
3. In a dense region, a document is compared only with its nearest neighbours and the shortest
   member. This connects large clusters of near duplicates or templated pages in linear time.
4. Pairs still unconnected in such a region are pruned by exact bounds or compared exactly.

Two similar documents therefore end up in the same component if they share a region in any tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    struct,
)

from tallyhouse.errors import InvalidOption
from tallyhouse.llm.arrays import segment_ids, to_list_array, concat_ranges
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.forest import LABELS_TYPE, LSHForest
from tallyhouse.llm.shingles import build_shingle_sets, meets_jaccard_threshold
from tallyhouse.llm.tables import (
    broadcast_if_small,
    column,
    meet_in_blocks,
    stage,
    get_document_texts,
    deduplicate_documents,
)
from tallyhouse.llm.words import CHUNK_BYTES, split_batches_by_size
from tallyhouse.operators import keys, ordering

EDGE_SCHEMA = "doc_id long, partner long"

# Candidates per document to verify from unresolved regions, deepest first, before the exact step.
FIRST_TRIES = 3


def group(
    docs: DataFrame, words: int = 5, percent: int = 75, forest: LSHForest | None = None
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    A document's shingle set holds its distinct n-grams of ``words`` words, with A-Z lowercased; a
    shorter text forms a single shingle. Two documents share an edge if their Jaccard similarity is
    at least ``percent``, and clusters are the connected components. There are no false positives,
    and the default forest misses a pair at the threshold with probability below 1 in 100,000.

    Null or blank texts have an empty set and match nothing. Rows with a null ``doc_id`` are
    dropped, rows are deduplicated by ``doc_id``, and other columns are ignored. Empty input gives
    empty output.
    """
    if words < 1 or not 0 < percent <= 100:
        raise InvalidOption(
            "A shingle needs a word or more, and the similarity is from 1 to 100."
        )
    forest = forest or LSHForest.for_similarity(percent)
    texts_df = get_document_texts(docs)
    signatures_df = stage(_compute_signatures(texts_df, words, forest))
    non_empty_df = signatures_df.filter("n_shingles > 0")
    exact_edges_df = _exact_duplicate_edges(non_empty_df)
    collisions_df = stage(
        forest.walk(
            non_empty_df.join(broadcast_if_small(exact_edges_df), "doc_id", "left_anti")
        )
    )

    candidate_ids_df = collisions_df.select(
        explode(array("doc_id", "partner")).alias("doc_id")
    ).distinct()
    texts_df = stage(
        texts_df.join(
            broadcast_if_small(stage(candidate_ids_df)), "doc_id", "left_semi"
        )
    )
    members_df = _unresolved_region_members(collisions_df, signatures_df)
    candidates_df = _generate_candidate_pairs(collisions_df, members_df)
    components_df = connected_components(
        exact_edges_df.union(_confirmed(candidates_df, texts_df, words, percent))
    )

    missed_edges_df = stage(
        _find_missed_edges(
            members_df, _with_component(texts_df, components_df), words, percent
        )
    )
    if not missed_edges_df.isEmpty():
        components_df = connected_components(components_df.union(missed_edges_df))
    result_df = _with_component(
        signatures_df.select("doc_id", "n_shingles"), components_df
    )
    return result_df.withColumnRenamed("component", "component_id")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`group` cluster, with all its columns."""
    duplicate_ids_df = (
        group(docs, words, percent).filter("doc_id != component_id").select("doc_id")
    )
    deduplicated_df = deduplicate_documents(docs).join(
        broadcast_if_small(stage(duplicate_ids_df)), "doc_id", "left_anti"
    )
    return deduplicated_df.select(*map(column, docs.columns))


def _compute_signatures(
    texts_df: DataFrame, words: int, forest: LSHForest
) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches):
            shingle_sets = build_shingle_sets(chunk["text"], words)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "labels": forest.labels(shingle_sets),
                }
            )

    return texts_df.mapInArrow(
        hash_batches,
        f"doc_id long, n_shingles long, digest binary, labels {LABELS_TYPE}",
    )


def _exact_duplicate_edges(signatures_df: DataFrame) -> DataFrame:
    """Link each document to the smallest id with the same shingle set, excluding self-loops."""
    canonical_df = signatures_df.groupBy("digest").agg(
        F.min("doc_id").alias("partner"), count("*").alias("n")
    )
    edges_df = signatures_df.join(stage(canonical_df.filter("n > 1")), "digest").select(
        "doc_id", "partner"
    )
    return stage(edges_df.filter("doc_id != partner"))


def _unresolved_region_members(
    collisions_df: DataFrame, signatures_df: DataFrame
) -> DataFrame:
    """Return each unresolved ``region``'s members, their sizes, and its ``shortest`` member."""
    members_df = (
        collisions_df.filter("region is not null").select("region", "doc_id").distinct()
    )
    members_df = stage(
        members_df.join(signatures_df.select("doc_id", "n_shingles"), "doc_id")
    )
    shortest = F.min(struct("n_shingles", "doc_id")).alias("shortest")
    return keys.lookup(
        members_df, members_df.groupBy("region").agg(shortest), "region", "inner"
    )


def _generate_candidate_pairs(
    collisions_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Return all pairs from resolved regions and each document's top pairs from unresolved ones."""
    pairs_df = (
        collisions_df.filter("doc_id != partner")
        .groupBy("doc_id", "partner")
        .agg(F.max("depth").alias("depth"), F.max(isnull("region")).alias("settled"))
    )
    resolved_df = pairs_df.filter("settled")
    unresolved_df = pairs_df.filter("not settled")
    top_pairs_df = ordering.top_n_per_group(
        unresolved_df, ["doc_id"], [desc("depth"), "partner"], FIRST_TRIES
    )
    shortest_pairs_df = members_df.groupBy("doc_id").agg(
        F.min("shortest")["doc_id"].alias("partner")
    )
    candidates_df = keys.union_by_name(
        resolved_df, top_pairs_df, shortest_pairs_df
    ).select("doc_id", "partner")
    return candidates_df.filter("doc_id != partner").distinct()


def _confirmed(
    pairs_df: DataFrame, texts_df: DataFrame, words: int, percent: int
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold.

    Texts are shuffled instead of shingle sets because they are smaller.
    """

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches, columns=("text", "partner_text")):
            left_sets, right_sets = (
                build_shingle_sets(chunk[name], words)
                for name in ("text", "partner_text")
            )
            set_pairs = zip(left_sets, right_sets, strict=True)
            overlaps = [
                len(np.intersect1d(*pair, assume_unique=True)) for pair in set_pairs
            ]
            is_similar = meets_jaccard_threshold(
                np.array(overlaps), left_sets.sizes, right_sets.sizes, percent
            )
            yield chunk.select(["doc_id", "partner"]).filter(pa.array(is_similar))

    pair_texts_df = pairs_df.join(texts_df, "doc_id").join(
        texts_df.toDF("partner", "partner_text"), "partner"
    )
    return pair_texts_df.mapInArrow(verify_pairs, EDGE_SCHEMA)


def _with_component(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each document's ``component``, defaulting to its own id."""
    joined_df = rows.join(components_df.toDF("doc_id", "component"), "doc_id", "left")
    return joined_df.withColumn("component", coalesce("component", "doc_id"))


def _find_missed_edges(
    members_df: DataFrame, texts_df: DataFrame, words: int, percent: int
) -> DataFrame:
    """Find edges between components that have similar documents in an unresolved region.

    A document's overlap with another component is bounded by the number of shingles its own
    component shares with all others. The document is pruned if that bound misses the threshold even
    for the region's shortest member, as when a region is dense only because its documents quote the
    same passage.

    Regions are grouped by their largest component, so a large cluster is processed once across all
    trees. Its members need not be compared with each other: only documents outside that component
    are compared against the whole group.
    """
    member_texts_df = stage(
        texts_df.join(members_df.select("doc_id").distinct(), "doc_id")
    )
    overlap_bounds_df = member_texts_df.drop("text").join(
        stage(_count_shared_shingles(member_texts_df, words)), "component"
    )
    max_overlap = least("shared", "n_shingles")
    size = col("n_shingles")
    may_match = meets_jaccard_threshold(
        max_overlap, size, greatest(max_overlap, "shortest.n_shingles"), percent
    )
    candidates_df = stage(
        members_df.join(overlap_bounds_df, "doc_id").filter(may_match)
    )

    component_counts_df = candidates_df.groupBy("region", "component").count()
    largest_component = F.max(struct("count", "component"))["component"]
    regions_df = component_counts_df.groupBy("region").agg(
        largest_component.alias("group"), count("*").alias("parties")
    )
    group_members_df = candidates_df.join(
        stage(regions_df.filter("parties > 1")), "region"
    ).select("group", "doc_id")
    group_texts_df = (
        stage(group_members_df.distinct())
        .join(member_texts_df, "doc_id")
        .withColumnRenamed("doc_id", "id")
    )
    group_texts_df = group_texts_df.withColumn("weight", octet_length("text"))

    def compare_blocks(probe_block: pa.Table, build_block: pa.Table) -> pa.Table:
        edges = np.array(
            list(_find_spanning_edges(probe_block, build_block, words, percent)),
            np.int64,
        )
        return pa.table(list(edges.reshape(-1, 2).T), ["doc_id", "partner"])

    return meet_in_blocks(
        group_texts_df.filter("component != group"),
        group_texts_df,
        compare_blocks,
        EDGE_SCHEMA,
        CHUNK_BYTES,
    )


def _count_shared_shingles(texts_df: DataFrame, words: int) -> DataFrame:
    """Count the distinct shingles of each ``component`` that are ``shared`` with another one."""

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches):
            shingle_sets = build_shingle_sets(chunk["text"], words)
            shingles = to_list_array(
                shingle_sets.hashes.view(np.int64), shingle_sets.sizes
            )
            yield pa.record_batch(
                {"component": chunk["component"], "shingles": shingles}
            )

    shingle_sets_df = texts_df.mapInArrow(
        extract_shingles, "component long, shingles array<long>"
    )
    shingles_df = shingle_sets_df.select(
        "component", explode("shingles").alias("shingle")
    ).distinct()
    shingle_counts_df = shingles_df.groupBy("shingle").agg(
        F.min("component").alias("only"), count("*").alias("n")
    )
    unshared_df = shingle_counts_df.filter("n = 1").select("only", lit(-1))
    deltas_df = shingles_df.select("component", lit(1).alias("shared")).union(
        unshared_df
    )
    return deltas_df.groupBy("component").agg(F.sum("shared").alias("shared"))


def _find_spanning_edges(
    probe_block: pa.Table, build_block: pa.Table, words: int, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of component edges connecting all similar documents across two blocks."""
    build_sets = build_shingle_sets(build_block["text"].combine_chunks(), words)
    order = np.argsort(build_sets.hashes)
    sorted_hashes = build_sets.hashes[order]
    row_indices = segment_ids(build_sets.sizes)[order]
    components = np.concatenate(
        [block["component"].to_numpy() for block in (build_block, probe_block)]
    )
    probe_sets = build_shingle_sets(probe_block["text"].combine_chunks(), words)
    for row, shingles in enumerate(probe_sets, start=len(build_block)):
        starts = np.searchsorted(sorted_hashes, shingles)
        ends = np.searchsorted(sorted_hashes, shingles, "right")
        overlaps = np.bincount(
            row_indices[concat_ranges(starts, ends - starts)],
            minlength=len(build_block),
        )
        matched = components[: len(build_block)][
            meets_jaccard_threshold(overlaps, len(shingles), build_sets.sizes, percent)
        ]
        to_merge = np.setdiff1d(matched, components[row])
        yield from ((components[row], other) for other in to_merge)
        components[np.isin(components, to_merge)] = components[row]
