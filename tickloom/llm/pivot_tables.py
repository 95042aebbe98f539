"""Find all pairs of 64-bit fingerprints within a Hamming distance, using their distances to fixed pivots.

By the triangle inequality, two fingerprints within `d` bits differ by at most `d` in their distance to any pivot. A
candidate pair is therefore pruned as soon as one of its pivot table coordinates differs by more than `d`, and only the
remaining pairs are compared bitwise.

The pivot table also determines the partitioning. The 64 bits are split into 16 bands, each with four pivots that differ
from a base pivot only in that band. A row's distances to these, minus its distance to the base, depend only on that
band. If the bands are divided into `d + 1` parts, then by the pigeonhole principle a close pair matches on all the
coordinates of one part, and so lands in the same cell for that part. Oversized cells are split again on their unused
(free) bands, which also preserves every pair.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import GOLDEN_GAMMA, mix64, ranges, runs
from tickloom.llm.batches import Columns, map_shards, map_slices
from tickloom.llm.tables import StagingArea, compute_shard_count, shard_id, stage

_NUM_BANDS = 16
_BAND_BITS = 4
_RANDOM_PIVOTS = mix64(np.arange(1, 33, dtype=np.uint64) * GOLDEN_GAMMA)
_BASE_PIVOT_INDEX = 0
# Each band pivot is the base pivot with all but one of the band's bits flipped. Together, the four determine the band.
_FLIP_MASKS = [
    (0b1111 ^ 1 << bit) << band * _BAND_BITS
    for band in range(_NUM_BANDS)
    for bit in range(_BAND_BITS)
]
PIVOTS = np.concatenate(
    [
        _RANDOM_PIVOTS,
        _RANDOM_PIVOTS[_BASE_PIVOT_INDEX] ^ np.array(_FLIP_MASKS, np.uint64),
    ]
)

# A cell with `d` free bands cannot be split further, and holds up to 16^d fingerprints.
MAX_SUPPORTED_DISTANCE = 4
MAX_CELL_ROWS = 1024
_ROWS_PER_SHARD = 400_000
_PAIRS_PER_BATCH = 1_000_000
_CELL_SCHEMA = "fingerprint long, cell long, free int"


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return edges (a, b) between distinct `fingerprint` values with the same connected components as all close pairs."""
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_SUPPORTED_DISTANCE}")
    find_edges = partial(_find_edges_in_cells, max_distance=max_distance)
    with StagingArea() as staging:
        cells = _build_candidate_cells(fingerprints, max_distance, cell_rows, staging)
        num_shards = compute_shard_count(cells, cells.count(), _ROWS_PER_SHARD)
        return stage(
            map_shards(
                cells.withColumn("shard", shard_id(num_shards, "cell")),
                find_edges,
                "a long, b long",
                num_shards,
            )
        )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix, with one row per pivot and one column per fingerprint."""
    return np.stack([np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS]).view(
        np.int8
    )


def filter_candidate_pairs(
    table: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> tuple[np.ndarray, ...]:
    """Keep the pairs of pivot table columns whose largest coordinate difference is at most `limit`."""
    for distances in table:
        within_limit = np.flatnonzero(
            np.abs(distances[left] - distances[right]) <= limit
        )
        left = left[within_limit]
        right = right[within_limit]
    return left, right


def _build_candidate_cells(
    fingerprints: DataFrame, max_distance: int, cell_rows: int, staging: StagingArea
) -> DataFrame:
    """Return (cell, fingerprint) for cells with more than one row, repeatedly splitting oversized cells."""
    pending = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("cell")
    ).distinct()
    pending = pending.withColumn("free", F.lit(2**_NUM_BANDS - 1))
    finished = []
    while True:
        # Splitting twice fixes over half of the bits, enough to separate billions of unrelated texts.
        split = partial(
            _split_cells, parts=max_distance + 1, times=1 if finished else 2
        )
        cells = staging.stage(map_slices(pending, split, _CELL_SCHEMA))
        needs_split = (F.count("*") > cell_rows) & (
            F.bit_count(F.min("free")) > max_distance
        )
        sizes = cells.groupBy("cell").agg(
            F.count("*").alias("rows"), needs_split.alias("crowded")
        )
        candidates = staging.stage(
            cells.join(sizes.filter("rows > 1").drop("rows"), "cell")
        )
        staging.release(cells)
        finished.append(candidates.filter("not crowded").select("cell", "fingerprint"))
        pending = candidates.filter("crowded")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, finished)


def _split_cells(batch: pa.RecordBatch, parts: int, times: int) -> Columns:
    fingerprints, cells, free_masks = (
        batch[name].to_numpy() for name in ("fingerprint", "cell", "free")
    )
    table = compute_pivot_distances(fingerprints.view(np.uint64))
    band_coordinates = np.ascontiguousarray(
        (table[len(_RANDOM_PIVOTS) :] - table[_BASE_PIVOT_INDEX]).T
    ).view(np.uint32)
    band_hashes = mix64(
        band_coordinates + np.arange(1, _NUM_BANDS + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    band_flags = 1 << np.arange(_NUM_BANDS)
    rows, cells, is_free = (
        np.arange(len(batch)),
        cells.view(np.uint64),
        free_masks[:, None] & band_flags > 0,
    )
    for _ in range(times):
        part_ids = np.cumsum(is_free, axis=1) % parts
        is_fixed = np.concatenate(
            [is_free & (part_ids == part) for part in range(parts)]
        )
        rows, is_free = np.tile(rows, parts), np.tile(is_free, (parts, 1)) & ~is_fixed
        cells = mix64(
            np.tile(cells, parts) + (band_hashes[rows] * is_fixed).sum(axis=1)
        )
    return {
        "fingerprint": fingerprints[rows],
        "cell": cells.view(np.int64),
        "free": (is_free * band_flags).sum(axis=1),
    }


def _find_edges_in_cells(shard: pa.Table, max_distance: int) -> Columns:
    """Generate candidate pairs in each cell by base pivot distance, prune with all pivots, and verify the remainder."""
    fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
    cells = shard["cell"].to_numpy()
    sort_key = 128 * np.unique(cells, return_inverse=True)[1] + np.bitwise_count(
        fingerprints ^ PIVOTS[_BASE_PIVOT_INDEX]
    )
    order = np.argsort(sort_key)
    fingerprints = fingerprints[order]
    sort_key = sort_key[order]
    table = compute_pivot_distances(fingerprints)
    pair_counts = (
        np.searchsorted(sort_key, sort_key + max_distance, "right")
        - np.arange(len(sort_key))
        - 1
    )

    nodes, node_indices = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    for start, length in zip(*runs(np.cumsum(pair_counts) // _PAIRS_PER_BATCH)):
        rows = np.arange(start, start + length)
        pairs = np.repeat(rows, pair_counts[rows]), ranges(rows + 1, pair_counts[rows])
        left, right = filter_candidate_pairs(table, *pairs, max_distance)
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = _union_components(
            roots, node_indices[left[is_match]], node_indices[right[is_match]]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return {"a": nodes[non_roots], "b": nodes[roots[non_roots]]}


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorised union-find, so a task emits at most one edge per fingerprint however many pairs it finds."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
