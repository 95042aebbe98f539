"""Bit-sliced Bloom filters: one filter per set, interleaved so that a single probe tests eight sets at once.

All filters share the same size and hash functions. Each slot is a bitmask with one bit per set, and ANDing the masks
at a key's slots gives the sets that may contain the key. Keys are 64-bit hashes, and each 32-bit half selects a slot.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import lengths_to_offsets
from tickloom.llm.batches import Columns, map_shards

_NUM_HASHES = 2
_MIN_SLOTS = 64
_SLOTS_PER_PAGE = 2**18


@dataclass(frozen=True)
class BitSlicedBloomFilters:
    """Bloom filters for `sets` sets. `planes` has one row of bitmasks per eight sets, with a power-of-two length."""

    planes: np.ndarray
    sets: int

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The false positive rate of each set's filter, estimated from its fill ratio."""
        filled_slots = [
            np.count_nonzero(self.planes[set_id // 8] & 1 << set_id % 8)
            for set_id in range(self.sets)
        ]
        return (np.array(filled_slots) / self.planes.shape[1]) ** _NUM_HASHES

    def masks(self, keys: np.ndarray) -> np.ndarray:
        """Return, for each plane and key, a bitmask of the sets that may contain the key."""
        slots = keys.view(np.uint32) & np.uint32(self.planes.shape[1] - 1)
        mask_pairs = self.planes.take(slots, axis=1).view(np.uint16)
        return (mask_pairs & mask_pairs >> 8).astype(np.uint8)

    def hits(
        self, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the filter hits for each range `keys[start:end]` and each set, using a popcount of the set's bits."""
        masks = self.masks(keys)
        counts = np.empty((len(starts), self.sets), np.int64)
        bitmap = np.zeros(len(keys) // 64 + 1, np.uint64)
        word_index, bit_offset = np.divmod([starts, ends], 64)
        low_mask = (np.uint64(1) << bit_offset.astype(np.uint64)) - np.uint64(1)
        for set_id in range(self.sets):
            packed = np.packbits(
                masks[set_id // 8] & 1 << set_id % 8, bitorder="little"
            )
            bitmap.view(np.uint8)[: len(packed)] = packed
            prefix_counts = lengths_to_offsets(np.bitwise_count(bitmap))[
                word_index
            ] + np.bitwise_count(bitmap[word_index] & low_mask)
            counts[:, set_id] = prefix_counts[1] - prefix_counts[0]
        return counts

    def corrected(self, hits: np.ndarray, num_queried: np.ndarray) -> np.ndarray:
        """Return unbiased estimates of the number of true members among `num_queried` keys.

        Every miss is a true negative, but false positives hide some non-members, so the miss count is scaled up.
        """
        true_negative_rates = np.maximum(
            1 - self.false_positive_rates, np.finfo(float).eps
        )
        return (
            num_queried[:, None] - (num_queried[:, None] - hits) / true_negative_rates
        )


def build_filters(
    members: DataFrame, sets: int, false_positive_rate: float, max_bytes: int
) -> BitSlicedBloomFilters:
    """Build Bloom filters from `members` (set, key), with sets numbered from 0. Tasks build them page by page.

    Filters are sized so that the largest set meets `false_positive_rate`, up to a total of `max_bytes`. Every member is
    always inserted, so a tight size limit only increases false positives.
    """
    num_planes = max(math.ceil(sets / 8), 1)
    if max_bytes < num_planes * _MIN_SLOTS:
        raise ValueError(
            f"{sets} filters need at least {num_planes * _MIN_SLOTS} bytes"
        )
    max_set_size = members.groupBy("set").count().agg(F.max("count")).first()[0] or 0
    target_slots = max(
        -_NUM_HASHES
        * max_set_size
        / math.log1p(-(false_positive_rate ** (1 / _NUM_HASHES))),
        _MIN_SLOTS,
    )
    num_slots = 2 ** min(
        math.ceil(math.log2(target_slots)), (max_bytes // num_planes).bit_length() - 1
    )
    page_size = min(num_slots, _SLOTS_PER_PAGE)

    hash_halves = members.select(
        "set", F.explode(F.array("key", F.shiftright("key", 32))).alias("half")
    )
    global_slot = F.shiftright("set", 3) * num_slots + F.col("half").bitwiseAND(
        num_slots - 1
    )
    bits_to_set = hash_halves.select(
        F.floor(global_slot / page_size).cast("int").alias("shard"),
        (global_slot % page_size).alias("slot"),
        "set",
    )
    pages = np.zeros((num_planes * num_slots // page_size, page_size), np.uint8)
    for page_id, masks in map_shards(
        bits_to_set,
        partial(_build_filter_page, size=page_size),
        "page int, masks binary",
        len(pages),
    ).collect():
        pages[page_id] = np.frombuffer(masks, np.uint8)
    return BitSlicedBloomFilters(pages.reshape(num_planes, num_slots), sets)


def _build_filter_page(marks: pa.Table, size: int) -> Columns:
    masks = np.zeros(size, np.uint8)
    np.bitwise_or.at(
        masks,
        marks["slot"].to_numpy(),
        (1 << marks["set"].to_numpy() % 8).astype(np.uint8),
    )
    return {"page": [marks["shard"][0].as_py()], "masks": [masks.tobytes()]}
