"""Aggregate counts by 64-bit key across the corpus and return the totals to the senders that contributed or queried.

Each sender partitions its distinct keys, each with a few counts, into packets by hash range. The packets for a range
are merged into one sorted hash array, which is used to respond to all of them. Responses preserve the key order of
their packet, so they omit the keys.

A sender writes to at most `FAN_OUT` ranges, so packets do not shrink as the corpus grows. When more shards are needed,
relays merge the packets of a few hundred senders and repartition them. A hot key shared by every sender is therefore
summed by tree aggregation and never skews a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    HashGroups,
    narrowed,
    lengths_to_offsets,
    pack_arrays,
    pack_records,
    runs,
    unpack_arrays,
    unpack_records,
)
from tickloom.llm.batches import (
    MAX_TASKS,
    Columns,
    map_groups,
    map_cogroups,
    map_shards,
)
from tickloom.llm.tables import shard_id

FAN_OUT = 512
SHARD_KEYS = 1_500_000

# A sender with a negative ID contributes counts but receives no response.
PACKETS = "sender long, shard int, keys binary, counts binary"
# One response per shard carries a `histogram` of the shard's keys by their first sum, with buckets 0 to 4 and 5+.
ANSWERS = f"{PACKETS}, histogram array<long>"
_HISTOGRAM_TOP = 5


@dataclass(frozen=True)
class ShufflePlan:
    """Routes keys to shards in `hops` shuffle stages, each of which partitions into `fan_out` hash ranges."""

    fan_out: int
    hops: int = 1

    @classmethod
    def for_keys(cls, keys: int) -> ShufflePlan:
        hops = cls.hops_for(keys, FAN_OUT)
        return cls(max(math.ceil((keys / SHARD_KEYS) ** (1 / hops)), 2), hops)

    @staticmethod
    def hops_for(keys: int, fan_out: int) -> int:
        return math.ceil(math.log(max(keys / SHARD_KEYS, 2), fan_out))

    @property
    def shards(self) -> int:
        return self.fan_out**self.hops

    def waves(self, count: int) -> list[ShuffleWave]:
        """Split the first stage's hash ranges into at most `count` waves that can be processed sequentially."""
        boundaries = np.linspace(
            0, self.fan_out, min(count, self.fan_out) + 1, dtype=int
        ).tolist()
        return [ShuffleWave(self, first, end) for first, end in pairwise(boundaries)]


@dataclass(frozen=True)
class ShuffleWave:
    """The keys in hash ranges `first` to `end - 1` of a shuffle plan's first stage."""

    route: ShufflePlan
    first: int
    end: int

    def holds(self, keys: np.ndarray) -> np.ndarray:
        start_key, end_key = (
            -(-(range_id << 32) // self.route.fan_out) << 32
            for range_id in (self.first, self.end)
        )
        return (keys >= start_key) & (keys <= end_key - 1)


def deal(
    sender: int, keys: np.ndarray, counts: Sequence[np.ndarray], ranges: int
) -> Columns:
    """Partition sorted distinct keys into `PACKETS` rows. `counts` has one row of non-negative integers per metric."""
    shard_ids, counts = (keys >> 32) * ranges >> 32, list(map(narrowed, counts))
    starts, sizes = runs(shard_ids)
    spans = list(map(slice, starts, starts + sizes))
    deltas = np.diff(keys)
    return {
        "sender": np.full(len(spans), sender),
        "shard": shard_ids[starts],
        "keys": [
            keys[span.start].tobytes() + pack_arrays(deltas[span.start : span.stop - 1])
            for span in spans
        ],
        "counts": [pack_arrays(*[row[span] for row in counts]) for span in spans],
    }


def aggregate_packets(
    packets: DataFrame, wave: ShuffleWave, keep: bool = False, number: bool = False
) -> DataFrame:
    """Sum a wave's packets by key and return the responses in the `ANSWERS` schema.

    If `keep` is set, each shard's merged array is also returned, as a packet with a negative sender ID that can be
    passed to later calls. If `number` is set, the response for each distinct key is a unique ID instead of its sums.
    """
    plan = wave.route
    num_tasks = min((wave.end - wave.first) * plan.shards // plan.fan_out, MAX_TASKS)

    def aggregate_stage(packets_df: DataFrame, ranges: int) -> DataFrame:
        if ranges == plan.shards:
            return map_shards(
                packets_df,
                partial(_reduce_shard, keep_as=plan.fan_out * keep, number=number),
                ANSWERS,
                num_tasks,
            )
        relays_per_range = plan.shards // ranges
        relay_id = F.col("shard").cast("long") * relays_per_range + shard_id(
            relays_per_range, "sender"
        )
        requests_df = packets_df.withColumn("relay", relay_id).repartition(
            num_tasks, "relay"
        )
        forwarded_df = map_groups(
            requests_df,
            "relay",
            partial(_forward_packets, ranges=ranges * plan.fan_out),
            PACKETS,
        )
        responses_df = aggregate_stage(
            forwarded_df, ranges * plan.fan_out
        ).withColumnRenamed("sender", "relay")
        return map_cogroups(
            requests_df,
            responses_df.repartition(num_tasks, "relay"),
            "relay",
            _relay_responses,
            ANSWERS,
        )

    return aggregate_stage(packets, plan.fan_out)


def unpack_responses(responses: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sums for one sender's sorted keys and a mask of the keys for which it is the unique first sender."""
    *sums, is_duplicate = unpack_records(
        *responses.select(["shard", "counts"]).sort_by("shard")["counts"].to_pylist()
    )
    return sums, is_duplicate == 0


class _MergedPackets:
    """Packets merged into one sorted hash array, with the distinct keys in `groups.keys` and their totals in `sums`."""

    def __init__(self, packets: pa.Table) -> None:
        self._packets = packets = packets.sort_by("sender")
        deltas = (
            np.append(np.frombuffer(data, "<u8", 1), unpack_arrays(data[8:]))
            for data in packets["keys"].to_pylist()
        )
        keys = list(map(np.cumsum, deltas))
        self._offsets = lengths_to_offsets(list(map(len, keys)))
        self.groups = HashGroups(np.concatenate(keys))
        self.sums = self.groups.sums(unpack_arrays(*packets["counts"].to_pylist()))

    def answers(
        self, sums: Sequence[np.ndarray], is_first: np.ndarray | bool
    ) -> dict[str, list]:
        is_duplicate = np.ones(self._offsets[-1], bool)
        is_duplicate[self.groups.firsts] = np.logical_not(is_first)
        rows = [
            *[narrowed(row).take(self.groups.numbers) for row in sums],
            is_duplicate,
        ]
        request_indices = np.flatnonzero(self._packets["sender"].to_numpy() >= 0)
        counts = [
            pack_records(
                *[row[self._offsets[i] : self._offsets[i + 1]] for row in rows]
            )
            for i in request_indices
        ]
        routing_columns = {
            name: self._packets[name].take(request_indices).to_pylist()
            for name in ("sender", "shard")
        }
        return routing_columns | {
            "keys": [None] * len(request_indices),
            "counts": counts,
            "histogram": [None] * len(request_indices),
        }


def _reduce_shard(packets: pa.Table, keep_as: int, number: bool) -> Columns:
    merged = _MergedPackets(packets)
    shard = packets["shard"][0].as_py()
    responses = merged.answers(
        [(shard << 32) + np.arange(merged.sums.shape[1])] if number else merged.sums,
        True,
    )
    if keep_as:
        state_packet = deal(-1 - shard, merged.groups.keys, merged.sums, keep_as) | {
            "histogram": [None]
        }
        responses = {
            name: [*values, *state_packet[name]] for name, values in responses.items()
        }
    return _with_histogram(
        responses,
        np.bincount(
            merged.sums[0].clip(max=_HISTOGRAM_TOP), minlength=_HISTOGRAM_TOP + 1
        ),
    )


def _forward_packets(packets: pa.Table, ranges: int) -> Columns:
    merged = _MergedPackets(packets)
    return deal(packets["relay"][0].as_py(), merged.groups.keys, merged.sums, ranges)


def _relay_responses(packets: pa.Table, returned: pa.Table) -> Columns:
    if not len(packets):
        return returned.rename_columns({"relay": "sender"}).to_pydict()
    histograms = [
        np.zeros(_HISTOGRAM_TOP + 1, np.int64),
        *returned["histogram"].drop_null().to_pylist(),
    ]
    return _with_histogram(
        _MergedPackets(packets).answers(*unpack_responses(returned)),
        np.sum(histograms, axis=0),
    )


def _with_histogram(responses: dict[str, list], histogram: np.ndarray) -> Columns:
    if responses["histogram"]:
        responses["histogram"][0] = histogram
    return responses
