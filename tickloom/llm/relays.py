"""Multi-stage shuffle that routes entries to any number of shards in packets that do not shrink as the corpus grows.

Each slice of rows emits one packet per destination. With a million shards that would degrade to one row per entry, so
each sender is limited to `fan_out` destinations. Above that limit a destination is a span, a contiguous range of
shards. Each of its relays merges about one shard's worth of packets and repartitions them into smaller spans. Every
relay stage adds a shuffle.

Each packet is serialised into a single binary value. This uses less than half the disk space of its list columns, and
Spark copies it as a whole instead of converting each element.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    flatten_list_column,
    to_list_array,
    lengths_to_offsets,
    runs,
)
from tickloom.llm.batches import Columns, arrow_schema, map_shards, map_slices
from tickloom.llm.tables import shard_id

# A slice of text has about 400,000 words, which gives roughly 50 per packet.
FAN_OUT = 8192

_PACKET_SCHEMA = "shard int, size int, body binary"


def shuffle_packets(
    df: DataFrame,
    map_fn: Callable[..., Columns],
    entry_schema: str,
    reduce_fn: Callable[[pa.Table], Columns],
    output_schema: str,
    shards: int,
    fan_out: int = FAN_OUT,
    hashes: Collection[str] = (),
) -> DataFrame:
    """Shuffle packets with the list columns in `entry_schema` to their shards, and apply `reduce_fn` to each shard.

    `map_fn(slice, shards=, span=)` returns a slice's packets, as built by `build_packets`. Relays are assigned by a
    packet's position within its task, so `df` must have a deterministic order for task retries to pick the same ones.
    The columns must hold signed integers. `hashes` names the incompressible columns; the others are delta-encoded, so
    their adjacent values should be similar.
    """
    stage_spans = spans(shards, fan_out)
    schemas = {
        span: arrow_schema(entry_schema + (", target array<int>" if span > 1 else ""))
        for span in stage_spans
    }
    codecs = {span: PacketCodec(schema, hashes) for span, schema in schemas.items()}

    def emit_packets(batch: pa.RecordBatch) -> Columns:
        return codecs[stage_spans[0]].seal(
            map_fn(batch, shards=shards, span=stage_spans[0])
        )

    def relay_packets(incoming: pa.Table, span: int, next_span: int) -> Columns:
        return codecs[next_span].seal(
            _forward_packets(codecs[span].unseal(incoming), next_span)
        )

    packets = map_slices(df, emit_packets, _PACKET_SCHEMA)
    for span, next_span in pairwise(stage_spans):
        routed = packets.withColumn(
            "shard",
            F.col("shard") * span + shard_id(span, F.monotonically_increasing_id()),
        )
        packets = map_shards(
            routed,
            partial(relay_packets, span=span, next_span=next_span),
            _PACKET_SCHEMA,
            shards,
        )
    return map_shards(
        packets,
        lambda incoming: reduce_fn(codecs[1].unseal(incoming)),
        output_schema,
        shards,
    )


class PacketCodec:
    """Serialises a packet as its raw hash columns followed by its other columns, delta-encoded and zstd-compressed."""

    def __init__(self, entry_schema: pa.Schema, hashes: Collection[str]) -> None:
        dtypes = {
            field.name: np.dtype(f"<i{field.type.value_type.byte_width}")
            for field in entry_schema
        }
        self._plain = np.dtype([(name, dtypes.pop(name)) for name in hashes])
        self._stepped = dtypes

    def seal(self, packets: Columns) -> Columns:
        """Serialise each packet into its `shard`, `size` (the number of entries) and binary `body`."""
        offsets = packets[next(iter(self._stepped))].offsets.to_numpy()
        hash_records = np.empty(offsets[-1], self._plain)
        for name in self._plain.names:
            hash_records[name] = flatten_list_column(packets[name])
        columns = [
            flatten_list_column(packets[name]).astype(dtype, copy=False)
            for name, dtype in self._stepped.items()
        ]
        byte_planes = np.concatenate(
            [_delta_encode(values, offsets[:-1]) for values in columns]
        )
        codec = pa.Codec("zstd")
        bodies = [
            hash_records[start:end].tobytes()
            + codec.compress(byte_planes[:, start:end].tobytes(), asbytes=True)
            for start, end in pairwise(offsets.tolist())
        ]
        return {"shard": packets["shard"], "size": np.diff(offsets), "body": bodies}

    def unseal(self, serialised: pa.Table) -> pa.Table:
        """Deserialise one or more packets into their list columns."""
        sizes = serialised["size"].to_pylist()
        codec = pa.Codec("zstd")
        hash_buffers = []
        blocks = []
        *split_points, width = np.cumsum(
            [dtype.itemsize for dtype in self._stepped.values()]
        ).tolist()
        for size, body in zip(sizes, serialised["body"].to_pylist()):
            hash_buffers.append(body[: size * self._plain.itemsize])
            block = codec.decompress(
                body[len(hash_buffers[-1]) :], size * width, asbytes=True
            )
            blocks.append(np.ndarray((width, size), np.uint8, block))
        offsets = lengths_to_offsets(sizes)
        hash_records = np.ndarray(offsets[-1], self._plain, b"".join(hash_buffers))
        columns = {name: hash_records[name] for name in self._plain.names}
        for name, byte_planes in zip(
            self._stepped, np.split(np.concatenate(blocks, axis=1), split_points)
        ):
            columns[name] = _delta_decode(byte_planes, offsets[:-1])
        return pa.table(
            {name: to_list_array(offsets, values) for name, values in columns.items()}
        )


def spans(shards: int, fan_out: int = FAN_OUT) -> list[int]:
    """Return the shards per destination at each stage, ending at 1, using the fewest stages with a balanced fan-out."""
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    n_stages = next(n for n in count(1) if fan_out**n >= shards)
    factor = min(math.ceil(shards ** (1 / n_stages)), fan_out)
    return [factor**level for level in reversed(range(n_stages))]


def build_packets(
    targets: np.ndarray, entries: Mapping[str, np.ndarray], span: int
) -> Columns:
    """Group entries into one packet per span of shards. The entries must be sorted by `targets // span`."""
    starts, sizes = runs(targets // span)
    offsets = lengths_to_offsets(sizes)
    columns = {**entries, "target": targets}
    return {"shard": targets[starts] // span} | {
        name: to_list_array(offsets, values) for name, values in columns.items()
    }


def _forward_packets(incoming: pa.Table, span: int) -> Columns:
    entries = {
        name: flatten_list_column(incoming[name]) for name in incoming.column_names
    }
    targets = entries.pop("target")
    order = np.argsort(targets // span, kind="stable")
    return build_packets(
        targets[order], {name: values[order] for name, values in entries.items()}, span
    )


def _delta_encode(values: np.ndarray, packet_starts: np.ndarray) -> np.ndarray:
    """Delta-encode the values within each packet, zigzag-encode the deltas, and return one row per byte plane."""
    deltas = values.copy()
    deltas[1:] -= values[:-1]
    deltas[packet_starts] = values[packet_starts]
    zigzag = (deltas << 1) ^ (deltas >> (8 * deltas.itemsize - 1))
    return zigzag.view(np.uint8).reshape(-1, deltas.itemsize).T.copy()


def _delta_decode(byte_planes: np.ndarray, packet_starts: np.ndarray) -> np.ndarray:
    """Invert `_delta_encode`. Deltas and sums wrap identically on overflow, so all values round-trip exactly."""
    zigzag = np.stack(byte_planes, axis=1).view(f"<u{len(byte_planes)}").ravel()
    deltas = ((zigzag >> 1) ^ -(zigzag & 1)).view(f"<i{len(byte_planes)}")
    deltas[packet_starts[1:]] -= np.add.reduceat(
        deltas, packet_starts, dtype=deltas.dtype
    )[:-1]
    return np.cumsum(deltas, dtype=deltas.dtype)
