"""Substring deduplication: remove passages that occur in an earlier document, using fixed-block anchors.

Every document is split into non-overlapping blocks of half a window, rounded up, so any repeated window contains one
whole block of its earlier occurrence. Deduplication then runs in three passes:

1. Build an index of the blocks, sharded by hash, and probe it with every rolling window of block length. Both sides
   of a match become anchors.
2. Extend each anchor to every full window that contains it. A candidate window is a duplicate if an anchor in an
   earlier document yields the same window. This is resolved per window rather than per pair of anchors, so the cost
   is linear, not quadratic, in the number of documents that share a passage.
3. Merge the duplicate windows into maximal repeats and remove them.

Each slice of documents shuffles its hashes in packets, through relays when there are many shards. A hash that repeats
within a slice is sent for only one of its documents, so a very common passage does not skew its shard. Windows are
compared by a 64-bit hash of their words.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import relays
from tickloom.llm.arrays import (
    HashGroups,
    window_coverage_mask,
    flatten_list_column,
    from_buffer,
    to_list_array,
    mix64,
    lengths_to_offsets,
    to_struct_array,
    runs,
)
from tickloom.llm.batches import Columns, temp_column_name, with_batch_columns
from tickloom.llm.tables import StagingArea, compute_shard_count, stage
from tickloom.llm.words import TokenisedTexts, text_or_empty, hash_windows

# Bytes of input text per shard of hashes. A task needs about fifteen times as much memory.
SHARD_BYTES = 8 * 2**20

# Packet entry kinds: an index block, a probe against its shard, or a match already resolved within its slice.
_BLOCK, _PROBE, _SETTLED = range(3)

_BLOCK_SCHEMA = (
    "kind array<tinyint>, key array<int>, doc_id array<long>, place array<int>"
)
_WINDOW_SCHEMA = "kind array<tinyint>, key array<long>, doc_id array<long>, text_hash array<long>, place array<int>"
_RESULT_SCHEMA = "n_words long, n_removed long, repeats array<struct<first_word: int, n_words: int>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = relays.FAN_OUT,
) -> DataFrame:
    """Return `docs` with the added columns n_words, n_removed, repeats (first_word, n_words) and kept_text.

    A word is removed if it is part of `window` consecutive words that also occur in a document with a smaller doc_id.
    Windows are always matched against the original input. `kept_text` is `text` with only those passages removed.

    Null text is treated as empty. Rows with the same doc_id are not deduplicated against each other, and each is
    processed using its own text. Rows with a null doc_id cannot be ordered, so they neither lose passages nor cause
    removals. Empty input returns no rows. Each text is loaded whole and needs about 25 times its size in memory.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    text = text_or_empty("text")
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text.alias("text")
    )
    shards = compute_shard_count(
        texts, texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, shard_bytes
    )
    with StagingArea() as staging:
        anchors = staging.stage(
            _find_anchors(texts, (window + 1) // 2, shards, fan_out)
        )
        repeated_windows = stage(
            _find_repeated_windows(
                texts.join(anchors, "doc_id"), window, shards, fan_out
            )
        )

    match_col = temp_column_name()
    join_condition = (F.col(match_col).doc_id == F.col("doc_id")) & (
        F.col(match_col).text_hash == F.xxhash64(text)
    )
    joined = docs.join(
        repeated_windows.select(F.struct("*").alias(match_col)), join_condition, "left"
    )
    inputs = {"text": text, "marks": F.col(match_col).marks}
    return with_batch_columns(
        joined, partial(_remove_marked_words, window=window), inputs, _RESULT_SCHEMA
    ).drop(match_col)


def _find_anchors(texts: DataFrame, block: int, shards: int, fan_out: int) -> DataFrame:
    emit_fn = partial(_emit_blocks_and_probes, block=block)
    output_schema = "doc_id long, stretch int, bits long"
    matches = relays.shuffle_packets(
        _sort_for_determinism(texts),
        emit_fn,
        _BLOCK_SCHEMA,
        _match_probes,
        output_schema,
        shards,
        fan_out,
        ["key"],
    )
    return _collect_bitmaps(matches, "doc_id")


def _find_repeated_windows(
    anchored_texts: DataFrame, window: int, shards: int, fan_out: int
) -> DataFrame:
    emit_fn = partial(_emit_candidate_windows, window=window)
    output_schema = "doc_id long, text_hash long, stretch int, bits long"
    matches = relays.shuffle_packets(
        _sort_for_determinism(anchored_texts),
        emit_fn,
        _WINDOW_SCHEMA,
        _match_candidate_windows,
        output_schema,
        shards,
        fan_out,
        ["key"],
    )
    return _collect_bitmaps(matches, "doc_id", "text_hash")


def _sort_for_determinism(texts: DataFrame) -> DataFrame:
    """Sort within partitions so that retried tasks emit the same packets, which depend on which texts share a slice."""
    return texts.withColumn("text_hash", F.xxhash64("text")).sortWithinPartitions(
        "doc_id", "text_hash"
    )


def _collect_bitmaps(matches: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each document's marked words into one 64-bit bitmap per non-empty 64-word chunk (`stretch`)."""
    bitmaps = matches.groupBy(*keys, "stretch").agg(F.bit_or("bits").alias("bits"))
    return bitmaps.groupBy(*keys).agg(
        F.collect_list(F.struct("stretch", "bits")).alias("marks")
    )


def _emit_blocks_and_probes(
    batch: pa.RecordBatch, block: int, shards: int, span: int = 1
) -> Columns:
    """Emit the earliest block and latest probe per hash. Hashes repeated within the slice become anchors directly."""
    words = TokenisedTexts(batch["text"])
    keys, starts = _sort_windows_by_hash(words, words.window_starts(block), block)
    doc_ids = batch["doc_id"].to_numpy()[words.rows()[starts]]
    positions = words.places()[starts]
    run_lengths = runs(keys)[1]
    is_repeated = np.repeat(run_lengths > 1, run_lengths)
    block_indices = np.flatnonzero(positions % block == 0)

    def deduplicate_by_hash(indices: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        unique = indices[~is_repeated[indices]]
        duplicates = indices[is_repeated[indices]]
        duplicates = duplicates[
            doc_ids[duplicates]
            == _reduce_per_key(reducer, doc_ids[duplicates], keys[duplicates])
        ]
        return np.append(unique, duplicates[runs(keys[duplicates])[0]])

    indices_by_kind = {
        _BLOCK: deduplicate_by_hash(block_indices, np.minimum),
        _PROBE: deduplicate_by_hash(np.arange(len(keys)), np.maximum),
        _SETTLED: np.flatnonzero(is_repeated),
    }
    # A 32-bit hash is enough here: a collision only adds an anchor whose candidate windows fail to match.
    return _packets(
        indices_by_kind,
        keys,
        starts,
        shards,
        span,
        key=keys.astype(np.int32),
        doc_id=doc_ids,
        place=positions,
    )


def _match_probes(shard: pa.Table) -> Columns:
    kinds, keys, doc_ids, positions = (
        flatten_list_column(shard[name]) for name in ("kind", "key", "doc_id", "place")
    )
    blocks, probes = (np.flatnonzero(kinds == kind) for kind in (_BLOCK, _PROBE))
    encoded = pa.array(keys[blocks]).dictionary_encode()
    block_keys = encoded.dictionary
    block_codes = encoded.indices.to_numpy()
    matched_codes = pc.index_in(keys[probes], block_keys)
    probes = probes[matched_codes.is_valid().to_numpy(zero_copy_only=False)]
    probe_codes = matched_codes.drop_null().to_numpy()
    min_block_doc_id = np.full(len(block_keys), 2**63 - 1)
    max_probe_doc_id = np.full(len(block_keys), -(2**63))
    np.minimum.at(min_block_doc_id, block_codes, doc_ids[blocks])
    np.maximum.at(max_probe_doc_id, probe_codes, doc_ids[probes])

    is_match = kinds == _SETTLED
    is_match[probes] = doc_ids[probes] > min_block_doc_id[probe_codes]
    is_match[blocks] = doc_ids[blocks] < max_probe_doc_id[block_codes]
    return _encode_bitmaps(positions[is_match], doc_id=doc_ids[is_match])


def _emit_candidate_windows(
    batch: pa.RecordBatch, window: int, shards: int, span: int = 1
) -> Columns:
    """Emit the windows around every anchor. Duplicates of an earlier document in the slice are resolved locally."""
    words = TokenisedTexts(batch["text"])
    max_extension = window - (window + 1) // 2
    contains_anchor = window_coverage_mask(
        _decode_bitmaps(batch["marks"], words),
        max_extension + 1,
        len(words) + max_extension,
    )[max_extension:]
    starts = words.window_starts(window)
    keys, starts = _sort_windows_by_hash(words, starts[contains_anchor[starts]], window)
    rows = words.rows()[starts]
    doc_ids = batch["doc_id"].to_numpy()[rows]
    text_hashes = batch["text_hash"].to_numpy()[rows]
    is_duplicate = doc_ids > _reduce_per_key(np.minimum, doc_ids, keys)
    indices_by_kind = {
        _PROBE: np.flatnonzero(~is_duplicate),
        _SETTLED: np.flatnonzero(is_duplicate),
    }
    columns = {
        "key": keys.view(np.int64),
        "doc_id": doc_ids,
        "text_hash": text_hashes,
        "place": words.places()[starts],
    }
    return _packets(indices_by_kind, keys, starts, shards, span, **columns)


def _match_candidate_windows(shard: pa.Table) -> Columns:
    column_names = ("kind", "key", "doc_id", "text_hash", "place")
    kinds, keys, doc_ids, text_hashes, positions = (
        flatten_list_column(shard[name]) for name in column_names
    )
    probes = np.flatnonzero(kinds == _PROBE)
    probes = probes[np.argsort(keys[probes])]
    is_match = kinds == _SETTLED
    is_match[probes] = doc_ids[probes] > _reduce_per_key(
        np.minimum, doc_ids[probes], keys[probes]
    )
    return _encode_bitmaps(
        positions[is_match], doc_id=doc_ids[is_match], text_hash=text_hashes[is_match]
    )


def _remove_marked_words(batch: pa.RecordBatch, window: int) -> Columns:
    words = TokenisedTexts(batch["text"])
    first, last = words.spans(
        window_coverage_mask(_decode_bitmaps(batch["marks"], words), window, len(words))
    )
    span_offsets = np.searchsorted(first, words.offsets)
    span_lengths = last - first + 1
    removed_bytes = words.ends[last] - words.starts[first]

    boundaries = np.column_stack([words.starts[first], words.ends[last]]).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(words.data)),
    )
    keep_mask[words.text_starts[1:] - 1] = False
    output_offsets = (
        words.text_starts
        - np.arange(len(batch) + 1)
        - lengths_to_offsets(removed_bytes)[span_offsets]
    )
    return {
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(span_lengths)[span_offsets]),
        "repeats": to_list_array(
            span_offsets,
            to_struct_array(first_word=words.places()[first], n_words=span_lengths),
        ),
        "kept_text": from_buffer(pa.string(), words.data[keep_mask], output_offsets),
    }


def _sort_windows_by_hash(
    words: TokenisedTexts, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    keys = hash_windows(words.hashes(), starts, width)
    order = HashGroups(keys).order
    return keys[order], starts[order]


def _reduce_per_key(
    reducer: np.ufunc, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return, for each entry, the minimum or maximum value within its run of equal keys."""
    run_starts, run_lengths = runs(keys)
    return np.repeat(reducer.reduceat(values, run_starts), run_lengths)


def _packets(
    indices_by_kind: dict[int, np.ndarray],
    hashes: np.ndarray,
    starts: np.ndarray,
    shards: int,
    span: int,
    **fields: np.ndarray,
) -> Columns:
    """Build one packet row per `span` shards, with entries in text order so that ids and positions compress well.

    Resolved matches can go to any shard, so they are partitioned by position rather than by hash to avoid hot-key skew.
    """
    indices = np.concatenate(list(indices_by_kind.values()))
    kinds = np.repeat(
        np.array(list(indices_by_kind), np.int8),
        [len(kind_indices) for kind_indices in indices_by_kind.values()],
    )
    partition_keys = hashes[indices]
    is_resolved = kinds == _SETTLED
    partition_keys[is_resolved] = mix64(
        starts[indices[is_resolved]] // 1024 + fields["doc_id"][indices[is_resolved]]
    )
    shard_ids = (partition_keys >> np.uint64(32)).astype(np.int64) % shards
    order = np.argsort(shard_ids // span << 32 | starts[indices])
    indices = indices[order]
    values = {"kind": kinds[order]} | {
        name: field[indices] for name, field in fields.items()
    }
    values["key"][is_resolved[order]] = 0
    return relays.build_packets(shard_ids[order], values, span)


def _encode_bitmaps(positions: np.ndarray, **id_columns: np.ndarray) -> Columns:
    """Encode word positions as (stretch, bits) bitmaps. Adjacent entries with the same ids and chunk share a row."""
    keys = id_columns | {"stretch": positions // 64}
    group_starts = np.unique(np.concatenate([runs(key)[0] for key in keys.values()]))
    bits = np.bitwise_or.reduceat(np.int64(1) << positions % 64, group_starts)
    return {name: key[group_starts] for name, key in keys.items()} | {"bits": bits}


def _decode_bitmaps(bitmaps: pa.Array, words: TokenisedTexts) -> np.ndarray:
    """Decode the output of `_collect_bitmaps` into word indices.

    Positions past the end of a text belong to a longer text with the same doc_id and are dropped.
    """
    bitmaps = bitmaps.fill_null([])
    chunk_ids, bits = (field.to_numpy() for field in bitmaps.flatten().flatten())
    bitmap_indices, bit_offsets = np.nonzero(
        np.unpackbits(bits.view(np.uint8), bitorder="little").reshape(-1, 64)
    )
    rows = np.repeat(np.arange(len(bitmaps)), pc.list_value_length(bitmaps).to_numpy())[
        bitmap_indices
    ]
    positions = 64 * chunk_ids[bitmap_indices].astype(np.int64) + bit_offsets
    return (words.offsets[rows] + positions)[positions < words.counts[rows]]
