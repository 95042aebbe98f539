"""Conversation prefix trie: finds the leading turns that conversations share and the tokens saved by storing them once.

A turn's id is a 128-bit big-endian number, the first half of the SHA-256 of its role and text. A conversation's key is
the concatenation of its turn ids. Texts are never shuffled. Keys are deduplicated first, so identical conversations
take a single row.

The distinct keys are range-partitioned, sorted and split into slices of bounded size, each indexed by an adaptive
radix tree. This spreads a first turn shared by many conversations over many trees. Only the boundary nodes, those on a
tree's first and last path, can also occur in other trees, so only they are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    flatten_list_column,
    to_list_array,
    lengths_to_offsets,
    runs,
)
from tickloom.llm.batches import Columns, arrow_schema, to_record_batch, map_slices
from tickloom.llm.radix_tree import RadixTree
from tickloom.llm.tables import stage
from tickloom.llm.words import text_or_empty

ID_BYTES = 16
TREE_BYTES = 2 * 2**20

_ADDITIVE_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = (
    "node_id",
    "parent_id",
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_tokens",
    *_ADDITIVE_COLUMNS,
)
_PARTIAL_NODE_SCHEMA = (
    "tree long, on_first_path boolean, on_last_path boolean, node_id binary, parent_id binary, "
    + ", ".join(f"{name} long" for name in _NODE_COLUMNS[2:])
)
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A prefix trie as two DataFrames. `endings` maps each conv_id to its terminal node_id. `nodes` has these columns:

    - node_id and parent_id: derived from the prefix alone, so they are stable across corpora;
    - conv_id: the smallest id among the conversations that start with the prefix;
    - depth, the number of turns, and parent_conv_id. The root has depth 0 and a null parent;
    - n_tokens: the token count of the last turn;
    - n_convs and n_ends: the number of conversations that start with the prefix, and that end at this node;
    - n_children and n_leaves: the number of direct children, and of leaves in the subtree;
    - saved_tokens: the sum of (n_convs - 1) * n_tokens over the subtree. A subtree includes its root.
    """

    nodes: DataFrame
    endings: DataFrame


def build(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Callable[[Column], Column] = F.length,
    tree_bytes: int = TREE_BYTES,
) -> PrefixTrie:
    """Build the trie of `turns` (conv_id, turn, role, text), plus any `conversations` (conv_id) that have no turns.

    `size` returns the token count of a text and defaults to counting code points. Each radix tree holds about
    `tree_bytes` of keys; this setting does not affect the result.

    Null turn numbers sort first, ties are broken by turn id, and a duplicate row counts as an additional turn. A null
    role or text is treated as empty. Rows with a null conv_id are ignored. Input with no conversations yields no nodes,
    not even a root. Texts are only hashed, so they can be any length. Each conversation is one row of 24 bytes per
    turn, and uses about 600 bytes per turn while its tree is traversed.
    """
    keys = stage(_build_conversation_keys(turns, conversations, size))
    distinct_keys = keys.groupBy("key", "sizes").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    sorted_keys = distinct_keys.repartitionByRange("key").sortWithinPartitions("key")
    indexed_keys = sorted_keys.withColumn("place", F.monotonically_increasing_id())
    parts = stage(
        map_slices(indexed_keys, _build_partial_nodes, _PARTIAL_NODE_SCHEMA, tree_bytes)
    )
    return PrefixTrie(
        _merge_partial_nodes(parts),
        keys.select("conv_id", _hash_id(F.col("key")).alias("node_id")),
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ends_sha256, the digest of the sorted, comma-separated conv_ids that end at each node.

    The ids are sorted and serialised in parallel. Partial digests cannot be merged, so each node's fragments are then
    streamed through a single task, which holds one batch in memory at a time.
    """
    output_ddl = "node_id binary, ends_sha256 string"
    schema = arrow_schema(output_ddl)

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = _compute_digests(batches)
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield to_record_batch(dict(zip(schema.names, zip(*rows))), schema)

    sorted_endings = trie.endings.repartitionByRange(
        "node_id", "conv_id"
    ).sortWithinPartitions("node_id", "conv_id")
    fragments = map_slices(
        sorted_endings, _serialise_ids, "node_id binary, first long, ids binary"
    )
    digests = (
        fragments.repartition("node_id")
        .sortWithinPartitions("node_id", "first")
        .mapInArrow(digest_batches, output_ddl)
    )
    return trie.nodes.join(digests, "node_id", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _hash_id(value: Column) -> Column:
    return F.unhex(F.left(F.sha2(value, 256), F.lit(2 * ID_BYTES)))


def _build_conversation_keys(
    turns: DataFrame, conversations: DataFrame | None, size: Callable[[Column], Column]
) -> DataFrame:
    conv_id = F.col("conv_id").cast("long")
    role = text_or_empty("role")
    text = text_or_empty("text")
    turn_id = _hash_id(
        F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    )
    turn = F.struct("turn", turn_id.alias("id"), size(text).cast("long").alias("size"))
    rows = turns.select(conv_id, turn.alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id), allowMissingColumns=True)
    grouped = (
        rows.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("at")).alias("all"))
    )
    key = F.unhex(F.array_join(F.transform("all.id", lambda value: F.hex(value)), ""))
    return grouped.select("conv_id", key.alias("key"), F.col("all.size").alias("sizes"))


def _build_partial_nodes(batch: pa.RecordBatch) -> Columns:
    """Build the trie nodes for one slice of sorted keys, with metrics local to that slice."""
    tree = RadixTree()
    for key in batch["key"].to_pylist():
        tree.insert(key)

    rows, node_ids, path = [], [], []
    for depth, key_index, terminal_index in tree.aligned_prefixes(ID_BYTES):
        del path[depth:]
        parent, digest = (
            (path[-1][0], path[-1][1].copy()) if depth else (-1, hashlib.sha256())
        )
        digest.update(
            tree.keys[key_index][max(depth - 1, 0) * ID_BYTES : depth * ID_BYTES]
        )
        path.append((len(rows), digest))
        rows.append(
            (depth, key_index, -1 if terminal_index is None else terminal_index, parent)
        )
        node_ids.append(digest.digest()[:ID_BYTES])
    depths, key_indices, terminal_indices, parents = np.array(rows).T

    sizes = flatten_list_column(batch["sizes"])
    size_offsets = lengths_to_offsets(pc.list_value_length(batch["sizes"]).to_numpy())
    n_tokens = np.append(0, sizes[size_offsets[key_indices[1:]] + depths[1:] - 1])
    n_ends = np.append(batch["copies"].to_numpy(), 0)[terminal_indices]
    min_ending_ids = np.append(batch["conv_id"].to_numpy(), np.iinfo(np.int64).max)[
        terminal_indices
    ]
    metrics = _compute_subtree_metrics(parents, n_tokens, n_ends, min_ending_ids)
    node_ids = pa.array(node_ids)
    parent_indices = pa.array(parents, mask=parents < 0)
    node_indices = np.arange(len(rows))
    return metrics | {
        "tree": np.full(len(rows), batch["place"][0].as_py()),
        "on_first_path": depths == node_indices,
        "on_last_path": np.isin(node_indices, [index for index, _ in path]),
        "node_id": node_ids,
        "parent_id": node_ids.take(parent_indices),
        "parent_conv_id": pa.array(metrics["conv_id"]).take(parent_indices),
        "depth": depths,
        "n_tokens": n_tokens,
        "n_ends": n_ends,
    }


def _compute_subtree_metrics(
    parents: np.ndarray,
    n_tokens: np.ndarray,
    n_ends: np.ndarray,
    min_ending_ids: np.ndarray,
) -> dict:
    """Aggregate subtree metrics bottom-up. Parents precede their children, so a single reverse pass is enough."""
    n_children = np.bincount(parents[1:], minlength=len(parents))
    n_convs = n_ends.tolist()
    min_conv_ids = min_ending_ids.tolist()
    n_leaves = (n_children == 0).astype(int).tolist()
    saved_tokens = [0] * len(parents)
    for node, (parent, tokens) in reversed(
        list(enumerate(zip(parents.tolist(), n_tokens.tolist())))[1:]
    ):
        saved_tokens[node] += (n_convs[node] - 1) * tokens
        saved_tokens[parent] += saved_tokens[node]
        n_convs[parent] += n_convs[node]
        n_leaves[parent] += n_leaves[node]
        min_conv_ids[parent] = min(min_conv_ids[parent], min_conv_ids[node])
    return dict(
        conv_id=min_conv_ids,
        n_convs=n_convs,
        n_children=n_children,
        n_leaves=n_leaves,
        saved_tokens=saved_tokens,
    )


def _merge_partial_nodes(parts: DataFrame) -> DataFrame:
    """Merge the partial nodes of all trees into one row per node."""
    is_boundary = F.col("on_first_path") | F.col("on_last_path")
    boundary_nodes = parts.filter(is_boundary)
    global_stats = boundary_nodes.groupBy("node_id").agg(
        F.min("conv_id").alias("smallest"),
        F.min("tree").alias("first_tree"),
        F.max("tree").alias("last_tree"),
    )
    boundary_nodes = stage(
        _correct_boundary_metrics(boundary_nodes.join(global_stats, "node_id"))
    )
    min_aggs = [
        F.min(name).alias(name) for name in ("tree", "conv_id", "parent_conv_id")
    ]
    merged = boundary_nodes.groupBy("node_id", "parent_id", "depth", "n_tokens").agg(
        *min_aggs, *[F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS]
    )
    # Include the tree in the join key to avoid skew from parents with many children, especially the root.
    parents = boundary_nodes.select(
        "tree", F.col("node_id").alias("parent_id"), "smallest"
    )
    nodes = (
        parts.filter(~is_boundary)
        .select(merged.columns)
        .union(merged)
        .join(parents, ["tree", "parent_id"], "left")
    )
    return nodes.withColumn(
        "parent_conv_id", F.coalesce("smallest", "parent_conv_id")
    ).select(*_NODE_COLUMNS)


def _correct_boundary_metrics(boundary_nodes: DataFrame) -> DataFrame:
    """Adjust each tree's metrics so that they can be summed across the trees that share a node.

    Nodes that also occur in an earlier tree form a single path. That tree already counts them as children and stores
    their text, so here the tokens are saved for every conversation that passes through them. A tree's last leaf is not
    a true leaf if it has descendants in a later tree.
    """
    is_duplicate = F.col("tree") > F.col("first_tree")
    depth = F.col("depth")
    is_false_leaf = (F.col("n_children") == 0) & (F.col("tree") < F.col("last_tree"))
    bottom_up_window = Window.partitionBy("tree").orderBy(depth.desc())
    extra_saved_tokens = F.sum(F.when(is_duplicate, F.col("n_tokens"))).over(
        bottom_up_window
    )
    has_duplicate_child = is_duplicate & (
        F.max(F.when(is_duplicate, depth)).over(bottom_up_window) > depth
    )
    has_false_leaf = F.col("on_last_path") & F.max(is_false_leaf).over(bottom_up_window)
    return boundary_nodes.withColumns(
        {
            "saved_tokens": F.col("saved_tokens")
            + F.when(is_duplicate, extra_saved_tokens).otherwise(0),
            "n_children": F.col("n_children") - has_duplicate_child.cast("long"),
            "n_leaves": F.col("n_leaves") - has_false_leaf.cast("long"),
        }
    )


def _serialise_ids(batch: pa.RecordBatch) -> Columns:
    run_starts, run_lengths = runs(
        batch["node_id"].dictionary_encode().indices.to_numpy()
    )
    joined_ids = pc.binary_join(
        to_list_array(
            lengths_to_offsets(run_lengths), batch["conv_id"].cast(pa.string())
        ),
        ",",
    )
    return {
        "node_id": batch["node_id"].take(run_starts),
        "first": batch["conv_id"].take(run_starts),
        "ids": joined_ids,
    }


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist())
    )
    for node_id, fragments in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256(next(fragments)[1])
        for _, ids in fragments:
            digest.update(b"," + ids)
        yield node_id, digest.hexdigest()
