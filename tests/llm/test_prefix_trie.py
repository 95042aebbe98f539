"""Test the radix tree and conversation trie against dict-based references. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import sorted_tuples, long_text, table
from tickloom.llm import prefix_trie, radix_tree
from tickloom.llm.radix_tree import RadixTree
from tickloom.llm.words import word_count

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
METRIC_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]


def build_radix_tree(keys) -> RadixTree:
    tree = RadixTree()
    for key in keys:
        tree.insert(key)
    return tree


def build_trie(spark, conversations: dict, **options) -> prefix_trie.PrefixTrie:
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    ids_df = table(spark, "conv_id long", list(zip(conversations)))
    return prefix_trie.build(table(spark, TURNS_SCHEMA, rows), ids_df, **options)


def measures(trie: prefix_trie.PrefixTrie) -> list[tuple]:
    return sorted_tuples(prefix_trie.with_ending_digests(trie).select(METRIC_COLUMNS))


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0\0\0", b"\0\0\xff", b"\0\1\0", b"\xff\0\0"])).map(
            b"".join
        ),
        unique=True,
    )
)
def test_yields_only_aligned_prefixes_in_byte_order(keys):
    actual = [
        (keys[key_index][: 3 * depth], terminal_index)
        for depth, key_index, terminal_index in build_radix_tree(keys).aligned_prefixes(
            3
        )
    ]
    prefixes = sorted({key[:end] for key in keys for end in range(0, len(key) + 1, 3)})
    assert actual == [
        (prefix, keys.index(prefix) if prefix in keys else None) for prefix in prefixes
    ]


@pytest.mark.parametrize(
    "children, layout",
    [(4, 4), (5, 16), (16, 16), (17, 48), (48, 48), (49, 256), (256, 256)],
)
def test_node_layout_grows_with_child_count_under_path_compression(children, layout):
    branches = [
        b"shared" + bytes([byte])
        for byte in random.Random(0).sample(range(256), children)
    ]
    tree = build_radix_tree(
        branch + suffix for suffix in (b"x", b"y") for branch in branches
    )
    assert (tree.root.end, type(tree.root.children)) == (
        6,
        getattr(radix_tree, f"Children{layout}"),
    )
    assert [
        tree.keys[terminal_index]
        for depth, _, terminal_index in tree.aligned_prefixes(8)
        if depth
    ] == sorted(tree.keys)


@pytest.mark.parametrize(
    "tree_bytes",
    [1, 500, prefix_trie.TREE_BYTES],
    ids=["one_key", "few_keys", "one_tree"],
)
def test_nodes_match_brute_force_regardless_of_key_partitioning(spark, tree_bytes):
    rng = random.Random(0)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "안녕 🙂"), ("use", "rhi")]
    conversations = {
        3 * i - 200: rng.choices(turns, [5, 2, 1, 1], k=rng.randrange(7))
        for i in range(400)
    }
    assert measures(
        build_trie(spark, conversations, tree_bytes=tree_bytes)
    ) == sorted_tuples(brute_force.prefix_nodes(conversations))


def test_handles_skew_from_shared_first_turn_and_duplicate_conversations(spark):
    system_turn = ("system", "You answer briefly.")
    conversations = {
        conv_id: [system_turn, ("user", f"question {conv_id % 2 * conv_id}")]
        for conv_id in range(-2_000, 24_000)
    }
    trie = build_trie(spark, conversations, tree_bytes=100_000)
    assert measures(trie) == sorted_tuples(brute_force.prefix_nodes(conversations))
    end_counts_df = (
        trie.endings.groupBy("node_id")
        .count()
        .join(trie.nodes.filter("n_ends > 0"), "node_id", "full")
    )
    assert end_counts_df.filter("NOT count <=> n_ends").isEmpty()


def test_handles_nulls_duplicate_rows_long_texts_and_conflicting_columns(spark):
    rows = [
        (1, 5, "user", None),
        (1, None, None, "first"),
        (2, 0, "", "first"),
        (2, 1, "user", ""),
    ]
    rows += [(None, 0, "user", "in no conversation")]
    rows += [(3, 0, "user", long_text())] * 2 + [
        (4, 9, "user", long_text()),
        (5, 0, "user", long_text() + "."),
    ]
    turns_df = table(spark, TURNS_SCHEMA, rows).withColumns(
        {name: F.lit("mine") for name in ("key", "at", "depth", "node_id")}
    )
    short_turns = [("", "first"), ("user", "")]
    long_turns = [("user", long_text())]
    expected = {
        1: short_turns,
        2: short_turns,
        3: long_turns * 2,
        4: long_turns,
        5: [("user", long_text() + ".")],
    }
    assert measures(prefix_trie.build(turns_df)) == sorted_tuples(
        brute_force.prefix_nodes(expected)
    )


def test_tied_turns_sort_deterministically_and_size_can_be_word_count(spark):
    rows = [
        (1, 0, "user", "a b"),
        (1, 0, "user", "c d e"),
        (2, 7, "user", "c d e"),
        (2, 7, "user", "a b"),
    ]
    nodes = (
        prefix_trie.build(
            table(spark, TURNS_SCHEMA, rows, partitions=1), size=word_count
        )
        .nodes.orderBy("depth")
        .collect()
    )
    assert [node.n_convs for node in nodes] == [2, 2, 2] and nodes[0].saved_tokens == 5
    assert [node.parent_id for node in nodes] == [
        None,
        nodes[0].node_id,
        nodes[1].node_id,
    ]


def test_long_conversations_are_not_truncated(spark):
    turns = [("user", str(i % 10)) for i in range(20_000)]
    nodes_df = build_trie(
        spark, {1: turns, 2: [*turns[:15_000], ("user", "other")]}, tree_bytes=1
    ).nodes
    assert nodes_df.count() == 20_002
    assert sorted_tuples(
        nodes_df.filter("depth = 0 OR n_children != 1").select(METRIC_COLUMNS[:-1])
    ) == [
        (1, 0, None, 2, 1, 2, 15_000),
        (1, 15_000, 1, 2, 2, 2, 1),
        (1, 20_000, 1, 1, 0, 1, 0),
        (2, 15_001, 1, 1, 0, 1, 0),
    ]


def test_empty_input_has_no_nodes_and_empty_conversations_end_at_root(spark):
    assert measures(build_trie(spark, {})) == []
    assert measures(build_trie(spark, {10: [], 9: []})) == [
        (9, 0, None, 2, 0, 1, 0, brute_force.sha256("9,10"))
    ]
