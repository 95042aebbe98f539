from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_rows,
    generate_prose,
    read_rows,
    table,
)
from tickloom.llm import pivot_tables, queries, simhash
from tickloom.llm.components import connected_components
from tickloom.session import get_shared_dir


def test_groups_match_brute_force_on_snapshot(spark, snapshot):
    expected = brute_force.near_duplicate_groups(
        read_rows(snapshot, "documents", "doc_id", "text")
    )
    assert sorted_tuples(
        queries.near_duplicate_groups(spark, snapshot)
    ) == sorted_tuples(expected)


def test_groups_handle_edge_case_rows(spark):
    rows = edge_case_rows(10)
    actual = simhash.near_duplicate_groups(
        documents(spark, rows).withColumn("fingerprint", F.lit("clash"))
    )
    actual = actual.select(
        "doc_id", F.format_string("%016x", "fingerprint"), "component_id"
    )
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force.near_duplicate_groups(rows)
    )


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, max_distance
):
    rng = random.Random(max_distance)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 26)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 7)))
        for _ in range(500)
    }
    signed_df = table(
        spark,
        "fingerprint long",
        [(fingerprint - 2**63,) for fingerprint in fingerprints],
    )
    edges = pivot_tables.find_near_duplicate_edges(
        signed_df, max_distance, cell_rows=16
    ).collect()
    edges = {frozenset((a + 2**63, b + 2**63)) for a, b in edges}
    expected = brute_force.groups(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    assert (
        brute_force.groups(fingerprints, lambda a, b: frozenset((a, b)) in edges)
        == expected
    )
    assert len(set(expected.values())) > 1


def test_pivot_filter_prunes_distant_pairs_and_keeps_close_pairs():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 2000, np.uint64)
    pivot_distances = pivot_tables.compute_pivot_distances(
        np.concatenate([fingerprints, fingerprints ^ np.uint64(0b1001)])
    )
    indices = np.arange(2000)
    assert (
        len(
            pivot_tables.filter_candidate_pairs(
                pivot_distances, indices, indices + 2000, 2
            )[0]
        )
        == 2000
    )
    assert (
        len(
            pivot_tables.filter_candidate_pairs(
                pivot_distances, indices, np.roll(indices, 1), 2
            )[0]
        )
        == 0
    )


def test_connected_components_handles_chains_and_stars_and_cleans_up_intermediate_files(
    spark,
):
    chain = random.Random(1).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(500, 800)], (7, 7)]
    existing_paths = set(Path(get_shared_dir(spark)).iterdir())
    roots = dict(connected_components(table(spark, "a long, b long", edges)).collect())
    assert len(set(Path(get_shared_dir(spark)).iterdir()) - existing_paths) == 1
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 800), 999], 500
    )


def test_drop_near_duplicates_keeps_exactly_one_row_per_group(spark):
    rng = random.Random(2)
    text = generate_prose(rng, 3000)
    unrelated_text = generate_prose(rng, 80)
    null_id_text = generate_prose(rng, 80)
    rows = [
        (5, text + " more"),
        (3, text, "en", "b"),
        (3, text, "en", "a"),
        (None, text),
        (9, unrelated_text),
        (9, unrelated_text),
    ]
    docs = documents(
        spark, [*rows, (None, null_id_text), (None, null_id_text)]
    ).withColumn("component_id", F.lit("mine"))
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (3, text, "mine"),
        (9, unrelated_text, "mine"),
        (None, null_id_text, "mine"),
    ]
    assert sorted_tuples(
        deduped_df.select("doc_id", "text", "component_id")
    ) == sorted_tuples(expected)
