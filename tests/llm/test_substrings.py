from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_rows,
    generate_prose,
    read_rows,
)
from tickloom.llm import queries, relays, substrings
from tickloom.llm.batches import arrow_schema


def test_removed_words_match_brute_force_on_snapshot(spark, snapshot):
    rows = read_rows(snapshot, "documents", "doc_id", "text")
    word_counts = [len(brute_force.words(text)) for _, text in rows]
    expected = [
        (
            doc_id,
            count,
            count - len(kept_words),
            brute_force.sha256(" ".join(kept_words)),
        )
        for (doc_id, _), count, kept_words in zip(
            rows, word_counts, brute_force.dedup_word_windows(rows, 13)
        )
    ]
    assert sorted_tuples(queries.repeated_passages(spark, snapshot)) == sorted_tuples(
        expected
    )


@pytest.mark.parametrize("window", [1, 6, 13])
def test_passages_are_found_at_every_alignment_and_across_partitions(spark, window):
    rng = random.Random(window)
    rows = edge_case_rows(1000) + [
        (2000 + i, text) for i, (_, text) in enumerate(edge_case_rows(1000))
    ]
    for i in range(0, 300, 2):
        passage = " ".join(
            f"p{i}.{position}"
            for position in range(rng.randint(window - 1, window + 2))
        )
        for copy_index in (0, 1):
            rows.append(
                (
                    i + copy_index - 50,
                    f"{generate_prose(rng, rng.randint(0, 9))} {passage} {generate_prose(rng, copy_index)}",
                )
            )
    rows += [(500 + i, " ".join(rng.choices("ab", k=90))) for i in range(25)]
    result = substrings.remove_repeated_passages(
        documents(spark, rows, partitions=8), window
    ).collect()
    actual = [
        (row.doc_id, row.text, brute_force.words(row.kept_text)) for row in result
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        (*row, words)
        for row, words in zip(rows, brute_force.dedup_word_windows(rows, window))
    )
    assert all(
        row.n_words - row.n_removed == len(brute_force.words(row.kept_text))
        for row in result
    )


def test_repeats_are_maximal_and_remaining_text_preserves_whitespace(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    docs_df = documents(
        spark, [(1, f"first {passage} end"), (2, f"Title\n\n{passage}\n\tlast  line")]
    )
    row = (
        substrings.remove_repeated_passages(
            docs_df.withColumn("n_removed", F.lit("clash"))
        )
        .filter("doc_id = 2")
        .first()
    )
    assert (row.n_removed, sorted_tuples(row.repeats), row.kept_text) == (
        40,
        [(1, 40)],
        "Title\n\n\n\tlast  line",
    )


def test_passage_shared_by_all_documents_does_not_skew_shards():
    batch = pa.record_batch(
        {"doc_id": range(20_000), "text": ["a b c d e f g"] * 20_000}
    )
    packets = substrings._emit_blocks_and_probes(batch, block=7, shards=20)
    assert max(map(len, packets["key"])) < 2 * 20_000 / 20


def test_multi_stage_shuffle_finds_all_repeated_passages(spark):
    rng = random.Random(5)
    passages = [generate_prose(rng, rng.randint(10, 30)) for _ in range(40)]
    rows = [
        (doc_id, f"{generate_prose(rng, doc_id % 9)} {rng.choice(passages)}")
        for doc_id in range(200)
    ] + edge_case_rows(1000)
    assert relays.spans(8, fan_out=2) == [4, 2, 1]
    result = substrings.remove_repeated_passages(
        documents(spark, rows, partitions=8), fan_out=2
    ).collect()
    actual = [
        (row.doc_id, row.text, brute_force.words(row.kept_text)) for row in result
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        (*row, words)
        for row, words in zip(rows, brute_force.dedup_word_windows(rows, 13))
    )


@pytest.mark.parametrize(
    "shards", [40, relays.FAN_OUT, relays.FAN_OUT + 1, 300_000, 13_000_000]
)
def test_packets_average_at_least_50_entries_for_any_shard_count(shards):
    batch = pa.record_batch(
        {"doc_id": [1], "text": [" ".join(map(str, range(400_000)))]}
    )
    packets = substrings._emit_blocks_and_probes(
        batch, block=7, shards=shards, span=relays.spans(shards)[0]
    )
    assert len(packets["key"].flatten()) >= 50 * len(packets["shard"])


@pytest.mark.parametrize("shards", [16, 800])
def test_encoded_entries_average_under_seven_bytes(spark, shards):
    texts = [
        " ".join(f"{doc_id}.{position}" for position in range(400))
        for doc_id in range(1000)
    ]
    packets = substrings._emit_blocks_and_probes(
        pa.record_batch({"doc_id": range(1000), "text": texts}), 7, shards
    )
    encoded = relays.PacketCodec(arrow_schema(substrings._BLOCK_SCHEMA), ["key"]).seal(
        packets
    )
    assert sum(map(len, encoded["body"])) < 7 * len(packets["key"].flatten())


def test_packet_codec_round_trips_boundary_values(spark):
    values = np.array([2**63 - 1, -(2**63), 0, -1, 2**63 - 1, 5, -(2**63)])
    entries = {
        "key": values,
        "doc_id": values[::-1],
        "kind": (values >> 56).astype(np.int8),
    }
    packets = relays.build_packets(np.array([0, 0, 0, 1, 4, 4, 4]), entries, span=1)
    codec = relays.PacketCodec(
        arrow_schema("kind array<tinyint>, key array<long>, doc_id array<long>"),
        ["key"],
    )
    decoded = codec.unseal(pa.table(codec.seal(packets)).take([2, 1, 0]))
    assert decoded.to_pydict() == {
        name: packets[name].to_pylist()[::-1] for name in entries
    }
