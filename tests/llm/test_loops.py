"""Test periodic run detection against a brute-force reference. All repetitive texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    long_text,
    edge_case_rows,
    generate_prose,
)
from tickloom.llm.loops import collapse_runs, most_repeated_run
from tickloom.llm.maximal_pairs import periodic_runs

PIECES = st.lists(st.integers(0, 2), min_size=1, max_size=7)
REPEATED_PIECES = st.lists(st.tuples(PIECES, st.integers(1, 9)), max_size=6)


def find_runs(symbols: list[int], min_length: int, min_repeats: int) -> list[tuple]:
    return list(
        map(
            tuple,
            periodic_runs(np.array([*symbols, -1]), min_length, min_repeats).tolist(),
        )
    )


def assert_matches_brute_force(docs, rows: list[tuple], **thresholds: int) -> None:
    expected = []
    for doc_id, text in rows:
        words = brute_force.words(text)
        collapsed_words = brute_force.drop_repeats(
            words, runs := brute_force.periodic_runs(words, **thresholds)
        )
        expected.append(
            (
                doc_id,
                len(words),
                runs,
                len(words) - len(collapsed_words),
                collapsed_words,
            )
        )
    actual = [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.runs)),
            row.n_dropped,
            brute_force.words(row.collapsed_text),
        )
        for row in collapse_runs(docs, **thresholds).collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)


@settings(max_examples=400)
@given(REPEATED_PIECES, st.integers(1, 4), st.integers(2, 30), st.integers(2, 4))
def test_nested_and_overlapping_runs_match_brute_force(
    pieces, outer_repeats, min_length, min_repeats
):
    symbols = [
        symbol for piece, repeats in pieces for symbol in piece * repeats
    ] * outer_repeats
    assert find_runs(symbols, min_length, min_repeats) == brute_force.periodic_runs(
        symbols, min_length, min_repeats
    )


def test_finds_all_runs_in_fibonacci_word():
    prev_word, word = [0], [0, 1]
    while len(word) < 900:
        prev_word, word = word, word + prev_word
    assert find_runs(word, 2, 2) == brute_force.periodic_runs(word, 2, 2)
    assert len(find_runs(word, 2, 2)) == 2 * (len(word) - len(prev_word)) - 3


def test_many_single_word_runs_with_distinct_prefixes_avoid_pairwise_comparison():
    symbols = [symbol for prefix in range(1, 20_001) for symbol in [prefix, *[0] * 24]]
    assert find_runs(symbols, 24, 3) == [
        (start, 24, 1) for start in range(1, len(symbols), 25)
    ]


def test_handles_edge_case_rows_thresholds_and_document_boundaries(spark):
    rng = random.Random(0)
    rows = edge_case_rows(100) + list(
        enumerate(
            ["a " * 23, "a " * 24, "a " * 12, "a " * 12, "A a " * 12, "é 🙂 한 " * 8]
        )
    )
    for doc_id, (period, length) in enumerate(
        [(8, 23), (8, 24), (9, 26), (9, 27), (40, 119), (40, 125)], 10
    ):
        cycle = [f"w{i % period}" for i in range(length)]
        rows.append(
            (
                doc_id,
                f"{generate_prose(rng, 5)} {' '.join(cycle)} {generate_prose(rng, 5)}",
            )
        )
    docs = documents(spark, rows, partitions=1).withColumns(
        {"runs": F.lit("mine"), "COLLAPSED_TEXT": F.lit(0)}
    )
    assert_matches_brute_force(docs, rows)
    assert_matches_brute_force(docs, rows, min_words=2, min_repeats=2)


def test_collapse_runs_preserves_surrounding_text(spark):
    rows = [
        (1, " Title\n\nla  da\tla da la\nda la\r\nEnd. \n"),
        (2, "no\tloop  here\n"),
        (3, None),
    ]
    actual = collapse_runs(documents(spark, rows), min_words=6).select(
        "doc_id", "collapsed_text"
    )
    assert sorted_tuples(actual) == [(1, " Title\n\nla  da\r\nEnd. \n"), *rows[1:]]


def test_long_texts_are_not_truncated(spark):
    rows = [
        (1, f"{long_text()} {'tick tock ' * 15}"),
        (2, "again " * 150_000),
        (3, f"{long_text()}\n" * 3),
    ]
    actual = collapse_runs(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.runs for row in actual] == [
        [(120_000, 30, 2)],
        [(0, 150_000, 1)],
        [(0, 360_000, 120_000)],
    ]
    assert [row.collapsed_text for row in actual] == [
        f"{long_text()} tick tock ",
        "again ",
        f"{long_text()}\n",
    ]


def test_most_repeated_run_compares_exactly_and_returns_first_on_ties(spark):
    runs = [
        [(0, 24, 8), (9, 48, 8), (30, 24, 4)],
        [(0, 3 * 10**9 + 1, 10**9), (5, 3 * 10**9 - 2, 10**9 - 1)],
        [],
    ]
    runs_df = spark.createDataFrame(
        list(zip(runs)), "runs array<struct<start: long, length: long, period: long>>"
    )
    assert [
        best for best, in runs_df.select(most_repeated_run(F.col("runs"))).collect()
    ] == [runs[0][1], runs[1][1], None]


def test_collapse_runs_handles_empty_input_avoids_shuffle_and_validates_min_repeats(
    spark, capsys
):
    assert collapse_runs(documents(spark, [])).collect() == []
    collapse_runs(
        spark.range(3).select(F.col("id").cast("string").alias("text"))
    ).explain()
    assert "Exchange" not in capsys.readouterr().out
    with pytest.raises(ValueError, match="two periods"):
        collapse_runs(documents(spark, []), min_repeats=1)
