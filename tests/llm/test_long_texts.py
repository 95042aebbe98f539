"""Check that 120,000-word texts are not truncated. Other operators cover this in their own edge-case tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpus import documents, sorted_tuples, long_text
from tickloom.llm import queries


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [
        (1, long_text()[-500:]),
        (2, f"{long_text()} MIT License"),
        (3, long_text()[::-1] + long_text()[:300]),
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, rows) -> str:
    path = tmp_path_factory.mktemp("long")
    documents(spark, rows).write.parquet(str(path / "documents.parquet"))
    return str(path)


def test_near_duplicate_groups_match_brute_force(spark, folder, rows):
    assert sorted_tuples(queries.near_duplicate_groups(spark, folder)) == sorted_tuples(
        brute_force.near_duplicate_groups(rows)
    )


def test_repeated_passages_match_brute_force(spark, folder, rows):
    digests = [
        brute_force.sha256(" ".join(words))
        for words in brute_force.dedup_word_windows(rows, 13)
    ]
    assert [
        row[-1] for row in sorted_tuples(queries.repeated_passages(spark, folder))
    ] == digests


def test_licence_mentions_and_word_counts_match_brute_force(spark, folder, rows):
    mentions = [(doc_id, *brute_force.licence_mentions(text)) for doc_id, text in rows]
    assert [
        row[:6] for row in sorted_tuples(queries.licence_findings(spark, folder))
    ] == mentions
    word_counts = [(doc_id, len(brute_force.words(text))) for doc_id, text in rows]
    assert [
        row[:2] for row in sorted_tuples(queries.source_mix(spark, folder))
    ] == word_counts


def test_token_digests_match_reference_tokenizer(spark, folder, rows):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    encoded = [tokenizer.encode(text, add_special_tokens=False).ids for _, text in rows]
    expected = [
        (len(ids), brute_force.sha256(tokenizer.decode(ids, skip_special_tokens=False)))
        for ids in encoded
    ]
    assert [
        row[1::2] for row in sorted_tuples(queries.token_digests(spark, folder))
    ] == expected
