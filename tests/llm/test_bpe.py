from __future__ import annotations

import os
import random
import struct
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.brute_force import sha256
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sorted_tuples, read_rows, table
from tickloom.llm import bpe, queries


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def expected_rows(reference_tokenizer: Tokenizer, rows: list[tuple]) -> list[tuple]:
    encoded = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            [text or "" for _, text in rows], add_special_tokens=False
        )
    ]
    decoded = reference_tokenizer.decode_batch(encoded, skip_special_tokens=False)
    packed = [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]
    return [
        (row[0], len(ids) // 4, ids, text)
        for row, ids, text in zip(rows, packed, decoded)
    ]


def test_token_digests_match_reference_tokenizer_on_snapshot(spark, snapshot, library):
    expected = expected_rows(
        library, read_rows(snapshot, "documents", "doc_id", "text")
    )
    expected_digests = [
        (doc_id, count, sha256(ids), sha256(text))
        for doc_id, count, ids, text in expected
    ]
    assert sorted_tuples(queries.token_digests(spark, snapshot)) == sorted_tuples(
        expected_digests
    )


def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(spark, library):
    # Synthetic fuzz input: special tokens, contractions, repeated letters, and a wide range of Unicode characters.
    rng = random.Random(0)
    fragments = [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        "''t",
        "aaaaa",
        "!!!!!!!",
        " ",
        "̸",
    ]
    fragments += [chr(code) for code in range(0x180)] + [
        "ΟΔΟΣ",
        "́",
        "가",
        "　",
        "᠎",
        "﻿",
    ]
    texts = [
        "".join(rng.choices(fragments, [30] * 10 + [1] * (len(fragments) - 10), k=12))
        for _ in range(3000)
    ]
    unicode_sample = [
        chr(code) for code in range(0, 0x20000, 3) if not 0xD800 <= code < 0xE000
    ]
    texts += [
        " ".join(
            f"A{fragment}b{fragment}" for fragment in [*unicode_sample, *fragments]
        ),
        "ab" * 20_001,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(enumerate(texts))
    tokenizer = queries.load_tokenizer()
    docs = documents(spark, rows).withColumn("token_ids", F.lit("clash"))
    result_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).select(
        "doc_id", "n_tokens", "token_ids", "decoded"
    )
    assert [
        texts[row[0]][:80]
        for row in set(sorted_tuples(result_df)) ^ set(expected_rows(library, rows))
    ] == []


def test_decode_skips_invalid_token_ids(spark):
    token_ids_df = table(
        spark,
        "token_ids binary",
        [(None,), (b"",), (struct.pack("<3I", 320, 10**9, 321) + b"x",)],
    )
    assert sorted_tuples(
        bpe.decode(token_ids_df, queries.load_tokenizer()).select("decoded")
    ) == [("",), ("",), ("a</w> b</w>",)]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordBpe.from_file(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
