"""Byte-pair encoding (BPE) and decoding for vocabularies with an end-of-word suffix.

Token ids are stored as one binary value per text, as little-endian unsigned 32-bit integers. This matches the training
shard format and is much cheaper than an array column. Merges run only once per distinct word in a slice.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.arrays import (
    to_buffer,
    from_buffer,
    to_list_array,
    lengths_to_offsets,
    ranges,
)
from tickloom.llm.batches import Columns, with_batch_columns
from tickloom.llm.pair_index import MergeTable, apply_merges
from tickloom.llm.words import text_or_empty

# Each slice iterates over the merge ranks it uses, so larger slices than the default amortise that cost.
_SLICE_BYTES = 4 * 2**20

# Supported tokenizer files apply NFC, collapse whitespace and lowercase, then pre-tokenise with the pattern below.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRETOKEN_OR_NEWLINE = regex.compile(rf"\n|{_PRETOKEN_PATTERN}")

# Text up to U+017F has no combining marks, so it is already in NFC. All Unicode versions agree on its case and classes.
_NON_LATIN_PATTERN = r"[^\x{0}-\x{17F}]"


@dataclass(frozen=True)
class WordBpe:
    """A BPE tokenizer: tokens by id, the merge table, the ids of non-final and final bytes of a pre-token, and a
    vocabulary-free `Tokenizer` that provides the file's normaliser and pre-tokenizer.
    """

    tokens: pa.Array
    merges: MergeTable
    inner_bytes: np.ndarray
    final_bytes: np.ndarray
    special: dict[str, int]
    text_rules: Tokenizer

    @classmethod
    def from_file(cls, path: str | Path) -> WordBpe:
        """Load a `tokenizers` JSON file. Raise ValueError unless it is a lowercasing BPE with an end-of-word suffix."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_word_bpe(config)
        model = config["model"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = model["vocab"] | special_tokens
        byte_chars = _bytes_to_unicode()
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        empty_vocab_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        return cls(
            tokens=pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
                pa.string(),
            ),
            merges=MergeTable.of(
                [
                    (token_to_id[left], token_to_id[right], token_to_id[left + right])
                    for left, right in model["merges"]
                ]
            ),
            inner_bytes=np.array([token_to_id[char] for char in byte_chars]),
            final_bytes=np.array(
                [token_to_id[char + model["end_of_word_suffix"]] for char in byte_chars]
            ),
            special=special_tokens,
            text_rules=Tokenizer.from_str(json.dumps(empty_vocab_config)),
        )


def encode(docs_df: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Tokenise `text` and add `n_tokens` and `token_ids`, matching the `tokenizers` library exactly.

    Special tokens are not inserted, but any that appear in the text map to their ids. Null or blank text yields no
    tokens. Duplicate rows are each encoded, and empty input returns no rows. Long texts are not truncated, so memory
    use grows linearly with text length.
    """
    inputs = {"text": text_or_empty("text")}
    output_ddl = "n_tokens long, token_ids binary"
    return with_batch_columns(
        docs_df,
        lambda batch: _encode(batch["text"], tokenizer),
        inputs,
        output_ddl,
        _SLICE_BYTES,
    )


def decode(docs_df: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Add `decoded`, the tokens of `token_ids` joined by spaces, as `tokenizers` does for files with no decoder.

    Null decodes to an empty string. Unknown ids and trailing bytes that do not form a complete id are skipped.
    """
    token_ids = F.coalesce(F.col("token_ids"), F.lit(b""))
    inputs = {
        "token_ids": F.substring(
            token_ids, 1, F.length(token_ids) - F.length(token_ids) % 4
        )
    }
    return with_batch_columns(
        docs_df,
        lambda batch: _decode(batch["token_ids"], tokenizer),
        inputs,
        "decoded string",
    )


def encode_and_decode(docs_df: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Compute `decode(encode(docs_df))` in a single Python UDF."""

    def encode_and_decode_batch(batch: pa.RecordBatch) -> Columns:
        encoded = _encode(batch["text"], tokenizer)
        return encoded | _decode(encoded["token_ids"], tokenizer)

    output_ddl = "n_tokens long, token_ids binary, decoded string"
    return with_batch_columns(
        docs_df,
        encode_and_decode_batch,
        {"text": text_or_empty("text")},
        output_ddl,
        _SLICE_BYTES,
    )


def _encode(texts: pa.Array, tokenizer: WordBpe) -> dict[str, object]:
    for token in tokenizer.special:
        texts = pc.replace_substring(texts, token, f" {token} ")
    words_by_text = pc.ascii_split_whitespace(texts)
    words = words_by_text.flatten().dictionary_encode()
    encoded_words = _encode_words(words.dictionary, tokenizer)
    ids, offsets = _gather_segments(
        *encoded_words, words.indices.to_numpy(), words_by_text.offsets.to_numpy()
    )
    return {
        "n_tokens": np.diff(offsets),
        "token_ids": from_buffer(pa.binary(), ids, 4 * offsets),
    }


def _encode_words(words: pa.Array, tokenizer: WordBpe) -> tuple[np.ndarray, np.ndarray]:
    pretokens_by_word = _pieces(words, tokenizer)
    pretokens = pretokens_by_word.flatten().dictionary_encode()
    data, offsets = to_buffer(pretokens.dictionary)
    symbols = tokenizer.inner_bytes[data]
    last_indices = offsets[1:] - 1
    symbols[last_indices] = tokenizer.final_bytes[data[last_indices]]
    ids, offsets = apply_merges(symbols, offsets, tokenizer.merges)

    segment_indices = pretokens.indices.to_numpy().copy()
    for token, token_id in tokenizer.special.items():
        segment_indices[
            segment_indices == pc.index(pretokens.dictionary, token).as_py()
        ] = (len(offsets) - 1)
        ids, offsets = np.append(ids, token_id), np.append(offsets, len(ids) + 1)
    return _gather_segments(
        ids.astype("<u4"),
        offsets,
        segment_indices,
        pretokens_by_word.offsets.to_numpy(),
    )


def _pieces(words: pa.Array, tokenizer: WordBpe) -> pa.ListArray:
    """Normalise and pre-tokenise each word. Latin words share a single regex pass; the rest fall back to the file's
    normaliser and pre-tokenizer, whose Unicode tables may differ from Python's."""
    is_special = pc.is_in(words, pa.array(list(tokenizer.special), pa.string()))
    needs_fallback = pc.or_(
        is_special, pc.match_substring_regex(words, _NON_LATIN_PATTERN)
    ).to_numpy(zero_copy_only=False)

    latin_text = (
        to_buffer(pc.binary_join_element_wise(words.filter(~needs_fallback), "", "\n"))[
            0
        ]
        .tobytes()
        .decode()
        .lower()
    )
    matches = pa.array(_PRETOKEN_OR_NEWLINE.findall(latin_text), pa.string())
    is_word_end = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
    word_ends = np.flatnonzero(is_word_end)
    latin_pretokens = to_list_array(
        np.append(0, word_ends - np.arange(len(word_ends))),
        matches.filter(~is_word_end),
    )

    normalise = tokenizer.text_rules.normalizer.normalize_str
    splitter = tokenizer.text_rules.pre_tokenizer[0]
    fallback_pretokens = [
        (
            [word]
            if word in tokenizer.special
            else [
                pretoken for pretoken, _ in splitter.pre_tokenize_str(normalise(word))
            ]
        )
        for word in words.filter(needs_fallback).to_pylist()
    ]
    indices = (
        np.where(
            needs_fallback,
            len(latin_pretokens) + np.cumsum(needs_fallback),
            np.cumsum(~needs_fallback),
        )
        - 1
    )
    return pa.concat_arrays(
        [latin_pretokens, pa.array(fallback_pretokens, latin_pretokens.type)]
    ).take(indices)


def _gather_segments(
    values: np.ndarray,
    offsets: np.ndarray,
    segment_indices: np.ndarray,
    group_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the selected segments of `values` and convert `group_offsets` to element offsets in the result."""
    lengths = np.diff(offsets)[segment_indices]
    return (
        values[ranges(offsets[segment_indices], lengths)],
        lengths_to_offsets(lengths)[group_offsets],
    )


def _decode(token_ids: pa.Array, tokenizer: WordBpe) -> dict[str, object]:
    data, offsets = to_buffer(token_ids)
    ids = data.view("<u4")
    tokens = tokenizer.tokens.take(pa.array(ids, mask=ids >= len(tokenizer.tokens)))
    unknown_indices = pc.indices_nonzero(tokens.is_null()).to_numpy().astype(np.int64)
    offsets = offsets // 4 - np.searchsorted(unknown_indices, offsets // 4)
    return {"decoded": pc.binary_join(to_list_array(offsets, tokens.drop_null()), " ")}


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from U+0100."""
    non_printable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + non_printable.index(byte)) if byte in non_printable else chr(byte)
        for byte in range(256)
    ]


def _validate_word_bpe(config: dict) -> None:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    is_supported = (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (config["normalizer"] or {}).get("normalizers") == _NORMALISERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]
        == {
            "type": "Split",
            "pattern": {"Regex": _PRETOKEN_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        and not (
            steps[1]["add_prefix_space"] or steps[1]["use_regex"] or config["decoder"]
        )
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only lower-casing byte-level BPE files with word ends and no decoder are supported"
        )
