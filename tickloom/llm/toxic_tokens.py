"""Tokenisation and feature extraction for the toxicity tagger, and weak token labels derived from document labels."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    find,
    flatten_list_column,
    to_list_array,
    mix64,
    lengths_to_offsets,
    to_struct_array,
    runs,
)
from tickloom.llm.batches import Columns, map_slices, with_batch_columns
from tickloom.llm.tables import stage
from tickloom.llm.words import BYTE_MASKS, TokenisedTexts, text_or_empty

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
SLICE_BYTES = 2**20

# A token's features are the word itself and its prefixes of these byte lengths, which inflected forms share.
STEM_BYTES = (4, 5, 6, 7, 8)
FEATURES_PER_TOKEN = 1 + len(STEM_BYTES)
NO_FEATURE = 0

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_SEPARATOR_PATTERN = r"[^\pL\pM\pN\x00-\x7F]"

# Minimum number of toxic documents containing a cue, and minimum toxic fraction of all documents containing it.
_MIN_CUE_DOCUMENTS = 3
_MIN_CUE_PRECISION = 0.4
# Expected number of false positive cues allowed per selection.
_EXPECTED_FALSE_CUES = 1.0
# Coverage threshold per pass: a toxic document counts as evidence until this many of its distinct words have a cue.
_EXPLAINING_WORDS = (3, 1)


def tokenise(texts: pa.Array) -> TokenisedTexts:
    """Split texts into lower-cased runs of letters, marks and digits. Normalisation preserves code-point offsets."""
    return TokenisedTexts(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
        ),
        _ASCII_SEPARATORS,
    )


def extract_token_features(words: TokenisedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of feature hashes per distinct word, and each token's row index."""
    hashes, inverse = np.unique(words.hashes(), return_inverse=True)
    token_indices = np.empty(len(hashes), np.int64)
    token_indices[inverse] = np.arange(len(words))
    prefixes = words.heads()[token_indices]
    lengths = (words.ends - words.starts)[token_indices]
    stems = [
        np.where(
            lengths > size,
            mix64((prefixes & BYTE_MASKS[size]) + GOLDEN_GAMMA),
            NO_FEATURE,
        )
        for size in STEM_BYTES
    ]
    return np.column_stack([hashes, *stems]).view(np.int64), inverse


def lookup_feature_indices(words: TokenisedTexts, known: np.ndarray) -> np.ndarray:
    """Return the indices of each token's features in the sorted hashes `known`, or -1 for unknown features."""
    features, inverse = extract_token_features(words)
    return find(known, features).astype(np.int32).take(inverse, axis=0)


def tags_to_spans(words: TokenisedTexts, tags: np.ndarray) -> pa.Array:
    """Convert each text's runs of tagged tokens to code-point spans with an exclusive end."""
    first, last = words.spans(tags)
    spans = to_struct_array(
        start=words.code_points(words.starts[first]),
        end=words.code_points(words.ends[last]),
    )
    return to_list_array(np.searchsorted(first, words.offsets), spans)


def spans_to_tags(words: TokenisedTexts, spans: pa.Array) -> np.ndarray:
    """Return a mask of the tokens that overlap a span of their text. Null and empty spans are ignored."""
    starts = words.code_points(words.starts)
    ends = words.code_points(words.ends)
    tags = np.zeros(len(words), bool)
    for first, last, text_spans in zip(
        words.offsets, words.offsets[1:], spans.to_pylist()
    ):
        for start, end in (span.values() for span in text_spans or [] if span):
            if start is not None and end is not None and start < end:
                overlap = slice(
                    ends[first:last].searchsorted(start, "right"),
                    starts[first:last].searchsorted(end),
                )
                tags[first:last][overlap] = True
    return tags


def label_tokens(labelled_docs: DataFrame) -> DataFrame:
    """Add `spans` to a bounded sample of (text, toxic), covering the tokens in toxic documents that have a cue.

    Cues are features that are significantly over-represented in toxic documents. They are selected greedily, each using
    only the toxic documents not yet covered by earlier cues. This keeps high-resource languages from dominating
    low-resource ones, and avoids labelling the harmless words of a heavily duplicated toxic text.
    """
    text = text_or_empty("text").alias("text")
    output_schema = "feature long, toxic long, n long"
    counts = map_slices(
        labelled_docs.select(text, "toxic"),
        _count_document_frequencies,
        output_schema,
        SLICE_BYTES,
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    )
    counts = stage(counts.filter(F.col("n") >= _MIN_CUE_DOCUMENTS))
    candidates_df = counts.filter(
        (F.col("toxic") >= _MIN_CUE_DOCUMENTS)
        & (F.col("toxic") >= _MIN_CUE_PRECISION * F.col("n"))
    )
    candidates = candidates_df.toArrow().sort_by("feature")
    features, toxic_counts, total_counts = (
        candidates[name].to_numpy() for name in ("feature", "toxic", "n")
    )

    find_candidates = partial(_find_candidate_words, candidates=features)
    toxic_doc_features = map_slices(
        labelled_docs.filter("toxic").select(text),
        find_candidates,
        "found array<int>",
        SLICE_BYTES,
    ).toArrow()["found"]
    cues = features[
        _select_cues(
            toxic_doc_features,
            total_counts - toxic_counts,
            labelled_docs.filter("not toxic").count(),
            counts.count(),
        )
    ]

    def label_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenise(batch["text"])
        return {
            "spans": tags_to_spans(
                words, (lookup_feature_indices(words, cues) >= 0).any(axis=1)
            )
        }

    inputs = {"text": F.when(F.col("toxic"), text).otherwise("")}
    return with_batch_columns(
        labelled_docs, label_batch, inputs, f"spans {SPANS_SCHEMA}", SLICE_BYTES
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> Columns:
    words = tokenise(batch["text"])
    features, inverse = extract_token_features(words)
    unique_features, feature_indices = np.unique(features, return_inverse=True)
    feature_indices = np.where(
        features == NO_FEATURE, -1, feature_indices.reshape(features.shape)
    )
    rows, doc_features = _distinct_per_text(words, feature_indices[inverse])
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
    count = partial(np.bincount, minlength=len(unique_features))
    return {
        "feature": unique_features,
        "toxic": count(doc_features[is_toxic]),
        "n": count(doc_features),
    }


def _find_candidate_words(batch: pa.RecordBatch, candidates: np.ndarray) -> Columns:
    """Return, per text, the feature indices of each distinct word that has at least one candidate feature."""
    words = tokenise(batch["text"])
    features, inverse = extract_token_features(words)
    feature_indices = find(candidates, features)
    rows, word_indices = _distinct_per_text(
        words,
        np.where((feature_indices >= 0).any(axis=1)[inverse], inverse, -1)[:, None],
    )
    offsets = FEATURES_PER_TOKEN * lengths_to_offsets(
        np.bincount(rows, minlength=len(batch))
    )
    return {"found": to_list_array(offsets, feature_indices[word_indices].ravel())}


def _distinct_per_text(
    words: TokenisedTexts, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(
        (words.rows().astype(np.int64)[:, None] << 32 | indices)[indices >= 0]
    )
    return np.divmod(pairs[runs(pairs)[0]], 2**32)


def _select_cues(
    toxic_doc_features: pa.ChunkedArray,
    clean_counts: np.ndarray,
    clean_total: int,
    num_tests: int,
) -> np.ndarray:
    """Return a mask of the candidates that pass Fisher's test, corrected for `num_tests` comparisons.

    `toxic_doc_features` holds the feature indices of the candidate words in each toxic document.
    """
    word_features = flatten_list_column(toxic_doc_features).reshape(
        -1, FEATURES_PER_TOKEN
    )
    rows = np.repeat(
        np.arange(len(toxic_doc_features)),
        pc.list_value_length(toxic_doc_features).to_numpy() // FEATURES_PER_TOKEN,
    )
    log_factorial = np.append(
        0.0, np.cumsum(np.log(np.arange(1, len(toxic_doc_features) + clean_total + 1)))
    )

    def log_choose(n: int, k: np.ndarray) -> np.ndarray:
        return log_factorial[n] - log_factorial[k] - log_factorial[n - k]

    is_selected = np.zeros(len(clean_counts), bool)
    cue_word_counts = np.zeros(len(toxic_doc_features), np.int64)
    for coverage_threshold in _EXPLAINING_WORDS:
        while (is_uncovered := cue_word_counts[rows] < coverage_threshold).any():
            word_features = word_features[is_uncovered]
            rows = rows[is_uncovered]
            toxic_total = (cue_word_counts < coverage_threshold).sum()
            pairs = np.sort((rows[:, None] << 32 | word_features)[word_features >= 0])
            toxic_counts = np.bincount(
                pairs[runs(pairs)[0]] % 2**32, minlength=len(clean_counts)
            )
            log_combinations = log_choose(toxic_total, toxic_counts) + log_choose(
                clean_total, clean_counts
            )
            is_eligible = (
                toxic_counts >= _MIN_CUE_PRECISION * (toxic_counts + clean_counts)
            ) & (toxic_counts * clean_total > clean_counts * toxic_total)
            log_probs = np.where(
                is_eligible,
                log_combinations
                - log_choose(toxic_total + clean_total, toxic_counts + clean_counts),
                0.0,
            )
            if log_probs[best := log_probs.argmin()] >= math.log(
                _EXPECTED_FALSE_CUES / num_tests
            ):
                break
            is_selected[best], has_cue = True, (word_features == best).any(axis=1)
            cue_word_counts += np.bincount(
                rows[has_cue], minlength=len(toxic_doc_features)
            )
            word_features = word_features[~has_cue]
            rows = rows[~has_cue]
    return is_selected
