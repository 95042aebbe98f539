"""Document quality filtering based on repetition and symbol counts and per-language n-gram perplexity bands.

Two models score every text. The word model covers the full vocabulary of the text's language, so gibberish and symbol
spam exceed its upper threshold. The shape model maps each word to its word shape, so it scores the structure of a text
rather than its wording. Lists and forms are more predictable than prose and fall below the shape band. The lower
threshold applies only to shapes because good prose that quotes another document has a word perplexity as low as a list.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import kneser_ney, near_copies, word_ngrams
from tickloom.llm.arrays import (
    HashGroups,
    window_coverage_mask,
    from_buffer,
    to_list_array,
    mix64,
    lengths_to_offsets,
    sums,
)
from tickloom.llm.batches import Columns, temp_column_name
from tickloom.llm.kneser_ney import KneserNey, count_ngrams
from tickloom.llm.tables import StagingArea, stage, join_lookup
from tickloom.llm.word_chunks import END, Chunk, Corpus, encode
from tickloom.llm.word_ngrams import (
    COUNTED,
    SmoothingParams,
    WordModel,
    counted_text_mask,
)
from tickloom.llm.words import TokenisedTexts, text_or_empty, hash_windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# A word shape combines the class of the first byte, the class of the last byte and the bucketed length in bytes.
# Bytes outside the listed classes are symbols; non-ASCII bytes count as lower-case letters.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".!?",
    b",;:",
)
_LENGTH_BOUNDS = (4, 7, 11, 20)
_CLASS_OF_BYTE = np.array(
    [[byte in members for members in _BYTE_CLASSES] + [True] for byte in range(256)]
).argmax(1)
_SHAPE_DIMS = (len(_BYTE_CLASSES) + 1, len(_BYTE_CLASSES) + 1, len(_LENGTH_BOUNDS) + 1)

_FIRST_SHAPE_TOKEN = END + 1
_SHAPE_VOCAB_SIZE = _FIRST_SHAPE_TOKEN + math.prod(_SHAPE_DIMS)
_SHAPE_ORDER = 3

_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Per-text columns stored in a chunk. The first two form the row key, so duplicates with different ids are not a hot key.
_TEXT_COLUMN_TYPES = {
    "id_hash": "long",
    "text_id": "long",
    "lang": "string",
    **dict.fromkeys(_SIGNAL_COLUMNS, "long"),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules, the n-gram order of the word model and the width of the perplexity bands.

    A band extends `band_spreads` interquartile ranges (IQRs) of log perplexity from the language's median, and at least
    a factor of `lower_factor` below and `upper_factor` above it, since prose perplexity is right-skewed. A few junk
    texts can arbitrarily inflate the IQR of a low-resource language, so each IQR is shrunk toward the pooled IQR of all
    languages with a prior weight of `prior_texts` texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 3
    band_spreads: float = 2.0
    lower_factor: float = 1.4
    upper_factor: float = 2.5
    prior_texts: int = 50


@dataclass(frozen=True)
class QualityModel:
    """The result of `fit`: the word and shape n-gram models, and the perplexity bands for each language.

    `other_limits` holds the loosest thresholds across all bands, the fallback for languages with no training text.
    """

    rules: QualityRules
    words: WordModel
    shapes: KneserNey
    bands: DataFrame
    other_limits: dict[str, float | None]
    # The training DataFrame and its per-row metrics, kept so that `assess_quality` need not recompute them.
    docs: DataFrame
    measures: DataFrame


def fit(
    docs: DataFrame, rules: QualityRules = QualityRules(), reusable: bool = True
) -> QualityModel:
    """Fit a model on all of `docs` (doc_id, text, lang). Exact and near duplicates count once in n-grams and bands.

    With `reusable=False` the model gives the same results, but is only valid for this exact DataFrame. It discards each
    range of n-grams once its lookups are complete, and so uses a fraction of the disk space.
    """
    with StagingArea() as staging:
        corpus = _build_corpus(docs, staging)
        corpus.add_notes(
            COUNTED, _select_chunk_representatives(corpus.chunks("sketch"))
        )
        shape_counts = corpus.map(
            _count_shape_ngrams, [COUNTED], kneser_ney.COUNTS_SCHEMA, "tags"
        )
        shape_model = kneser_ney.estimate_model(
            shape_counts, _SHAPE_VOCAB_SIZE, _SHAPE_ORDER
        )
        word_model = word_ngrams.count(corpus, rules.order, keep=reusable)
        metrics = _compute_metrics(corpus, word_model.smoothing, shape_model)
    bands = stage(
        _compute_perplexity_bands(
            metrics.filter(F.col("counted") & (F.col("n_words") >= rules.min_words)),
            rules,
        )
    )
    fallback_limits = bands.agg(
        *[
            F.expr(f"{name[:3]}({name})").alias(name)
            for name in bands.columns
            if name != "lang"
        ]
    )
    return QualityModel(
        rules,
        word_model,
        shape_model,
        bands,
        fallback_limits.first().asDict(),
        docs,
        metrics,
    )


def assess_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `docs` (doc_id, text, lang) with these columns added:

    - n_words and word_chars: the number of words and of code points in them;
    - n_symbols: the number of characters in `#*$%&|<>`;
    - n_dup_lines: the number of non-blank lines that duplicate an earlier line;
    - n_repeat_words: the number of words covered by three-word windows that occur more than once in the text;
    - perplexity and max_perplexity: the word perplexity and the language's threshold;
    - shape_perplexity, min_shape_perplexity and max_shape_perplexity: the word-shape perplexity and its thresholds;
    - base_failed: true if the document has too few words or too many repeated words;
    - kept: true if the document passes the base rules and lies within both bands, bounds inclusive.

    A null text is treated as empty and so fails the base rules. A null language is treated as a separate language.
    Duplicate rows get the same result, and empty input returns no rows. A model fitted on no text of at least
    `min_words` words has null thresholds and rejects everything. Each text is loaded whole and uses about 40 times its
    size in memory.
    """
    assessed = _apply_quality_rules(docs, model)
    key_col = temp_column_name()
    result_col = temp_column_name()
    output_columns = [
        name for name in assessed.columns if name not in ("id_hash", "text_id", "lang")
    ]
    packed = assessed.select(
        F.array(*_row_key_columns()).alias(key_col),
        F.struct(*output_columns).alias(result_col),
    )
    joined = docs.withColumn(key_col, F.array(*_row_key_columns().values())).join(
        packed, key_col, "left"
    )
    return joined.withColumns(
        {name: F.col(result_col)[name] for name in output_columns}
    ).drop(key_col, result_col)


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows of `docs` that `assess_quality` marks as kept, unchanged."""
    key_col = temp_column_name()
    rejected = stage(
        _apply_quality_rules(docs, model)
        .filter("NOT kept")
        .select(F.array(*_row_key_columns()).alias(key_col))
    )
    return docs.join(
        rejected, F.col(key_col) == F.array(*_row_key_columns().values()), "left_anti"
    )


def _row_key_columns() -> dict[str, Column]:
    return {
        "id_hash": F.xxhash64("doc_id"),
        "text_id": F.xxhash64(F.xxhash64("lang"), text_or_empty("text")),
    }


def _build_corpus(docs: DataFrame, staging: StagingArea) -> Corpus:
    derived_columns = _row_key_columns() | {
        "language": F.xxhash64("lang"),
        "text": text_or_empty("text"),
    }
    texts = (
        docs.select("doc_id", "lang", "text")
        .withColumns(derived_columns)
        .drop("doc_id")
    )
    text_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _TEXT_COLUMN_TYPES.items()
    )
    return Corpus(texts, _tokenise, staging, text_schema, "sketch array<array<long>>")


def _select_chunk_representatives(chunks: DataFrame) -> DataFrame:
    """Return, for each chunk, the positions of the texts that represent their duplicate group."""
    texts = chunks.select(
        "sender", F.posexplode(F.arrays_zip("text_id", "lang", "sketch"))
    ).select("*", "col.*")
    representatives = texts.join(
        near_copies.select_representatives(texts), "text_id", "left_semi"
    )
    deduplicated = representatives.groupBy("text_id").agg(
        F.min(F.struct("sender", "pos")).alias("at")
    )
    return deduplicated.groupBy("at.sender").agg(
        F.collect_list("at.pos").alias("counted")
    )


def _compute_metrics(
    corpus: Corpus, word_smoothing: SmoothingParams, shape_model: KneserNey
) -> DataFrame:
    """Compute the counts and perplexities for each distinct row of the corpus."""

    def score_chunk(chunk: Chunk) -> Columns:
        return {name: chunk.row[name][0].values for name in _TEXT_COLUMN_TYPES} | {
            "counted": counted_text_mask(chunk),
            "perplexity": word_smoothing.perplexities(chunk),
            "shape_perplexity": shape_model.perplexities(_encode_word_shapes(chunk)),
        }

    metric_types = {
        "counted": "boolean",
        "perplexity": "double",
        "shape_perplexity": "double",
    }
    output_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in (_TEXT_COLUMN_TYPES | metric_types).items()
    )
    scored = corpus.map(
        score_chunk,
        [COUNTED, *word_smoothing.parts],
        output_schema,
        "tags",
        *_TEXT_COLUMN_TYPES,
    )
    return stage(
        scored.groupBy(*_TEXT_COLUMN_TYPES).agg(
            *[F.max(name).alias(name) for name in metric_types]
        )
    )


def _apply_quality_rules(docs: DataFrame, model: QualityModel) -> DataFrame:
    metrics = model.measures
    if docs is not model.docs:
        with StagingArea() as staging:
            corpus = _build_corpus(docs, staging)
            word_ngrams.lookup_ngram_counts(corpus, model.words)
            metrics = _compute_metrics(corpus, model.words.smoothing, model.shapes)
    limits = {
        name: F.coalesce(name, F.lit(limit))
        for name, limit in model.other_limits.items()
    }
    n_words, rules = F.col("n_words"), model.rules
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    in_shape_band = F.col("shape_perplexity").between(
        F.col("min_shape_perplexity"), F.col("max_shape_perplexity")
    )
    in_band = (
        in_shape_band & (F.col("perplexity") <= F.col("max_perplexity"))
    ).eqNullSafe(True)
    with_limits = join_lookup(
        metrics.drop("counted"), model.bands, "lang", spread_by="id_hash"
    ).withColumns(limits)
    return with_limits.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & in_band}
    )


def _compute_perplexity_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-language thresholds. Quartiles use a histogram with 0.001-wide bins, which stays small at any scale."""
    unpivoted = metrics.unpivot(
        "lang", ["perplexity", "shape_perplexity"], "measure", "value"
    )
    histogram = unpivoted.groupBy(
        "lang", "measure", F.round(F.log("value"), 3).alias("level")
    ).count()
    quartiles = F.percentile("level", [0.25, 0.5, 0.75], F.col("count")).alias(
        "quartiles"
    )
    lang_stats = histogram.groupBy("lang", "measure").agg(
        quartiles, F.sum("count").alias("texts")
    )
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    n_texts, prior = F.col("texts"), rules.prior_texts
    # In a small corpus the pooled IQR is as noisy as a per-language IQR, so it is likewise shrunk, toward zero.
    pooled_iqr = lang_stats.groupBy("measure").agg(
        (F.sum(n_texts * (q3 - q1)) / (F.sum(n_texts) + prior)).alias("pooled")
    )
    margin = (
        rules.band_spreads
        * (n_texts * (q3 - q1) + prior * F.col("pooled"))
        / (n_texts + prior)
    )
    lower_margin, upper_margin = (
        F.greatest(margin, F.lit(math.log(factor)))
        for factor in (rules.lower_factor, rules.upper_factor)
    )
    limits = [
        F.max(F.when(F.col("measure") == metric, F.exp(log_limit))).alias(
            f"{bound}_{metric}"
        )
        for bound, metric, log_limit in (
            ("max", "perplexity", median + upper_margin),
            ("min", "shape_perplexity", median - lower_margin),
            ("max", "shape_perplexity", median + upper_margin),
        )
    ]
    return lang_stats.join(pooled_iqr, "measure").groupBy("lang").agg(*limits)


def _tokenise(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"]
    words = TokenisedTexts(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_whitespace = pc.binary_length(texts).to_numpy() - sums(lengths, words.offsets)
    text_columns = {name: batch[name] for name in ("id_hash", "text_id", "lang")} | {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_whitespace,
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(words.bytes_among(SYMBOLS)), words.text_starts
            )
        ),
        "n_dup_lines": np.array(
            [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ),
        "n_repeat_words": _count_repeated_words(words, hashes),
        "sketch": near_copies.compute_band_hashes(words, hashes),
    }
    first_class = _CLASS_OF_BYTE[words.data[words.starts]]
    last_class = _CLASS_OF_BYTE[words.data[words.ends - 1]]
    shapes = _FIRST_SHAPE_TOKEN + np.ravel_multi_index(
        (first_class, last_class, np.searchsorted(_LENGTH_BOUNDS, lengths)), _SHAPE_DIMS
    )
    chunk = encode(words, hashes, batch["language"].to_numpy(), shapes)
    return chunk | {
        name: to_list_array([0, len(batch)], values)
        for name, values in text_columns.items()
    }


def _encode_word_shapes(chunk: Chunk) -> pa.Array:
    """Encode each text as 16-bit tokens: one shape token per word, followed by an end token."""
    return from_buffer(
        pa.binary(),
        np.delete(chunk.tags(), chunk.starts),
        2 * lengths_to_offsets(chunk.lengths - 1),
    )


def _count_shape_ngrams(chunk: Chunk) -> Columns:
    return count_ngrams(
        _encode_word_shapes(chunk).filter(counted_text_mask(chunk)), _SHAPE_ORDER
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenisedTexts, hashes: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_groups = HashGroups(
        hash_windows(hashes, starts, REPEAT_WINDOW) + mix64(words.rows()[starts])
    )
    repeated_starts = starts[
        window_groups.order[np.repeat(window_groups.sizes > 1, window_groups.sizes)]
    ]
    return sums(
        window_coverage_mask(repeated_starts, REPEAT_WINDOW, len(words)), words.offsets
    )
