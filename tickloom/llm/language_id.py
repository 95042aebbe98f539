"""Language identification from character n-grams, stored in one bit-sliced Bloom filter per language.

Text is normalized to lowercase letters, with a single space between and around words. One lookup per n-gram returns
every language that contains it. The language with the most hits is predicted, after each hit count is corrected for
its filter's false positives so that a more saturated filter has no advantage.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import sliced_bloom
from tickloom.llm.arrays import to_buffer, mix64, lengths_to_offsets, sums
from tickloom.llm.batches import Columns, map_slices, with_batch_columns
from tickloom.llm.sliced_bloom import BitSlicedBloomFilters
from tickloom.llm.tables import BROADCAST_BYTES, StagingArea, uniform
from tickloom.llm.words import text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_SPACE = ord(" ")
# N-grams are hashed in blocks of this many positions, regardless of text length.
_BLOCK_SIZE = 2**16


@dataclass(frozen=True)
class LanguageIdConfig:
    """Sampling and n-gram selection settings for training.

    Each language is trained on at most `texts_per_language` distinct texts, sampled by hash and read in full. An n-gram
    of 1 to `longest_gram` characters is selected if its relative frequency in the language is at least `min_frequency`,
    which bounds the number of n-grams, and at least `min_share` times its frequency in any other language. The latter
    rule stops quotations and mislabelled texts from leaking n-grams between languages.
    """

    texts_per_language: int = 5_000
    longest_gram: int = 5
    min_frequency: float = 2e-6
    min_share: float = 0.25
    false_positive_rate: float = 0.02
    max_filter_bytes: int = BROADCAST_BYTES


@dataclass(frozen=True)
class LanguageFilters:
    """One Bloom filter per language. Languages are ordered by distinct text count descending, then by name."""

    languages: list[str]
    filters: BitSlicedBloomFilters
    longest_gram: int


def fit(
    docs_df: DataFrame, config: LanguageIdConfig = LanguageIdConfig()
) -> LanguageFilters:
    """Train on the rows of `docs_df` (text, lang) with a non-null `lang`. Duplicate texts are counted once.

    Raises `ValueError` if `lang` has more than `MAX_LANGUAGES` distinct values. With no labelled rows, the model
    classifies every text as undetermined.
    """
    labelled_df = docs_df.select(
        F.col("lang").cast("string"), text_or_empty("text").alias("text")
    ).filter("lang IS NOT NULL")
    with StagingArea() as staging:
        draws_df = staging.stage(
            labelled_df.select("lang", uniform("text").alias("draw")).distinct()
        )
        languages, thresholds = _sampling_thresholds(
            draws_df, config.texts_per_language
        )
        lang_index = (
            F.array_position(
                F.lit(languages).cast("array<string>"), F.col("lang")
            ).cast("int")
            - 1
        )
        sample_df = labelled_df.select(lang_index.alias("set"), "text")
        sample_df = sample_df.filter(
            uniform("text") <= F.get(F.lit(thresholds).cast("array<double>"), "set")
        ).distinct()

        partial_counts_df = map_slices(
            sample_df,
            partial(_count_ngrams, longest=config.longest_gram),
            "set int, key long, n long",
        )
        counts_df = staging.stage(
            partial_counts_df.groupBy("set", "key").agg(F.sum("n").alias("n"))
        )
        ngrams_df = staging.stage(_select_characteristic_ngrams(counts_df, config))
        filters = sliced_bloom.build_filters(
            ngrams_df,
            len(languages),
            config.false_positive_rate,
            config.max_filter_bytes,
        )
    return LanguageFilters(languages, filters, config.longest_gram)


def identify_language(docs_df: DataFrame, model: LanguageFilters) -> DataFrame:
    """Return `docs_df` (text) with these columns added:

    - lang_pred: the language matching the most n-grams of the text. Ties go to the language listed first in the model.
    - score: the fraction of n-grams matching that language, corrected for false positives, from 0 to 1.
    - margin: the score minus the runner-up's score, which is small for mixed-language and very short texts.

    Texts that are null or contain no letters get 'und', with a score and margin of 0. Results depend only on the text,
    so duplicate rows get the same result, and empty input yields no rows. Long texts are processed in full, using about
    20 times their size in memory.
    """
    inputs = {"text": text_or_empty("text")}
    output_schema = "lang_pred string, score double, margin double"
    return with_batch_columns(
        docs_df, partial(_identify_batch, model=model), inputs, output_schema
    )


def _sampling_thresholds(
    draws_df: DataFrame, limit: int
) -> tuple[list[str], list[float]]:
    """Return the languages and their sampling thresholds, each the largest of the language's `limit` smallest draws.

    A prefilter keeps each window partition to about `2 * limit` rows.
    """
    lang_counts_df = (
        draws_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
    )
    candidates_df = draws_df.join(F.broadcast(lang_counts_df), "lang").filter(
        F.col("draw") * F.col("count") < 2 * limit + 50
    )
    ranked_df = candidates_df.withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    threshold_rows = (
        ranked_df.filter(F.col("place") <= limit)
        .groupBy("lang", "count")
        .agg(F.max("draw"))
        .collect()
    )
    if len(threshold_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    threshold_rows.sort(key=lambda row: (-row["count"], row["lang"]))
    return [row[0] for row in threshold_rows], [row[2] for row in threshold_rows]


def _select_characteristic_ngrams(
    counts_df: DataFrame, config: LanguageIdConfig
) -> DataFrame:
    """Return each language's characteristic n-grams as (set, key). Window partitions have at most one row per language."""
    totals_df = counts_df.groupBy("set").agg(F.sum("n").alias("total"))
    frequencies_df = counts_df.join(F.broadcast(totals_df), "set").withColumn(
        "frequency", F.col("n") / F.col("total")
    )
    frequent_df = frequencies_df.filter(F.col("frequency") >= config.min_frequency)
    with_max_df = frequent_df.withColumn(
        "highest", F.max("frequency").over(Window.partitionBy("key"))
    )
    return with_max_df.filter(
        F.col("frequency") >= config.min_share * F.col("highest")
    ).select("set", "key")


class _CodePoints:
    """Normalized code points of a batch of texts. Text `i` is `points[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, texts: pa.Array) -> None:
        padded = pc.binary_join_element_wise(" ", texts, " ", "")
        raw_points = np.frombuffer(
            str(to_buffer(padded)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        alphabet = np.append(
            np.arange(128), np.flatnonzero(np.bincount(raw_points[raw_points >= 128]))
        )
        normalization_map = np.full(alphabet[-1] + 1, _SPACE, np.uint32)
        is_letter = np.zeros(alphabet[-1] + 1, bool)
        for point in alphabet.tolist():
            category = unicodedata.category(chr(point))[0]
            # Keep combining marks as part of the word, because many scripts use them for vowels.
            if category in "LM":
                normalization_map[point], is_letter[point] = (
                    ord(chr(point).lower()[0]),
                    category == "L",
                )
        points = normalization_map.take(raw_points)
        keep_mask = points != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1]] = True
        self.points = points[keep_mask]
        self.offsets = lengths_to_offsets(sums(keep_mask, offsets))
        self.has_letter = np.logical_or.reduceat(
            is_letter.take(raw_points), offsets[:-1]
        )

    def grams(
        self, longest: int
    ) -> Iterator[tuple[np.ndarray, slice, np.ndarray, np.ndarray]]:
        """For each block and n-gram length, yield the hash at every position, the slice of texts in the block, and the
        start and end indices of each text's n-grams."""
        for block_start in range(0, len(self.points), _BLOCK_SIZE):
            first, last = np.searchsorted(
                self.offsets[:-1], [block_start + 1, block_start + _BLOCK_SIZE]
            )
            starts = self.offsets[first - 1 : last] - block_start
            ends = self.offsets[first : last + 1] - block_start
            hashes = np.zeros(_BLOCK_SIZE, np.uint64)
            for shift in range(longest):
                next_points = self.points[
                    block_start + shift : block_start + shift + _BLOCK_SIZE
                ]
                hashes = mix64(hashes[: len(next_points)] + next_points)
                clipped_starts = starts.clip(0, len(hashes))
                yield hashes, slice(first - 1, last), clipped_starts, (
                    ends - shift
                ).clip(clipped_starts, len(hashes))


def _count_ngrams(batch: pa.RecordBatch, longest: int) -> Columns:
    lang_indices = np.unique(batch["set"])
    keys = []
    counts = []
    for lang_index in lang_indices:
        code_points = _CodePoints(
            batch["text"].filter(pc.equal(batch["set"], lang_index))
        )
        hash_chunks = [
            hashes[start:end]
            for hashes, _, *spans in code_points.grams(longest)
            for start, end in zip(*spans)
        ]
        unique_hashes, occurrences = np.unique(
            np.concatenate(hash_chunks), return_counts=True
        )
        keys.append(unique_hashes.view(np.int64))
        counts.append(occurrences)
    return {
        "set": np.repeat(lang_indices, list(map(len, keys))),
        "key": np.concatenate(keys),
        "n": np.concatenate(counts),
    }


def _identify_batch(batch: pa.RecordBatch, model: LanguageFilters) -> Columns:
    code_points = _CodePoints(batch["text"])
    num_languages = len(model.languages)
    hits = np.zeros((len(batch), num_languages), np.int64)
    ngram_counts = np.zeros(len(batch), np.int64)
    for hashes, text_slice, starts, ends in code_points.grams(model.longest_gram):
        hits[text_slice] += model.filters.hits(hashes, starts, ends)
        ngram_counts[text_slice] += ends - starts
    # Pad with two -inf columns so that the top two scores exist even with fewer than two languages.
    scores = np.pad(
        model.filters.corrected(hits, ngram_counts) / ngram_counts[:, None],
        [(0, 0), (0, 2)],
        constant_values=-np.inf,
    )
    predicted_indices = np.where(
        code_points.has_letter, scores.argmax(axis=1), num_languages
    )
    second_score, best_score = (
        code_points.has_letter * np.sort(scores, axis=1)[:, -2:].clip(0, 1).T
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    return {
        "lang_pred": labels.take(predicted_indices),
        "score": best_score,
        "margin": best_score - second_score,
    }
