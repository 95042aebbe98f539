"""A modified Kneser-Ney model over each language's full vocabulary, stored as sorted hash arrays in Spark.

N-grams are counted from the highest order down. Each chunk sends its n-gram hashes with local counts and receives the
corpus-wide counts, which are all it needs to score its texts. The first chunk containing an n-gram owns it, and
contributes its counts to its suffix and context at the next lower order. Shards are ranges of n-gram hashes, so neither
a large language nor a frequent word causes skew.

Scoring is leave-one-out: a text's own n-grams are subtracted from the counts. Otherwise none of its words would be
unseen, and gibberish, whose contexts each have a single continuation, would get the lowest perplexity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import key_totals, kneser_ney
from tickloom.llm.arrays import (
    HashGroups,
    flatten_list_column,
    to_list_array,
    lengths_to_offsets,
    ranges,
    runs,
    sums,
)
from tickloom.llm.batches import Columns
from tickloom.llm.key_totals import ShufflePlan, ShuffleWave
from tickloom.llm.tables import StagingArea, stage
from tickloom.llm.word_chunks import Chunk, Corpus, encode
from tickloom.llm.words import TokenisedTexts

# The notes partition that lists which texts of each chunk to count.
COUNTED = "counted"

# Maximum shuffle waves for n-grams of length 0, 1, 2 and 3+. Waves trade time for disk space and do not affect results.
_WAVE_COUNTS = (1, 4, 5, 3)
# Texts are scored in blocks of about this many tokens so that the arrays fit in the CPU cache.
_BLOCK_TOKENS = 2**14


class _NgramLevel(NamedTuple):
    """Statistics for one n-gram order. `numbers` holds the id of the n-gram ending at each token. Indexed by that id are
    its `counts` and, as a context, the total count (`totals`) and total discount (`freed`) of its continuations.
    """

    numbers: np.ndarray
    counts: np.ndarray
    totals: np.ndarray | None = None
    freed: np.ndarray | None = None


@dataclass(frozen=True)
class SmoothingParams:
    """The discounts for counts of 0, 1, 2 and 3+ at each order from 1 upward, and the vocabulary size."""

    discounts: list[np.ndarray]
    vocabulary_size: int

    @property
    def parts(self) -> list[str]:
        """The notes partitions that `perplexities` reads."""
        return list(map(_part, range(len(self.discounts) + 1)))

    def perplexities(self, chunk: Chunk) -> np.ndarray:
        """Return the perplexity of each text in a chunk.

        A text's n-grams are subtracted from the model's counts, clamped at zero, so a duplicate is not predicted by its
        counted original. Unseen words share one extra entry in the combined vocabulary of all languages.
        """
        levels = [
            self._level(chunk, length) for length in range(len(self.discounts) + 1)
        ]
        losses = []
        for first_text, n_texts in zip(*runs(chunk.starts // _BLOCK_TOKENS)):
            lengths = chunk.lengths[first_text : first_text + n_texts]
            block = slice(
                chunk.starts[first_text], chunk.starts[first_text] + lengths.sum()
            )
            losses.append(
                self._losses(
                    [level._replace(numbers=level.numbers[block]) for level in levels],
                    lengths,
                )
            )
        return np.exp(np.concatenate(losses) / (chunk.lengths - 1))

    def _level(self, chunk: Chunk, length: int) -> _NgramLevel:
        counts, *context_stats = key_totals.unpack_responses(
            chunk.notes(_part(length))
        )[0]
        ngram_ids = chunk.numbers(length)
        if not context_stats:
            return _NgramLevel(ngram_ids, counts)
        (n1, n2, n3_plus, excess), discount = context_stats, self.discounts[length]
        backoff_mass = n1 * discount[1] + n2 * discount[2] + n3_plus * discount[3]
        return _NgramLevel(
            ngram_ids, counts, n1 + 2.0 * n2 + 3.0 * n3_plus + excess, backoff_mass
        )

    def _losses(self, levels: list[_NgramLevel], lengths: np.ndarray) -> np.ndarray:
        """Return each text's negative log-likelihood. An n-gram's values are stored at its first occurrence in the text."""
        positions = ranges(0, lengths)
        size = lengths.sum()
        terms = []
        first_indices = [
            _first_occurrence_in_text(level.numbers, positions) for level in levels
        ]
        held_out = np.bincount(first_indices[-1], positions > 0, size)
        for length, discount in reversed(list(enumerate(self.discounts, 1))):
            current = levels[length]
            lower = levels[length - 1]
            suffixes = first_indices[length - 1]
            counts = current.counts.take(current.numbers).astype(np.int64)
            contexts = np.roll(suffixes, 1)
            remaining = np.maximum(counts - held_out.astype(np.int64), 0)
            removed = counts - remaining
            applied_discount = discount.take(np.minimum(remaining, 3))
            discount_delta = discount.take(np.minimum(counts, 3)) - applied_discount
            total = (
                lower.totals.take(lower.numbers) - np.bincount(contexts, removed, size)
            ).take(contexts)
            backoff_mass = (
                lower.freed.take(lower.numbers)
                - np.bincount(contexts, discount_delta, size)
            ).take(contexts)
            terms.append(
                (
                    remaining - applied_discount,
                    np.where(total > 0, backoff_mass, 1),
                    np.maximum(total, 1),
                    suffixes,
                )
            )
            held_out = np.bincount(
                suffixes,
                np.where(
                    positions < length - 1, removed, (removed > 0) & (remaining == 0)
                ),
                size,
            )
        prob = np.full(size, 1 / (self.vocabulary_size + 1))
        for discounted_count, backoff_mass, total, suffixes in reversed(terms):
            prob = (discounted_count + backoff_mass * prob.take(suffixes)) / total
        return -sums(
            np.log(
                prob.take(first_indices[-1]), out=np.zeros(size), where=positions > 0
            ),
            lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class WordModel:
    """A fitted model. `arrays` has the sorted hash arrays of all orders, or is None if it can only score its own corpus."""

    smoothing: SmoothingParams
    routes: list[ShufflePlan]
    arrays: DataFrame | None


def count(corpus: Corpus, order: int, keep: bool = True) -> WordModel:
    """Count every n-gram in the `COUNTED` texts, and store the totals for all texts in the corpus notes.

    The hash arrays are several times larger than the corpus, so they are persisted only if `keep` is set.
    """
    plans = [
        ShufflePlan.for_keys(corpus.n_tokens if length > 1 else corpus.n_distinct)
        for length in range(order + 1)
    ]
    if not keep:
        corpus.number_words()
    _store_ngram_totals(corpus, plans, None, keep)
    notes = corpus.notes(*map(_part, range(order + 1)))
    counts_of_counts = F.array(*[F.sum(F.col("histogram")[k]) for k in range(1, 6)])
    histograms = dict(notes.groupBy("part").agg(counts_of_counts).collect())
    by_order = [
        histograms.get(_part(length), [0] * 5) for length in range(1, order + 1)
    ]
    smoothing = SmoothingParams(
        [np.array([0, *kneser_ney.discounts(counts[:4])]) for counts in by_order],
        sum(by_order[0]),
    )
    arrays = notes.filter("sender < 0").select(
        "part", "sender", "shard", "keys", "counts"
    )
    return WordModel(smoothing, plans, stage(arrays) if keep else None)


def lookup_ngram_counts(corpus: Corpus, model: WordModel) -> None:
    """Look up the model's counts for the n-grams of another corpus, and store them in that corpus's notes."""
    if model.arrays is None:
        raise ValueError(
            "the model was fitted without keeping its n-grams, and so knows only its own corpus"
        )
    hops = [
        max(plan.hops, ShufflePlan.hops_for(corpus.n_tokens, plan.fan_out))
        for plan in model.routes
    ]
    _store_ngram_totals(
        corpus,
        [ShufflePlan(plan.fan_out, n) for plan, n in zip(model.routes, hops)],
        model.arrays,
        False,
    )


def fit(texts: DataFrame, order: int) -> WordModel:
    """Fit a model on all `texts` (text_id, lang, text)."""
    with StagingArea() as staging:
        corpus = _build_corpus(texts, staging)
        text_indices = F.sequence(F.lit(0), F.size("text_ids") - 1)
        corpus.add_notes(
            COUNTED, corpus.chunks().select("sender", text_indices.alias("counted"))
        )
        return count(corpus, order)


def perplexities(texts: DataFrame, model: WordModel) -> DataFrame:
    """Return (text_id, perplexity) for each row of `texts` (text_id, lang, text)."""
    smoothing = model.smoothing

    def score(chunk: Chunk) -> Columns:
        return {
            "text_id": flatten_list_column(chunk.row["text_ids"]),
            "perplexity": smoothing.perplexities(chunk),
        }

    with StagingArea() as staging:
        corpus = _build_corpus(texts, staging)
        lookup_ngram_counts(corpus, model)
        return stage(
            corpus.map(
                score, smoothing.parts, "text_id long, perplexity double", "text_ids"
            )
        )


def counted_text_mask(chunk: Chunk) -> np.ndarray:
    """Return a boolean mask of the chunk's texts that are listed in its `COUNTED` notes."""
    return np.isin(
        np.arange(len(chunk.lengths)),
        flatten_list_column(chunk.notes(COUNTED)["counted"]),
    )


def _build_corpus(texts: DataFrame, staging: StagingArea) -> Corpus:
    def tokenise(batch: pa.RecordBatch) -> Columns:
        words = TokenisedTexts(batch["text"])
        ids = to_list_array([0, len(batch)], batch["text_id"])
        return encode(words, words.hashes(), batch["language"].to_numpy()) | {
            "text_ids": ids
        }

    inputs = texts.select("text_id", F.xxhash64("lang").alias("language"), "text")
    return Corpus(inputs, tokenise, staging, "text_ids array<long>")


def _part(length: int) -> str:
    return f"length{length}"


def _store_ngram_totals(
    corpus: Corpus, plans: list[ShufflePlan], model_arrays: DataFrame | None, keep: bool
) -> None:
    for length, plan in reversed(list(enumerate(plans))):
        is_longest = length == len(plans) - 1
        source_parts = (
            [COUNTED if is_longest else _part(length + 1)]
            if model_arrays is None
            else []
        )
        for wave in corpus.waves(plan, _WAVE_COUNTS[min(length, 3)]):
            build_packets = partial(
                _build_ngram_packets, length=length, is_longest=is_longest, wave=wave
            )
            packets = corpus.map(build_packets, source_parts, key_totals.PACKETS)
            if model_arrays is not None:
                in_wave = (F.col("part") == _part(length)) & F.col("shard").between(
                    wave.first, wave.end - 1
                )
                packets = packets.unionByName(model_arrays.filter(in_wave).drop("part"))
            corpus.add_notes(
                _part(length), key_totals.aggregate_packets(packets, wave, keep)
            )


def _build_ngram_packets(
    chunk: Chunk, length: int, is_longest: bool, wave: ShuffleWave
) -> Columns:
    """Build the chunk's packets for one wave. If no notes are loaded, all counts are zero.

    Highest-order n-grams carry their raw counts. A lower-order n-gram carries its continuation count (the number of
    distinct preceding words), or its raw count if it starts a text. For its use as a context, it also carries the
    numbers of words that follow it once, twice and 3+ times, and the last group's total count in excess of three each.
    """
    hashes = chunk.grams(length)
    positions = np.flatnonzero(wave.holds(hashes))
    if is_longest:
        counts = [
            (
                np.repeat(counted_text_mask(chunk), chunk.lengths)
                & ~_ngram_at_text_start(chunk, 1)
            ).take(positions)
        ]
    else:
        owned_counts = _get_owned_ngram_counts(chunk, length + 1)
        as_suffix = owned_counts.take(positions)
        as_context = owned_counts.take(positions + 1, mode="wrap")
        adjusted_counts = np.where(
            _ngram_at_text_start(chunk, length).take(positions),
            as_suffix,
            as_suffix > 0,
        )
        counts = [
            adjusted_counts,
            as_context == 1,
            as_context == 2,
            as_context > 2,
            np.maximum(as_context, 3) - 3,
        ]
    ngrams = HashGroups(hashes.take(positions))
    return key_totals.deal(
        chunk.number, ngrams.keys, ngrams.sums(counts), wave.route.fan_out
    )


def _get_owned_ngram_counts(chunk: Chunk, length: int) -> np.ndarray:
    """Return a per-token array with the corpus-wide count of each n-gram this chunk owns, at one token where it ends."""
    notes = chunk.notes(_part(length))
    if not len(notes):
        return np.zeros(chunk.lengths.sum(), np.uint8)
    (counts, *_), is_owner = key_totals.unpack_responses(notes)
    owned_counts = np.zeros(chunk.lengths.sum(), counts.dtype)
    owned_counts[chunk.examples(length)] = counts * is_owner
    return owned_counts


def _ngram_at_text_start(chunk: Chunk, length: int) -> np.ndarray:
    """Return a mask of the tokens whose n-gram of this length includes the text's START token."""
    mask = np.zeros(chunk.lengths.sum(), bool)
    mask[ranges(chunk.starts, np.minimum(chunk.lengths, length))] = True
    return mask


def _first_occurrence_in_text(
    ngram_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """For each token, return the index of the first token in the same text with the same n-gram id."""
    sort_keys = np.sort(ngram_ids.astype(np.int64) << 32 | np.arange(len(ngram_ids)))
    order = sort_keys & 2**32 - 1
    first_indices = np.empty(len(ngram_ids), np.int64)
    starts, sizes = runs(sort_keys - positions.take(order))
    first_indices[order] = np.repeat(order.take(starts), sizes)
    return first_indices
