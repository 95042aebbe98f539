"""Interpolated modified Kneser-Ney model (Chen and Goodman, 1998), counted with Spark and stored in sorted arrays.

Each n-gram is packed into one integer with 15 bits per token, with the last token in the lowest bits. The hash of that
integer is bijective, so lookups cannot collide.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import to_buffer, find, mix64, sums
from tickloom.llm.batches import Columns, map_slices
from tickloom.llm.tables import StagingArea

TOKEN_BITS = 15
MAX_ORDER = 4
MAX_NGRAMS = 2**23
COUNTS_SCHEMA = "gram long, n long"
# Pads the context at the start of a text; it is never predicted.
START_TOKEN = 0
# Two bytes per token.
TOKEN_SLICE_BYTES = 3 * 2**20

# Discounts for counts of 1, 2 and 3+, used when they cannot be estimated from the counts of counts.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


class SortedHashMap(NamedTuple):
    """A lookup table sorted by key hash. The last entry of `values` is the default for missing keys."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, absent: float) -> SortedHashMap:
        hashes = mix64(keys)
        sort_order = np.argsort(hashes)
        return cls(hashes[sort_order], np.append(values[sort_order], absent))

    def get(self, keys: np.ndarray) -> np.ndarray:
        unique_hashes, inverse = np.unique(mix64(keys), return_inverse=True)
        return self.values[find(self.hashes, unique_hashes)][inverse]


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities (`shares`) and context backoff weights (`leftovers`) by order, unigrams first."""

    token_count: int
    shares: list[SortedHashMap]
    leftovers: list[SortedHashMap]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last token given the preceding tokens."""
        probability = np.full(len(ngrams), 1 / (self.token_count - 1))
        for order, (discounted_probs, backoff_weights) in enumerate(
            zip(self.shares, self.leftovers), 1
        ):
            suffix = ngrams & (1 << order * TOKEN_BITS) - 1
            probability = (
                discounted_probs.get(suffix)
                + backoff_weights.get(suffix >> TOKEN_BITS) * probability
            )
        return probability

    def perplexities(self, sequences: pa.Array) -> np.ndarray:
        """Return the perplexity of each non-empty sequence of 16-bit tokens."""
        ngrams, offsets = extract_ngrams(sequences, len(self.shares))
        encoded = pa.array(ngrams).dictionary_encode()
        losses = -np.log(self.probabilities(encoded.dictionary.to_numpy()))
        return np.exp(
            sums(losses.take(encoded.indices.to_numpy()), offsets) / np.diff(offsets)
        )


def fit(sequences_df: DataFrame, token_count: int, order: int) -> KneserNey:
    """Count all n-grams in the binary column `tokens`, whose token IDs are below `token_count`, and estimate the model.

    Every observed n-gram is stored, so the model suits a small vocabulary, which bounds the number of n-grams. For an
    open vocabulary, see `word_ngrams`, which shards the counts.
    """

    def count_slice(batch: pa.RecordBatch) -> Columns:
        return count_ngrams(batch["tokens"], order)

    return estimate_model(
        map_slices(
            sequences_df.select("tokens"), count_slice, COUNTS_SCHEMA, TOKEN_SLICE_BYTES
        ),
        token_count,
        order,
    )


def estimate_model(counts_df: DataFrame, token_count: int, order: int) -> KneserNey:
    """Estimate the model from partial n-gram counts in `COUNTS_SCHEMA`.

    The model is collected to the driver, so the number of possible n-grams must not exceed `MAX_NGRAMS`.
    """
    if (
        not 1 <= order <= MAX_ORDER
        or token_count > 2**TOKEN_BITS
        or token_count**order > MAX_NGRAMS
    ):
        raise ValueError(
            f"{token_count} tokens at order {order} are too many for a model that is held whole"
        )
    discounted_probs, backoff_weights = [], []
    with StagingArea() as staging:
        for length in range(order, 0, -1):
            counts_df = staging.stage(
                counts_df.groupBy("gram").agg(F.sum("n").alias("n"))
            )
            ngrams, probs = _discounted_probabilities(counts_df)
            contexts, inverse = np.unique(ngrams >> TOKEN_BITS, return_inverse=True)
            discounted_probs.insert(0, SortedHashMap.of(ngrams, probs, absent=0.0))
            backoff_weights.insert(
                0,
                SortedHashMap.of(contexts, 1 - np.bincount(inverse, probs), absent=1.0),
            )
            counts_df = _continuation_counts(counts_df, length - 1)
    return KneserNey(token_count, discounted_probs, backoff_weights)


def extract_ngrams(sequences: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each token, and each sequence's offset into that array."""
    data, offsets = to_buffer(sequences)
    lagged_tokens = data.view("<u2")
    starts = offsets[:-1][np.diff(offsets) > 0] // 2
    ngrams = lagged_tokens.astype(np.int64)
    for lag in range(1, order):
        lagged_tokens = np.roll(lagged_tokens, 1)
        lagged_tokens[starts] = START_TOKEN
        ngrams |= np.left_shift(lagged_tokens, lag * TOKEN_BITS, dtype=np.int64)
    return ngrams, offsets // 2


def discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams seen exactly 1 to 4 times."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def count_ngrams(sequences: pa.Array, order: int) -> Columns:
    """Count the n-grams in `sequences` and return columns matching `COUNTS_SCHEMA`."""
    ngrams, counts = np.unique(extract_ngrams(sequences, order)[0], return_counts=True)
    return {"gram": ngrams, "n": counts}


def _continuation_counts(counts_df: DataFrame, length: int) -> DataFrame:
    """Return partial continuation counts, which sum to the number of distinct tokens preceding each lower-order n-gram.

    An n-gram at the start of a text has no preceding token, so it keeps its raw count.
    """
    suffix = F.col("gram").bitwiseAND((1 << length * TOKEN_BITS) - 1)
    is_text_start = suffix < 1 << max(length - 1, 0) * TOKEN_BITS
    return counts_df.select(
        suffix.alias("gram"), F.when(is_text_start, F.col("n")).otherwise(1).alias("n")
    )


def _discounted_probabilities(counts_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    n = F.col("n")
    counts_of_counts = list(
        counts_df.agg(*[F.count_if(n == k) for k in (1, 2, 3, 4)]).first()
    )
    d1, d2, d3_plus = discounts(counts_of_counts)
    discounted_count = n - F.when(n == 1, d1).when(n == 2, d2).otherwise(d3_plus)
    counts_df = counts_df.withColumn("context", F.shiftright("gram", TOKEN_BITS))
    totals_df = counts_df.groupBy("context").agg(F.sum(n).alias("total"))
    joined_df = counts_df.join(totals_df, "context")
    table = (
        joined_df.select("gram", (discounted_count / F.col("total")).alias("share"))
        .toArrow()
        .sort_by("gram")
    )
    return table["gram"].to_numpy(), table["share"].to_numpy()
