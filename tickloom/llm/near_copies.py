"""Remove near-duplicate texts using one-permutation MinHash with LSH banding (Shrivastava and Li, 2014).

Changing one word flips several bits of a short text's SimHash, but leaves most MinHash bands unchanged. Two texts with
90% of their shingles in common almost certainly share a band, while two with a third in common rarely do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import to_list_array, mix64
from tickloom.llm.words import TokenisedTexts, hash_windows

SHINGLE_WORDS = 3
_NUM_BANDS = 16
_HASHES_PER_BAND = 6
_EMPTY_HASH = np.iinfo(np.uint64).max


def compute_band_hashes(words: TokenisedTexts, hashes: np.ndarray) -> pa.ListArray:
    """Return the band hashes of each text. A text shorter than one shingle only matches texts with the same words."""
    num_texts = len(words.counts)
    num_bins = _NUM_BANDS * _HASHES_PER_BAND
    starts = words.window_starts(SHINGLE_WORDS)
    shingles = hash_windows(hashes, starts, SHINGLE_WORDS)
    minhashes = np.full(num_texts * num_bins, _EMPTY_HASH, np.uint64)
    np.minimum.at(
        minhashes,
        num_bins * words.rows()[starts]
        + ((shingles >> 32) * num_bins >> 32).astype(np.int64),
        shingles,
    )
    # Densification fills each empty bin from the next non-empty one, so each band uses bins that are far apart.
    minhashes = np.minimum.accumulate(
        minhashes.reshape(num_texts, num_bins)[:, ::-1], axis=1
    )[:, ::-1]
    minhashes = np.where(minhashes == _EMPTY_HASH, minhashes[:, :1], minhashes)
    is_short = np.repeat(words.counts < SHINGLE_WORDS, words.counts)
    np.add.at(
        minhashes,
        words.rows()[is_short],
        mix64(hashes[is_short] + mix64(words.places()[is_short]))[:, None],
    )
    bands = (
        mix64(minhashes).reshape(num_texts, _HASHES_PER_BAND, _NUM_BANDS).sum(axis=1)
    )
    return to_list_array(
        _NUM_BANDS * np.arange(num_texts + 1), bands.ravel().view(np.int64)
    )


def select_representatives(texts: DataFrame) -> DataFrame:
    """Return the text_id of each text that shares no band with a lower text_id in the same language.

    `texts` has columns (text_id, lang, sketch). Both steps are aggregations, so groups of any size are reduced map-side
    before the shuffle.
    """
    bands = texts.select(
        "text_id", "lang", F.posexplode("sketch").alias("band", "hash")
    )
    bucket_min_ids = bands.groupBy("lang", "band", "hash").agg(
        F.min("text_id").alias("text_id")
    )
    return (
        bucket_min_ids.groupBy("text_id")
        .count()
        .filter(F.col("count") == _NUM_BANDS)
        .select("text_id")
    )
