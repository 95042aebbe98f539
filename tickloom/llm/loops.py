"""Detect and collapse periodic runs: spans of text in which a word sequence repeats consecutively.

A run is maximal: it cannot be extended in either direction while keeping its smallest period. Runs never cross document
boundaries, so the corpus is read once with no shuffle. Words are compared by their bytes rather than by hash.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    from_buffer,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    runs,
    sums,
)
from tickloom.llm.batches import Columns, with_batch_columns
from tickloom.llm.maximal_pairs import periodic_runs
from tickloom.llm.words import WHITE_SPACE, TokenisedTexts, text_or_empty

_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long, collapsed_text string"
# Suffix sorting is fastest when the arrays fit in the CPU cache.
_SLICE_BYTES = 2**19


def collapse_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Collapse runs of at least `min_words` words and `min_repeats` periods, adding these columns to `docs` (text):

    - n_words: the word count;
    - runs: (start, length, period) in words, zero-based and sorted by start, then period. Runs may overlap or nest;
    - n_dropped: the number of words that fall in any run after its first period;
    - collapsed_text: the text with those words and their preceding whitespace removed, and otherwise unchanged.

    A null text has no words and stays null. Rows are processed independently, so duplicate rows get the same result,
    and empty input returns no rows. Each text is loaded in full and processed in O(n log n) time. It needs about 25
    times its size in memory, plus up to 500 bytes for each word in a run.
    """
    if min_words < 2 or min_repeats < 2:
        raise ValueError("a run has at least two words and two periods")
    find_runs = partial(_find_runs, min_words=min_words, min_repeats=min_repeats)
    runs_df = with_batch_columns(
        docs, find_runs, {"text": text_or_empty("text")}, _RESULT_SCHEMA, _SLICE_BYTES
    )
    return runs_df.withColumn(
        "collapsed_text", F.coalesce("collapsed_text", F.col("text").cast("string"))
    )


def most_repeated_run(runs_col: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if the array is empty."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs_col, F.get(runs_col, 0), pick_more_repeated)


def _find_runs(batch: pa.RecordBatch, min_words: int, min_repeats: int) -> Columns:
    words = TokenisedTexts(batch["text"])
    starts, lengths, periods = periodic_runs(
        _encode_words(words), min_words, min_repeats
    ).T
    doc_offsets = words.offsets + np.arange(len(words.offsets))
    row_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    word_starts = starts - row_indices
    num_bins = len(words) + 1
    coverage_deltas = np.bincount(
        word_starts + periods, minlength=num_bins
    ) - np.bincount(word_starts + lengths, minlength=num_bins)
    drop_mask = np.cumsum(coverage_deltas[:-1]) > 0
    run_structs = to_struct_array(
        start=starts - doc_offsets[row_indices], length=lengths, period=periods
    )
    return {
        "n_words": words.counts,
        "runs": to_list_array(np.searchsorted(starts, doc_offsets), run_structs),
        "n_dropped": sums(drop_mask, words.offsets),
        "collapsed_text": _remove_words(words, drop_mask),
    }


def _encode_words(words: TokenisedTexts) -> np.ndarray:
    """Encode words as IDs shared only by equal words in the same text, with a unique separator after each text."""
    word_bytes = words.data[~words.bytes_among(WHITE_SPACE)]
    word_array = from_buffer(
        pa.binary(), word_bytes, lengths_to_offsets(words.ends - words.starts)
    )
    word_ids = (
        words.rows().astype(np.int64) << 32
        | word_array.dictionary_encode().indices.to_numpy()
    )
    return np.insert(word_ids, words.offsets[1:], -1 - np.arange(len(words.counts)))


def _remove_words(words: TokenisedTexts, drop_mask: np.ndarray) -> list[bytes | None]:
    """Return each text with the masked words removed, or None if unchanged. A text's first word is never masked."""
    first_indices, last_indices = words.spans(drop_mask)
    drop_ranges = np.column_stack(
        [words.ends[first_indices - 1], words.ends[last_indices]]
    )
    row_indices = np.searchsorted(words.offsets, first_indices, "right") - 1
    texts = [None] * len(words.counts)
    for first_span, num_spans in zip(*runs(row_indices)):
        row = row_indices[first_span]
        boundaries = [
            words.text_starts[row],
            *drop_ranges[first_span : first_span + num_spans].ravel(),
            words.text_starts[row + 1] - 1,
        ]
        texts[row] = b"".join(
            words.data[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    return texts
