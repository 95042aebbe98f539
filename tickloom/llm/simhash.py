"""Near-duplicate detection with SimHash (Charikar, 2002), using pivot distance tables to find similar fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import Columns, temp_column_name, with_batch_columns
from tickloom.llm.components import connected_components
from tickloom.llm.pivot_tables import find_near_duplicate_edges
from tickloom.llm.tables import stage
from tickloom.llm.words import text_or_empty

HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a `fingerprint` column to `docs`, holding the 64-bit SimHash of `text` as a signed long.

    ASCII letters are lower-cased and the text is split on ASCII whitespace. Every shingle of `shingle_words` words,
    including duplicates, is joined with spaces and hashed with XXH64; a shorter text forms a single shingle. A bit is
    set if it is set in more than half of the hashes. A null or blank text has a fingerprint of zero.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_batch_columns(
        docs,
        fingerprint_fn,
        {"text": text_or_empty("text").cast("binary")},
        "fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (doc_id, text_hash, fingerprint, group_key, component_id) for every row of `docs`, including duplicates.

    Two documents are linked if the Hamming distance between their fingerprints is at most `max_distance`; blank texts
    are linked like any others. `component_id` is the smallest doc_id in the document's connected component. Rows with a
    null doc_id are linked too, and a component of only such rows has a null `component_id`; `group_key` identifies
    every component. Only distinct fingerprints are searched, so exact duplicates add no search cost. Empty input
    returns no rows. Each text is loaded whole and uses about ten times its size in memory.
    """
    fingerprints = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprints = stage(
        fingerprints.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    min_doc_ids = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    grouped = min_doc_ids.join(roots, "fingerprint", "left").withColumn(
        "group_key", F.coalesce("root", "fingerprint")
    )
    component_ids = grouped.groupBy("group_key").agg(
        F.min("first_id").alias("component_id")
    )
    # Join the documents last: no later step depends on their partitioning, so Spark can split a skewed fingerprint.
    labelled = fingerprints.join(
        stage(grouped.join(component_ids, "group_key")), "fingerprint"
    )
    return labelled.select(
        "doc_id", "text_hash", "fingerprint", "group_key", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest doc_id (nulls last) in each near-duplicate group.

    If several rows share that doc_id, exactly one is kept. Ties are broken by content, so the result is deterministic.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    representatives = representatives.groupBy("group_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_hash").alias("text_hash")
    )

    # Use the same key for the window and the join, so the texts are shuffled only once.
    key_col = temp_column_name()
    rank_col = temp_column_name()
    keyed = docs.withColumn(key_col, F.concat_ws(" ", F.xxhash64("text"), "doc_id"))
    # Spark pushes a `row_number() == 1` filter below the shuffle as a group limit, so duplicate rows do not cause skew.
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.to_json(F.struct(docs.colRegex("`(?!text$).*`"))))
    )
    deduplicated = keyed.withColumn(rank_col, F.row_number().over(dedup_window)).filter(
        F.col(rank_col) == 1
    )
    representative_keys = representatives.select(
        F.concat_ws(" ", "text_hash", "doc_id").alias(key_col)
    )
    return deduplicated.join(representative_keys, key_col, "left_semi").drop(
        key_col, rank_col
    )


def _compute_fingerprints(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    bits = np.array(
        [
            _compute_majority_bits(text, shingle_words)
            for text in batch["text"].to_pylist()
        ]
    )
    return {"fingerprint": np.packbits(bits, axis=1).view("<i8").ravel()}


def _compute_majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(block)
    return 2 * bit_counts > n_shingles
