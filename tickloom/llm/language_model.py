"""Score documents with a hashed maximum-entropy language model trained on the corpus itself.

A text is tokenised into ASCII-lowercased words followed by an end-of-text token. Every training token is both an
outcome of the class-factored softmax and a distinct context. The top-level classes are called slots: the most frequent
tokens each get a dedicated slot, and the rest are assigned to shared slots by suffix. Each shared slot has one extra
token for out-of-vocabulary (OOV) words. The model is therefore a proper distribution over the whole vocabulary, and
before training it is a unigram model with add-one smoothing.

The vocabulary grows with the corpus and remains a distributed table of 64-bit word hashes. Only the weights, whose size
is fixed by the config, and the number of words per (slot, count) group are collected to the driver. A slot's distinct
counts sum to at most its token count, so N tokens in 64 shared slots produce fewer than 200 + sqrt(128 N) groups.

Chunk membership, chunk order and training task assignment are all derived from row hashes, so the scores are
deterministic regardless of partitioning or cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import key_totals
from tickloom.llm.arrays import (
    HashGroups,
    find,
    flatten_list_column,
    to_list_array,
    mix64,
    lengths_to_offsets,
    pack_arrays,
    runs,
    sums,
    unpack_arrays,
)
from tickloom.llm.batches import (
    MAX_TASKS,
    Columns,
    arrow_schema,
    to_record_batch,
    map_cogroups,
    map_shards,
    map_slices,
    with_batch_columns,
)
from tickloom.llm.maxent import ClassTree, MaxEnt
from tickloom.llm.tables import StagingArea, compute_shard_count, shard_id, stage
from tickloom.llm.words import TokenisedTexts, text_or_empty

Stage = Callable[[DataFrame], DataFrame]

_END_HASH = 0
_CHUNK_BYTES = 4 * 2**20
_ROW_BYTES = 64
_MIN_CHUNKS = 12
_CHUNKS_PER_TASK = 8
_SHARD_WORDS = 1_000_000
# Weight updates are shuffled in blocks of _BLOCK_ROWS rows and tree-aggregated _FAN_IN learners at a time.
_BLOCK_ROWS = 2**14
_FAN_IN = 32
_UPDATES_SCHEMA = "learner int, block int, sums binary"
_CHUNKS_SCHEMA = (
    "chunk long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, train_tokens long, "
    "tokens binary, words array<long>, endings array<int>, counts array<int>, n_words long"
)
_ENCODED_CHUNKS_SCHEMA = (
    "chunk long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, train_tokens long, "
    "tokens binary, numbers array<long>"
)
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model and training settings.

    The class tree has branching factor `width` and one leaf per word. The weight matrix has `2 ** hash_bits` rows.

    Training runs a single epoch in `syncs` synchronous steps. In each step, every task starts from the same weights and
    runs gradient descent on about `task_tokens` tokens, after which the updates are averaged.
    """

    width: int = 16
    hash_bits: int = 18
    syncs: int = 3
    task_tokens: int = 3_000_000


@dataclass(frozen=True)
class SlotIndex:
    """Word-to-slot lookup: the frequent words' sorted hashes, their dedicated slots, and the total slot count."""

    words: np.ndarray
    own: np.ndarray
    count: int

    def shared(self, suffixes: np.ndarray) -> np.ndarray:
        return len(self.words) + (
            mix64(suffixes) % np.uint64(self.count - len(self.words))
        ).astype(np.int64)

    def of(self, word_hashes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        indices = find(self.words, word_hashes)
        return np.where(
            indices < 0, self.shared(suffixes), np.append(self.own, 0)[indices]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    `vocabulary` is a (word, number) table with an ID for each of the `distinct_tokens` among the `train_tokens`.
    `counts` holds the word frequency of each group of equally frequent words. `numbered` is the fitted `corpus` encoded
    as token IDs, which lets `score` skip the vocabulary lookup for that corpus.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    counts: np.ndarray
    slots: SlotIndex
    maxent: MaxEnt
    corpus: DataFrame
    numbered: DataFrame


def score_documents(
    docs: DataFrame,
    held_out: Column,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score all documents. See `score` for the output columns."""
    with StagingArea() as staging:
        corpus = tokenise(docs, held_out, staging.stage)
        return stage(score(corpus, fit(corpus, config, staging.stage)))


def tokenise(docs: DataFrame, held_out: Column, keep: Stage = stage) -> DataFrame:
    """Tokenise `docs` (doc_id, text) into staged chunks of a few megabytes, each with a local vocabulary and counts.

    Downstream shuffles move one row per chunk and distinct word, so even the most frequent word is not a hot key. A
    null text yields only the end-of-text token, a null `held_out` is treated as false, and duplicate rows are retained.
    """
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_or_empty("text").alias("text"),
    )
    total_bytes = (
        input_df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    )
    num_shards = max(math.ceil(total_bytes / _CHUNK_BYTES), _MIN_CHUNKS)
    schema = arrow_schema(_CHUNKS_SCHEMA)

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, parts in groupby(
            _iter_chunk_batches(batches, num_shards), itemgetter(0)
        ):
            yield to_record_batch(
                _build_chunk(pa.concat_batches(part for _, part in parts))
                | {"chunk": [chunk_id]},
                schema,
            )

    sharded_df = input_df.withColumn("draw", F.xxhash64(*input_df.columns)).withColumn(
        "shard", shard_id(num_shards, "draw")
    )
    partitioned_df = sharded_df.repartitionById(
        min(
            compute_shard_count(sharded_df, num_shards, _CHUNKS_PER_TASK),
            num_shards,
            MAX_TASKS,
        ),
        "shard",
    )
    return keep(
        partitioned_df.sortWithinPartitions("shard", "draw").mapInArrow(
            build_chunks, _CHUNKS_SCHEMA
        )
    )


def fit(
    corpus: DataFrame,
    config: LanguageModelConfig = LanguageModelConfig(),
    keep: Stage = stage,
) -> LanguageModel:
    """Build the vocabulary and train on all training tokens of a tokenised corpus. With none, every token is OOV."""
    chunk_counts_df = corpus.select(
        F.inline(F.arrays_zip("words", "endings", "counts"))
    ).filter("counts > 0")
    group_keys = F.col("words").alias("word"), F.col("endings").alias("ending")
    slots, words_df = _assign_slots(
        keep(chunk_counts_df.groupBy(*group_keys).agg(F.sum("counts").alias("n"))),
        config.width**2,
    )
    words_df = keep(words_df.drop("ending"))
    groups = _frequency_groups(words_df, slots)
    group_slots, counts, group_sizes = (
        groups[name].to_numpy() for name in ("slot", "n", "count")
    )
    train_tokens = int(counts @ group_sizes)
    distinct_tokens = int(group_sizes[counts > 0].sum())

    maxent = MaxEnt.untrained(
        counts + 1, config.width, config.hash_bits, group_sizes, group_slots
    )
    group_offsets = pa.table(
        {"slot": group_slots, "n": counts, "first": maxent.classes.firsts[:-1]}
    )
    vocabulary = keep(_vocabulary(words_df, group_offsets, distinct_tokens))
    encoded_df = keep(_encode_chunks(corpus, vocabulary, slots, maxent.classes))

    num_syncs = config.syncs
    num_learners = math.ceil(train_tokens / config.syncs / config.task_tokens)
    train_df = encoded_df.filter("train_tokens > 0").withColumn(
        "sync", F.col("chunk") % num_syncs
    )
    for (sync,) in sorted(train_df.select("sync").distinct().collect()):
        learner_id = F.expr(f"int(chunk DIV {num_syncs} % {num_learners})")
        maxent = _train_step(
            train_df.filter(F.col("sync") == sync).withColumn("shard", learner_id),
            num_learners,
            maxent,
        )
    return LanguageModel(
        vocabulary,
        train_tokens,
        distinct_tokens,
        counts,
        slots,
        maxent,
        corpus,
        encoded_df,
    )


def score(corpus: DataFrame, model: LanguageModel) -> DataFrame:
    """Score a tokenised corpus, returning one row per document with doc_id, held_out and:

    - n_tokens and n_known: the number of tokens, and how many of them occur in the training set;
    - train_tokens: the size of the training set;
    - base_score: the log10 probability of the text under the add-one unigram model;
    - score: the log10 probability of the text under the maximum-entropy model.

    Empty input returns no rows. Each text is loaded in full and needs about 30 times its size in memory.
    """
    group_counts = model.counts
    maxent = model.maxent
    total_mass = model.train_tokens + model.distinct_tokens + 1

    def score_chunk(batch: pa.RecordBatch) -> Columns:
        chunk = _Chunk(batch)
        counts = group_counts[maxent.classes.groups(chunk.numbers)]
        offsets = lengths_to_offsets(chunk.lengths)
        log_probs = maxent.working_copy().log10_probabilities(
            (chunk.numbers, chunk.tokens), chunk.lengths
        )
        return {
            "doc_id": batch["doc_ids"][0].values,
            "held_out": chunk.held_out,
            "n_tokens": chunk.lengths,
            "n_known": sums((counts > 0)[chunk.tokens], offsets),
            "base_score": sums(
                np.log10((counts + 1) / total_mass)[chunk.tokens], offsets
            ),
            "score": sums(log_probs, offsets),
        }

    is_fitted_corpus = corpus is model.corpus
    encoded_df = (
        model.numbered
        if is_fitted_corpus
        else _encode_chunks(corpus, model.vocabulary, model.slots, maxent.classes)
    )
    scores_df = map_slices(encoded_df, score_chunk, _SCORES_SCHEMA, size=1)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return scores_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


class _Chunk:
    """One row of an encoded corpus as arrays. `tokens` indexes into `numbers`, the sorted distinct token IDs."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.held_out = flatten_list_column(row["held_out"])
        self.lengths = flatten_list_column(row["lengths"])
        self.numbers, inverse = np.unique(
            flatten_list_column(row["numbers"]), return_inverse=True
        )
        self.tokens = inverse.take(unpack_arrays(row["tokens"][0].as_py())[0])


def _iter_chunk_batches(
    batches: Iterator[pa.RecordBatch], num_shards: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (chunk ID, rows) in shard order. Each shard is one chunk unless duplicate rows make it oversized."""
    current_shard, shard_bytes = -1, 0
    for batch in batches:
        for rows in map(batch.slice, *runs(batch["shard"].to_numpy())):
            if rows["shard"][0].as_py() != current_shard:
                current_shard = rows["shard"][0].as_py()
                shard_bytes = 0
            end_offsets = shard_bytes + np.cumsum(
                pc.binary_length(rows["text"]).to_numpy() + _ROW_BYTES
            )
            chunk_ids = current_shard + num_shards * (
                2 * end_offsets // (3 * _CHUNK_BYTES)
            )
            shard_bytes = end_offsets[-1]
            for start, length in zip(*runs(chunk_ids)):
                yield chunk_ids[start], rows.slice(start, length)


def _build_chunk(batch: pa.RecordBatch) -> Columns:
    words = TokenisedTexts(pc.ascii_lower(batch["text"]))
    last_two_bytes = (
        words.data[np.maximum(words.ends - 2, words.starts)].astype(np.int32) << 8
        | words.data[words.ends - 1]
    )
    hash_groups = HashGroups(np.insert(words.hashes(), words.offsets[1:], _END_HASH))
    # Give frequent words small IDs so that the high bytes compress well.
    frequency_order = np.argsort(-hash_groups.sizes, kind="stable")
    vocabulary = hash_groups.keys[frequency_order].view(np.int64)
    tokens = np.argsort(frequency_order).take(hash_groups.numbers)
    suffixes = np.zeros(len(vocabulary), np.int32)
    suffixes[tokens] = np.insert(last_two_bytes, words.offsets[1:], 0)
    train_mask = np.repeat(
        ~batch["held_out"].to_numpy(zero_copy_only=False), words.counts + 1
    )
    arrays = {
        "doc_ids": batch["doc_id"],
        "held_out": batch["held_out"],
        "lengths": words.counts + 1,
        "words": vocabulary,
        "endings": suffixes,
        "counts": np.bincount(tokens[train_mask], minlength=len(vocabulary)),
    }
    row = {
        name: to_list_array([0, len(values)], values) for name, values in arrays.items()
    }
    return row | {
        "train_tokens": [train_mask.sum()],
        "tokens": [pack_arrays(tokens)],
        "n_words": [len(vocabulary)],
    }


def _assign_slots(counts_df: DataFrame, num_slots: int) -> tuple[SlotIndex, DataFrame]:
    """Assign slots by descending word frequency. Return the slot index and `counts_df` with a slot column added."""
    top_words = (
        counts_df.orderBy(F.desc("n"), "word")
        .limit(3 * num_slots // 4)
        .toArrow()["word"]
        .to_numpy()
    )
    order = np.argsort(top_words)
    slots = SlotIndex(top_words[order], order, num_slots)

    def lookup_slots(batch: pa.RecordBatch) -> Columns:
        return {"slot": slots.of(batch["word"].to_numpy(), batch["ending"].to_numpy())}

    return slots, with_batch_columns(
        counts_df,
        lookup_slots,
        {name: F.col(name) for name in ("word", "ending")},
        "slot long",
    )


def _frequency_groups(words_df: DataFrame, slots: SlotIndex) -> pa.Table:
    """Count words per (slot, frequency), sorted by slot and descending frequency. Shared slots end with an OOV token."""
    observed_groups = words_df.groupBy("slot", "n").count().toArrow()
    oov_groups = [
        {"slot": slot, "n": 0, "count": 1}
        for slot in range(len(slots.words), slots.count)
    ]
    groups = pa.concat_tables(
        [observed_groups, pa.Table.from_pylist(oov_groups, observed_groups.schema)]
    )
    return groups.sort_by([("slot", "ascending"), ("n", "descending")])


def _vocabulary(words_df: DataFrame, group_offsets: pa.Table, size: int) -> DataFrame:
    """Build the (word, number) table, assigning consecutive IDs from each group's offset, shard by shard."""
    # Shards are hash ranges, so the IDs do not depend on the number of shards.
    words_df = words_df.withColumn(
        "shard", F.shiftright("word", 63 - (size // _SHARD_WORDS).bit_length())
    )
    partition_cols = ["slot", "n", "shard"]
    shard_counts_df = (
        words_df.groupBy(partition_cols)
        .count()
        .join(words_df.sparkSession.createDataFrame(group_offsets), ["slot", "n"])
    )
    end_offset = F.col("first") + F.sum("count").over(
        Window.partitionBy("slot", "n").orderBy("shard")
    )
    ranked_df = words_df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(partition_cols).orderBy(F.desc("word"))),
    )
    ranked_df = ranked_df.join(
        shard_counts_df.select(*partition_cols, end_offset.alias("end")), partition_cols
    )
    return ranked_df.select("word", (F.col("end") - F.col("place")).alias("number"))


def _encode_chunks(
    corpus: DataFrame, vocabulary: DataFrame, slots: SlotIndex, classes: ClassTree
) -> DataFrame:
    """Replace the word hashes in each chunk with token IDs."""
    oov_ids = (
        classes.firsts[np.searchsorted(classes.slots, np.arange(slots.count), "right")]
        - 1
    )
    num_chunks, num_entries = corpus.agg(F.count("*"), F.sum("n_words")).first()
    (wave,) = key_totals.ShufflePlan.for_keys(
        (num_entries or 0) + int(classes.firsts[-1])
    ).waves(1)
    partition_keys = partial(key_totals.deal, ranges=wave.route.fan_out)
    passthrough_cols = arrow_schema(_ENCODED_CHUNKS_SCHEMA).names[:-1]

    def pack_vocabulary(batch: pa.RecordBatch) -> Columns:
        hash_groups = HashGroups(batch["word"].to_numpy().view(np.uint64))
        return partition_keys(
            -1, hash_groups.keys, [batch["number"].to_numpy()[hash_groups.firsts] + 1]
        )

    def build_requests(row: pa.RecordBatch) -> Columns:
        word_hashes = np.sort(flatten_list_column(row["words"]).view(np.uint64))
        return partition_keys(
            row["chunk"][0].as_py(), word_hashes, [np.zeros(len(word_hashes), bool)]
        )

    def encode_chunk(row: pa.Table, responses: pa.Table) -> Columns:
        token_ids, ((one_based_ids,), _) = oov_ids[
            slots.shared(flatten_list_column(row["endings"]))
        ], key_totals.unpack_responses(responses)
        token_ids[
            np.argsort(flatten_list_column(row["words"]).view(np.uint64))[
                one_based_ids > 0
            ]
        ] = (one_based_ids[one_based_ids > 0] - 1)
        return {name: row[name].combine_chunks() for name in passthrough_cols} | {
            "numbers": to_list_array([0, len(token_ids)], token_ids)
        }

    requests_df = map_slices(
        corpus.select("chunk", "words"), build_requests, key_totals.PACKETS, size=1
    )
    responses_df = key_totals.aggregate_packets(
        requests_df.union(map_slices(vocabulary, pack_vocabulary, key_totals.PACKETS)),
        wave,
    )
    cogroup_inputs = corpus.drop("counts"), responses_df.select(
        F.col("sender").alias("chunk"), "shard", "counts"
    )
    num_partitions = min(
        compute_shard_count(corpus, num_chunks, _CHUNKS_PER_TASK), MAX_TASKS
    )
    return map_cogroups(
        *[df.repartition(num_partitions, "chunk") for df in cogroup_inputs],
        "chunk",
        encode_chunk,
        _ENCODED_CHUNKS_SCHEMA,
    )


def _train_step(chunks_df: DataFrame, num_learners: int, maxent: MaxEnt) -> MaxEnt:
    """Train on each `shard` independently, then average the updates to each weight row, weighted by update count."""

    def train_shard(rows: pa.Table) -> Columns:
        local_model = maxent.working_copy()
        update_counts = np.zeros(len(maxent.weights), np.int32)
        for chunk in map(_Chunk, rows.sort_by("chunk").to_batches(1)):
            tokens = chunk.tokens[np.repeat(~chunk.held_out, chunk.lengths)]
            local_model.learn(
                (chunk.numbers, tokens), chunk.lengths[~chunk.held_out], update_counts
            )
        row_counts = update_counts.astype(np.float32)[:, None]
        update_blocks = np.array_split(
            np.hstack(
                [row_counts, row_counts * (local_model.weights - maxent.weights)]
            ),
            num_blocks,
        )
        learner_id = rows["shard"][0].as_py()
        return {
            "learner": [learner_id] * num_blocks,
            "block": range(num_blocks),
            "sums": [block.tobytes() for block in update_blocks],
        }

    num_blocks = math.ceil(len(maxent.weights) / _BLOCK_ROWS)
    updates_df = map_shards(
        chunks_df.drop("doc_ids"), train_shard, _UPDATES_SCHEMA, num_learners
    )
    while num_learners > 1:
        num_learners = math.ceil(num_learners / _FAN_IN)
        parent_id = F.expr(f"int(learner DIV {_FAN_IN})")
        updates_df = updates_df.withColumns(
            {"learner": parent_id, "shard": parent_id * num_blocks + F.col("block")}
        )
        updates_df = map_shards(
            updates_df.withColumn("digest", F.xxhash64("sums")),
            _sum_updates,
            _UPDATES_SCHEMA,
            num_learners * num_blocks,
        )
    with StagingArea() as staging:
        update_bytes = b"".join(
            staging.stage(updates_df).toArrow().sort_by("block")["sums"].to_pylist()
        )
    total_counts, weighted_deltas = np.hsplit(
        np.frombuffer(update_bytes, np.float32).reshape(len(maxent.weights), -1), [1]
    )
    return replace(
        maxent, weights=maxent.weights + weighted_deltas / np.maximum(total_counts, 1)
    )


def _sum_updates(changes: pa.Table) -> Columns:
    """Sum update blocks in digest order, so that floating-point rounding does not depend on arrival order."""
    total = sum(
        np.frombuffer(block.as_buffer(), np.float32)
        for block in changes.sort_by("digest")["sums"]
    )
    return {name: [changes[name][0].as_py()] for name in ("learner", "block")} | {
        "sums": [total.tobytes()]
    }
