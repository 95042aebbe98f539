"""A tokenised corpus that is written once and then annotated with per-chunk metadata ("notes").

Texts are stored in chunks of a few megabytes, each with its own vocabulary, at about three bytes per token. Chunks and
their notes are bucketed by the same key, so reading them together needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.llm import key_totals
from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    HashGroups,
    mix64,
    lengths_to_offsets,
    pack_arrays,
    unpack_arrays,
)
from tickloom.llm.batches import (
    MAX_TASKS,
    Columns,
    SliceFunction,
    map_groups,
    map_slices,
)
from tickloom.llm.key_totals import ShufflePlan, ShuffleWave
from tickloom.llm.tables import StagingArea
from tickloom.llm.words import TokenisedTexts

START, END = 0, 1
CHUNK_BYTES = 6 * 2**20
# Keys are shuffled in waves, whose shuffle data is released in turn. There is at most one wave per this many tokens.
WAVE_TOKENS = 5_000_000
_CHUNKS_PER_TASK = 5

_CHUNKS = "chunks"
_HASHES = "hashes"
_NUMBERS = "numbers"
_PACKED = "lengths binary, tokens binary, frequencies binary, tags binary, n_tokens long, n_distinct long"
_NOTES = f"{key_totals.ANSWERS}, counted array<int>"
_COMMONEST = 2**16 - 1


def encode(
    words: TokenisedTexts,
    hashes: np.ndarray,
    languages: np.ndarray,
    tags: np.ndarray | int = END,
) -> Columns:
    """Encode texts as one chunk. Each text is wrapped in START and END tokens, and languages do not share tokens.

    `hashes` and `tags` have one entry per word, and `languages` has one hash per text. A tag is any small integer that
    is the same for identical words.
    """
    lengths = words.counts + 2
    token_tags = np.full(lengths.sum(), END, np.uint64)
    token_tags[lengths_to_offsets(lengths)[:-1]] = START
    tokens = token_tags.copy()
    word_positions = np.arange(len(words)) + 2 * words.rows() + 1
    tokens[word_positions], token_tags[word_positions] = hashes, tags
    vocabulary = HashGroups(
        mix64(tokens + np.repeat(languages.view(np.uint64), lengths))
    )
    frequencies = vocabulary.sizes.clip(max=_COMMONEST)
    order = _rank_by_frequency(frequencies)
    token_ids = np.empty(len(frequencies), np.int32)
    token_ids[order] = np.arange(len(order))
    return {
        "lengths": [pack_arrays(lengths)],
        "tokens": [pack_arrays(token_ids.take(vocabulary.numbers))],
        "frequencies": [pack_arrays(frequencies)],
        "hashes": [pack_arrays(np.diff(vocabulary.keys, prepend=np.uint64(0)))],
        "tags": [pack_arrays(token_tags[vocabulary.firsts[order]])],
        "n_tokens": [len(tokens)],
        "n_distinct": [len(order)],
    }


class Chunk:
    """A chunk decoded into arrays, along with its source `row`. Text `i` begins at token `starts[i]`."""

    def __init__(self, rows: pa.Table) -> None:
        self._rows = rows
        self.number = rows["sender"][0].as_py()
        self.row = rows.slice(pc.index(rows["part"], _CHUNKS).as_py(), 1)
        self.lengths, self._tokens = self._array("lengths").astype(
            np.int64
        ), self._array("tokens")
        self.starts, word_ids = lengths_to_offsets(self.lengths)[:-1], self.notes(
            _NUMBERS
        )
        hashes = (
            mix64(key_totals.unpack_responses(word_ids)[0][0] + GOLDEN_GAMMA)
            if len(word_ids)
            else _hashes(rows)
        )
        self._vocabulary = hashes.take(_rank_by_frequency(self._array("frequencies")))
        self._grams = [self._vocabulary.take(self._tokens)]

    def notes(self, part: str) -> pa.Table:
        return self._rows.select(["shard", "counts", "counted"]).filter(
            pc.equal(self._rows["part"], part)
        )

    def tags(self) -> np.ndarray:
        return self._array("tags").astype("<u2").take(self._tokens)

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of the START-padded n-gram ending at each token. Length 0 gives one hash per language."""
        if length == 0:
            return np.repeat(self._grams[0][self.starts], self.lengths)
        while len(self._grams) < length:
            contexts = np.roll(self._grams[-1], 1)
            contexts[self.starts] = self._grams[-1][self.starts]
            contexts *= GOLDEN_GAMMA
            contexts ^= contexts >> np.uint64(32)
            contexts *= GOLDEN_GAMMA
            contexts += self._grams[0]
            self._grams.append(contexts)
        return self._grams[length - 1]

    def numbers(self, length: int) -> np.ndarray:
        """Return the index of each token's n-gram among the sorted distinct `grams`."""
        if length > 1:
            return HashGroups(self.grams(length)).numbers
        if length == 1:
            return HashGroups(self._vocabulary).numbers.take(self._tokens)
        return np.repeat(HashGroups(self._grams[0][self.starts]).numbers, self.lengths)

    def examples(self, length: int) -> np.ndarray:
        """For each of the sorted distinct `grams`, return the position of one token at which it ends."""
        if length != 1:
            return HashGroups(self.grams(length)).firsts
        positions = np.empty(len(self._vocabulary), np.int32)
        positions[self.numbers(1)] = np.arange(len(self._tokens), dtype=np.int32)
        return positions

    def _array(self, name: str) -> np.ndarray:
        return unpack_arrays(self.row[name][0].as_py())[0]


class Corpus:
    """A bucketed table of the chunks that `tokenise` produces from `texts`, including their extra `columns`.

    `temp_columns` are kept only until `number_words` assigns word ids.
    """

    def __init__(
        self,
        texts: DataFrame,
        tokenise: SliceFunction,
        staging: StagingArea,
        columns: str,
        *temp_columns: str,
    ) -> None:
        total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
        self._buckets = min(
            math.ceil(total_bytes / (_CHUNKS_PER_TASK * CHUNK_BYTES)) + 1, MAX_TASKS
        )
        temp_schema = ", ".join(["hashes binary", *temp_columns])
        columns = f"{_PACKED}, {columns}, {temp_schema}"
        self._table = staging.bucketed(
            texts.sparkSession, f"{_NOTES}, {columns}", "sender", self._buckets
        )
        self._early = staging.enter_context(ExitStack())
        self._early.enter_context(self._table.temporary_part(_HASHES))

        chunks = map_slices(texts, tokenise, columns, CHUNK_BYTES)
        column_parts = dict.fromkeys(chunks.columns, _CHUNKS) | dict.fromkeys(
            StructType.fromDDL(temp_schema).names, _HASHES
        )
        chunks = chunks.withColumn("sender", F.monotonically_increasing_id())
        exploded = chunks.withColumn("part", F.explode(F.lit([_CHUNKS, _HASHES])))
        masked_columns = {
            name: F.when(F.col("part") == part, F.col(name))
            for name, part in column_parts.items()
        }
        self._table.append(exploded.withColumns(masked_columns))
        totals = self.chunks().agg(F.sum("n_tokens"), F.sum("n_distinct")).first()
        self.n_tokens, self.n_distinct = (total or 0 for total in totals)

    def chunks(self, *temp_columns: str) -> DataFrame:
        """Return one row per chunk, with the chunk id in `sender`."""
        chunks = self._table.read(_CHUNKS)
        temp_df = self._table.read(_HASHES).select("sender", *temp_columns)
        return (
            chunks.drop(*temp_columns).join(temp_df.hint("merge"), "sender")
            if temp_columns
            else chunks
        )

    def notes(self, *parts: str) -> DataFrame:
        return self._table.read(*parts)

    def add_notes(self, part: str, notes: DataFrame) -> None:
        """Append `notes`, keyed by the chunk id in `sender`, to the partition `part`."""
        self._table.append(
            notes.withColumn("part", F.lit(part)).repartition(self._buckets, "sender")
        )

    def map(
        self,
        func: Callable[[Chunk], Columns],
        parts: Sequence[str],
        schema: str,
        *extra_columns: str,
    ) -> DataFrame:
        """Apply `func` to each chunk, loaded with the given `parts` of its notes and any `extra_columns`."""
        base_columns = (
            "sender",
            "part",
            "lengths",
            "tokens",
            "frequencies",
            "hashes",
            "shard",
            "counts",
            "counted",
        )
        rows = (
            self._table.read(_CHUNKS, _HASHES, _NUMBERS, *parts)
            .filter("sender >= 0")
            .select(*base_columns, *extra_columns)
        )
        return map_groups(rows, "sender", lambda group: func(Chunk(group)), schema)

    def waves(self, plan: ShufflePlan, most: int) -> list[ShuffleWave]:
        return plan.waves(min(math.ceil(self.n_tokens / WAVE_TOKENS), most))

    def number_words(self) -> None:
        """Replace the chunks' word hashes with ids, which are a fifth of the size but valid only within this corpus."""
        for wave in self.waves(ShufflePlan.for_keys(self.n_distinct), most=2):
            vocabularies = self._table.read(_HASHES).select("sender", "hashes")
            packets = map_slices(
                vocabularies,
                partial(_build_word_packets, wave=wave),
                key_totals.PACKETS,
                size=1,
            )
            self.add_notes(
                _NUMBERS, key_totals.aggregate_packets(packets, wave, number=True)
            )
        self._early.close()


def _rank_by_frequency(frequencies: np.ndarray) -> np.ndarray:
    """Argsort by descending frequency, so frequent words get small ids whose high bytes compress well."""
    return np.argsort(~frequencies.astype(np.uint16), kind="stable")


def _hashes(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.cumsum(
        unpack_arrays(rows["hashes"].drop_null()[0].as_py())[0], dtype=np.uint64
    )


def _build_word_packets(row: pa.RecordBatch, wave: ShuffleWave) -> Columns:
    hashes = _hashes(row)
    wave_keys = hashes[wave.holds(hashes)]
    return key_totals.deal(
        row["sender"][0].as_py(),
        wave_keys,
        [np.zeros(len(wave_keys), bool)],
        wave.route.fan_out,
    )
