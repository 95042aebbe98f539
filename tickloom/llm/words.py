"""The words of texts: as column expressions, and as flat NumPy arrays for a slice of rows."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_buffer,
    mix64,
    lengths_to_offsets,
    ranges,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Masks that keep the first 0 to 8 bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def text_or_empty(column: str) -> Column:
    """A text column with null as the empty text, and with any invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower case for A to Z alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def normalise_whitespace(text: Column) -> Column:
    """The words of a text, joined by one space."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))


class TokenisedTexts:
    """The words of several non-null texts, numbered through. A word is a run of bytes that are not `separators`.

    `starts` and `ends` point into `data`, which holds each text followed by a space. Text `i` begins at byte
    `text_starts[i]` and has the words `offsets[i]` to `offsets[i + 1] - 1`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        joined, self.text_starts = to_buffer(
            pc.binary_join_element_wise(texts, "", " ")
        )
        self._padded = joined.tobytes() + b" " * 8
        self.data = np.frombuffer(self._padded, np.uint8)
        edges = np.flatnonzero(np.diff(self.bytes_among(separators), prepend=True))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_among(self, members: bytes) -> np.ndarray:
        """Which bytes of `data` are one of `members`."""
        return np.frombuffer(
            self._padded.translate(bytes(byte in members for byte in range(256))), bool
        )

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def places(self) -> np.ndarray:
        """The number of each word in its text."""
        return ranges(0, self.counts).astype(np.int32)

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which `width` words of one text begin."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def spans(self, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and the last word of each longest run of marked words in one text."""
        joined = np.zeros(len(self) + 1, bool)
        joined[1:-1] = marked[:-1] & marked[1:]
        joined[self.offsets] = False
        return np.flatnonzero(marked & ~joined[:-1]), np.flatnonzero(
            marked & ~joined[1:]
        )

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Byte positions in `data` as code-point offsets in their own texts."""
        trailing = np.flatnonzero(self.data & 0xC0 == 0x80)
        origins = self.text_starts[
            np.searchsorted(self.text_starts, positions, "right") - 1
        ]
        return (
            positions
            - origins
            - (
                np.searchsorted(trailing, positions)
                - np.searchsorted(trailing, origins)
            )
        )

    def heads(self) -> np.ndarray:
        """The first eight bytes of each word as one integer."""
        return self._load(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads())
        long_words = np.flatnonzero(lengths > 8)
        pieces = (lengths[long_words] - 1) // 8
        word = np.repeat(long_words, pieces)
        number = ranges(1, pieces)
        rest = mix64(
            self._load(self.starts[word] + 8 * number, self.ends[word])
            + number.astype(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_words] += np.add.reduceat(rest, lengths_to_offsets(pieces)[:-1])
        return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA)

    def _load(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        at_every_byte = np.ndarray(
            len(self.data) - 7, "<u8", self._padded, strides=(1,)
        )
        return at_every_byte[starts] & BYTE_MASKS[np.minimum(ends - starts, 8)]


def hash_windows(word_hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the `width` words from each of `starts`."""
    count = max(len(word_hashes) - width + 1, 0)
    rolling = np.zeros(count, np.uint64)
    for shift in range(width):
        rolling *= GOLDEN_GAMMA
        rolling += word_hashes[shift : shift + count]
    return mix64(rolling[starts])
