"""Main-text extraction from web pages, using a bidirectional LSTM that classifies each block with full-page context.

No manual labels are needed. The labeller is trained on weak labels from the semantic tags of sampled pages, and on
synthetic layouts that are filled with words from the sample and often use obfuscated names. Pages with ground-truth
main text can be added to the training set.
"""

from __future__ import annotations

import random
import sys
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import block_features
from tickloom.llm.arrays import lengths_to_offsets, ranges
from tickloom.llm.batches import with_batch_columns
from tickloom.llm.bilstm import BiLstm
from tickloom.llm.block_features import BlockVectors
from tickloom.llm.html_blocks import Page
from tickloom.llm.page_layouts import SyntheticPage, label_blocks_by_landmarks
from tickloom.llm.tables import bounded_sample
from tickloom.llm.words import text_or_empty
from tickloom.models.numerics.adam import AdamState, adam_step

_SLICE_BYTES = 2**20
_INFERENCE_BATCH_BLOCKS = 4096
_BATCH_PAGES = 24
_LEARNING_RATE = 0.012
_WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Training uses up to `sample_pages` pages of at most `sample_page_bytes` each, plus `layouts`
    synthetic pages. These limits do not apply to extraction."""

    sample_pages: int = 300
    sample_page_bytes: int = 200_000
    layouts: int = 4_000
    epochs: int = 6
    embedded: int = 48
    hidden: int = 24
    seed: int = 0


@dataclass(frozen=True)
class BlockLabeller:
    vocabulary: dict[str, int]
    network: BiLstm

    def main_texts(self, html_docs: Sequence[str]) -> list[str]:
        pages = [Page(html) for html in html_docs]
        features = BlockVectors(pages, self.vocabulary)
        batch_starts = range(0, features.lengths.sum() + 1, _INFERENCE_BATCH_BLOCKS)
        embeddings = np.vstack(
            [
                self.network.embed(
                    features.dense(slice(start, start + _INFERENCE_BATCH_BLOCKS))
                )
                for start in batch_starts
            ]
        )
        is_main = iter((self.network.logits(embeddings, features.lengths) > 0).tolist())
        return [
            "\n\n".join([block.text for block in page.blocks if next(is_main)])
            for page in pages
        ]


def fit(
    pages_df: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    known: Iterable[tuple[str, str]] = (),
) -> BlockLabeller:
    """Train a labeller on the `html` column of `pages_df`, which may be empty. `known` adds (html, main text) pairs."""
    html_df = pages_df.select(text_or_empty("html").alias("html"))
    sample_df = bounded_sample(
        html_df.filter(F.octet_length("html") <= training.sample_page_bytes),
        training.sample_pages,
    )
    sampled_pages = [Page(row.html) for row in sample_df.collect()]
    words = [
        sys.intern(word)
        for page in sampled_pages
        for block in page.blocks
        for word in block.text.split()
    ]
    words += [f"w{i}" for i in range(1000 - len(set(words)))]
    rng = random.Random(training.seed)
    synthetic_pages = (SyntheticPage(words, rng) for _ in range(training.layouts))

    examples = [(page, label_blocks_by_landmarks(page)) for page in sampled_pages]
    examples += [_label_blocks(page.source, page.main_text) for page in synthetic_pages]
    examples += [_label_blocks(html, main_text) for html, main_text in known]
    return _train([example for example in examples if example[1]], training)


def extract_main_text(pages_df: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add `text`, the main-content blocks of `html` in document order and separated by blank lines, and `n_chars`.

    Character references are decoded and whitespace within a block is collapsed. Null or empty pages, and pages with no
    main text, yield an empty string. Rows are processed independently, and empty input returns no rows. Long pages are
    not truncated and need about 1 KB of memory per element and block, plus a few copies of the text.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict[str, list]:
        texts = labeller.main_texts(batch["html"].to_pylist())
        return {"text": texts, "n_chars": list(map(len, texts))}

    return with_batch_columns(
        pages_df,
        extract_batch,
        {"html": text_or_empty("html")},
        "text string, n_chars long",
        _SLICE_BYTES,
    )


def _label_blocks(html: str, main_text: str) -> tuple[Page, list[float]]:
    """Parse a page and label each block by whether it is in `main_text`. Duplicate matches are ambiguous and get NaN."""
    page = Page(html)
    main_blocks = set(main_text.split("\n\n"))
    text_counts = Counter(block.text for block in page.blocks)
    label_by_text = {
        text: 1.0 if text_counts[text] == 1 else np.nan for text in main_blocks
    }
    return page, [label_by_text.get(block.text, 0.0) for block in page.blocks]


def _train(
    examples: list[tuple[Page, list[float]]], training: TrainingConfig
) -> BlockLabeller:
    pages = [page for page, _ in examples]
    vocabulary = block_features.build_path_vocabulary(pages)
    features = BlockVectors(pages, vocabulary)
    labels = np.array(
        [label for _, page_labels in examples for label in page_labels], np.float32
    )
    lengths = features.lengths
    offsets = lengths_to_offsets(features.lengths)
    rng = np.random.default_rng(training.seed)

    batches = []
    for _ in range(training.epochs):
        # Bucket pages by length, because the longest page in a batch determines the number of time steps.
        order = np.argsort(lengths * rng.uniform(0.7, 1.3, len(lengths)))
        batches += [
            order[start : start + _BATCH_PAGES]
            for start in rng.permutation(range(0, len(order), _BATCH_PAGES))
        ]

    network = BiLstm(
        block_features.NUM_FEATURES, training.embedded, training.hidden
    ).randomised(rng)
    state = AdamState(
        network.weights, np.zeros_like(network.weights), np.zeros_like(network.weights)
    )
    for step, batch in enumerate(batches, 1):
        block_indices = ranges(offsets[batch], lengths[batch])
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / len(batches)))
        gradient = network.gradient(
            features.dense(block_indices), lengths[batch], labels[block_indices]
        ) / len(block_indices)
        state = adam_step(
            state._replace(weights=state.weights * (1 - learning_rate * _WEIGHT_DECAY)),
            gradient,
            step,
            learning_rate,
        )
        network = BiLstm(*network.sizes, state.weights)
    return BlockLabeller(vocabulary, network)
