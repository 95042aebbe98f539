"""Feature vectors for the block labeller: tag path, hashed words, and structural features of each block."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.html_blocks import Block, Element, Page
from tickloom.llm.words import TokenisedTexts

PATH_VOCAB_SIZE = 384
_MIN_PAGE_FRACTION = 0.005
WORD_BUCKETS = 64
_NUM_STRUCTURAL_FEATURES = 18
NUM_FEATURES = PATH_VOCAB_SIZE + WORD_BUCKETS + _NUM_STRUCTURAL_FEATURES


def build_path_vocabulary(pages: Sequence[Page]) -> dict[str, int]:
    """Assign a bit to the tags and names with the highest document frequency. Rare ones do not generalise."""
    page_counts: Counter[str] = Counter()
    for page in pages:
        names = {
            name for element in page.elements for name in _element_names(element, page)
        }
        page_counts.update(sorted(names.union(*map(_nearest_tags, page.blocks))))
    frequent_names = [
        name
        for name, count in page_counts.most_common(PATH_VOCAB_SIZE)
        if count >= _MIN_PAGE_FRACTION * len(pages)
    ]
    return {name: 1 << bit for bit, name in enumerate(frequent_names)}


class BlockVectors:
    """Compactly stored block features for a batch of pages. `lengths` holds the number of blocks per page."""

    def __init__(self, pages: Sequence[Page], vocabulary: Mapping[str, int]) -> None:
        self.lengths = np.array([len(page.blocks) for page in pages], np.int64)
        path_bytes = b"".join(
            bits.to_bytes(PATH_VOCAB_SIZE // 8)
            for page in pages
            for bits in _paths(page, vocabulary)
        )
        self._paths = np.frombuffer(path_bytes, np.uint8).reshape(
            -1, PATH_VOCAB_SIZE // 8
        )
        self._words = _hashed_word_features(
            [block.text for page in pages for block in page.blocks]
        )
        structural_rows = (
            row for page in pages if page.blocks for row in _standing(page)
        )
        self._standing = np.fromiter(
            structural_rows, np.dtype((np.float32, _NUM_STRUCTURAL_FEATURES))
        )

    def dense(self, indices: np.ndarray | slice) -> np.ndarray:
        return np.hstack(
            [
                np.unpackbits(self._paths[indices], axis=1),
                self._words[indices],
                self._standing[indices],
            ]
        )


def _nearest_tags(block: Block) -> tuple[str, str]:
    box = block.element.box
    return f"={box.tag}", f"<{box.parent.tag if box.parent else ''}"


def _element_names(element: Element, page: Page) -> tuple[str, ...]:
    """Return the element's names, plus a marker if it wraps the whole page, where tags like `form` differ in meaning."""
    wraps_page = element.end - element.first == len(page.blocks)
    return (*element.names, f"^{element.tag}") if wraps_page else element.names


def _paths(page: Page, vocabulary: Mapping[str, int]) -> Iterator[int]:
    """Yield, for each block, a bitmask of the names on its path from the root."""
    path_bits: dict[Element | None, int] = {None: 0}
    for element in page.elements:
        bits = path_bits[element.parent]
        for name in _element_names(element, page):
            bits |= vocabulary.get(name, 0)
        path_bits[element] = bits
    for block in page.blocks:
        own_tag, parent_tag = _nearest_tags(block)
        yield path_bits[block.element] | vocabulary.get(own_tag, 0) | vocabulary.get(
            parent_tag, 0
        )


def _hashed_word_features(texts: list[str]) -> np.ndarray:
    """Compute the fraction of each text's words in each hash bucket, smoothed to downweight very short texts."""
    words = TokenisedTexts(pc.utf8_lower(pa.array(texts, pa.string())))
    bucket_counts = np.zeros(len(texts) * WORD_BUCKETS, np.float32)
    buckets = (words.hashes() % np.uint64(WORD_BUCKETS)).astype(np.int64)
    np.add.at(
        bucket_counts,
        WORD_BUCKETS * words.rows().astype(np.int64) + buckets,
        np.float32(1),
    )
    return bucket_counts.reshape(-1, WORD_BUCKETS) / (words.counts[:, None] + 4).astype(
        np.float32
    )


def _standing(page: Page) -> Iterator[tuple[float, ...]]:
    """Yield each block's structural features: length, link density, depth, and its group's share of non-link text."""
    blocks = page.blocks
    non_link_chars = [len(block.text) * (1 - block.link_share) for block in blocks]
    cum_non_link = list(accumulate(non_link_chars, initial=0.0))
    cum_chars = list(accumulate((len(block.text) for block in blocks), initial=0))
    total_non_link = cum_non_link[-1] + 1
    groups = [_find_group_ancestor(block.element.box) for block in blocks]
    signatures = [
        (block.element.box.names, group.names, group.depth)
        for block, group in zip(blocks, groups)
    ]
    chars_by_group = dict.fromkeys(groups, 0.0)
    chars_by_signature = dict.fromkeys(signatures, 0.0)
    for num_chars, group, signature in zip(non_link_chars, groups, signatures):
        chars_by_group[group] += num_chars
        chars_by_signature[signature] += num_chars
    largest_group = max(chars_by_group, key=chars_by_group.get)
    headline_index = next(
        (index for index, block in enumerate(blocks) if _is_headline(block)), 0
    )

    previous_depth = 0
    for index, (block, group, signature) in enumerate(zip(blocks, groups, signatures)):
        depth = block.element.box.depth
        subtree_non_link = cum_non_link[group.end] - cum_non_link[group.first]
        yield (
            math.log(min(len(block.text), 2000)) / 2 - 2,
            block.link_share,
            block.text[-1] in ".!?",
            page.title.startswith(block.text),
            min(previous_depth - block.floor, 6) / 2,
            min(depth - block.floor, 6) / 2,
            min(depth - group.depth, 4) / 2,
            max(min(group.depth - largest_group.depth, 4), -4) / 2,
            math.log(min(group.end - group.first, 50)) / 2,
            chars_by_group[group] / total_non_link,
            chars_by_signature[signature] / total_non_link,
            subtree_non_link / total_non_link,
            subtree_non_link / (cum_chars[group.end] - cum_chars[group.first]),
            group is largest_group,
            largest_group.first <= index < largest_group.end,
            group is groups[headline_index],
            groups[headline_index].first <= index < groups[headline_index].end,
            index < headline_index,
        )
        previous_depth = depth


def _is_headline(block: Block) -> bool:
    return block.element.box.tag == "h1" and not block.link_share


def _find_group_ancestor(element: Element) -> Element:
    """Return the nearest ancestor-or-self that contains more than one block, falling back to the root."""
    while element.parent and element.end - element.first < 2:
        element = element.parent
    return element
