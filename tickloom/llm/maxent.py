"""A hashed maximum-entropy model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

The vocabulary forms a tree with branching factor `width`. The first two levels partition it into slots, and each slot
is split further until every token is a leaf. A token's probability is the product of the branch probabilities along its
path, and frequent tokens have short paths. Each context feature is hashed together with the current class to select one
row of weights for the next branch. Slot prediction also uses the slots of the context tokens as features, since these
remain informative when the tokens themselves are rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import mix64, narrowed, lengths_to_offsets, runs

# Lags used by each feature: a bigram, a trigram, and two skip-bigrams that skip one and two words.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))

# Either token IDs, or a pair of (sorted unique IDs, inverse indices).
Tokens = np.ndarray | tuple[np.ndarray, np.ndarray]

_SLOT_LEVELS = 2
_BATCH_TOKENS = 4096
# A row's step size is _LEARNING_RATE / (_PRIOR + update count), close to the Newton step for frequent and rare rows.
_LEARNING_RATE = 6.0
_PRIOR = 150.0
# Logits are clipped to this magnitude so that their exponentials stay finite in float32.
_MAX_SCORE = 60.0
_CACHE_LINE_BYTES = 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ClassTree:
    """The class hierarchy. Each slot's subtree is a canonical Shannon code, with token IDs ordered by descending mass.

    The arrays hold one element per group of tokens with the same slot and mass, so they stay small even for a large
    vocabulary. Each token covers `spans` leaves of a full tree of the given `depth`. `firsts`, `leaves` and `masses`
    hold the cumulative token count, leaf count and mass before each group.
    """

    width: int
    depth: int
    slots: np.ndarray
    spans: np.ndarray
    firsts: np.ndarray
    leaves: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(
        cls, mass: np.ndarray, sizes: np.ndarray, slots: np.ndarray, width: int
    ) -> ClassTree:
        depths = np.searchsorted(
            float(width) ** np.arange(64),
            np.bincount(slots, mass * sizes)[slots] / mass,
        )
        max_depth = int(depths.max())
        spans = width ** (max_depth - depths)
        leaf_offsets = lengths_to_offsets(spans * sizes)[:-1]
        leaves = (
            slots * width**max_depth
            + leaf_offsets
            - leaf_offsets[np.searchsorted(slots, slots)]
        )
        masses = np.append(0, np.cumsum(mass * sizes))
        return cls(
            width,
            _SLOT_LEVELS + max_depth,
            slots,
            spans,
            lengths_to_offsets(sizes),
            leaves,
            masses,
        )

    def groups(self, tokens: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, tokens, "right") - 1

    def choices(self, unique_ids: np.ndarray, inverse: np.ndarray) -> Iterator[tuple]:
        """Yield, per level, the unresolved token positions, their classes and outcomes, and class hashes and biases."""
        bounds = np.column_stack(
            [self.leaves, self.leaves + self.spans * np.diff(self.firsts)]
        ).ravel()
        groups = self.groups(unique_ids)
        spans = self.spans[groups]
        leaves = self.leaves[groups] + (unique_ids - self.firsts[groups]) * spans
        for level in range(self.depth):
            child_span = self.width ** (self.depth - 1 - level)
            positions, (nodes, outcomes) = np.flatnonzero(
                (spans <= child_span)[inverse]
            ), np.divmod(leaves // child_span, self.width)
            internal_nodes = nodes[spans <= child_span]
            internal_nodes = internal_nodes[runs(internal_nodes)[0]]
            nodes, classes = internal_nodes, np.searchsorted(internal_nodes, nodes)
            child_bounds = (
                self.width * nodes[:, None] + np.arange(self.width + 1)
            ) * child_span
            mass = np.diff(
                np.interp(child_bounds, bounds, np.repeat(self.masses, 2)[1:-1])
            )
            biases = np.log(
                mass / mass.sum(axis=1)[:, None],
                out=np.full(mass.shape, -np.inf),
                where=mass > 0,
            )
            hashes = mix64(nodes + self.width**level).astype(np.uint32)
            token_indices = inverse.take(positions)
            yield positions, narrowed(classes).take(token_indices), narrowed(
                outcomes
            ).take(token_indices), hashes, np.float32(biases)


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model. The number of rows in `weights` is a power of two.

    The biases are log unigram probabilities, so all-zero weights give the unigram model.
    """

    weights: np.ndarray
    classes: ClassTree

    @classmethod
    def untrained(
        cls,
        mass: np.ndarray,
        width: int,
        hash_bits: int,
        sizes: np.ndarray | int = 1,
        slots: np.ndarray | None = None,
    ) -> MaxEnt:
        """Create a unigram model with `sizes` tokens per `mass` entry, ordered by `slots`, then by descending mass."""
        if width % 2:
            raise ValueError("the width must be even")
        slots = np.arange(len(mass)) if slots is None else slots
        classes = ClassTree.of(mass, np.broadcast_to(sizes, mass.shape), slots, width)
        return cls(np.zeros((2**hash_bits, width), np.float32), classes)

    def working_copy(self) -> MaxEnt:
        """Return a copy with cache-line-aligned weights, so that each random row access touches only one cache line."""
        buffer = np.empty(self.weights.nbytes + _CACHE_LINE_BYTES, np.uint8)
        weights = np.ndarray(
            self.weights.shape,
            np.float32,
            buffer,
            -buffer.ctypes.data % _CACHE_LINE_BYTES,
        )
        weights[:] = self.weights
        return MaxEnt(weights, self.classes)

    def log10_probabilities(self, tokens: Tokens, lengths: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability given its context, for concatenated sequences of the given lengths."""
        log_probs = np.zeros(lengths.sum())
        for positions, _, exp_logits, normalisers, targets in self._predictions(
            tokens, lengths
        ):
            log_probs[positions] += np.log10(
                np.maximum(
                    exp_logits.take(targets) / normalisers, np.finfo(np.float32).tiny
                )
            )
        return log_probs

    def learn(
        self, tokens: Tokens, lengths: np.ndarray, update_counts: np.ndarray
    ) -> None:
        """Run one epoch of mini-batch gradient descent in place. `update_counts` tracks the updates per weight row."""
        # Scatter-add cost is per element, so update two adjacent weights at once as a single complex number.
        weight_pairs = self.weights.reshape(-1).view(np.complex64)
        pairs_per_row = self.weights.shape[1] // 2
        for _, row_indices, gradients, normalisers, targets in self._predictions(
            tokens, lengths
        ):
            gradients.ravel()[targets] -= normalisers
            gradient_pairs = gradients.view(np.complex64).T.copy().view(np.float32)
            rates = -_LEARNING_RATE / normalisers
            for feature_rows in row_indices[::-1].astype(np.intp):
                np.add.at(update_counts, feature_rows, update_counts.dtype.type(1))
                step_sizes = rates / (
                    _PRIOR + update_counts.take(feature_rows).astype(np.float32)
                )
                row_offsets = pairs_per_row * feature_rows
                for pair_index, deltas in enumerate(
                    (gradient_pairs * np.repeat(step_sizes, 2)).view(np.complex64)
                ):
                    np.add.at(weight_pairs[pair_index:], row_offsets, deltas)

    def _predictions(self, tokens: Tokens, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield (token positions, weight row indices, exp(logits), normalisers, target indices) per level and batch."""
        width = self.weights.shape[1]
        shift = np.uint32(34 - len(self.weights).bit_length())
        unique_ids, inverse = (
            tokens
            if isinstance(tokens, tuple)
            else np.unique(tokens, return_inverse=True)
        )
        slots = self.classes.slots[self.classes.groups(unique_ids)]
        features = np.vstack(
            [
                _hash_features(ids.astype(np.uint32).take(inverse), lengths)
                for ids in (unique_ids, slots)
            ]
        )
        for level, (positions, classes, outcomes, hashes, biases) in enumerate(
            self.classes.choices(unique_ids, inverse)
        ):
            level_features = (
                features if level < _SLOT_LEVELS else features[: len(FEATURE_TEMPLATES)]
            )
            for start in range(0, len(positions), _BATCH_TOKENS):
                batch = slice(start, start + _BATCH_TOKENS)
                contexts = (
                    level_features[:, batch]
                    if len(positions) == len(inverse)
                    else level_features.take(positions[batch], axis=1)
                )
                row_indices = (
                    contexts + hashes.take(classes[batch])
                ) * _HASH_MULTIPLIER >> shift
                # Reserve half the rows for slot features to avoid collisions with the far more numerous token features.
                row_indices[len(FEATURE_TEMPLATES) :] += len(self.weights) // 2
                scores = biases.take(classes[batch], axis=0)
                for feature_rows in row_indices:
                    scores += self.weights.take(feature_rows, axis=0)
                np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores), out=scores)
                targets = width * np.arange(len(scores)) + outcomes[batch]
                yield positions[batch], row_indices, scores, np.einsum(
                    "ij->i", scores
                ), targets


def _hash_features(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute one 32-bit hash per feature template and token. Positions before a text's start use a padding token."""
    lagged_tokens = [tokens + np.uint32(1)]
    starts = lengths_to_offsets(lengths[lengths > 0])[:-1]
    for _ in range(max(map(max, FEATURE_TEMPLATES))):
        lagged_tokens.append(np.roll(lagged_tokens[-1], 1))
        lagged_tokens[-1][starts] = 0
    features = np.empty((len(FEATURE_TEMPLATES), len(tokens)), np.uint32)
    for template_id, template in enumerate(FEATURE_TEMPLATES):
        hashed = np.uint32(template_id + 1 << 24)
        for lag in template:
            hashed = (hashed + lagged_tokens[lag]) * _HASH_MULTIPLIER
            hashed ^= hashed >> np.uint32(15)
        features[template_id] = hashed
    return features
