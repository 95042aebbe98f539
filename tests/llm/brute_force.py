"""Brute-force reference implementations of the operators, in plain Python."""

from __future__ import annotations

import hashlib
import math
import operator
import re
import unicodedata
import zlib
from collections import Counter

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


def windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def in_fold(doc_id: int | None, fold: int, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def fingerprint(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = windows(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def groups(nodes: set, is_adjacent) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for node in sorted(nodes):
        frontier = [] if node in components else [node]
        while frontier:
            components |= dict.fromkeys(frontier, node)
            frontier = [
                other
                for other in nodes
                if other not in components
                and any(is_adjacent(other, n) for n in frontier)
            ]
    return components


def near_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = groups(
        {bits for _, bits in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 2
    )
    rows_with_id = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_doc_ids = {components[bits]: doc_id for doc_id, bits in rows_with_id}
    return [
        (doc_id, f"{bits:016x}", min_doc_ids.get(components[bits]))
        for doc_id, bits in fingerprints
    ]


def dedup_word_windows(rows: list[tuple], width: int) -> list[list[str]]:
    min_doc_ids: dict[tuple, int] = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(windows(words(text), width), doc_id)
    result = []
    for doc_id, text in rows:
        tokens = words(text)
        doc_windows = [] if doc_id is None else windows(tokens, width)
        starts = [
            start
            for start, window in enumerate(doc_windows)
            if min_doc_ids[window] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        result.append(
            [word for position, word in enumerate(tokens) if position not in removed]
        )
    return result


def unigram_scores(rows: list[tuple]) -> list[tuple]:
    tokenized_docs = [
        (doc_id, in_fold(doc_id, 2, 7), [*words(lower(text)), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()

    def log10_probability(tokens: list) -> float:
        return sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )

    return [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            log10_probability(tokens),
        )
        for doc_id, held_out, tokens in tokenized_docs
    ]


def top_k(rows: list[tuple], k: int, every: int = 20) -> list[tuple]:
    vectors = [
        (vec_id, tuple(math.floor(64 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    result = []
    for query_id, query in {row for row in vectors if row[0] % every == 0}:
        candidates = [row for row in vectors if row[0] != query_id]
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return result


def licence_mentions(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    phrases = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    matches = [
        (start, label)
        for phrase, label in phrases.items()
        for start, window in enumerate(windows(tokens, len(phrase.split())))
        if " ".join(window) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(windows(tokens, 3))
    repeated = {
        start + offset
        for start, window in enumerate(windows(tokens, 3))
        if trigram_counts[window] > 1
        for offset in range(3)
    }
    failed = len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens)
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def compute_mix_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            del weights[source]


def periodic_runs(
    found: list, min_words: int = 24, min_repeats: int = 3
) -> list[tuple]:
    """Return (start, length, period) for each run where words one period apart match, sorted by start and period."""
    result = []
    for period in range(1, len(found) // min_repeats + 1):
        match_mask = bytes(map(operator.eq, found, found[period:]))
        for match in re.finditer(
            b"\x01{%d,}" % (max(min_words, min_repeats * period) - period), match_mask
        ):
            run = found[match.start() : match.end() + period]
            if all(
                run[shorter_period:] != run[:-shorter_period]
                for shorter_period in range(1, period)
            ):
                result.append((match.start(), len(run), period))
    return sorted(result, key=lambda run: (run[0], run[2]))


def drop_repeats(found: list, runs: list[tuple]) -> list:
    dropped = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return [word for position, word in enumerate(found) if position not in dropped]


def character_ngrams(text: str | None, longest: int) -> list[str]:
    letters = "".join(
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in text or ""
    )
    padded = re.sub(" +", " ", f" {letters} ")
    return [
        "".join(ngram)
        for length in range(1, longest + 1)
        for ngram in windows(padded, length)
    ]


def prefix_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Return one row per conversation prefix.

    Fields: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens and ends_sha256.
    """
    ids_by_prefix: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix.setdefault(tuple(turns[:depth]), []).append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )
    return [
        (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_tokens[prefix],
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(prefix)
                )
            ),
        )
        for prefix, ids in ids_by_prefix.items()
    ]
