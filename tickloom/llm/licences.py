"""Detect licence notices with a positional inverted index of rare words, using only built-in Spark functions.

Template words are weighted by their inverse document frequency (IDF) in the corpus. Each template is indexed under just
enough of its rarest words that a text containing none of them cannot reach the minimum score (prefix filtering). Each
index hit in a document generates (template, start position) candidates. A candidate's score is the total weight of the
template words found at their expected offsets, and it is accepted only if its key phrases also appear verbatim.

The index size depends on the templates rather than the corpus, so it is inlined as a literal and matching needs no
shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import temp_column_name
from tickloom.llm.licence_templates import BASE_PHRASES, TEMPLATES, LicenceTemplate
from tickloom.llm.words import lower_ascii, text_or_empty

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Score for a text that mentions a licence family but matches no notice.
MIN_MENTION_SCORE = 0.5

_POSTINGS_TYPE = "array<array<struct<template: int, offset: int>>>"
_TEMPLATES_TYPE = (
    "array<struct<label: string, base: boolean, slack: int, least: double, key_phrases: array<string>, "
    "terms: array<struct<word: string, offset: int, weight: double>>>>"
)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    min_score: float = 0.7,
    slop: int = 2,
) -> DataFrame:
    """Scan the full, ASCII-lowercased `text` for licences and return `docs` with these columns added:

    - n_words: the word count;
    - n_base: the number of base phrase occurrences;
    - first_word and last_word: the start positions of the first and last of those occurrences;
    - base_labels: the labels of the matched base phrases, deduplicated, sorted and comma-separated;
    - labels: the same, but also including the labels of matched templates;
    - notices: (label, first_word, score) for each template match, allowing words to be up to `slop` positions off;
    - score: the highest notice score, 0.5 if only a base phrase matches, or 0 otherwise.

    A null text is treated as empty, giving no words, empty labels and null positions. Rows are scanned independently,
    and empty input returns no rows. Each text is loaded in full as an array that uses about 100 bytes of heap per word.
    """
    base_templates = [
        LicenceTemplate(label, phrase, (phrase,))
        for phrase, label in base_phrases.items()
    ]
    weights = compute_idf_weights(docs, [*base_templates, *templates])
    entries = [
        _build_template_entry(template, weights, base=True, slack=0, least=1.0)
        for template in base_templates
    ]
    entries += [
        _build_template_entry(
            template, weights, base=False, slack=slop, least=min_score
        )
        for template in templates
    ]

    words_col = temp_column_name()
    matches_col = temp_column_name()
    matched_df = docs.withColumn(words_col, _words()).withColumn(
        matches_col, _find_matches(F.col(words_col), entries)
    )
    base_matches = F.filter(matches_col, lambda match: match.base)
    notices = F.filter(matches_col, lambda match: ~match.base)
    output_columns = {
        "n_words": F.size(words_col).cast("long"),
        "n_base": F.size(base_matches).cast("long"),
        "first_word": F.array_min(base_matches.first_word),
        "last_word": F.array_max(base_matches.first_word),
        "base_labels": _join_labels(base_matches.label),
        "labels": _join_labels(F.col(matches_col).label),
        "score": F.coalesce(
            F.array_max(notices.score),
            F.when(F.size(base_matches) > 0, MIN_MENTION_SCORE),
            F.lit(0.0),
        ),
        "notices": F.transform(notices, lambda match: match.dropFields("base")),
    }
    return matched_df.withColumns(output_columns).drop(words_col, matches_col)


def compute_idf_weights(
    docs: DataFrame, templates: Sequence[LicenceTemplate]
) -> dict[str, float]:
    """Compute the inverse document frequency of each template word over all documents and the templates themselves."""
    template_counts = Counter(
        word for template in templates for word in set(_tokenise(template.text))
    )
    matched_words = F.array_distinct(
        F.filter(_words(), lambda word: word.isin(sorted(template_counts)))
    )
    # The empty string is never a word, so append it as a sentinel to count the documents in the same pass.
    doc_counts = dict(
        docs.select(F.explode(F.array_append(matched_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    total_docs = doc_counts.pop("", 0) + len(templates)
    return {
        word: math.log(1 + total_docs / (count + doc_counts.get(word, 0)))
        for word, count in template_counts.items()
    }


def select_rare_terms(terms: list[dict], min_score: float) -> list[dict]:
    """Select a template's highest-weighted terms until the total weight of the rest falls below `min_score`."""
    selected, remaining_weight = [], 1.0
    for term in sorted(terms, key=lambda term: -term["weight"]):
        if round(remaining_weight, 9) < min_score:
            break
        selected.append(term)
        remaining_weight -= term["weight"]
    return selected


def _words() -> Column:
    return F.regexp_extract_all(
        lower_ascii(text_or_empty("text")), F.lit(WORD_PATTERN), 0
    )


def _tokenise(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _build_template_entry(
    template: LicenceTemplate, weights: Mapping[str, float], **match_options: object
) -> dict:
    words = _tokenise(template.text)
    total_weight = sum(weights[word] for word in words)
    terms = [
        {"word": word, "offset": offset, "weight": weights[word] / total_weight}
        for offset, word in enumerate(words)
    ]
    key_phrases = [
        f" {' '.join(_tokenise(phrase))} " for phrase in template.key_phrases
    ]
    return {
        "label": template.label,
        "terms": terms,
        "key_phrases": key_phrases,
        **match_options,
    }


def _find_matches(words: Column, entries: list[dict]) -> Column:
    """Return an array of (label, base, first_word, score) structs, one per candidate that passes verification."""
    postings = defaultdict(list)
    for entry_id, entry in enumerate(entries):
        for term in select_rare_terms(entry["terms"], entry["least"]):
            postings[term["word"]].append(
                {"template": entry_id, "offset": term["offset"]}
            )
    index = F.map_from_arrays(
        _nested_literal(list(postings), "array<string>"),
        _nested_literal(list(postings.values()), _POSTINGS_TYPE),
    )
    templates = _nested_literal(entries, _TEMPLATES_TYPE)
    stride = max(len(entries), 1)

    def generate_candidates(position: Column) -> Column:
        # Pack (start, template) into one long: array_distinct hashes numbers but compares structs pairwise.
        word_postings = index[F.get(words, position)]
        return F.transform(
            word_postings,
            lambda posting: (position - posting.offset).cast("long") * stride
            + posting.template,
        )

    def verify_candidate(candidate: Column) -> Column:
        template_id = F.pmod(candidate, stride).cast("int")
        return _verify_match(
            words, F.get(templates, template_id), F.floor(candidate / stride)
        )

    hit_positions = F.array_compact(
        F.transform(
            words, lambda word, position: F.when(word.isin(list(postings)), position)
        )
    )
    return F.array_compact(
        F.transform(
            F.array_distinct(
                F.flatten(F.transform(hit_positions, generate_candidates))
            ),
            verify_candidate,
        )
    )


def _verify_match(words: Column, template: Column, start: Column) -> Column:
    """Return the match struct for `template` at word position `start`, or null if it does not match."""

    def get_window(first_position: Column, length: Column | int) -> Column:
        positions = F.sequence(
            first_position - template.slack,
            first_position + length - 1 + template.slack,
        )
        return F.transform(
            positions, lambda position: F.get(words, position.cast("int"))
        )

    def add_matched_weight(acc: Column, term: Column) -> Column:
        return acc + F.when(
            F.array_contains(get_window(start + term.offset, 1), term.word), term.weight
        ).otherwise(0.0)

    def build_match(total_weight: Column) -> Column:
        score = F.round(total_weight, 9)
        first_word = F.greatest(start, F.lit(0))
        passage = F.concat(
            F.lit(" "),
            F.array_join(get_window(start, F.size(template.terms)), " "),
            F.lit(" "),
        )
        is_match = (score >= template.least) & F.forall(
            template.key_phrases, lambda phrase: passage.contains(phrase)
        )
        fields = {
            "label": template.label,
            "base": template.base,
            "first_word": first_word,
            "score": score,
        }
        return F.when(
            is_match, F.struct(*[value.alias(name) for name, value in fields.items()])
        )

    return F.aggregate(template.terms, F.lit(0.0), add_matched_weight, build_match)


def _nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal from JSON. Spark parses it only once, during plan optimisation."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _join_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
