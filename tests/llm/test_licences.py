from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_rows,
    generate_prose,
    read_rows,
)
from tickloom.llm import licences, queries
from tickloom.llm.licence_templates import BASE_PHRASES, TEMPLATES

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def test_mentions_match_brute_force_and_notices_refine_labels(spark, snapshot):
    result_df = queries.licence_findings(spark, snapshot)
    rows = read_rows(snapshot, "documents", "doc_id", "text")
    actual = result_df.collect()
    expected = [(doc_id, *brute_force.licence_mentions(text)) for doc_id, text in rows]
    assert sorted_tuples(row[:6] for row in actual) == sorted_tuples(expected)
    assert {"apache,apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc-4.0", "mit", ""} <= {
        row.labels for row in actual
    }
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in actual)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_mentions_handle_edge_case_rows(spark):
    texts = [
        "MIT\n\nlicense/cc-by_CC BY",
        "mit",
        "license mit",
        "émit license",
        "MİT license",
    ]
    texts.append("apache license " * 3000)
    rows = [
        *edge_case_rows(10),
        *enumerate(texts, 100),
        (200, "general public license gnu general public"),
    ]
    actual = licences.scan_licences(
        documents(spark, rows).withColumn("labels", F.lit(1))
    ).select(BASE_COLUMNS)
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, *brute_force.licence_mentions(text)) for doc_id, text in rows
    )


def test_each_template_matches_only_its_own_licence(spark):
    docs = documents(
        spark,
        list(
            enumerate(f"Some words. {template.text}. More." for template in TEMPLATES)
        ),
    )
    for row in licences.scan_licences(docs).collect():
        assert {notice.label for notice in row.notices} == {TEMPLATES[row.doc_id].label}
        assert (TEMPLATES[row.doc_id].label, 2, 1.0) in sorted_tuples(row.notices)


def test_fuzzy_matching_allows_rewording_but_requires_key_phrases(spark):
    # Synthetic variations of published notices.
    texts = [
        "Permission is hereby kindly granted, free of charge, to any person obtaining a copy of this program and "
        "associated documentation files",
        "Permission is hereby granted, for a charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        "Licensed under the Apache License, Version 1.0",
    ]
    reworded, paid, older_version = (
        licences.scan_licences(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert reworded.labels == "mit" and 0.7 < reworded.score < 1
    assert (paid.labels, paid.score) == ("", 0)
    assert (older_version.labels, older_version.score) == (
        "apache",
        licences.MIN_MENTION_SCORE,
    )


@pytest.mark.parametrize("least, chosen", [(1.0, "a"), (0.5, "ab"), (0.1, "abc")])
def test_every_match_must_contain_an_indexed_term(least, chosen):
    terms = [
        {"word": word, "weight": weight}
        for word, weight in {"c": 0.2, "a": 0.5, "b": 0.3}.items()
    ]
    assert (
        "".join(term["word"] for term in licences.select_rare_terms(terms, least))
        == chosen
    )


def test_labels_and_scores_match_exhaustive_search_anchored_on_rare_terms(spark):
    def tokenise(text: str) -> list[str]:
        return re.findall("[a-z0-9]+", text.lower())

    # Deliberately corrupt the notices by replacing about one word in twelve.
    rng = random.Random(0)
    corrupted = [
        " ".join(
            word if rng.randrange(12) else "zzz" for word in tokenise(template.text)
        )
        for template in TEMPLATES * 2
    ]
    texts = [
        tokenise(f"{generate_prose(rng, 9)} {notice} {generate_prose(rng, 9)}")
        for notice in corrupted
    ]
    corpus = [
        *texts,
        *map(tokenise, BASE_PHRASES),
        *[tokenise(template.text) for template in TEMPLATES],
    ]
    doc_freq = Counter(word for words in corpus for word in set(words))

    def score_passages(words: list[str], template) -> list[float]:
        template_words = tokenise(template.text)
        weights = [
            math.log(1 + len(corpus) / doc_freq[word]) for word in template_words
        ]
        terms = [
            {"word": word, "at": i, "weight": weights[i] / sum(weights)}
            for i, word in enumerate(template_words)
        ]
        phrases = [f" {' '.join(tokenise(phrase))} " for phrase in template.key_phrases]
        rare_terms = licences.select_rare_terms(terms, 0.7)
        passages = [
            words[start - 2 : start + len(terms) + 2] for start in range(2, len(words))
        ]
        return [
            sum(
                term["weight"]
                for term in terms
                if term["word"] in passage[term["at"] : term["at"] + 5]
            )
            for passage in passages
            if all(phrase in f" {' '.join(passage)} " for phrase in phrases)
            if any(
                passage[term["at"] + 2 :][:1] == [term["word"]] for term in rare_terms
            )
        ]

    for row in licences.scan_licences(
        documents(spark, list(enumerate(map(" ".join, texts))))
    ).collect():
        matches = [
            (score, template.label)
            for template in TEMPLATES
            for score in score_passages(texts[row.doc_id], template)
            if score >= 0.7
        ]
        assert row.labels == ",".join(
            sorted(
                {label for _, label in matches}.union(row.base_labels.split(",")) - {""}
            )
        )
        assert row.score == pytest.approx(
            max(matches)[0] if matches else 0.5 * (row.n_base > 0)
        )
