"""Test language identification against exact n-gram sets and held-out labels. The languages here are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    long_text,
    edge_case_rows,
    generate_prose,
    read_rows,
)
from tickloom.llm import language_id, queries, sliced_bloom
from tickloom.llm.language_id import LanguageIdConfig

ALPHABETS = {
    "en": "etaoinshrd",
    "fi": "aitneslokä",
    "el": "αοιετσνηυρ",
    "ko": "이다는을에의가하고지",
}


def corpus(
    texts_per_language: int, seed: int = 0, alphabets: dict = ALPHABETS
) -> list[tuple]:
    rng = random.Random(seed)
    samples = [
        (generate_prose(rng, 40, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for _ in range(texts_per_language)
    ]
    return [(doc_id, *sample) for doc_id, sample in enumerate(samples)]


def make_exact_scorer(rows: list[tuple], config: LanguageIdConfig):
    """Return a function that scores a text by the fraction of its n-grams in each language's exact n-gram set."""
    counts: dict[str, Counter] = {}
    for text, lang in {row[1:3] for row in rows if row[2] is not None}:
        counts.setdefault(lang, Counter()).update(
            brute_force.character_ngrams(text, config.longest_gram)
        )
    totals = {lang: ngrams.total() for lang, ngrams in counts.items()}

    def has_ngram(lang: str, ngram: str) -> bool:
        max_frequency = max(counts[other][ngram] / totals[other] for other in counts)
        return counts[lang][ngram] / totals[lang] >= max(
            config.min_frequency, config.min_share * max_frequency
        )

    def score_text(text: str) -> dict[str, float]:
        ngrams = Counter(brute_force.character_ngrams(text, config.longest_gram))
        return {
            lang: sum(n for ngram, n in ngrams.items() if has_ngram(lang, ngram))
            / ngrams.total()
            for lang in counts
        }

    return score_text


def test_predicts_language_of_held_out_documents(spark, snapshot):
    labels = dict(read_rows(snapshot, "documents", "doc_id", "lang"))
    predictions = queries.languages(spark, snapshot).collect()
    assert sorted_tuples(row[:2] for row in predictions) == sorted_tuples(
        (doc_id, brute_force.in_fold(doc_id, 1, 3)) for doc_id in labels
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )
    assert all(0 <= row.margin <= row.score <= 1 for row in predictions)


def test_low_false_positive_bloom_filters_match_exact_sets_on_edge_cases(spark):
    train_rows = corpus(15)
    config = LanguageIdConfig(min_frequency=1e-4, false_positive_rate=1e-6)
    rows = (
        [row[:2] for row in corpus(3, seed=1)]
        + edge_case_rows(100)
        + [(200, long_text()), (201, "12 ́ 3.5 _")]
    )
    model = language_id.fit(documents(spark, train_rows), config)
    exact_scorer = make_exact_scorer(train_rows, config)
    docs = documents(spark, rows).withColumns(
        {"score": F.lit("mine"), "LANG_PRED": F.lit(0), "set": F.lit(1)}
    )
    predictions = language_id.identify_language(docs, model).collect()
    assert sorted_tuples(
        (row.doc_id, row.text) for row in predictions
    ) == sorted_tuples(rows)
    for row in predictions:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.margin) == ("und", 0, 0)
            continue
        expected_scores = exact_scorer(row.text)
        second_best, best = sorted(expected_scores.values())[-2:]
        assert (expected_scores[row.lang_pred], row.score, row.margin) == pytest.approx(
            (best, best, best - second_best), abs=1e-4
        )


def test_false_positive_correction_removes_bias_toward_saturated_filter(spark):
    members_df = spark.range(6_300).selectExpr(
        "int(id >= 6000) AS set", "xxhash64(id) AS key"
    )
    filters = sliced_bloom.build_filters(
        members_df, sets=10, false_positive_rate=0.01, max_bytes=2**14
    )
    member_keys = members_df.toArrow()["key"].to_numpy().view(np.uint64)
    assert filters.planes.shape == (2, 2**13)
    assert filters.hits(
        member_keys, np.array([0, 6_000]), np.array([6_000, 6_300])
    ).diagonal().tolist() == [6_000, 300]

    keys = np.concatenate(
        [
            member_keys[-300:],
            np.random.default_rng(0).integers(0, 2**64, 2_700, np.uint64),
        ]
    )
    hits = filters.hits(keys, np.array([0]), np.array([len(keys)]))
    assert hits.argmax() == 0
    assert filters.corrected(hits, np.array([len(keys)]))[
        0, [0, 1, 9]
    ] == pytest.approx([0, 300, 0], abs=130)


def test_supports_more_languages_than_bitmask_width(spark):
    alphabets = {
        f"l{i}": "".join(chr(0x4E00 + 7 * i + offset) for offset in range(10))
        for i in range(70)
    }
    model = language_id.fit(documents(spark, corpus(4, alphabets=alphabets)))
    predictions_df = language_id.identify_language(
        documents(spark, corpus(1, seed=1, alphabets=alphabets)), model
    )
    assert predictions_df.filter("lang_pred = lang").count() == len(alphabets)


def test_predictions_are_robust_to_label_noise_duplicates_and_partitioning(spark):
    rows = corpus(60)
    mislabelled = (
        [(-1, text, "fi") for _, text, _ in rows[:5]]
        + [(-2, rows[0][1], "el")] * 200
        + [(-3, "x", None)]
    )
    config = LanguageIdConfig(texts_per_language=50)
    model_a, model_b = (
        language_id.fit(documents(spark, rows + mislabelled, num_partitions), config)
        for num_partitions in (1, 7)
    )
    assert model_a.languages == model_b.languages == ["fi", "el", "en", "ko"]
    assert np.array_equal(model_a.filters.planes, model_b.filters.planes)
    assert (
        language_id.identify_language(documents(spark, corpus(10, seed=1)), model_a)
        .filter("lang_pred != lang")
        .isEmpty()
    )


def test_breaks_ties_by_language_order_and_excludes_held_out_labels_from_training(
    spark, tmp_path
):
    train_ids, held_out_ids = (
        [
            doc_id
            for doc_id in range(30)
            if brute_force.in_fold(doc_id, 1, 3) == is_held_out
        ]
        for is_held_out in (False, True)
    )
    rows = [
        (train_ids[0], "same words", "b"),
        (train_ids[1], "same words", "a"),
        (held_out_ids[0], "same words", "0"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {row[2:] for row in queries.languages(spark, str(tmp_path)).collect()} == {
        ("a", 1.0, 0.0)
    }


def test_predicts_undetermined_without_labels_and_rejects_too_many_languages(spark):
    model = language_id.fit(documents(spark, [(1, "words", None)]))
    assert language_id.identify_language(
        documents(spark, [(1, "words")]), model
    ).first()[-3:] == ("und", 0, 0)
    assert language_id.identify_language(documents(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="more than 1024"):
        language_id.fit(documents(spark, [(i, "text", f"l{i}") for i in range(1025)]))
