from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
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
from tickloom.llm import language_model, queries
from tickloom.llm.arrays import mix64
from tickloom.llm.maxent import FEATURE_TEMPLATES, MaxEnt
from tickloom.llm.words import TokenisedTexts


def assert_unigram_scores(actual: list, rows: list[tuple]) -> None:
    actual, expected = sorted_tuples(actual), sorted_tuples(
        brute_force.unigram_scores(rows)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx([row[5] for row in expected])
    assert all(-np.inf < row[6] < 0 for row in actual)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, snapshot):
    actual = queries.language_model_scores(spark, snapshot).collect()
    assert_unigram_scores(actual, read_rows(snapshot, "documents", "doc_id", "text"))
    gains = [row.score - row.base_score for row in actual if row.held_out]
    assert sum(gains) > 0 and np.median(gains) > 0


def test_scores_handle_edge_case_rows(spark, tmp_path):
    rows = [*edge_case_rows(10), (0, long_text())]
    documents(spark, rows).withColumn("held_out", F.lit("clash")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_unigram_scores(
        queries.language_model_scores(spark, str(tmp_path)).collect(), rows
    )


def test_averaged_updates_learn_skip_gram_dependency(spark):
    rng = random.Random(0)

    def generate_text(correlated: bool) -> str:
        pairs = [
            (open_id, open_id if correlated else rng.randrange(8))
            for open_id in rng.choices(range(8), k=50)
        ]
        return " ".join(
            f"open{a} x{rng.randrange(9)} y{rng.randrange(9)} close{b}"
            for a, b in pairs
        )

    docs = documents(
        spark,
        [
            (-2, generate_text(False)),
            *[(doc_id, generate_text(True)) for doc_id in range(-1, 900)],
        ],
        partitions=8,
    )
    scores = language_model.score_documents(
        docs,
        F.col("doc_id") < 0,
        language_model.LanguageModelConfig(task_tokens=30_000),
    )
    scrambled, regular = scores.filter("held_out").orderBy("doc_id").collect()
    assert regular.base_score == pytest.approx(scrambled.base_score, abs=2)
    assert (
        regular.score > scrambled.score + 25
        and regular.score > regular.base_score + 100
    )


def test_learns_bigrams_when_many_words_share_a_suffix(spark):
    rng = random.Random(0)

    def generate_text(word_ids: list[int], shift: int = 0) -> str:
        return " ".join(
            f"a{a}ing b{b}ing"
            for a, b in zip(word_ids, word_ids[shift:] + word_ids[:shift])
        )

    rows = [
        (doc_id, generate_text(rng.choices(range(600), k=100))) for doc_id in range(900)
    ]
    rare_ids = list(range(600, 700))
    rows += [(1000 + i, generate_text(rng.sample(rare_ids, 100))) for i in range(60)]
    docs = documents(
        spark,
        [(-2, generate_text(rare_ids, shift=1)), (-1, generate_text(rare_ids)), *rows],
    )
    scores = language_model.score_documents(docs, F.col("doc_id") < 0)
    swapped, regular = scores.filter("held_out").orderBy("doc_id").collect()
    assert regular.base_score == pytest.approx(swapped.base_score)
    assert regular.score > swapped.score + 50


def test_hierarchical_softmax_starts_as_unigram_model_and_stays_normalised():
    mass = np.array([900, 40, 3, 1])
    sizes = np.array([1, 9, 90, 400])
    model = MaxEnt.untrained(mass, width=4, hash_bits=10, sizes=sizes)
    sequences = np.array([[7, token] for token in range(500)]).ravel(), np.full(500, 2)
    unigram_probs = np.repeat(mass, sizes) / (mass @ sizes)
    assert 10 ** model.log10_probabilities(*sequences)[1::2] == pytest.approx(
        unigram_probs, rel=1e-5
    )
    model.learn(np.tile([7, 499], 2000), np.array([4000]), np.zeros(1024, np.int64))
    trained_probs = 10 ** model.log10_probabilities(*sequences)[1::2]
    assert trained_probs.sum() == pytest.approx(1) and trained_probs.argmax() == 499


def test_all_tokens_are_out_of_vocabulary_without_training_documents(spark):
    row = language_model.score_documents(
        documents(spark, [(1, "a b")]), F.lit(True)
    ).first()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and np.isfinite(row.score)


def test_slot_probabilities_sum_to_one_after_training():
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(rng.uniform(1, 9, 16), width=4, hash_bits=10)
    model.learn(
        rng.integers(0, 16, 9000) // 2, np.array([4000, 5000]), np.zeros(1024, np.int64)
    )
    sequences = np.array([[3, 1, 4, slot] for slot in range(16)])
    assert np.abs(model.weights).max() > 0
    assert (
        10 ** model.log10_probabilities(sequences.ravel(), np.full(16, 4))[3::4]
    ).sum() == pytest.approx(1)


def test_scores_are_independent_of_partitioning_and_row_order(spark):
    rng = random.Random(1)
    config = language_model.LanguageModelConfig(task_tokens=2_000)
    rows = [(doc_id, generate_prose(rng, 80)) for doc_id in range(300)]
    baseline, repartitioned = (
        sorted_tuples(
            language_model.score_documents(docs, F.col("doc_id") % 7 == 0, config)
        )
        for docs in (
            documents(spark, rows, partitions=1),
            documents(spark, rows[::-1], partitions=7),
        )
    )
    assert baseline == repartitioned


def reference_log10_probability(model: MaxEnt, tokens: list[int]) -> float:
    """Compute a text's log10 probability token by token, from each token's class path and hashed feature weights."""
    classes = model.classes
    table_size = len(model.weights)
    groups = classes.groups(np.arange(classes.firsts[-1]))
    leaves = (
        classes.leaves[groups]
        + (np.arange(len(groups)) - classes.firsts[groups]) * classes.spans[groups]
    )
    masses = (np.diff(classes.masses) / np.diff(classes.firsts))[groups]
    log_prob = 0.0

    def hash_features(context: list[int], node: int) -> list[int]:
        indices = []
        for template_id, template in enumerate(FEATURE_TEMPLATES, 1):
            feature = template_id << 24
            for lag in template:
                feature = (
                    (feature + (context[-lag] + 1 if lag <= len(context) else 0))
                    * 0x9E3779B1
                    % 2**32
                )
                feature ^= feature >> 15
            indices.append(
                (feature + int(mix64(np.array([node]))[0]))
                * 0x9E3779B1
                % 2**32
                * (table_size // 2)
                >> 32
            )
        return indices

    for position, token in enumerate(tokens):
        for level in range(classes.depth):
            nodes, branches = np.divmod(
                leaves // classes.width ** (classes.depth - 1 - level), classes.width
            )
            in_node, node = nodes == nodes[token], nodes[token] + classes.width**level
            slot_indices = (
                hash_features(classes.slots[groups[tokens[:position]]].tolist(), node)
                if level < 2
                else []
            )
            logits = model.weights[
                hash_features(tokens[:position], node)
                + [table_size // 2 + i for i in slot_indices]
            ].sum(axis=0)
            unnormalised = np.bincount(
                branches[in_node], masses[in_node], classes.width
            ) * np.exp(logits)
            log_prob += np.log10(unnormalised[branches[token]] / unnormalised.sum())
    return log_prob


def test_scores_match_per_token_reference_implementation(spark):
    rng = random.Random(2)
    texts = [generate_prose(rng, 40) for _ in range(200)]
    corpus = language_model.tokenise(
        documents(spark, list(enumerate(texts))), F.lit(False)
    )
    model = language_model.fit(corpus)
    token_ids = dict(model.vocabulary.collect())
    for row in language_model.score(corpus, model).filter("doc_id < 10").collect():
        hashes = (
            TokenisedTexts(pa.array([brute_force.lower(texts[row.doc_id])]))
            .hashes()
            .view(np.int64)
            .tolist()
        )
        assert row.score == pytest.approx(
            reference_log10_probability(
                model.maxent, [token_ids[word_hash] for word_hash in [*hashes, 0]]
            ),
            1e-5,
        )
