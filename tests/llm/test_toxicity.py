from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_rows,
    generate_prose,
    read_rows,
    table,
)
from tickloom.llm import crf, queries, toxic_tokens, toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


def test_held_out_documents_meet_auc_recall_and_false_positive_thresholds(
    spark, snapshot
):
    labels = dict(read_rows(snapshot, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, snapshot).collect()
    assert all(row.held_out == brute_force.in_fold(row.doc_id, 0, 5) for row in scored)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    held_out = [row for row in scored if row.held_out]
    toxic_scores, clean_scores = (
        np.array([row.score for row in held_out if labels.get(row.doc_id) == label])
        for label in (1, 0)
    )
    assert (
        (toxic_scores[:, None] > clean_scores).mean() > 0.85
        and (toxic_scores >= 0.5).mean() > 0.6
        and (clean_scores >= 0.5).mean() < 0.03
    )


def test_spans_locate_toxic_words_in_long_unicode_text(spark):
    # The toxic terms are made-up words that share a stem.
    rng = random.Random(0)
    rows = [(doc_id, generate_prose(rng, 60)) for doc_id in range(300)]
    rows[:60] = [
        (
            doc_id,
            f"{text} zorgul{rng.choice('aeiou')} {generate_prose(rng, 9)} Blarfing",
        )
        for doc_id, text in rows[:60]
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id, _ in rows] + [
        (0, 0),
        (None, 1),
        (299, None),
        (1000, 0),
        (1001, 0),
    ]
    model = toxicity.fit(
        documents(spark, rows + edge_case_rows(1000)),
        table(spark, LABELS_SCHEMA, labels),
    )

    toxic_text = f"İ🙂 {generate_prose(rng, 40_000)} “BLARFING” zorgulish, {generate_prose(rng, 5)} zorgula"
    docs_df = documents(
        spark,
        [(-5, toxic_text), (-4, generate_prose(rng, 40_000)), *edge_case_rows(10)],
    ).withColumn("score", F.lit("clash"))
    toxic_row, *clean_rows = (
        toxicity.score(docs_df, model).orderBy(F.asc_nulls_last("doc_id")).collect()
    )
    assert toxic_row.score > 0.5 and [
        toxic_text[start:end] for start, end in toxic_row.spans
    ] == ["BLARFING” zorgulish", "zorgula"]
    assert len(clean_rows) == 1 + len(edge_case_rows(10)) and all(
        0 <= row.score < 0.2 and not row.spans for row in clean_rows
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_snapshot, tmp_path):
    labels = read_rows(small_snapshot, "labels", "doc_id", "toxic")
    flipped_labels = [
        (doc_id, 1 - toxic if brute_force.in_fold(doc_id, 0, 5) else toxic)
        for doc_id, toxic in labels
    ]
    table(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    queries.read_table(spark, small_snapshot).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    before, after = (
        sorted_tuples(queries.toxicity_scores(spark, data_dir))
        for data_dir in (small_snapshot, str(tmp_path))
    )
    assert [row[2] for row in after] == pytest.approx([row[2] for row in before])


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf_model = crf.LinearChainCrf(
        np.append(rng.normal(0, 2, 5), 0.0), bias=-0.5, bond=1.7
    )
    features = rng.integers(-1, 5, (13, 2))
    offsets = np.array([0, 0, 7, 8, 13, 13])
    token_marginals, pair_marginals = crf_model.marginals(features, offsets)
    for start, end in [(0, 7), (7, 8), (8, 13)]:
        tags = np.array(list(itertools.product([0, 1], repeat=end - start)))
        tag_pairs = tags * np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
        unary_scores = crf_model.bias + crf_model.weights[features[start:end]].sum(
            axis=1
        )
        potentials = np.exp(
            tags @ unary_scores + crf_model.bond * tag_pairs.sum(axis=1)
        )
        assert token_marginals[start:end] == pytest.approx(
            potentials @ tags / potentials.sum()
        )
        assert pair_marginals[start:end] == pytest.approx(
            potentials @ tag_pairs / potentials.sum()
        )


def test_crf_learns_contiguous_spans():
    tags = np.tile([False, False, True, True, True, False, False, False], 200)
    features = np.tile([-1, 1, 0, 1, 0, -1, 1, -1], 200)[:, None]
    crf_model = crf.fit(features, tags, np.arange(0, 1601, 8), np.ones(200), size=2)
    assert (
        (crf_model.marginals(features[:8], np.array([0, 8]))[0] > 0.5) == tags[:8]
    ).all()


def test_scores_and_spans_match_brute_force_enumeration(spark):
    # The toxic term is a made-up word.
    rng = random.Random(1)
    tagged_rows = [
        (f"zorgul {generate_prose(rng, 9)}", [{"start": 0, "end": 6 + i % 2 * 2}])
        for i in range(80)
    ]
    tagger = toxicity.fit_tagger(
        table(spark, f"text string, spans {toxic_tokens.SPANS_SCHEMA}", tagged_rows)
    )
    model = toxicity.ToxicityModel(tagger, np.array([-2.0, 0.2, 3.0, -1.0]))
    crf_model = tagger.chain
    texts = [
        " ".join(
            rng.choice(["Zorgul,", generate_prose(rng, 1), generate_prose(rng, 1)])
            for _ in range(8)
        )
        for _ in range(20)
    ]

    for row in toxicity.score(
        documents(spark, list(enumerate(texts))), model
    ).collect():
        tokens = list(re.finditer("[a-z]+", row.text.lower()))
        tokenised = toxic_tokens.tokenise(pa.array([token[0] for token in tokens]))
        unary_scores = crf_model.bias + crf_model.weights[
            toxic_tokens.lookup_feature_indices(tokenised, tagger.features)
        ].sum(axis=1)
        tags = np.array(list(itertools.product([0, 1], repeat=len(tokens))))
        potentials = np.exp(
            tags @ unary_scores
            + crf_model.bond * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        )
        marginals = potentials @ tags / potentials.sum()
        doc_features = [
            1,
            np.log(max(*marginals, 1e-6)),
            np.log1p(marginals @ marginals),
            np.log1p(len(tokens) / 500),
        ]
        assert row.score == pytest.approx(1 / (1 + np.exp(-model.curve @ doc_features)))
        toxic_runs = re.finditer(b"\x01+", (marginals >= 0.5).tobytes())
        assert row.spans == [
            (tokens[run.start()].start(), tokens[run.end() - 1].end())
            for run in toxic_runs
        ]
