from __future__ import annotations

import random
import re
import string
from collections import Counter
from pathlib import Path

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
    table,
)
from tickloom.llm import (
    key_totals,
    kneser_ney,
    quality,
    queries,
    word_chunks,
    word_ngrams,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
VOCAB_SIZE = 40


def generate_gibberish(rng: random.Random) -> str:
    """Generate synthetic gibberish by replacing each lower-case letter in prose with a random one."""
    return re.sub(
        "[a-z]", lambda _: rng.choice(string.ascii_lowercase), generate_prose(rng, 120)
    )


def test_counts_match_brute_force_and_predictions_agree_with_held_out_labels(
    spark, snapshot
):
    rows = read_rows(snapshot, "documents", "doc_id", "text")
    actual = queries.quality_verdicts(spark, snapshot).collect()
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows]
    assert sorted_tuples(row[:7] for row in actual) == sorted_tuples(expected)
    labels = dict(read_rows(snapshot, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in actual if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]


def test_counts_handle_edge_case_rows(spark):
    rows = [*edge_case_rows(10), (0, long_text())]
    docs = documents(spark, [(*row, None, None) for row in rows])
    docs = docs.withColumns({"kept": F.lit("x"), "N_WORDS": F.lit(-1)})
    assessed_df = quality.assess_quality(docs, quality.fit(docs))
    assert sorted_tuples(assessed_df.select(COUNT_COLUMNS)) == sorted_tuples(
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows
    )
    assert assessed_df.where("kept and base_failed or max_perplexity is null").isEmpty()
    assert assessed_df.where("n_words between 50 and 100 and not kept").isEmpty()


def test_rejects_gibberish_in_low_resource_language(spark):
    rng = random.Random(5)
    rows = [
        (
            doc_id,
            generate_gibberish(rng) if doc_id < 0 else generate_prose(rng, 120),
            "small",
        )
        for doc_id in range(-3, 6)
    ]
    docs = documents(
        spark, rows + [(10 + i, generate_prose(rng, 120)) for i in range(200)]
    )
    model = quality.fit(docs, reusable=False)
    assert sorted_tuples(quality.drop_low_quality(docs, model)) == sorted_tuples(
        docs.where("doc_id >= 0")
    )
    with pytest.raises(ValueError, match="only its own corpus"):
        quality.assess_quality(docs.limit(1), model)


def test_thresholds_and_predictions_derive_from_perplexities_and_temp_tables_are_dropped(
    spark,
):
    rng = random.Random(6)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    texts = [
        generate_gibberish(rng) if i % 4 == 0 else generate_prose(rng, 60 + i)
        for i in range(90)
    ]
    docs = documents(
        spark,
        [(doc_id, text, "ab"[doc_id % 3 == 0]) for doc_id, text in enumerate(texts)],
    )
    existing_paths = set(checkpoint_dir.iterdir())
    actual = quality.assess_quality(docs, quality.fit(docs, reusable=False)).toPandas()
    assert len(
        set(checkpoint_dir.iterdir()) - existing_paths
    ) == 2 and not spark.catalog.listTables(pattern="scratch*")

    in_bounds = True
    for metric, has_lower_bound in (("perplexity", False), ("shape_perplexity", True)):
        log_by_lang = np.log(actual[metric]).round(3).groupby(actual.lang)
        q1, median, q3 = (
            log_by_lang.transform("quantile", q) for q in (0.25, 0.5, 0.75)
        )
        n_docs = log_by_lang.transform("size")
        pooled_iqr = (q3 - q1).sum() / (len(actual) + 50)
        margin = 2 * (n_docs * (q3 - q1) + 50 * pooled_iqr) / (n_docs + 50)
        lower = np.exp(median) / np.maximum(np.exp(margin), 1.4)
        upper = np.exp(median) * np.maximum(np.exp(margin), 2.5)
        assert list(actual[f"max_{metric}"]) == pytest.approx(list(upper))
        in_bounds &= actual[metric].between(lower * has_lower_bound, upper)
    assert list(actual.kept) == list(
        in_bounds & ~actual.base_failed
    ) and 0 < actual.kept.sum() < len(actual)


def test_thresholds_are_per_language_and_unaffected_by_duplicates(spark):
    rng = random.Random(0)

    def generate_listing() -> str:
        return " | ".join(f"item{rng.getrandbits(20):07d}" for _ in range(60))

    duplicate_text = generate_prose(rng, 120)
    rows = [(doc_id, generate_prose(rng, 120), "en") for doc_id in range(200)] + [
        (200 + n, duplicate_text, "en") for n in range(300)
    ]
    rows += [(500 + i, generate_listing(), "tables") for i in range(30)]
    docs = documents(
        spark,
        [
            *rows,
            (-1, generate_listing(), "en"),
            (-2, generate_prose(rng, 120), "tables"),
        ],
    )
    model = quality.fit(docs)
    low_outlier, high_outlier = (
        quality.assess_quality(docs, model)
        .where("not kept")
        .orderBy(F.desc("doc_id"))
        .collect()
    )
    assert (
        low_outlier.shape_perplexity < low_outlier.min_shape_perplexity
        and high_outlier.shape_perplexity > high_outlier.max_shape_perplexity
    )
    assert high_outlier.perplexity > high_outlier.max_perplexity
    assert sorted_tuples(quality.drop_low_quality(docs, model)) == sorted_tuples(
        docs.where("doc_id >= 0")
    )


def test_rejects_low_quality_text_when_a_third_of_rows_are_near_duplicates(spark):
    # The item listings and the near-duplicates, each with one word changed, are synthetic.
    rng = random.Random(2)
    original = generate_prose(rng, 80).split()
    rows = [(doc_id, generate_prose(rng, 120)) for doc_id in range(300)] + [
        (300, " ".join(original))
    ]
    rows += [
        (-i, " | ".join(f"item{rng.getrandbits(20):07d}" for _ in range(60)))
        for i in range(1, 11)
    ]
    near_duplicates = [
        (400 + n, " ".join([*original[: n % 80], f"other{n}", *original[n % 80 + 1 :]]))
        for n in range(160)
    ]
    baseline, with_duplicates = (
        quality.assess_quality(docs, quality.fit(docs)).collect()
        for docs in (documents(spark, rows), documents(spark, rows + near_duplicates))
    )
    assert sorted(row.doc_id for row in with_duplicates if not row.kept) == list(
        range(-10, 0)
    )
    assert with_duplicates[0].max_perplexity == pytest.approx(
        baseline[0].max_perplexity, rel=0.02
    )


def test_lower_bound_applies_to_texts_with_many_token_shapes(spark):
    # The synthetic forms repeat twelve field types in a fixed order.
    rng = random.Random(3)
    fields = [f"{prefix}{{}}{suffix}" for prefix in "aA#" for suffix in "aA#;"]
    forms = [
        " ".join(field.format(rng.randrange(100, 999)) for field in fields * 10)
        for _ in range(5)
    ]
    docs = documents(
        spark,
        [
            *enumerate(forms, -5),
            *[(doc_id, generate_prose(rng, 120)) for doc_id in range(200)],
        ],
    )
    rejected = (
        quality.assess_quality(docs, quality.fit(docs)).where("not kept").collect()
    )
    assert sorted(row.doc_id for row in rejected) == list(range(-5, 0))
    assert all(row.shape_perplexity < row.min_shape_perplexity for row in rejected)


def test_rejects_gibberish_with_prose_like_token_shapes(spark):
    rng = random.Random(4)
    docs = documents(
        spark,
        [
            (n, generate_gibberish(rng) if n < 0 else generate_prose(rng, 120))
            for n in range(-20, 300)
        ],
    )
    model = quality.fit(docs)
    assert sorted_tuples(quality.drop_low_quality(docs, model)) == sorted_tuples(
        docs.where("doc_id >= 0")
    )
    unseen_docs = documents(
        spark, [(1, generate_prose(rng, 120)), (2, generate_gibberish(rng))]
    )
    assert [
        row.doc_id for row in quality.drop_low_quality(unseen_docs, model).collect()
    ] == [1]
    assert sorted_tuples(
        quality.assess_quality(docs, quality.fit(docs, reusable=False))
    ) == sorted_tuples(quality.assess_quality(docs, model))


@pytest.fixture(scope="module")
def sequences() -> list[list[int]]:
    rng = random.Random(1)
    return [
        [int(VOCAB_SIZE ** rng.random()) for _ in range(rng.randint(1, 30))]
        for _ in range(150)
    ]


def fitted(spark, sequences: list[list[int]]) -> kneser_ney.KneserNey:
    rows = [(np.array(tokens, "<u2").tobytes(),) for tokens in sequences]
    return kneser_ney.fit(table(spark, "tokens binary", rows), VOCAB_SIZE, 3)


def next_token_probabilities(
    model: kneser_ney.KneserNey, first_token: int, second_token: int
) -> np.ndarray:
    context = first_token << kneser_ney.TOKEN_BITS | second_token
    return model.probabilities(
        context << kneser_ney.TOKEN_BITS | np.arange(1, VOCAB_SIZE)
    )


def reference_counts(sequences: list[list[int]]) -> dict[int, Counter]:
    counts = {
        3: Counter(
            window
            for tokens in sequences
            for window in brute_force.windows([0, 0, *tokens], 3)
        )
    }
    for order in (2, 1):
        counts[order] = Counter()
        for ngram, count in counts[order + 1].items():
            counts[order][ngram[1:]] += count if ngram[1] == 0 else 1
    return counts


def reference_probability(sequences: list[list[int]], ngram: tuple) -> float:
    counts = reference_counts(sequences)
    return interpolated_probability(counts, counts, ngram, 1 / (VOCAB_SIZE - 1))


def interpolated_probability(
    counts: dict, counts_for_discounts: dict, ngram: tuple, probability: float
) -> float:
    for order in (1, 2, 3):
        discount = (
            0,
            *kneser_ney.discounts(
                [
                    list(counts_for_discounts[order].values()).count(k)
                    for k in (1, 2, 3, 4)
                ]
            ),
        )
        if context_counts := [
            count
            for other, count in counts[order].items()
            if other[:-1] == ngram[-order:-1]
        ]:
            ngram_count = counts[order][ngram[-order:]]
            backoff_mass = sum(discount[min(count, 3)] for count in context_counts)
            probability = (
                ngram_count - discount[min(ngram_count, 3)] + backoff_mass * probability
            ) / sum(context_counts)
    return probability


def test_kneser_ney_matches_reference_formula(spark, sequences):
    assert kneser_ney.discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    model = fitted(spark, sequences)
    for context in [(0, 0), (0, 1), (1, 2), (39, 38)]:
        expected = [
            reference_probability(sequences, (*context, token))
            for token in range(1, VOCAB_SIZE)
        ]
        assert next_token_probabilities(model, *context) == pytest.approx(expected)


@pytest.mark.parametrize("at_scale", [False, True], ids=["direct", "waves_and_relays"])
def test_word_perplexities_match_leave_one_out_reference(
    spark, sequences, monkeypatch, at_scale
):
    overrides = {
        word_chunks: {"CHUNK_BYTES": 3_000, "WAVE_TOKENS": 1_500},
        key_totals: {"FAN_OUT": 3, "SHARD_KEYS": 400},
    }
    for module, values in overrides.items() if at_scale else ():
        for name, value in values.items():
            monkeypatch.setattr(module, name, value)
    rows = [
        (text_id, "en", " ".join(f"w{token}" for token in tokens))
        for text_id, tokens in enumerate(sequences)
    ]
    texts_df = table(spark, "text_id long, lang string, text string", rows)
    actual = dict(
        word_ngrams.perplexities(texts_df, word_ngrams.fit(texts_df, 3)).collect()
    )
    with_eos = [[*tokens, VOCAB_SIZE] for tokens in sequences]
    corpus_counts = reference_counts(with_eos)
    for text_id, tokens in enumerate(with_eos[:40]):
        leave_one_out_counts, uniform_prob = reference_counts(
            with_eos[:text_id] + with_eos[text_id + 1 :]
        ), 1 / (len(corpus_counts[1]) + 1)
        expected_probs = [
            interpolated_probability(
                leave_one_out_counts, corpus_counts, ngram, uniform_prob
            )
            for ngram in brute_force.windows([0, 0, *tokens], 3)
        ]
        assert actual[text_id] == pytest.approx(
            np.exp(-np.log(expected_probs).mean()), rel=1e-5
        )


def test_preserves_rare_ngrams_and_probability_mass_with_millions_of_tokens(
    spark, sequences
):
    model = fitted(spark, [*sequences, [1] * 2_500_000])
    counts = reference_counts([*sequences, [1] * 3])
    assert [len(ngram_table.hashes) for ngram_table in model.shares] == [
        len(counts[order]) for order in (1, 2, 3)
    ]
    assert [
        next_token_probabilities(model, *context).sum()
        for context in [(0, 0), (1, 1), (39, 2)]
    ] == pytest.approx([1, 1, 1])


def test_shuffle_bytes_per_key_are_stable_from_40_to_300_000_shards():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**64, 800_000, np.uint64))
    for n_shards in (40, 500, 5_000, 300_000):
        plan = key_totals.ShufflePlan.for_keys(n_shards * key_totals.SHARD_KEYS)
        packets = key_totals.deal(0, keys, [np.ones(len(keys), int)], plan.fan_out)
        assert (
            plan.shards >= n_shards
            and plan.hops <= 3
            and len(packets["keys"]) <= key_totals.FAN_OUT
        )
        assert (
            5.5 < sum(map(len, packets["keys"] + packets["counts"])) / len(keys) < 6.2
        )
