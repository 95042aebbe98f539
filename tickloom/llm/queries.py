"""Query entry points. Each takes `(spark, data_dir)` and applies a corpus operator to a full table in that directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    bpe,
    extraction,
    language_id,
    language_model,
    licences,
    mixing,
    quality,
    simhash,
    substrings,
    toxicity,
    vector_search,
)
from tickloom.llm.words import normalise_whitespace
from tickloom.sources.inputs import table_path

TOKENIZER_FILE = "word_bpe_49k.json"

# Source weights cycle through 3, 1 and 2. The total budget is 150% of the corpus, with at most two epochs per source.
TRAINING_MIX = {
    "weights": mixing.cycling_weights((3, 1, 2)),
    "volume": 1.5,
    "max_repeats": 2,
}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_tokenizer(folder: str | None = None) -> bpe.WordBpe:
    """Load the corpus tokenizer from `folder`, falling back to the TOKENIZER_DIR environment variable."""
    return bpe.WordBpe.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash over three-word shingles and its connected component at Hamming distance <= 2."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extraction.extract_main_text(pages, extraction.fit(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans. One fifth of the labels is held out."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "spans"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return the removed word count and a digest of the remainder."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text"), window=13
    )
    digest = F.sha2(normalise_whitespace(F.col("kept_text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram and a maximum-entropy model. One seventh is held out."""
    return language_model.score_documents(
        read_table(spark, data_dir), held_out=_in_fold(2, folds=7)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, after quantising to multiples of 1/64."""
    vectors = vector_search.quantise(
        read_table(spark, data_dir, "embeddings"), scale=64
    )
    return vector_search.search_top_k(
        vector_search.build_index(vectors),
        vectors.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes, with their positions."""
    findings = licences.scan_licences(read_table(spark, data_dir))
    return findings.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and symbol counts, its perplexity, and whether it passes the quality rules."""
    docs = read_table(spark, data_dir)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = quality.assess_quality(docs, quality.fit(docs, reusable=False))
    return assessed.select(
        "doc_id", *count_columns, "base_failed", "kept", "perplexity"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix, with its source's size and target."""
    plan = mixing.plan_mix(read_table(spark, data_dir), **TRAINING_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode_and_decode(
        read_table(spark, data_dir), load_tokenizer(tokenizer_dir)
    )
    return encoded.select("doc_id", "n_tokens", *token_checksums())


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and the fraction of its n-grams supporting it. One third is held out."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(1, folds=3)
    predictions = language_id.identify_language(
        docs, language_id.fit(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def token_checksums() -> list[Column]:
    """Return SHA-256 digest expressions for the token_ids and decoded columns."""
    return [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _in_fold(fold: int, folds: int) -> Column:
    """Test fold membership by CRC-32 of doc_id, which is stable as the corpus grows. A null doc_id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
