"""Corpus pipeline from raw documents to training tokens: quality filtering, two dedup passes, mixing and tokenization.

Each stage is a function of `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the
last preserve the input columns, and empty input produces empty output. See each operator's docstring for how it handles
nulls and duplicate rows. Every stage loads each text fully into memory, using up to about 40 times its size in bytes.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe, mixing, quality, queries, simhash, substrings
from tickloom.llm.tables import stage, stage_once
from tickloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or outside the perplexity range for its language."""
    return quality.drop_low_quality(docs, quality.fit(docs, reusable=False))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest doc_id, per cluster of SimHash fingerprints linked by Hamming distance <= 2."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13+ words found in an earlier document. Drop a document only if all its words are removed."""
    deduped_df = substrings.remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest")),
        13,
    )
    is_modified = F.col("n_removed") > 0
    metadata = F.col("rest").withField(
        "n_chars",
        F.when(is_modified, F.length("kept_text")).otherwise(F.col("rest.n_chars")),
    )
    record = metadata.withField(
        "text", F.when(F.col("text").isNotNull(), F.col("kept_text"))
    )
    retained_df = deduped_df.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_df.select(*[record[name].alias(name) for name in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Duplicated rows keep their doc_id."""
    return mixing.mix_sources(docs, **queries.TRAINING_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with checksums of the ids and of the decoded text."""
    encoded_df = bpe.encode_and_decode(docs, queries.load_tokenizer())
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", *queries.token_checksums(), "token_ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, str]:
    """Like `run`, but checkpoint each stage's output under `output_dir` and return the paths by stage name.

    An interrupted run resumes after its last completed stage, so use a separate `output_dir` for each corpus.
    """
    docs = queries.read_table(spark, sf_dir)
    paths = {}
    for name, stage_fn in STAGES:
        paths[name] = stage_once(
            spark,
            f"{output_dir.rstrip('/')}/{name}",
            partial(stage_fn, spark, docs, sf_dir),
        )
        docs = spark.read.parquet(paths[name])
    return paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's name, row count and output path."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where the results go; name it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, path in run_with_checkpoints(spark, args.data, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
