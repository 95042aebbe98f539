from __future__ import annotations

import inspect
import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import run_concurrently
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    long_text,
    edge_case_rows,
    generate_prose,
    table,
)
from tickloom.llm import queries
from tickloom.llm.tables import stage

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
CONFLICTING_COLUMNS = (
    "row",
    "rest",
    "kept",
    "n_words",
    "fingerprint",
    "kept_text",
    "size",
    "copies",
    "token_ids",
    "a.b",
)
DROPPED_EDGE_CASE_IDS = {
    # Short texts fail the base rules.
    "quality_rules": [*range(10, 22), None],
    # Dropped as duplicates: two of the three blank texts, a repeated row and two rows with null IDs.
    "simhash_near_dedup": [11, 12, 9, None, None],
}


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    texts = [generate_prose(rng, 150) for _ in range(200)]
    passage = generate_prose(rng, 60)
    rows = [
        (doc_id, text, "en", f"source{doc_id % 2}") for doc_id, text in enumerate(texts)
    ]
    rows += [
        (300, "too short"),
        (301, " | ".join(f"item{i}" for i in range(80))),
        (302, texts[0].lower()),
    ]
    rows += [
        (303, f"{generate_prose(rng, 90)}\n{passage}"),
        (304, f"{texts[1][::-1]}\n{passage}"),
        (305, passage),
    ]
    docs, stage_outputs = documents(spark, rows), []
    for _, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, ""))
        stage_outputs.append(docs.collect())
    filtered_ids, deduped_ids, passage_deduped_ids, mixed_ids, encoded_ids = (
        sorted(row.doc_id for row in output) for output in stage_outputs
    )
    assert filtered_ids == [*range(200), 302, 303, 304, 305]
    assert deduped_ids == [*range(200), 303, 304, 305]
    assert passage_deduped_ids == [*range(200), 303, 304]
    (trimmed_row,) = [row for row in stage_outputs[2] if row.doc_id == 304]
    assert (trimmed_row.text, trimmed_row.n_chars) == (
        f"{texts[1][::-1]}\n",
        len(texts[1]) + 1,
    )
    assert (
        mixed_ids.count(0) == 2
        and set(mixed_ids) <= set(passage_deduped_ids)
        and encoded_ids == mixed_ids
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    documents(spark, [(doc_id, "text") for doc_id in range(10)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    applied_conditions = []

    def run_pipeline(**conditions: str) -> None:
        def apply_filter(condition, spark, docs, data_dir):
            applied_conditions.append(condition)
            return docs.filter(condition)

        stages = [
            (name, partial(apply_filter, condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main(
            ["--data", str(tmp_path), "--output", str(tmp_path / "output")]
        )

    failing_condition = "assert_true(doc_id < 8, 'stopped while writing') IS NULL"
    with pytest.raises(Exception, match="stopped while writing"):
        run_pipeline(even="doc_id % 2 = 0", small=failing_condition)
    run_pipeline(even="doc_id % 2 = 0", small="doc_id < 5")

    assert applied_conditions == ["doc_id % 2 = 0", failing_condition, "doc_id < 5"]
    names, counts, paths = zip(
        *[line.split("\t") for line in capsys.readouterr().out.splitlines()]
    )
    assert (names, counts) == (("even", "small"), ("5", "3"))
    assert sorted(row.doc_id for row in spark.read.parquet(paths[-1]).collect()) == [
        0,
        2,
        4,
    ]


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, name, apply):
    rows = [(*row, None, None) for row in [*edge_case_rows(10), (0, long_text())]]
    docs = documents(spark, rows).withColumns(
        {column: F.lit("mine") for column in CONFLICTING_COLUMNS}
    )
    result_df = apply(spark, docs, "")
    actual = result_df.collect()
    output_ids = Counter(row.doc_id for row in actual)
    input_ids = Counter(row[0] for row in rows)
    if name == "source_mixing":
        assert input_ids <= output_ids <= input_ids + input_ids
    else:
        assert output_ids == input_ids - Counter(DROPPED_EDGE_CASE_IDS.get(name, []))
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == docs.dtypes and {
            value for row in actual for value in row[5:]
        } == {"mine"}


@pytest.mark.parametrize("rows", [0, 2], ids=["empty", "all_null"])
def test_all_queries_handle_empty_and_all_null_tables(spark, tmp_path, rows):
    for name, schema in TABLE_SCHEMAS.items():
        table(spark, schema, [()] * rows).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    functions = [corpus_pipeline.run] + [
        function
        for _, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__
        and function is not queries.read_table
        if "data_dir" in inspect.signature(function).parameters
    ]
    futures = run_concurrently(
        lambda function: len(function(spark, str(tmp_path)).collect()), functions
    )
    filtering_queries = (corpus_pipeline.run, queries.nearest_vectors)
    assert {f: future.result() for f, future in futures.items()} == {
        f: 0 if f in filtering_queries else rows for f in functions
    }
    assert len(functions) == 12
