from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from tickloom.llm.batches import map_shards


def test_shards_in_same_task_are_processed_as_separate_complete_tables(spark, capsys):
    def summarize_shard(shard: pa.Table) -> dict[str, list]:
        return {"shards": [shard["shard"].unique().to_pylist()], "rows": [len(shard)]}

    df = spark.range(0, 400, numPartitions=3).withColumn(
        "shard", (F.col("id") % 40).cast("int")
    )
    summary_df = map_shards(
        df, summarize_shard, "shards array<int>, rows int", shards=40, most_tasks=10
    )
    summary_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1

    actual = summary_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(map(tuple, actual)) == [
        ([shard], 10, shard % 10) for shard in range(40)
    ]
