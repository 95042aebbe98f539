"""Mix sources to target weights by upsampling or downsampling their documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import temp_column_name
from tickloom.llm.tables import stage, uniform, join_lookup
from tickloom.llm.words import text_or_empty, word_count

# Adds a `weight` column to a DataFrame of (source, source_size).
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. A None key matches the null source, and unlisted sources get `default`."""
    weight = F.lit(float(default))
    for name, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(name), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cycling_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights from `cycle` round-robin to the sources in code-point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        # Sources can be high-cardinality (e.g. web hosts), so rank within range partitions and add partition offsets.
        order = F.col("source").asc_nulls_last()
        partitioned = stage(
            sources.repartitionByRange(order).withColumn(
                "range", F.spark_partition_id()
            )
        )
        sizes = dict(partitioned.groupBy("range").count().collect())
        offsets = list(
            accumulate(
                (sizes.get(index, 0) for index in range(max(sizes, default=0))),
                initial=0,
            )
        )
        rank = (
            F.get(F.lit(offsets), "range")
            + F.row_number().over(Window.partitionBy("range").orderBy(order))
            - 1
        )
        weight = F.get(
            F.lit([float(value) for value in cycle]), (rank % len(cycle)).cast("int")
        )
        return partitioned.withColumn("weight", weight).drop("range")

    return add_weights


def compute_source_targets(
    docs: DataFrame, weights: WeightFunction, volume: float, max_repeats: float
) -> DataFrame:
    """Return (source, source_size, weight, target) with each source's current and target word counts.

    A budget of `volume` times the total word count is allocated by weight. Each target is capped at `max_repeats` times
    its source's size; the excess is redistributed to uncapped sources, or dropped once all are capped. Sources with a
    non-positive weight get a target of 0.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(word_count(text_or_empty("text"))).alias("source_size")
    )
    sources = stage(
        weights(stage(sizes)).withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = F.col("weight")
    cap = float(max_repeats) * F.col("source_size")

    # Water-filling: `level` is words per unit of weight. It only increases, and converges once no new source is capped.
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        allocated, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - (allocated or 0.0)) / uncapped_weight) <= level
        ):
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    volume: float,
    max_repeats: float,
    seed: int = 0,
) -> DataFrame:
    """Return `docs` with size, source_size, target and copies (how many times the document appears in the mix).

    A source's sampling rate is its target divided by its size. Each document gets floor(rate) copies, plus one more
    with probability equal to the fractional part. The draw is a hash of `seed`, doc_id and text, so the result is
    deterministic under any partitioning. Duplicate rows all count towards their source's size and get the same number
    of copies. A null source is treated as a separate source, a null text has size 0, and a source with no words gets no
    copies. Empty input returns no rows. Long texts are only word-counted, which takes about 100 bytes of heap per word.
    """
    targets = compute_source_targets(docs, weights, volume, max_repeats).drop("weight")
    rand_col = temp_column_name()
    sized = docs.withColumns(
        {
            "size": word_count(text_or_empty("text")),
            rand_col: uniform(F.lit(seed), "doc_id", "text"),
        }
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    copies = F.floor(rate) + (F.col(rand_col) < rate - F.floor(rate)).cast("long")
    return (
        join_lookup(sized, targets, "source")
        .withColumn("copies", copies)
        .drop(rand_col)
    )


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    volume: float,
    max_repeats: float,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated the number of times computed by `plan_mix`."""
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    plan = plan_mix(packed, weights, volume, max_repeats, seed)
    return plan.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))
