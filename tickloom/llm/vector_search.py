"""Exact top-k search by integer inner product over a table of M-tree pages.

Each vector is assigned to the cell of its nearest routing object. Cells are split into shards of bounded size, with one
tree per shard. A query first searches one shard of its most promising cell, then only the shards whose covering radius
allows a better score. Pruning skips most shards for clustered vectors, but almost none for uniformly distributed ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import mtree
from tickloom.llm.arrays import flatten_list_column, to_list_array
from tickloom.llm.batches import (
    MAX_TASKS,
    Columns,
    map_cogroups,
    map_shards,
    with_batch_columns,
)
from tickloom.llm.tables import BROADCAST_BYTES, StagingArea, bounded_sample, stage
from tickloom.llm.vector_cells import Cells, choose_routers, find_nearest_routers

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 16_384
MOST_CELLS = 4_096

_SAMPLES_PER_CELL = 64
_QUERIES_AT_ONCE = 2_048
_LARGEST_COMPONENT = 1e150
# Gives batches of 512 rows, which keeps the score matrix against all routing objects small.
_ROUTING_BYTES = 2**15

_PAGES = (
    "shard int, page int, sphere double, leaf boolean, targets array<long>, vectors array<double>, "
    "radii array<double>, parent_distances array<double>"
)
_QUERY = ["query_id", "query_hash"]
_MATCHES = "query_id long, query_hash long, vec_id long, score long"


@dataclass(frozen=True)
class VectorIndex:
    """A reusable index: the M-tree pages of all shards and their routing cells (None if the index is empty)."""

    pages: DataFrame
    cells: Cells | None


def quantise(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return (vec_id, vector), quantising each component x of `embedding` to floor(scale * x), stored exactly as a double.

    Rows are dropped only if their id or vector is null, or if they contain a null or non-finite component.
    """

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * float(scale)
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    valid = embeddings.filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
    )
    return valid.select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", quantise_component).alias("vector"),
    )


def build_index(
    vectors: DataFrame,
    shard_vectors: int = SHARD_VECTORS,
    sample_bytes: int = BROADCAST_BYTES,
) -> VectorIndex:
    """Index every row of (vec_id, vector). Shorter vectors are padded with zeros.

    Routing objects are chosen from a sample of at most `sample_bytes`, which affects pruning but not search results.
    Within a cell, rows are sharded by a hash of their position in a staged copy, so duplicates do not cause skew.
    """
    with StagingArea() as staging:
        salt = F.xxhash64(F.monotonically_increasing_id()).alias("draw")
        salted = staging.stage(
            vectors.select("vec_id", F.col("vector").cast("array<double>"), salt)
        )
        n_rows, dimensions = salted.agg(
            F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
        ).first()
        if not n_rows:
            return VectorIndex(vectors.sparkSession.createDataFrame([], _PAGES), None)
        n_cells = min(2 * math.ceil(n_rows / shard_vectors) - 1, MOST_CELLS)
        sample = bounded_sample(
            salted,
            max(min(_SAMPLES_PER_CELL * n_cells, sample_bytes // (8 * dimensions)), 16),
        )
        routers = choose_routers(
            _to_matrix(sample.toArrow()["vector"], dimensions), n_cells
        )
        sharded, cells = _placed(salted, routers, shard_vectors, staging)

        def build_tree(shard: pa.Table) -> Columns:
            pages, sphere = mtree.build(
                shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dimensions)
            )
            fields = dict(zip(mtree.Page._fields, zip(*pages))) | {
                "vectors": [page.vectors.ravel() for page in pages]
            }
            shared = {"shard": shard["shard"][0].as_py(), "sphere": sphere}
            return (
                fields
                | {"page": range(len(pages))}
                | {name: [value] * len(pages) for name, value in shared.items()}
            )

        return VectorIndex(
            stage(map_shards(sharded, build_tree, _PAGES, int(cells.shards.sum()))),
            cells,
        )


def search_top_k(
    index: VectorIndex, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the top `k` indexed rows by inner product per query (vec_id, vector).

    Rows with the query's own id are excluded, and ties are broken by the smaller vec_id. If there are fewer than `k`
    candidates, all are returned; if either table is empty, so is the result. Duplicate candidates are ranked
    separately. Identical queries are deduplicated, while different vectors with the same id each get their own ranking.
    The search fails if a score in the result overflows a long. Each task holds one shard and at most about
    `block_queries` queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rank_window = Window.partitionBy(*_QUERY).orderBy(F.desc("score"), "vec_id")
    with StagingArea() as staging:
        matches = queries.sparkSession.createDataFrame([], _MATCHES)
        if index.cells:
            primary_routes = staging.stage(_assign_primary_shards(queries, index.cells))
            matches = staging.stage(_search(index, primary_routes, k, block_queries))
            secondary_routes = staging.stage(
                _assign_secondary_shards(primary_routes, matches, index.cells, k)
            )
            matches = matches.union(_search(index, secondary_routes, k, block_queries))
        ranked = matches.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
        in_range = F.col("score").between(1 - mtree.MAX_SCORE, mtree.MAX_SCORE - 1)
        score = (
            F.when(in_range, F.col("score"))
            .otherwise(F.raise_error("a score does not fit a long"))
            .alias("score")
        )
        return stage(ranked.select("query_id", "rank", "vec_id", score))


def _placed(
    salted: DataFrame, routers: np.ndarray, shard_vectors: int, staging: StagingArea
) -> tuple[DataFrame, Cells]:
    """Assign each row a `shard`, and return the rows along with the non-empty cells."""

    def assign_cells(batch: pa.RecordBatch) -> Columns:
        points = _to_matrix(batch["vector"], routers.shape[1])
        cell = find_nearest_routers(points, routers)
        distance, norm = (
            np.linalg.norm(matrix, axis=1)
            for matrix in (points - routers[cell], points)
        )
        return {"cell": cell, "distance": distance, "length": norm}

    schema = "cell int, distance double, length double"
    with_cells = staging.stage(
        with_batch_columns(salted, assign_cells, {"vector": F.col("vector")}, schema)
    )
    stats = (
        with_cells.groupBy("cell")
        .agg(F.max("distance"), F.max("length"), F.count("*"))
        .toArrow()
        .sort_by("cell")
    )
    cell_ids, radii, max_norms, sizes = (column.to_numpy() for column in stats.columns)
    cells = Cells(routers[cell_ids], radii, max_norms, -(-sizes // shard_vectors))

    def assign_shards(batch: pa.RecordBatch) -> Columns:
        return {
            "shard": cells.shard_in(
                np.searchsorted(cell_ids, batch["cell"].to_numpy()),
                batch["draw"].to_numpy(),
            )
        }

    return (
        with_batch_columns(
            with_cells,
            assign_shards,
            {name: F.col(name) for name in ("cell", "draw")},
            "shard int",
        ),
        cells,
    )


def _assign_primary_shards(queries: DataFrame, cells: Cells) -> DataFrame:
    """Deduplicate the queries and set `shards` to the single shard that each one searches first."""

    def route(batch: pa.RecordBatch) -> Columns:
        shard_ids = cells.home_shards(
            _to_matrix(batch["vector"], cells.routers.shape[1]),
            batch["draw"].to_numpy(),
        )
        return {"shards": to_list_array(np.arange(len(batch) + 1), shard_ids)}

    distinct = queries.select(
        F.col("vec_id").alias("query_id"), F.col("vector").cast("array<double>")
    ).distinct()
    keyed = distinct.withColumns(
        {"query_hash": F.xxhash64("vector"), "floor": F.lit(mtree.MIN_SCORE)}
    )
    inputs = {"vector": F.col("vector"), "draw": F.xxhash64(*_QUERY)}
    return with_batch_columns(keyed, route, inputs, "shards array<int>", _ROUTING_BYTES)


def _assign_secondary_shards(
    primary_routes: DataFrame, matches: DataFrame, cells: Cells, k: int
) -> DataFrame:
    """Set each query's `floor` to its `k`-th best score so far, and `shards` to the other shards that could reach it."""

    def route(batch: pa.RecordBatch) -> Columns:
        queries = _to_matrix(batch["vector"], cells.routers.shape[1])
        return {
            "reached": to_list_array(
                *cells.shards_reaching(
                    queries, mtree.to_lower_bounds(batch["floor"].to_numpy())
                )
            )
        }

    kth_scores = matches.groupBy(*_QUERY).agg(
        F.when(F.count("*") == k, F.min("score")).alias("last")
    )
    bounded = primary_routes.join(kth_scores, _QUERY, "left").withColumn(
        "floor", F.coalesce("last", "floor")
    )
    inputs = {name: F.col(name) for name in ("vector", "floor")}
    routed = with_batch_columns(
        bounded, route, inputs, "reached array<int>", _ROUTING_BYTES
    )
    return routed.withColumn("shards", F.array_except("reached", "shards")).select(
        primary_routes.columns
    )


def _search(
    index: VectorIndex, routed: DataFrame, k: int, block_queries: int
) -> DataFrame:
    """Return the top matches in each of a query's `shards`. A shard's pages are replicated per block of its queries."""
    dimensions = index.cells.routers.shape[1]

    def search_block(pages: pa.Table, block: pa.Table) -> Columns:
        tree = _deserialise_tree(pages, dimensions)
        results = [np.empty((4, 0), np.int64)]
        for batch in block.combine_chunks().to_batches(_QUERIES_AT_ONCE):
            ids, hashes, min_scores = (
                batch[name].to_numpy() for name in (*_QUERY, "floor")
            )
            query_idx, *matches = mtree.BestFirstSearch(
                tree, ids, _to_matrix(batch["vector"], dimensions), k, min_scores
            ).run()
            results.append(np.array([ids[query_idx], hashes[query_idx], *matches]))
        return dict(zip([*_QUERY, "vec_id", "score"], np.hstack(results)))

    probes = routed.withColumn("shard", F.explode("shards")).drop("shards")
    block_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / block_queries).alias("blocks")
    )
    n_partitions = min(
        4 * (block_counts.agg(F.sum("blocks")).first()[0] or 1), MAX_TASKS
    )
    first_block = F.shiftleft(F.col("shard").cast("long"), 32)
    all_blocks = F.explode(F.sequence(first_block, first_block + F.col("blocks") - 1))
    query_block = first_block + F.pmod(F.xxhash64("shard", *_QUERY), F.col("blocks"))
    pages, queries = (
        df.join(block_counts, "shard")
        .withColumn("block", block)
        .drop("blocks", "shard")
        .repartition(n_partitions, "block")
        for df, block in ((index.pages, all_blocks), (probes, query_block))
    )
    return map_cogroups(pages, queries, "block", search_block, _MATCHES)


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating them to `dimensions` columns.

    Truncating a query is safe because its extra components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flatten_list_column(vectors)
    if np.abs(matrix).max(initial=0) > _LARGEST_COMPONENT:
        raise OverflowError("a vector is too long for its square to be a double")
    return matrix[:, :dimensions]


def _deserialise_tree(rows: pa.Table, dimensions: int) -> mtree.Tree:
    rows = rows.sort_by("page")
    arrays = [
        [value.values.to_numpy() for value in rows[name]]
        for name in mtree.Page._fields[1:]
    ]
    pages = [
        mtree.Page(leaf, targets, vectors.reshape(len(targets), dimensions), *distances)
        for leaf, targets, vectors, *distances in zip(rows["leaf"].to_pylist(), *arrays)
    ]
    return mtree.Tree(pages, rows["sphere"][0].as_py())
