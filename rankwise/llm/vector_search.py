"""Exact top-k search of query vectors against all vectors of a table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.llm.cover_tree import search

#: Vectors and queries that one task compares.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 4_000


def whole_steps(vector: str, steps: int = 256) -> Column:
    """Each component times ``steps``, rounded down; null if any component is null or not finite."""
    exact = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(exact, lambda x: F.floor(x * steps).cast("double")))


def _distinct(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """One row for each id, and of equal vectors only those with the ``most`` smallest ids."""
    ids, once = np.unique(ids, return_index=True)
    vectors = vectors[once]
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(same.ravel(), kind="stable")
    ranked = same.ravel()[order]
    place = np.arange(len(order)) - np.searchsorted(ranked, ranked)
    keep = np.sort(order[place < most])
    return ids[keep], vectors[keep]


def _search(table: pa.Table, k: int) -> pa.Table:
    out: list[list] = [[], [], []]
    sizes = np.diff(table.column("vector").combine_chunks().offsets.to_numpy())
    for size in np.unique(sizes):
        part = table.take(np.flatnonzero(sizes == size))
        vectors = part.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
        ids, asks = part.column("vec_id").to_numpy(), part.column("asks").to_numpy(zero_copy_only=False)
        query_ids, once = np.unique(ids[asks], return_index=True)
        best = search(vectors[asks][once], query_ids, *reversed(_distinct(ids[~asks], vectors[~asks], k + 1)), k) \
            if size else None
        if best is not None:
            hit = np.isfinite(best.scores)
            for column, values in zip(out, (np.repeat(query_ids, hit.sum(axis=1)), best.found[hit],
                                            best.scores[hit].astype(np.int64))):
                column.append(values)
    return pa.table([np.concatenate([np.zeros(0, np.int64), *c]) for c in out], ["query_id", "vec_id", "score"])


def top_products(rows: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: query_id, rank, vec_id, score.

    ``rows`` needs vec_id (long) and vector (array of whole numbers as doubles); the
    queries are the rows for which ``is_query`` holds. Every query meets every other row:
    queries and vectors are dealt to blocks of bounded size, each pair of blocks is
    searched by two cover trees, and the blocks' best rows are ranked. Equal scores rank
    by vec_id. Rows without vec_id or vector take no part, vectors meet only those of the
    same length, a row that repeats a vec_id counts once, and a query that meets no other
    row has no result.
    """
    rows = rows.where("vec_id is not null and vector is not null")
    sizes = rows.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, asked = (max(1, -(-n // most)) for n, most in zip(sizes, (BLOCK_VECTORS, BLOCK_QUERIES)))
    own = F.xxhash64("vec_id")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    points = rows.select("vec_id", "vector", F.lit(False).alias("asks"),
                         F.pmod(own, F.lit(blocks)).cast("int").alias("block"), every(asked).alias("query_block"))
    queries = rows.where(is_query).select("vec_id", "vector", F.lit(True).alias("asks"), every(blocks).alias("block"),
                                          F.pmod(own, F.lit(asked)).cast("int").alias("query_block"))
    def search_blocks(table: pa.Table) -> pa.Table:
        return _search(table, k)

    found = points.union(queries).groupBy("block", "query_block").applyInArrow(
        search_blocks, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
