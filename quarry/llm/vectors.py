"""Exact top-k search by inner product over integer vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of the two sides of one search cell, and vector components read at a time.
QUERY_ROWS, VECTOR_ROWS, BLOCK = 2048, 8192, 16


def quantized(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); vectors that are null or hold a null or non-finite component are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    values = F.col("embedding").cast("array<double>")
    return vectors.where(F.col("vec_id").isNotNull() & F.forall(values, finite)).select(
        F.col("vec_id").cast("long"), F.transform(values, lambda x: F.floor(x * scale)).cast("array<double>").alias("vector"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as a matrix; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (query, vector rows, scores) with all rows that can be among the k best of each query.

    The vectors are stored by component.  Partial scores grow by a block of components at
    a time.  What the rest can still add is at most the product of the lengths of both
    rests; vectors that cannot reach the k-th best known score any more are dropped, and
    the others moved together, before the next block is read.
    """
    planes = np.ascontiguousarray(vectors.T)
    starts = range(0, len(planes), BLOCK)
    rest = lambda rows: [np.sqrt((rows[start + BLOCK :] ** 2).sum(axis=0)) for start in starts]
    vector_rest, query_rest = rest(planes), rest(queries.T)
    everyone = np.arange(len(ids))
    for i, query in enumerate(queries):
        alive = everyone[ids != query_ids[i]]
        score = np.zeros(len(alive))
        for n, start in enumerate(starts):
            block = planes[start : start + BLOCK]
            score = score + query[start : start + BLOCK] @ (block if len(alive) == len(ids) else block[:, alive])
            if len(alive) > k:
                best = alive[np.argpartition(-score, k - 1)[:k]]
                floor = (vectors[best] @ query).min()
                keep = score + query_rest[n][i] * vector_rest[n][alive] + 1 >= floor
                alive, score = alive[keep], score[keep]
        yield i, alive, score


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query, ties to the smaller vec_id.

    Both inputs have vec_id and vector (whole numbers; inner products below 2 ** 53).  A
    query is not compared with rows of its own vec_id.  Equal rows count once.  Missing
    components of shorter vectors are 0.  With fewer than k candidates all are returned,
    with no candidates none.

    Both sides are dealt into groups of bounded size, and each pair of groups is searched
    by one task, so every query meets all vectors and no task or broadcast holds a side.
    """
    vectors, queries = vectors.distinct(), queries.distinct()
    query_groups = max(1, -(-queries.count() // QUERY_ROWS))
    vector_groups = max(1, -(-vectors.count() // VECTOR_ROWS))
    group = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select(group(query_groups).alias("x"), every(vector_groups).alias("y"), F.lit(True).alias("query"), "vec_id", "vector")
    right = vectors.select(every(query_groups).alias("x"), group(vector_groups).alias("y"), F.lit(False).alias("query"), "vec_id", "vector")

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        width = int(table["vector"].combine_chunks().value_lengths().to_numpy().max(initial=0))
        asks = table["query"].to_numpy()
        ids, rows = table["vec_id"].to_numpy(), matrix(table["vector"].combine_chunks(), width)
        order = np.flatnonzero(~asks)[np.argsort(ids[~asks])]
        found = []
        for i, near, score in search(rows[asks], ids[asks], rows[order], ids[order], k):
            best = np.argsort(-score, kind="stable")[:k]  # rows are in order of vec_id
            found.append((np.full(len(best), ids[asks][i]), ids[order][near[best]], score[best].astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    cells = left.unionAll(right).groupBy("x", "y").applyInArrow(run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return cells.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
