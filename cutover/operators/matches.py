"""The nearest vectors of another table for every vector of one, in one batch."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 50_000  # vectors a task holds of each table
SCORES_AT_ONCE = 4_000_000


def comparable(vectors: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """``(id, vector)`` of the rows whose vector has a direction: no NULL or non-finite entry, not all zeros.

    Of rows that share an id the one with the least vector counts.
    """
    entries = F.col(vec_col).cast("array<double>")
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN is greater than any number
    usable = F.forall(entries, finite) & F.exists(entries, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), entries.alias("vector")).filter(F.col("id").isNotNull() & usable)
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _matrix(rows: pa.Table) -> np.ndarray:
    """The vectors as rows of length one."""
    flat = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    matrix = flat.reshape(rows.num_rows, -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # keeps squares of very small or large entries in range
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def nearest_in_other(
    queries: DataFrame, others: DataFrame, k: int = 10, id_col: str = "vec_id", vec_col: str = "embedding", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``(query_id, other_id, similarity)``: the ``k`` rows of ``others`` with the greatest cosine similarity to each query.

    Exact: both tables are dealt into blocks of about ``block_rows``, and each pair of blocks is one matrix product
    in a task of its own, which gives at most ``k`` matches a query. Work therefore grows with the product of both
    sizes, memory doesn't. Vectors are only compared with those of their own length; a query with fewer than ``k`` of them gets
    all. Which of several equally similar rows takes the last place is open.
    """
    left, right = comparable(queries, id_col, vec_col), comparable(others, id_col, vec_col)
    deals = [max(1, math.ceil(table.select(id_col).count() / block_rows)) for table in (queries, others)]
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = left.select("id", "vector", F.size("vector").alias("length"), block(deals[0]).alias("mine"), every(deals[1]).alias("theirs"))
    right = right.select("id", "vector", F.size("vector").alias("length"), every(deals[0]).alias("mine"), block(deals[1]).alias("theirs"))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            ids, other_ids = left.column("id").to_numpy(), right.column("id").to_numpy()
            vectors, other_vectors = _matrix(left), _matrix(right).T
            kept, step = min(k, len(other_ids)), max(1, SCORES_AT_ONCE // len(other_ids))
            for start in range(0, len(ids), step):
                scores = vectors[start : start + step] @ other_vectors
                at = np.argpartition(scores, len(other_ids) - kept, axis=1)[:, len(other_ids) - kept :]
                found.append((np.repeat(ids[start : start + step], kept), other_ids[at].ravel(), np.take_along_axis(scores, at, 1).ravel()))
        return pa.table(dict(zip(("query_id", "other_id", "similarity"), map(np.concatenate, zip(*found)))))

    keys = ["length", "mine", "theirs"]
    matches = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(best, "query_id long, other_id long, similarity double")
    order = Window.partitionBy("query_id").orderBy(F.desc("similarity"), "other_id")
    return matches.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= k).drop("_place")
