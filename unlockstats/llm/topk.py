"""Exact top-k search by inner product with a uniform threshold in three phases.

A score is the sum of partial scores over ``LISTS`` slices of the dimensions.
First, every block of candidates names its best entries of each list; their
whole scores give each query a safe cutoff: its k-th best so far.  A candidate
that reaches the cutoff has at least one partial score of the cutoff divided by
the number of lists, so the second phase collects only entries beyond that
threshold, and the third resolves their remaining scores exactly.

Queries and candidates meet in a grid of blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unlockstats.llm.vectors import matrix

LISTS = 4
QUERIES, CANDIDATES = 512, 4096  # vectors in a block

_FOUND = "query_id bigint, vec_id bigint, score bigint"


def _cell(k: int, resolve: bool) -> Callable[[pa.Table], pa.Table]:
    """Work on one block of queries and one of candidates: the first phase, or the other two."""

    def work(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        queries, vectors = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        all_vectors = matrix(table["vector"]).astype(np.float64)
        left, right = all_vectors[asks], all_vectors[~asks]
        parts = [a @ b.T for a, b in zip(np.array_split(left, LISTS, axis=1), np.array_split(right, LISTS, axis=1))]
        own = query_ids[:, None] == ids
        cutoffs = queries["cutoff"].fill_null(-(2**62)).to_numpy().astype(float)
        found = np.zeros(own.shape, bool)
        for part in parts:
            if resolve:
                found |= part >= cutoffs[:, None] / LISTS
            elif len(ids) <= k:
                found[:] = True
            else:
                part = np.where(own, -np.inf, part)
                np.put_along_axis(found, np.argpartition(-part, k - 1, axis=1)[:, :k], True, axis=1)
        found &= ~own
        rows: list[np.ndarray] = []
        for q in range(len(query_ids)):
            near = np.flatnonzero(found[q])
            scores = sum(part[q, near] for part in parts) if len(near) else np.zeros(0)
            best = np.lexsort((ids[near], -scores))[:k]
            best = best[scores[best] >= cutoffs[q]]
            rows.append(np.column_stack([np.full(len(best), query_ids[q]), ids[near[best]], scores[best].astype(np.int64)]))
        flat = np.concatenate(rows) if rows else np.zeros((0, 3), np.int64)
        return pa.table([pa.array(c.astype(np.int64)) for c in flat.T], names=["query_id", "vec_id", "score"])

    return work


def _meet(queries: DataFrame, vectors: DataFrame, sizes: tuple[int, int], k: int, resolve: bool) -> DataFrame:
    """Let every block of queries meet every block of candidates once."""
    rows, columns = (max(1, -(-n // most)) for n, most in zip(sizes, (QUERIES, CANDIDATES)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = queries.select("vec_id", "vector", "cutoff", F.lit(True).alias("asks"), block(rows).alias("row"), every(columns).alias("column"))
    asked = vectors.select("vec_id", "vector", F.lit(None).cast("bigint").alias("cutoff"), F.lit(False).alias("asks"),
                           every(rows).alias("row"), block(columns).alias("column"))
    return asking.union(asked.select(asking.columns)).groupBy("row", "column").applyInArrow(_cell(k, resolve), _FOUND)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and ``vector`` (whole numbers, whose inner
    products stay below 2**53); a query's own id is no candidate.  Ties go to
    the smaller id.  Shorter vectors count as filled up with zeros; rows with
    null vectors take no part.  Fewer than ``k`` rows are returned only where
    there are fewer candidates, and none for empty tables.  Ids must be unique.
    """
    vectors, queries = (t.select("vec_id", "vector").where("vector IS NOT NULL AND vec_id IS NOT NULL") for t in (vectors, queries))
    sizes = queries.count(), vectors.count()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = lambda found: found.withColumn("rank", F.row_number().over(order))

    first = _meet(queries.withColumn("cutoff", F.lit(None).cast("bigint")), vectors, sizes, k, resolve=False)
    cutoffs = best(first).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    found = _meet(queries.join(cutoffs, "vec_id", "left"), vectors, sizes, k, resolve=True)
    return best(found).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
