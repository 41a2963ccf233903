"""Clusters around centroids, found from compressed vectors.

Every vector is kept twice: in full in a file of fixed-width rows, and as a few
bits for each dimension that name the cell in which its value lies.  For a block
of vectors, a table for each centroid holds the least and the greatest squared
distance to every cell.  Looking up a vector's cells and adding gives an interval
for its distance to each centroid.  Where one interval lies below all others the
nearest centroid is known.  Full vectors are fetched only where intervals overlap,
and where a vector changes its cluster, whose sum then changes with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unlockstats.llm.files import stored
from unlockstats.llm.vectors import matrix
from unlockstats.session import new_run_dir

BITS = 6  # of a cell's number
GAP = 64  # rows that may lie unused between two fetched ones before they are read apart

_BLOCK = "path string, start bigint, ids binary, cells binary, edges binary, cluster binary"
_ROUND = _BLOCK + ", change array<bigint>, fetched bigint"


def to_cells(values: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Each value's cell among equal parts of its column's range, and where the cells begin, ending with the range's end."""
    count = 1 << bits
    least = values.min(axis=0)
    edges = least - (-np.arange(count + 1)[:, None] * (values.max(axis=0) - least + 1) // count)
    cells = np.empty(values.shape, np.uint8)
    for d in range(values.shape[1]):
        cells[:, d] = np.searchsorted(edges[:, d], values[:, d], side="right") - 1
    return cells, edges


def intervals(cells: np.ndarray, edges: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance of each vector (row) to each centroid (column)."""
    low, high = edges[:-1], np.maximum(edges[1:] - 1, edges[:-1])  # whole numbers: a cell ends before the next one begins
    below, above = low[:, None] - centroids, centroids - high[:, None]  # cell, centroid, dimension
    least = np.maximum(np.maximum(below, above), 0) ** 2
    greatest = np.maximum(np.abs(below), np.abs(above)) ** 2
    bounds = np.zeros((2, len(cells), len(centroids)), np.int64)
    for d in range(cells.shape[1]):
        bounds[0] += least[cells[:, d], :, d]
        bounds[1] += greatest[cells[:, d], :, d]
    return bounds[0], bounds[1]


def _fetch(path: str, start: int, rows: np.ndarray, width: int) -> np.ndarray:
    """Full vectors of some rows (in ascending order) of a block, read in runs."""
    out, step = np.empty((len(rows), width), np.int64), 8 * width
    if len(rows):
        store, inner = fs.FileSystem.from_uri(path)
        with store.open_input_file(inner) as file:
            for run in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(rows) > GAP) + 1):
                first, last = int(rows[run[0]]), int(rows[run[-1]])
                data = np.frombuffer(file.read_at((last - first + 1) * step, start + first * step), "<i8").reshape(-1, width)
                out[run] = data[rows[run] - first]
    return out


def _store(folder: str, width: int):
    """Write a task's vectors to one file and yield a row for each block of them."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, start, out = f"{folder}/{uuid.uuid4().hex}", 0, None
        try:
            for batch in batches:
                if not batch.num_rows:
                    continue
                if out is None:
                    store, inner = fs.FileSystem.from_uri(path)
                    store.create_dir(inner.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(inner)
                values = matrix(batch.column("vector"), width).astype("<i8")
                cells, edges = to_cells(values)
                data = values.tobytes()
                out.write(data)
                bits = np.unpackbits(cells[:, :, None], axis=2)[:, :, 8 - BITS:]
                row = {"path": path, "start": start, "ids": batch.column("vec_id").to_numpy().astype("<i8").tobytes(),
                       "cells": np.packbits(bits).tobytes(), "edges": edges.tobytes(), "cluster": np.full(len(values), -1, "<i4").tobytes()}
                start += len(data)
                yield pa.RecordBatch.from_pylist([row])
        finally:
            if out is not None:
                out.close()

    return write


def _visit(row: dict, centroids: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroids of a block's vectors, the rows fetched for that, and their full vectors."""
    width = centroids.shape[1]
    before = np.frombuffer(row["cluster"], "<i4")
    bits = np.unpackbits(np.frombuffer(row["cells"], np.uint8))[: len(before) * width * BITS].reshape(len(before), width, BITS)
    cells = np.packbits(np.pad(bits, ((0, 0), (0, 0), (8 - BITS, 0))), axis=2)[:, :, 0]
    least, greatest = intervals(cells, np.frombuffer(row["edges"], "<i8").reshape(-1, width), centroids)
    possible = least <= greatest.min(axis=1, keepdims=True)
    cluster = possible.argmax(axis=1).astype(np.int32)
    open_rows = possible.sum(axis=1) > 1
    rows = np.flatnonzero(open_rows | (cluster != before) | last)
    vectors = _fetch(row["path"], row["start"], rows, width)
    for k in range(0, len(rows), 1024):
        part = slice(k, k + 1024)
        distances = ((vectors[part, None] - centroids) ** 2).sum(axis=2)
        cluster[rows[part]] = np.where(possible[rows[part]], distances, np.iinfo(np.int64).max).argmin(axis=1)
    return cluster, rows, vectors


def _round(centroids: np.ndarray):
    """Assign every vector, and add up what its cluster's count and sum gain and lose."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            cluster, rows, vectors = _visit(row, centroids, last=False)
            before, change = np.frombuffer(row["cluster"], "<i4")[rows], np.zeros((len(centroids), 1 + centroids.shape[1]), np.int64)
            counted = np.column_stack([np.ones(len(rows), np.int64), vectors])
            moved = cluster[rows] != before
            for k in range(len(centroids)):
                change[k] = counted[moved & (cluster[rows] == k)].sum(axis=0) - counted[moved & (before == k)].sum(axis=0)
            yield pa.RecordBatch.from_pylist([row | {"cluster": cluster.tobytes(), "change": change.ravel().tolist(), "fetched": len(rows)}])

    return work


def _distances(centroids: np.ndarray):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            cluster, _, vectors = _visit(row, centroids, last=True)
            yield pa.record_batch({"vec_id": np.frombuffer(row["ids"], "<i8"), "cluster": cluster,
                                   "distance": ((vectors - centroids[cluster]) ** 2).sum(axis=1)})

    return work


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Refine ``centroids`` over some rounds; each vector's final ``cluster`` and squared ``distance``, and the final centroids.

    ``vectors`` holds ``vec_id`` and ``vector``, as many whole numbers as a centroid
    has; other columns are ignored, and so are rows with a null id or vector.  Squared
    distances must fit 64 bits.  Each round assigns every vector to the nearest
    centroid, the first of equals, and moves centroids with vectors to the floor of
    their mean.  Without vectors or centroids no rows are returned.
    """
    spark, centroids = vectors.sparkSession, np.array(centroids, np.int64)
    vectors = vectors.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL")
    if not len(centroids):
        return vectors.limit(0).selectExpr("vec_id", "0 AS cluster", "0L AS distance"), centroids
    folder = new_run_dir(spark, "full-vectors")
    blocks = stored(vectors.mapInArrow(_store(folder, centroids.shape[1]), _BLOCK), "vector-cells")
    totals = np.zeros((len(centroids), 1 + centroids.shape[1]), np.int64)
    for _ in range(rounds):
        found = stored(blocks.mapInArrow(_round(centroids), _ROUND), "vector-cells")
        for place, change in found.select(F.posexplode("change").alias("place", "change")).groupBy("place").agg(F.sum("change")).collect():
            totals.flat[place] += change
        full = totals[:, 0] > 0
        centroids[full] = totals[full, 1:] // totals[full, :1]
        blocks = found.drop("change", "fetched")
    return stored(blocks.mapInArrow(_distances(centroids), "vec_id bigint, cluster int, distance bigint"), "clusters"), centroids
