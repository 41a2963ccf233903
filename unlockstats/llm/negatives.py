"""Hard negatives for anchors by a secondary sort.

Each anchor's positives are its best rows of the same label.  A negative is a row
of another label whose score lies in a window below a positive's.  Anchors meet
all rows in blocks.  A block names its best positives and, once these are settled,
the best rows of each window, so a block gives an anchor a bounded number of pairs.

The pairs' scores form keys (anchor, descending score, id).  One shuffle deals
them out by anchor and sorts them within partitions; an iterator then reads each
partition as a stream.  A positive opens its window, the negatives after it go to
all open windows that want them, and nothing but these windows is held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unlockstats.llm.files import stored
from unlockstats.llm.vectors import matrix

ANCHORS, ROWS = 4096, 16384  # vectors in a block
_TILE = 256  # anchors scored at once

_PAIR = "anchor_id bigint, vec_id bigint, score bigint"
_MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _best(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores where ``among`` holds, the smaller id first among equals."""
    places = np.flatnonzero(among)
    if len(places) > most:
        least = np.partition(scores[places], len(places) - most)[len(places) - most]
        places = places[scores[places] >= least]
    return places[np.lexsort((ids[places], -scores[places]))][:most]


def _cell(most: int, windows: tuple[int, int] | None) -> Callable[[pa.Table], pa.Table]:
    """Score a block of anchors with one of rows: the best of the same label, or the best in the windows of the positives."""

    def work(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        anchors, rows = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        all_vectors = matrix(table["vector"]).astype(np.float64)
        left, right = all_vectors[asks], all_vectors[~asks]
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        found = [np.zeros((0, 3), np.int64)]
        anchor_ids, anchor_labels, positives = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), anchors["positives"].to_pylist()
        for k in range(0, len(left) if len(ids) else 0, _TILE):
            for q, scores in enumerate(left[k : k + _TILE] @ right.T, start=k):
                same = labels == anchor_labels[q]
                if windows is None:
                    places = _best(scores, ids, same & (ids != anchor_ids[q]), most)
                else:
                    each = [_best(scores, ids, ~same & (100 * scores >= windows[0] * p) & (100 * scores <= windows[1] * p), most)
                            for p in set(positives[q])]
                    places = np.unique(np.concatenate(each)) if each else np.zeros(0, np.int64)
                found.append(np.column_stack([np.full(len(places), anchor_ids[q]), ids[places], scores[places].astype(np.int64)]))
        return pa.table(list(np.concatenate(found).T), names=["anchor_id", "vec_id", "score"])

    return work


def _meet(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], work: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Let every block of anchors meet every block of rows once."""
    down, across = (max(1, -(-n // most)) for n, most in zip(sizes, (ANCHORS, ROWS)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = anchors.select("vec_id", "vector", "label", "positives", F.lit(True).alias("asks"), block(down).alias("down"), every(across).alias("across"))
    asked = rows.select("vec_id", "vector", "label", F.lit(None).cast("array<bigint>").alias("positives"), F.lit(False).alias("asks"),
                        every(down).alias("down"), block(across).alias("across"))
    return asking.union(asked).groupBy("down", "across").applyInArrow(work, _PAIR)


def _stream(most: int, windows: tuple[int, int]):
    """Read pairs in the order of their keys and give each positive the first negatives in its window."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, opened = None, []  # each window: positive's id and score, negatives given
        for batch in batches:
            out: list[tuple] = []
            for anchor_id, vec_id, score, positive in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "vec_id", "score", "positive"))):
                if anchor_id != anchor:
                    anchor, opened = anchor_id, []
                if positive:
                    opened.append([vec_id, score, 0])
                    continue
                for window in opened:
                    if window[2] < most and windows[0] * window[1] <= 100 * score <= windows[1] * window[1]:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], vec_id, window[1], score))
            columns = list(zip(*out)) or [[]] * 6
            yield pa.record_batch([pa.array(c, pa.int32() if k == 2 else pa.int64()) for k, c in enumerate(columns)],
                                  names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return read


def mine_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and positive, the best negatives that score within ``window`` percent of the positive.

    Both tables hold ``vec_id``, ``vector`` (whole numbers, whose inner products stay
    below 2**53) and ``label``; other columns are ignored.  Scores are inner products,
    and ties go to the smaller id; shorter vectors count as filled up with zeros.  An
    anchor's positives are its best rows of the same label, without rows of its own id.
    Rows with a null take no part.  An anchor without positives, or a positive without
    rows in its window, is left out, as always happens for negative scores.  ``window``
    must end at 100 or below.
    """
    rows, anchors = (t.select("vec_id", "vector", F.col("label").cast("bigint").alias("label")).dropna() for t in (rows, anchors))
    sizes = anchors.count(), rows.count()
    asking = anchors.withColumn("positives", F.lit(None).cast("array<bigint>"))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    chosen = stored(_meet(asking, rows, sizes, _cell(positives, None)).withColumn("place", F.row_number().over(order))
                    .where(F.col("place") <= positives).drop("place"), "positives")
    scores = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("positives"))
    found = _meet(anchors.join(scores, "vec_id"), rows, sizes, _cell(negatives, window))
    pairs = chosen.withColumn("positive", F.lit(True)).union(found.withColumn("positive", F.lit(False)))
    keys = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "vec_id")
    return keys.mapInArrow(_stream(negatives, window), _MINED)
