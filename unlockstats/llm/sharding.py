"""Shards of near-equal size from sampled splitters.

A sample of the records' keys, drawn in proportion to their sizes, gives quantile
boundaries that cut the keys into many ranges of similar size.  The ranges are
then measured exactly.  Those that came out overfull, such as the range of a key
that many records share, are subdivided by record id.  The ranges go, largest
first, to the shard with the most room, and one shuffle moves every record to its
range's file.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unlockstats.llm.files import stored

RANGES = 64  # ranges for each shard, at least
RANGE_BYTES = TASK_BYTES = 256 << 20  # most bytes wanted in a range, and in a file
SAMPLED = 16  # keys drawn for each range


@dataclass
class Cuts:
    """Splitters between key ranges, and into how many parts each range is divided."""

    splitters: np.ndarray
    parts: np.ndarray

    def find(self, keys: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """The part in which each record lies, numbered over all ranges."""
        place = np.searchsorted(self.splitters, keys, side="right")
        inner = (ties.astype(np.float64) / 2.0**64 + 0.5) * self.parts[place]
        first = np.cumsum(self.parts) - self.parts
        return first[place] + np.clip(inner.astype(np.int64), 0, self.parts[place] - 1)


def choose_splitters(keys: np.ndarray, weights: np.ndarray, ranges: int) -> np.ndarray:
    """Weighted quantiles of sampled keys; a key that fills whole ranges gets one of its own."""
    order = np.argsort(keys, kind="stable")
    reached = np.cumsum(weights[order])
    wanted = np.arange(1, ranges) * (reached[-1] / ranges) if len(keys) else np.zeros(0)
    chosen, times = np.unique(keys[order][np.searchsorted(reached, wanted).clip(max=max(0, len(keys) - 1))], return_counts=True)
    frequent = chosen[(times > 1) & (chosen < np.iinfo(np.int64).max)]
    return np.union1d(chosen, frequent + 1)


def _measure(narrow: DataFrame, cuts: Cuts) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and records of every part."""
    shared = narrow.sparkSession.sparkContext.broadcast(cuts)

    @F.pandas_udf("bigint")
    def part(key: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series(shared.value.find(key.to_numpy(), tie.to_numpy()))

    sizes = np.zeros((2, cuts.parts.sum()), np.int64)
    for row in narrow.groupBy(part("key", "tie").alias("part")).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect():
        sizes[:, row.part] = row["size"], row["rows"]
    return sizes[0], sizes[1]


def _deal(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each part: the largest parts first, each to the shard that holds least."""
    room, out = [(0, s) for s in range(shards)], np.zeros(len(sizes), np.int64)
    for part in np.argsort(-sizes, kind="stable").tolist():
        filled, out[part] = room[0]
        heapq.heapreplace(room, (filled + int(sizes[part]), int(out[part])))
    return out


def write_shards(records: DataFrame, folder: str, shards: int = 16, id_column: str = "doc_id",
                 size: Column | None = None, key: Column | None = None) -> DataFrame:
    """Write all ``records`` to ``folder`` in shards of near-equal total ``size``, and read them from there.

    Adds ``shard`` (from 0) and ``slot``, the record's place in its shard, from 0
    without gaps; columns of these names are replaced.  ``size`` is a positive whole
    number, by default the bytes of ``text`` and one for the record.  ``key`` is a
    whole number by which records are ordered and kept together, by default a hash of
    the text: equal texts share a shard unless they fill more than a range.  Null texts
    count as empty.  Rows that agree in id and key stay together.  A shard may be
    empty if there are few records; an empty table gives no rows.
    """
    spark, text = records.sparkSession, F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text) + 1 if size is None else size
    key = F.xxhash64(text) if key is None else key
    tie = F.xxhash64(F.lit(7), id_column)
    narrow = stored(records.select(key.cast("bigint").alias("key"), tie.alias("tie"), size.cast("bigint").alias("size")), "shard-keys")
    total = narrow.agg(F.sum("size")).first()[0] or 0
    ranges = max(RANGES * shards, -(-total // RANGE_BYTES))

    # A record is drawn with a chance in proportion to its size; one that is sure to be drawn counts by its size.
    chance = F.col("size") * (SAMPLED * ranges / max(1, total))
    drawn = narrow.where(F.xxhash64("tie") / 2.0**64 + 0.5 < chance).select("key", F.greatest(chance, F.lit(1.0)).alias("weight")).toArrow()
    splitters = choose_splitters(drawn["key"].to_numpy(), drawn["weight"].to_numpy(), ranges)
    cuts = Cuts(splitters, np.ones(len(splitters) + 1, np.int64))
    sizes, rows = _measure(narrow, cuts)
    wanted = -(-sizes * ranges // max(1, total))
    if (wanted > 2).any():
        cuts.parts = np.where(wanted > 2, np.minimum(wanted, np.maximum(rows, 1)), 1)
        sizes, rows = _measure(narrow, cuts)

    shard = _deal(sizes, shards)
    order = np.argsort(shard, kind="stable")  # parts by shard, then by key
    own = shard[order]
    start = np.searchsorted(own, own)  # where each part's shard begins
    before = np.cumsum(sizes[order]) - sizes[order]
    file = (before - before[start]) // TASK_BYTES
    opens = np.append(True, (np.diff(own) != 0) | (np.diff(file) != 0))  # parts that open a file
    task, slots = np.cumsum(opens) - 1, np.cumsum(rows[order]) - rows[order]
    first = (slots - slots[start])[opens][task]
    table = np.empty((3, len(order)), np.int64)
    table[:, order] = task, own, first
    shared = spark.sparkContext.broadcast((cuts, table))

    @F.pandas_udf("task int, shard int, first bigint")
    def place(key: pd.Series, tie: pd.Series) -> pd.DataFrame:
        known, places = shared.value
        return pd.DataFrame(dict(zip(("task", "shard", "first"), places[:, known.find(key.to_numpy(), tie.to_numpy())])))

    records = records.drop("shard", "slot")
    moved = (records.withColumn("_key", key.cast("bigint")).withColumn("_tie", tie).withColumn("_place", place("_key", "_tie"))
             .repartitionById(int(task[-1]) + 1, F.col("_place.task")).sortWithinPartitions("_key", "_tie"))
    # Each task holds one file's records in order; the lower 33 bits of the id count them.
    inner = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    out = moved.select(*records.columns, (F.col("_place.first") + inner).alias("slot"), F.col("_place.shard").alias("shard"))
    out.write.partitionBy("shard").parquet(folder)
    return spark.read.schema(out.schema).parquet(folder)
