"""Row numbers and running counts over a total order, without a one-task window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row to
one task, and partitioning by a run id does the same for each run.  Here
the rows are range-partitioned on the (group, order) keys, numbered inside
each partition by an Arrow batch function, and shifted by the sizes of the
earlier partitions, which form a table with one row per partition and
group.  The numbered rows are written once, so the sizes and the rows come
from the same partitioning.  Ties on every key must be interchangeable
rows.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unlockstats.session import written_once

_PART, _LOCAL = "_rank_part", "_rank_local"


def _running_name(flag: str) -> str:
    return f"_rank_run_{flag}"


def _numbering(flags: Sequence[str]):
    """Arrow function: row index within the partition and inclusive running sums."""

    def number(batches):
        seen = 0
        totals = dict.fromkeys(flags, 0)
        for batch in batches:
            n = batch.num_rows
            arrays = list(batch.columns) + [pa.array(np.arange(seen, seen + n, dtype=np.int64))]
            names = list(batch.schema.names) + [_LOCAL]
            for flag in flags:
                values = batch.column(flag).to_numpy(zero_copy_only=False).astype(np.int64)
                sums = np.cumsum(values) + totals[flag]
                if n:
                    totals[flag] = int(sums[-1])
                arrays.append(pa.array(sums, type=pa.int64()))
                names.append(_running_name(flag))
            seen += n
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return number


def number_rows(df: DataFrame, order_by: Sequence[Column], *, partition_by: Sequence[str] = (),
                position: str = "position", running: dict[str, str] | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add ``position`` = row_number() over (partition by ``partition_by`` order by ``order_by``).

    ``running`` maps an output column to a 0/1 integer column; the output is
    the sum of that flag over the rows strictly before each row in its group.
    ``order_by`` must be a total order up to identical rows.
    """
    running = running or {}
    flags = list(running.values())
    groups = [F.col(c).asc_nulls_last() for c in partition_by]
    keys = groups + list(order_by)
    ranged = (df.repartitionByRange(*([partitions] if partitions else []), *keys).sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id()))
    out_schema = T.StructType(
        ranged.schema.fields + [T.StructField(_LOCAL, T.LongType(), False)]
        + [T.StructField(_running_name(f), T.LongType(), False) for f in flags])
    # Both uses below must see the same partitioning.  Range bounds come from
    # sampling and could differ if the rows were recomputed, so the numbered
    # rows are written once to the shared folder and read back.
    numbered = written_once(ranged.mapInArrow(_numbering(flags), out_schema), "numbered")

    # One row per (partition, group): where the group starts in the partition,
    # how many rows it has there and the running sums before it.
    cell = [_PART, *partition_by]
    renamed = {c: f"_cell_{i}" for i, c in enumerate(cell)}
    aggs = [F.min(_LOCAL).alias("_first"), F.count(F.lit(1)).alias("_rows")]
    for flag in flags:
        run = F.col(_running_name(flag))
        aggs += [F.min(run - F.col(flag)).alias(f"_base_{flag}"), F.sum(flag).alias(f"_sum_{flag}")]
    grouped = numbered.groupBy(*[F.col(c).alias(renamed[c]) for c in cell]).agg(*aggs)
    groups_of = [renamed[c] for c in partition_by]
    earlier = Window.partitionBy(*groups_of).orderBy(renamed[_PART]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = grouped.select(
        *renamed.values(), "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        *[F.col(f"_base_{flag}") for flag in flags],
        *[F.coalesce(F.sum(f"_sum_{flag}").over(earlier), F.lit(0)).alias(f"_before_{flag}")
          for flag in flags])
    if not partition_by:
        # One row per partition: bounded by the partition count.
        offsets = F.broadcast(offsets)
    cond = [F.col(c).eqNullSafe(F.col(renamed[c])) for c in cell]
    joined = numbered.join(offsets, cond, "inner")
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col(_LOCAL) - F.col("_first") + 1).alias(position),
        *[(F.col(f"_before_{flag}") + F.col(_running_name(flag)) - F.col(flag)
           - F.col(f"_base_{flag}")).alias(out) for out, flag in running.items()])


def top_rows(df: DataFrame, order_by: Sequence[Column], k: int, rank: str = "rank",
             rank_type: str = "int") -> DataFrame:
    """The first ``k`` rows in a total order, numbered from 1.

    Spark plans ``orderBy().limit(k)`` as a per-partition top-k with one
    merge of at most ``k`` rows from each partition in one task, so ``k`` must
    be small; budgets of many rows take ``number_rows`` instead.
    """
    head = df.orderBy(*order_by).limit(k)
    numbered = head.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast(rank_type))
    return numbered.select(rank, *df.columns)


# Executors run the numbering function without needing this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
