"""Joins with small sides and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(side: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark a side of narrow rows for broadcast if it has at most ``rows``; else Spark shuffles both sides.

    The side is computed for the count and again for the join, so it should be
    cheap or stored.
    """
    return F.broadcast(side) if side.limit(rows + 1).count() <= rows else side


def hashed_sample(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the rows, those whose ``doc_id`` has the least hashes.

    Rows are counted first, and only about twice as many as wanted are sorted,
    so what reaches one task does not grow with the table.
    """
    share = 2 * most / max(1, rows.count())
    near = rows.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 < share)
    return near.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
