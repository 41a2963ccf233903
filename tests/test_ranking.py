"""Distributed row numbers agree with a plain sort, whatever the partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from unlockstats.operators.ranking import number_rows, top_rows

ROWS = st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(-5, 5) | st.none(),
                          st.text(alphabet="ab", max_size=2), st.booleans()),
                max_size=60, unique_by=lambda r: r[:3])


def expected_numbers(rows):
    """Per group (first field), number rows by (value desc nulls last, text), and count flags before."""
    out = []
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[2].encode()))
        before = 0
        for pos, r in enumerate(members, start=1):
            out.append((r[0], r[1], r[2], pos, before))
            before += r[3]
    return sorted(out, key=repr)


@settings(max_examples=8, deadline=None)
@given(ROWS, st.integers(1, 5))
def test_grouped_numbering(spark, rows, partitions):
    df = spark.createDataFrame(rows, "g bigint, v bigint, t string, flag boolean").withColumn(
        "f", F.col("flag").cast("int"))
    order = [F.col("v").desc_nulls_last(), F.col("t").asc()]
    got = number_rows(df, order, partition_by=["g"], running={"before": "f"}, partitions=partitions)
    actual = sorted(((r.g, r.v, r.t, r.position, r.before) for r in got.collect()), key=repr)
    assert actual == expected_numbers(rows)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.booleans()), max_size=80, unique_by=lambda r: r[0]),
       st.integers(1, 6))
def test_global_numbering_and_running_sum(spark, rows, partitions):
    df = spark.createDataFrame(rows, "k bigint, flag boolean").withColumn("f", F.col("flag").cast("int"))
    got = number_rows(df, [F.col("k").asc()], running={"before": "f"}, partitions=partitions)
    actual = sorted((r.k, r.position, r.before) for r in got.collect())
    expected, before = [], 0
    for pos, (k, flag) in enumerate(sorted(rows), start=1):
        expected.append((k, pos, before))
        before += flag
    assert actual == expected


def test_top_rows(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "a bigint, b bigint")
    got = top_rows(df, [F.col("a").desc(), F.col("b").asc()], 5).collect()
    assert [(r["rank"], r.a, r.b) for r in got] == [(1, 6, 6), (2, 6, 13), (3, 6, 20), (4, 6, 27), (5, 6, 34)]
