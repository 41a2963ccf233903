"""Properties of silver and gold on generated rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same, rows_of
from unlockstats.operators import curate, marts
from unlockstats.schemas import ACHIEVEMENT_RATES

ROWS = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["G", "H"]), st.sampled_from(["a", "b", "c", None]),
              st.sampled_from([0.0, 12.5, 50.0, 100.0, None]), st.sampled_from([0, 1, 2, 9, None])),
    min_size=0, max_size=80)


def window_form(rates, min_players=1, min_achievements=10):
    """The same silver rows through a window count per app."""
    active = rates.filter(F.col("player_count") > min_players)
    counted = active.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("appid")))
    return counted.filter((F.col("n") >= min_achievements) & F.col("appid").isNotNull()).drop("n")


@settings(max_examples=10, deadline=None)
@given(ROWS, st.integers(1, 5))
def test_silver_forms_agree_and_ignore_partitioning(spark, rows, parts):
    rates = spark.createDataFrame(rows, ACHIEVEMENT_RATES)
    silver = curate.eligible_achievements(rates, min_achievements=3)
    assert_same(rows_of(silver), rows_of(window_form(rates, min_achievements=3)))
    shuffled = curate.eligible_achievements(rates.repartition(parts), min_achievements=3)
    assert_same(rows_of(shuffled), rows_of(silver))


@settings(max_examples=10, deadline=None)
@given(ROWS)
def test_summary_bounds(spark, rows):
    rates = spark.createDataFrame(rows, ACHIEVEMENT_RATES)
    summary = marts.game_summary(curate.eligible_achievements(rates, min_achievements=3)).collect()
    for r in summary:
        if r.avg_completion_percent is not None:
            assert r.hardest_achievement_percent - 1e-9 <= r.avg_completion_percent
            assert r.avg_completion_percent <= r.easiest_achievement_percent + 1e-9
        assert 0 <= r.total_achievements <= 3
