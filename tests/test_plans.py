"""Plan checks: silver and gold stay JVM-side, scans are pruned and filtered, no one-task windows."""

from __future__ import annotations

import os

import pytest

from unlockstats.operators import catalog, curate, lookups, marts, repairs
from unlockstats.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def rates(spark, data_root):
    return tables.achievement_rates(spark, os.path.join(data_root, "sf0.01"))


def test_silver_and_gold_have_no_python(rates):
    silver = curate.eligible_achievements(rates)
    for df in (silver, marts.game_summary(silver), marts.hardest_achievements(silver),
               marts.hardest_achievement_per_game(silver), marts.unlock_rate_bands(silver)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_threshold_scan_reads_two_columns_with_pushed_filter(rates):
    plan = curate.eligible_achievements(rates)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<appid:bigint,player_count:bigint>" in plan
    assert "GreaterThan(player_count,1)" in plan


def test_silver_uses_no_window_over_apps(rates):
    plan = plan_of(curate.eligible_achievements(rates))
    assert "Window" not in plan and "LeftSemi" in plan


def one_repair(rates):
    """Rates with the count of one app, made up for the test, repaired."""
    return repairs.repair_player_counts(rates, rates.sparkSession.createDataFrame([(10, 5)], "appid bigint, player_count bigint"))


@pytest.mark.parametrize("keep", [curate.eligible_achievements, curate.silver_rejections, one_repair])
def test_no_task_sorts_all_rows_of_a_popular_app(spark, rates, keep):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(keep(rates))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan and "Sort " not in plan, plan


def test_budget_worklist_gathers_no_budget_in_one_task(spark, data_root):
    found = tables.app_catalog(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_of(lookups.player_worklist(found))
    assert "TakeOrderedAndProject" not in plan and "GlobalLimit" not in plan


def test_catalog_entries_parse_bodies_once_and_stay_where_they_are(spark, data_root):
    pages = tables.catalog_pages(spark, os.path.join(data_root, "sf0.01"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    try:
        plan = plan_of(catalog.catalog_entries(pages))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "body" not in plan, plan
    assert "BroadcastHashJoin [load_id" in plan and "entries" not in plan.split("BroadcastExchange", 1)[1], plan


def test_report_scan_is_pruned(spark, data_root):
    counts = tables.player_counts(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_of(marts.approx_player_count_quantiles(counts))
    assert "ReadSchema: struct<player_count:bigint>" in plan


def test_lists_are_sorted_once(spark, data_root):
    responses = tables.achievement_responses(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_of(lookups.current_achievement_rates(responses))
    assert plan.count("sort_array") == 1, plan


def test_drift_reads_each_rate_once(spark, data_root):
    plan = plan_of(lookups.achievement_rate_drift(tables.achievement_responses(spark, os.path.join(data_root, "sf0.01"))))
    assert plan.count("RLIKE") == 1, plan
