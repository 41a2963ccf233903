"""Current tables kept by merging: newest wins, and merging the same input again changes nothing."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, rows_of
from unlockstats.operators import catalog, lookups
from unlockstats.sources import tables


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "odd")


def test_player_count_merge_is_idempotent(spark, root):
    seed = lookups.seed_player_counts(tables.player_counts(spark, root))
    updates = lookups.counted_runs(tables.player_responses(spark, root))
    once = lookups.merge_player_counts(seed, updates)
    twice = lookups.merge_player_counts(once, updates)
    assert_same(rows_of(twice), rows_of(once))
    assert once.count() == once.select("appid").distinct().count()


def test_player_count_merge_runs_in_order(spark):
    seed = spark.createDataFrame([(1, 5, None), (2, None, None)], "appid bigint, player_count bigint, source_load_id bigint")
    run11 = spark.createDataFrame([(1, 7, 11), (3, 1, 11)], "appid bigint, player_count bigint, source_load_id bigint")
    run12 = spark.createDataFrame([(1, 2, 12)], "appid bigint, player_count bigint, source_load_id bigint")
    merged = lookups.merge_player_counts(lookups.merge_player_counts(seed, run12), run11)
    assert sorted(map(tuple, merged.collect()), key=repr) == [(1, 2, 12), (2, None, None), (3, 1, 11)]


def test_achievement_list_merge(spark, root):
    incoming = lookups.current_achievement_rates(tables.achievement_responses(spark, root))
    empty = spark.createDataFrame([], incoming.schema)
    once = lookups.merge_achievement_rates(empty, incoming)
    twice = lookups.merge_achievement_rates(once, incoming)
    assert_same(rows_of(twice), rows_of(once))
    assert once.count() == once.select("appid", "achievement_name").distinct().count()


def test_newer_list_drops_missing_names(spark):
    schema = "appid bigint, achievement_name string, percentage double, load_id bigint, requested_at timestamp"
    old = spark.createDataFrame([(1, "a", 1.0, 21, None), (1, "b", 2.0, 21, None)], schema).selectExpr(
        "appid", "achievement_name", "percentage", "load_id", "TIMESTAMP'2026-03-06 00:00:00' AS requested_at")
    new = spark.createDataFrame([(1, "a", 3.0, 22, None)], schema).selectExpr(
        "appid", "achievement_name", "percentage", "load_id", "TIMESTAMP'2026-03-20 00:00:00' AS requested_at")
    merged = lookups.merge_achievement_rates(old, new).collect()
    assert [(r.achievement_name, r.percentage) for r in merged] == [("a", 3.0)]
    stale = lookups.merge_achievement_rates(new, old).collect()
    assert [(r.achievement_name, r.percentage) for r in stale] == [("a", 3.0)]


def test_catalog_merge_is_idempotent(spark, root):
    entries = catalog.catalog_entries(tables.catalog_pages(spark, root))
    current = catalog.latest_entries(entries)
    again = catalog.merge_catalog(current, current)
    assert_same(rows_of(again), rows_of(current))
