"""Histories, dashboards and stale counts over small crawls and lookups made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from unlockstats.operators import catalog, lookups

ENTRIES = "appid bigint, name string, price bigint, fetched_at timestamp, load_id bigint, source_page bigint"
RESPONSES = "load_id bigint, appid bigint, requested_at timestamp, status int, body string, error string"
DAY = lambda n: datetime(2026, 3, 1) + timedelta(days=n)


def versions(history):
    return sorted((r.appid, r.version, r.name, r.price, r.valid_from, r.valid_to) for r in history.collect())


def test_versions_open_on_any_change_and_close_the_one_before(spark):
    first = spark.createDataFrame([(1, "a", 5, DAY(0), 1, 0), (2, None, None, DAY(0), 1, 0), (3, "c", 1, DAY(0), 1, 1)], ENTRIES)
    second = spark.createDataFrame([(1, "a", 7, DAY(9), 2, 0), (1, "a", 7, DAY(10), 2, 4), (2, None, None, DAY(9), 2, 0)], ENTRIES)
    third = spark.createDataFrame([(1, "a", 5, DAY(20), 3, 0), (2, "", None, DAY(20), 3, 0)], ENTRIES)
    expected = [(1, 1, "a", 5, DAY(0), DAY(9)), (1, 2, "a", 7, DAY(9), DAY(20)), (1, 3, "a", 5, DAY(20), None),
                (2, 1, None, None, DAY(0), DAY(20)), (2, 2, "", None, DAY(20), None), (3, 1, "c", 1, DAY(0), None)]
    merged = None
    for crawl in (first, second, third, third):
        merged = catalog.merge_history(merged, crawl)
    assert versions(merged) == expected
    assert versions(catalog.merge_history(None, first.union(second).union(third))) == expected


def test_stale_counts(spark):
    good, bad = '{"response":{"player_count":0}}', "{}"
    rows = [(1, 1, DAY(0), 200, good, None), (1, 1, DAY(9), 200, bad, None),   # ten days behind
            (1, 2, DAY(3), 200, good, None),                                    # exactly seven days behind
            (1, 3, DAY(9), None, None, "timed out"),                            # never counted
            (2, 4, DAY(10), 500, None, None), (2, 4, DAY(10), 200, good, None)]
    found = lookups.stale_player_counts(spark.createDataFrame(rows, RESPONSES))
    assert sorted(map(tuple, found.collect())) == [(1, DAY(0), 10), (3, None, None)]


def test_a_late_retry_of_a_merged_run_wins(spark):
    schema = "appid bigint, player_count bigint, source_load_id bigint, requested_at timestamp"
    frame = lambda *rows: spark.createDataFrame(rows, schema)
    current = lookups.merge_player_counts(frame((1, 50, None, None)), frame((1, 9, 11, DAY(1))))
    merged = lookups.merge_player_counts(current, frame((1, 4, 11, DAY(2))))
    assert [tuple(r) for r in merged.collect()] == [(1, 4, 11, DAY(2))]
