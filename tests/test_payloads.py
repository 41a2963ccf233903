"""Reading the service's JSON bodies: hand-built bodies, including malformed ones.

All bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from unlockstats.operators import catalog, lookups
from unlockstats.schemas import CATALOG_PAGES, LOOKUP_RESPONSES

T0 = dt.datetime(2026, 3, 1, 9, 0, 0)


def pages_df(spark, bodies, load_id=1):
    rows = [(load_id, i, T0 + dt.timedelta(minutes=i), 200, b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, CATALOG_PAGES)


def lookups_df(spark, items):
    rows = [(load, appid, T0 + dt.timedelta(seconds=i), status, body, None)
            for i, (load, appid, status, body) in enumerate(items)]
    return spark.createDataFrame(rows, LOOKUP_RESPONSES)


GOOD = '{"10":{"name":"Alpha"},"11":{"name":"Beta"}}'


@pytest.mark.parametrize("bad", ["{}", "", "   \n ", "<html>", "[]", '{"7":', None])
def test_crawl_stops_at_first_bad_page(spark, bad):
    pages = pages_df(spark, [GOOD, GOOD, bad, GOOD])
    kept = catalog.valid_page_prefix(pages).collect()
    assert sorted((r.page, r.entries) for r in kept) == [(0, 2), (1, 2)]


def test_leading_newline_is_fine_and_gap_stops(spark):
    rows = [(1, 0, T0, 200, "\n" + GOOD, None), (1, 2, T0, 200, GOOD, None)]
    kept = catalog.valid_page_prefix(spark.createDataFrame(rows, CATALOG_PAGES)).collect()
    assert [r.page for r in kept] == [0]
    report = catalog.crawl_report(spark.createDataFrame(rows, CATALOG_PAGES)).collect()[0]
    assert (report.stop_page, report.stop_reason, report.pages_after_stop) == (1, "missing", 1)


def test_entry_keys_names_and_repeats(spark):
    body = ('{"7":{"appid":8,"name":"Seven "},"x":{"name":"Bad key"},"9":{"name":null},'
            '"12":{"name":12},"13":{"name":"caf\\u00e9"},"7":{"name":"Seven again"}}')
    rows = catalog.ingest_catalog(pages_df(spark, [body])).collect()
    got = sorted(((r.appid, r.name) for r in rows), key=repr)
    assert got == sorted([(7, "Seven again"), (None, "Bad key"), (9, None), (12, "12"), (13, "café")], key=repr)


def test_widened_fields_are_strict(spark):
    body = '{"1":{"price":"1999","ccu":"12","positive":5,"negative":"5.0","owners":"1 .. 2","genre":"","developer":null}}'
    row = catalog.widen_attributes(catalog.catalog_entries(pages_df(spark, [body]))).collect()[0]
    assert (row.price, row.ccu, row.positive, row.negative) == (1999, 12, 5, None)
    assert (row.owners, row.genre, row.developer, row.publisher) == ("1 .. 2", "", None, None)


@pytest.mark.parametrize("status, body, counted, count", [
    (200, '{"response":{"player_count":42}}', True, 42),
    (200, '{"response":{"player_count":"42"}}', True, 42),
    (200, '{"response":{"player_count":" 42 "}}', True, 42),
    (200, '{"response":{"player_count":-5.7}}', True, -5),
    (200, '{"response":{"player_count":0}}', True, 0),
    (200, '{"response":{"result":42}}', False, 0),
    (200, '{"response":{"player_count":null}}', False, 0),
    (200, '{"response":{"player_count":"4.2"}}', False, 0),
    (200, '{"response":{"player_count":true}}', False, 0),
    (500, '{"response":{"player_count":42}}', False, 0),
    (None, None, False, 0),
    (200, '{"response":{"player_co', False, 0),
])
def test_player_counts(spark, status, body, counted, count):
    row = lookups.parse_player_responses(lookups_df(spark, [(11, 1, status, body)])).collect()[0]
    assert (row.counted, row.player_count) == (counted, count)


@pytest.mark.parametrize("status, body, ok, elements", [
    (200, "{}", True, 0),
    (200, '{"achievementpercentages":{"achievements":[]}}', True, 0),
    (200, '{"achievementpercentages":{"achievements":null}}', True, 0),
    (200, '{"achievementpercentages":{}}', True, 0),
    (200, '{"achievementpercentages":null}', False, 0),
    (200, '{"achievementpercentages":5}', False, 0),
    (403, '{"achievementpercentages":{"achievements":[{"name":"a"}]}}', False, 0),
    (200, '[{"name":"a"}]', False, 0),
    (200, '{"achievementpercentages":{"achievements":[{"name":"a"},null,3,[1],{}]}}', True, 2),
    (200, '{"achievementpercentages":{"achievements":[{"name":"a"}', False, 0),
    (None, None, False, 0),
])
def test_achievement_outcomes(spark, status, body, ok, elements):
    row = lookups.parse_achievement_responses(lookups_df(spark, [(21, 1, status, body)])).collect()[0]
    assert (row.ok, row.elements) == (ok, elements)


def test_percent_forms(spark):
    body = ('{"achievementpercentages":{"achievements":[{"name":"a","percent":12.5},{"name":"b","percent":"12.5"},'
            '{"name":"c"},{"name":"d","percent":"n/a"},{"percent":" 7 "},{"name":"f","percent":"1e999"},'
            '{"name":"g","percent":true}]}}')
    rows = lookups.flatten_achievement_responses(lookups_df(spark, [(21, 1, 200, body)])).collect()
    assert [(r.achievement_name, r.percentage) for r in rows] == [
        ("a", 12.5), ("b", 12.5), ("c", None), ("d", None), (None, 7.0), ("f", None), ("g", None)]


def test_latest_attempt_wins(spark):
    # Same run and app: a failure, then a later success; the later attempt counts.
    items = [(11, 1, 500, "<html>"), (11, 1, 200, '{"response":{"player_count":9}}')]
    latest = lookups.latest_attempts(lookups_df(spark, items)).collect()
    assert [(r.status, r.body) for r in latest] == [(200, '{"response":{"player_count":9}}')]


def test_player_budget_counts_failures(spark):
    catalog_rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "appid bigint, name string")
    responses = lookups_df(spark, [(11, 1, 500, "<html>"), (11, 2, 200, '{"response":{"player_count":4}}'),
                                   (11, 3, 200, '{"response":{"player_count":5}}')])
    rows = lookups.ingest_player_counts(catalog_rows, responses, max_calls=2).collect()
    assert sorted((r.appid, r.player_count) for r in rows) == [(1, 0), (2, 4)]


def test_achievement_budget_counts_successes(spark):
    counts = spark.createDataFrame([(1, "a", 40), (2, "b", 30), (3, "c", 20), (4, "d", 10)],
                                   "appid bigint, name string, player_count bigint")
    ok = '{"achievementpercentages":{"achievements":[{"name":"x","percent":1}]}}'
    responses = lookups_df(spark, [(21, 1, 200, ok), (21, 2, 403, ok), (21, 3, 200, "{}"), (21, 4, 200, ok)])
    rows = lookups.ingest_achievements(counts, responses, max_calls=2).collect()
    assert [(r.appid, r.achievement_name) for r in rows] == [(1, "x")]


def test_widen_discovers_fields_and_types(spark):
    pages = pages_df(spark, ['{"1":{"a":"12","b":1.5,"c":"x","d":null,"e f":3},"2":{"a":7,"b":"2","c":5}}'])
    wide = catalog.widen_attributes(catalog.catalog_entries(pages), fields={})
    assert dict(wide.dtypes) == {"load_id": "bigint", "source_page": "bigint", "appid": "bigint", "a": "bigint",
                                 "b": "double", "c": "string", "d": "string", "e f": "bigint"}
    rows = {r.appid: r for r in wide.collect()}
    assert (rows[1].a, rows[1].b, rows[1].c, rows[1]["e f"]) == (12, 1.5, "x", 3)
    assert (rows[2].a, rows[2].b, rows[2].c, rows[2].d) == (7, 2.0, "5", None)
