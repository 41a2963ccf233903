"""The payload-reading jobs agree with plain-Python versions over whole test tables."""

from __future__ import annotations

import pytest

from tests import bruteforce as B
from tests import bruteforce_lake as L
from tests.compare import assert_same, rows_of
from unlockstats.operators.current import GAME_VALUES
from unlockstats.operators.marts import SUMMARY_RATES
from unlockstats.plans import queries as Q

CASES = {
    "ingest_catalog": (Q.ingest_catalog, B.ingest_catalog, ["load_id", "source_page", "appid", "name"]),
    "valid_page_prefix": (Q.valid_page_prefix, B.valid_page_prefix, ["load_id", "page", "entries"]),
    "parse_player_responses": (Q.parse_player_responses, B.parse_player_responses,
                               ["load_id", "appid", "requested_at", "status", "counted", "player_count"]),
    "flatten_achievement_responses": (Q.flatten_achievement_responses, B.flatten_achievement_responses,
                                      ["load_id", "appid", "requested_at", "achievement_name", "percentage"]),
    "ingest_player_counts": (Q.ingest_player_counts, B.ingest_player_counts,
                             ["load_id", "appid", "name", "player_count"]),
    "ingest_achievements": (Q.ingest_achievements, B.ingest_achievements,
                            ["load_id", "appid", "game_name", "achievement_name", "percentage", "player_count"]),
    "classify_responses": (Q.classify_responses, B.classify_responses,
                           ["kind", "load_id", "appid", "requested_at", "status", "outcome"]),
    "player_count_changes": (Q.player_count_changes, B.player_count_changes,
                             ["appid", "previous_load_id", "load_id", "previous_count", "player_count", "change"]),
    "achievement_rate_drift": (Q.achievement_rate_drift, B.achievement_rate_drift,
                               ["appid", "achievement_name", "previous_load_id", "load_id",
                                "previous_percentage", "percentage", "change"]),
    "plan_lookup_days": (Q.plan_lookup_days, B.plan_lookup_days, ["position", "appid", "succeeded", "day"]),
    "upsert_player_counts": (Q.upsert_player_counts, B.upsert_player_counts,
                             ["appid", "player_count", "source_load_id"]),
    "upsert_achievement_rates": (Q.upsert_achievement_rates, B.upsert_achievement_rates,
                                 ["appid", "achievement_name", "percentage", "load_id", "requested_at"]),
    "upsert_catalog": (Q.upsert_catalog, B.upsert_catalog, ["appid", "name", "load_id", "source_page", "fetched_at"]),
    "profile_catalog_fields": (Q.profile_catalog_fields, B.profile_catalog_fields,
                               ["field", "present", "nulls", "type"]),
    "catalog_crawl_report": (Q.catalog_crawl_report, B.crawl_report,
                             ["load_id", "pages", "stop_page", "stop_reason", "kept_pages", "entries",
                              "pages_after_stop"]),
    "widen_catalog_attributes": (Q.widen_catalog_attributes, B.widen_catalog_attributes,
                                 ["load_id", "source_page", "appid", "developer", "publisher", "owners",
                                  "score_rank", "languages", "genre", "positive", "negative", "ccu", "price",
                                  "initialprice", "discount", "average_forever", "median_forever", "userscore"]),
    "catalog_repeats": (Q.catalog_repeats, B.catalog_repeats, ["load_id", "appid", "entries", "pages"]),
    "parse_achievement_responses": (Q.parse_achievement_responses, B.parse_achievement_responses,
                                    ["load_id", "appid", "requested_at", "status", "ok", "elements"]),
    "repeated_achievement_names": (Q.repeated_achievement_names, B.repeated_achievement_names,
                                   ["load_id", "appid", "requested_at", "achievement_name", "occurrences"]),
    "player_count_history": (Q.player_count_history, B.player_count_history,
                             ["appid", "load_id", "requested_at", "player_count"]),
    "lookup_outcomes": (Q.lookup_outcomes, B.lookup_outcomes, ["kind", "load_id", "outcome", "attempts", "apps"]),
    "catalog_history": (Q.catalog_history, L.catalog_history, ["appid", "version", "name", "price", "valid_from", "valid_to"]),
    "dashboard_games": (Q.dashboard_games, L.dashboard_games,
                        ["appid", "game_name", *SUMMARY_RATES, "player_count", "developer", "publisher", "genre", "owners",
                         "price", "positive", "negative"]),
    "stale_player_counts": (Q.stale_player_counts, L.stale_player_counts, ["appid", "newest_counted_at", "days_behind"]),
    "publish_daily_changes": (Q.publish_daily_changes, L.publish_daily_changes, ["day", "appid", "change", *GAME_VALUES]),
    "refresh_lake_by_run": (Q.refresh_lake_by_run, L.refresh_lake_by_run, ["load_id", "appid", "game_name", *SUMMARY_RATES]),
    "completion_chart_moves": (Q.completion_chart_moves, L.completion_chart_moves,
                               ["load_id", "appid", "game_name", "rank", "previous_rank", "avg_completion_percent"]),
    "wrongly_inactive_games": (Q.wrongly_inactive_games, L.wrongly_inactive_games,
                               ["appid", "rows", "active_rows", "player_count", "counted_at"]),
    "repair_inactive_games": (Q.repair_inactive_games, L.repair_inactive_games, ["appid", "game_name", *SUMMARY_RATES, "restored"]),
    "grow_catalog_table": (Q.grow_catalog_table, L.grow_catalog_table, ["load_id", "field", "type", "filled"]),
    "plan_full_refresh": (Q.plan_full_refresh, L.plan_full_refresh,
                          ["position", "day", "kind", "appid", "player_count", "last_success"]),
    "rates_with_players_at_lookup": (Q.rates_with_players_at_lookup, L.rates_with_players_at_lookup,
                                     ["load_id", "appid", "requested_at", "achievement_name", "percentage", "player_count", "counted_at"]),
    "achievement_list_changes": (Q.achievement_list_changes, L.achievement_list_changes,
                                 ["appid", "achievement_name", "requested_at", "previous_requested_at", "change"]),
    "salvage_cut_responses": (Q.salvage_cut_responses, L.salvage_cut_responses,
                              ["load_id", "appid", "requested_at", "position", "achievement_name", "percentage"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_bruteforce(spark, sf_dir, name):
    job, expected, columns = CASES[name]
    assert_same(rows_of(job(spark, sf_dir), columns), expected(sf_dir))
