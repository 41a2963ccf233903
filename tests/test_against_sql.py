"""Relational jobs agree with SQL stating their results, run in DuckDB over whole test tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, rows_of
from tests.oracle import run_sql
from unlockstats.operators import curate, lookups, marts, quality
from unlockstats.plans import queries as Q

CASES = {
    "eligible_achievements": (Q.eligible_achievements, curate.ELIGIBLE_ACHIEVEMENTS_SQL),
    "silver_rejections": (Q.silver_rejections, curate.SILVER_REJECTIONS_SQL),
    "quarantine_achievement_rows": (Q.quarantine_achievement_rows, curate.QUARANTINED_ROWS_SQL),
    "dedupe_achievement_rates": (Q.dedupe_achievement_rates, curate.DISTINCT_RATE_ROWS_SQL),
    "game_summary": (Q.game_summary, marts.GAME_SUMMARY_SQL),
    "hardest_achievements": (Q.hardest_achievements, marts.HARDEST_ACHIEVEMENTS_SQL),
    "completion_friendly_games": (Q.completion_friendly_games, marts.COMPLETION_FRIENDLY_GAMES_SQL),
    "hardest_achievement_per_game": (Q.hardest_achievement_per_game, marts.HARDEST_ACHIEVEMENT_PER_GAME_SQL),
    "most_difficult_games": (Q.most_difficult_games, marts.MOST_DIFFICULT_GAMES_SQL),
    "rarest_achievements_top_k": (Q.rarest_achievements_top_k, marts.RAREST_ACHIEVEMENTS_TOP_K_SQL),
    "easiest_games_top_k": (Q.easiest_games_top_k, marts.EASIEST_GAMES_TOP_K_SQL),
    "full_completion_ranking": (Q.full_completion_ranking, marts.FULL_COMPLETION_RANKING_SQL),
    "unlock_rate_bands": (Q.unlock_rate_bands, marts.UNLOCK_RATE_BANDS_SQL),
    "preview_eligible_rows": (Q.preview_eligible_rows, marts.PREVIEW_ELIGIBLE_ROWS_SQL),
    "unobtained_achievements": (Q.unobtained_achievements, marts.UNOBTAINED_ACHIEVEMENTS_SQL),
    "most_played_apps": (Q.most_played_apps, marts.MOST_PLAYED_APPS_SQL),
    "genre_completion_summary": (Q.genre_completion_summary, marts.GENRE_COMPLETION_SUMMARY_SQL),
    "shared_achievement_names": (Q.shared_achievement_names, marts.SHARED_ACHIEVEMENT_NAMES_SQL),
    "developer_completion_summary": (Q.developer_completion_summary, marts.DEVELOPER_COMPLETION_SUMMARY_SQL),
    "price_band_completion": (Q.price_band_completion, marts.PRICE_BAND_COMPLETION_SQL),
    "rarity_tiers_per_game": (Q.rarity_tiers_per_game, marts.RARITY_TIERS_PER_GAME_SQL),
    "duplicate_rate_rows": (Q.duplicate_rate_rows, quality.DUPLICATE_RATE_ROWS_SQL),
    "renamed_games": (Q.renamed_games, quality.RENAMED_GAMES_SQL),
    "catalog_name_conflicts": (Q.catalog_name_conflicts, quality.CATALOG_NAME_CONFLICTS_SQL),
    "apps_without_achievements": (Q.apps_without_achievements, quality.APPS_WITHOUT_ACHIEVEMENTS_SQL),
    "achievement_list_sizes": (Q.achievement_list_sizes, quality.ACHIEVEMENT_LIST_SIZES_SQL),
    "achievement_coverage": (Q.achievement_coverage, quality.ACHIEVEMENT_COVERAGE_SQL),
    "compare_catalog_ccu": (Q.compare_catalog_ccu, quality.COMPARE_CATALOG_CCU_SQL),
    "player_lookup_worklist": (Q.player_lookup_worklist, lookups.PLAYER_LOOKUP_WORKLIST_SQL),
    "achievement_lookup_worklist": (Q.achievement_lookup_worklist, lookups.ACHIEVEMENT_LOOKUP_WORKLIST_SQL),
    "resume_achievement_load": (Q.resume_achievement_load, lookups.RESUME_ACHIEVEMENT_LOAD_SQL),
    "resume_player_count_load": (Q.resume_player_count_load, lookups.RESUME_PLAYER_COUNT_LOAD_SQL),
    "daily_quota_usage": (Q.daily_quota_usage, lookups.DAILY_QUOTA_USAGE_SQL),
    "lookup_coverage": (Q.lookup_coverage, lookups.LOOKUP_COVERAGE_SQL),
    "build_lookup_requests": (Q.build_lookup_requests, lookups.BUILD_LOOKUP_REQUESTS_SQL),
    "union_responses": (Q.union_responses_query, lookups.UNION_RESPONSES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    df = job(spark, sf_dir)
    assert_same(rows_of(df), run_sql(sf_dir, sql))
