"""The named jobs and reports, each a function of (spark, data folder).

Each reads the landed or bronze tables under ``root`` and returns the
result as a DataFrame; jobs that maintain tables write them in a fresh
lakehouse under the session's shared folder and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unlockstats import settings as S
from unlockstats.operators import asof, catalog, curate, lookups, marts, quality, repairs
from unlockstats.operators.current import GAME_VALUES
from unlockstats.operators.ranking import top_rows
from unlockstats.plans import growth, jobs, runs
from unlockstats.session import new_run_dir
from unlockstats.sources import tables
from unlockstats.sources.responses import read_responses, union_responses, write_responses
from unlockstats.sources.storage import Lakehouse


def _silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of the bronze achievement rates under ``root``."""
    return curate.eligible_achievements(tables.achievement_rates(spark, root))


def _summary(spark: SparkSession, root: str) -> DataFrame:
    """The gold summary of the silver rows under ``root``."""
    return marts.game_summary(_silver(spark, root))


# --- silver and gold -----------------------------------------------------------

def eligible_achievements(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows, written as the silver table (replaced in full) and read back."""
    lake = Lakehouse.fresh(spark, "silver")
    lake.create_layers(S.SILVER)
    jobs.build_silver(lake, tables.achievement_rates(spark, root))
    return lake.read(S.SILVER, S.ACHIEVEMENTS_TABLE)


def game_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gold summary per game, written as the gold summary table and read back."""
    lake = Lakehouse.fresh(spark, "summary")
    lake.create_layers(S.GOLD)
    lake.replace(_summary(spark, root), S.GOLD, S.SUMMARY_TABLE)
    return lake.read(S.GOLD, S.SUMMARY_TABLE)


def hardest_achievements(spark: SparkSession, root: str) -> DataFrame:
    """Gold hardest list: every positive-rate row, rarest first."""
    lake = Lakehouse.fresh(spark, "hardest")
    lake.create_layers(S.GOLD)
    lake.replace(marts.hardest_achievements(_silver(spark, root)), S.GOLD, S.HARDEST_TABLE)
    return lake.read(S.GOLD, S.HARDEST_TABLE).orderBy(*marts.rarest_order())


def completion_friendly_games(spark: SparkSession, root: str) -> DataFrame:
    """Gold completion ranking: games by mean unlock rate, highest first."""
    lake = Lakehouse.fresh(spark, "friendly")
    lake.create_layers(S.GOLD)
    lake.replace(marts.completion_friendly_games(_summary(spark, root)), S.GOLD, S.FRIENDLY_TABLE)
    return lake.read(S.GOLD, S.FRIENDLY_TABLE).orderBy(*marts.easiest_order())


def rebuild_silver_gold(spark: SparkSession, root: str) -> DataFrame:
    """Replace silver, then the three gold tables, in a fresh lakehouse; report row counts."""
    lake = Lakehouse.fresh(spark, "rebuild")
    return jobs.rebuild_silver_gold(lake, tables.achievement_rates(spark, root))


def hardest_achievement_per_game(spark: SparkSession, root: str) -> DataFrame:
    """Per game, the achievement name or names at its least positive unlock rate."""
    return marts.hardest_achievement_per_game(_silver(spark, root))


def most_difficult_games(spark: SparkSession, root: str) -> DataFrame:
    """The 100 games whose rarest unlocked achievement is rarest."""
    return marts.most_difficult_games(_silver(spark, root))


def rarest_achievements_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The 100 rarest unlocked achievement rows, numbered in a total order."""
    return marts.rarest_achievements_top_k(_silver(spark, root))


def easiest_games_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The 100 games with the highest mean unlock rate, numbered in a total order."""
    return marts.easiest_games_top_k(_summary(spark, root))


def full_completion_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All games by the rate of their hardest achievement, which bounds full completion."""
    return marts.full_completion_ranking(_summary(spark, root))


def unlock_rate_bands(spark: SparkSession, root: str) -> DataFrame:
    """Per game, achievement rows and distinct names in each ten-point band of unlock rate."""
    return marts.unlock_rate_bands(_silver(spark, root))


def preview_eligible_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 silver rows in a stated order, for a manual look at the table."""
    return marts.preview(_silver(spark, root))


def unobtained_achievements(spark: SparkSession, root: str) -> DataFrame:
    """Eligible achievements nobody has unlocked (rate exactly 0), with their row counts."""
    return marts.unobtained_achievements(_silver(spark, root))


def approx_distinct_achievements(spark: SparkSession, root: str) -> DataFrame:
    """Per game, a quick estimate of its distinct achievements (HyperLogLog++)."""
    return marts.approx_distinct_achievements(_silver(spark, root))


def approx_unlock_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per game, exact n and approximate quartiles of its unlock rates."""
    return marts.approx_unlock_rate_quantiles(_silver(spark, root))


def approx_player_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Spread of the bronze player counts: exact n, zeros and max, approximate p50/p90/p99."""
    return marts.approx_player_count_quantiles(tables.player_counts(spark, root))


def genre_completion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog genre, how completable its eligible games are."""
    return marts.genre_completion_summary(_summary(spark, root), tables.app_catalog(spark, root))


def developer_completion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog developer, how completable its eligible games are."""
    return marts.developer_completion_summary(_summary(spark, root), tables.app_catalog(spark, root))


def player_count_history(spark: SparkSession, root: str) -> DataFrame:
    """Per app and player lookup run, the count its latest attempt reported."""
    return lookups.player_count_history(tables.player_responses(spark, root))


def price_band_completion(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog price band, how completable its eligible games are."""
    return marts.price_band_completion(_summary(spark, root), tables.app_catalog(spark, root))


def rarity_tiers_per_game(spark: SparkSession, root: str) -> DataFrame:
    """Per game, its achievements counted by rarity tier."""
    return marts.rarity_tiers_per_game(_silver(spark, root))


def shared_achievement_names(spark: SparkSession, root: str) -> DataFrame:
    """Achievement names shared by several eligible apps, with the spread of their rates."""
    return marts.shared_achievement_names(_silver(spark, root))


def silver_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows the silver filter drops, each with the rule that dropped it."""
    return curate.silver_rejections(tables.achievement_rates(spark, root))


def gold_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver and gold, then check the gold tables against each other and silver."""
    lake = Lakehouse.fresh(spark, "consistency")
    jobs.rebuild_silver_gold(lake, tables.achievement_rates(spark, root))
    report = jobs.consistency_report(
        lake.read(S.SILVER, S.ACHIEVEMENTS_TABLE), lake.read(S.GOLD, S.SUMMARY_TABLE),
        lake.read(S.GOLD, S.HARDEST_TABLE), lake.read(S.GOLD, S.FRIENDLY_TABLE))
    return jobs.check_consistency(report)


def most_played_apps(spark: SparkSession, root: str) -> DataFrame:
    """The 100 apps with the most current players in the bronze player counts."""
    counts = tables.player_counts(spark, root)
    per_app = counts.groupBy("appid").agg(F.max("player_count").alias("player_count")).filter(
        F.col("player_count").isNotNull())
    return top_rows(per_app, [F.col("player_count").desc(), F.col("appid").asc()], S.TOP_K)


def quarantine_achievement_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write clean and quarantined rows as two tables; return the quarantine."""
    lake = Lakehouse.fresh(spark, "quarantine")
    lake.create_layers(S.SILVER)
    clean, quarantined = curate.split_quarantine(tables.achievement_rates(spark, root))
    lake.replace(clean, S.SILVER, "clean_achievement_rates")
    lake.replace(quarantined, S.SILVER, "quarantined_achievement_rates")
    return lake.read(S.SILVER, "quarantined_achievement_rates")


def dedupe_achievement_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the bronze achievement rows without exact repeats, as a table."""
    lake = Lakehouse.fresh(spark, "dedupe")
    lake.create_layers(S.BRONZE)
    lake.replace(curate.dedupe_rows(tables.achievement_rates(spark, root)), S.BRONZE, "achievement_rates_deduped")
    return lake.read(S.BRONZE, "achievement_rates_deduped")


# --- bronze quality ------------------------------------------------------------

def duplicate_rate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Apps whose bronze achievement rows hold exact repeats, left by reruns and double appends."""
    return quality.duplicate_rate_rows(tables.achievement_rates(spark, root))


def renamed_games(spark: SparkSession, root: str) -> DataFrame:
    """Apps under more than one game name in the bronze rows, which split them in gold."""
    return quality.renamed_games(tables.achievement_rates(spark, root))


def catalog_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalog apps whose name differs between entries."""
    return quality.catalog_name_conflicts(tables.app_catalog(spark, root))


def apps_without_achievements(spark: SparkSession, root: str) -> DataFrame:
    """Counted apps with no bronze achievement row at all."""
    return quality.apps_without_achievements(tables.player_counts(spark, root),
                                             tables.achievement_rates(spark, root))


def achievement_list_sizes(spark: SparkSession, root: str) -> DataFrame:
    """How many apps have each number of distinct achievement names."""
    return quality.achievement_list_sizes(tables.achievement_rates(spark, root))


def achievement_coverage(spark: SparkSession, root: str) -> DataFrame:
    """One-row funnel from catalog apps to counted, rated and eligible apps and rows."""
    rates = tables.achievement_rates(spark, root)
    return quality.achievement_coverage(tables.app_catalog(spark, root), tables.player_counts(spark, root),
                                        rates, curate.eligible_achievements(rates))


def compare_catalog_ccu(spark: SparkSession, root: str) -> DataFrame:
    """The catalog's concurrent-player figure against the looked-up count, per app."""
    return quality.compare_catalog_ccu(tables.app_catalog(spark, root), tables.player_counts(spark, root))


# --- catalog crawl -------------------------------------------------------------

def valid_page_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl, the pages before its first bad or missing page, with their entry counts."""
    return catalog.valid_page_prefix(tables.catalog_pages(spark, root))


def ingest_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Append the crawl's entries to the bronze catalog table and return the table."""
    lake = Lakehouse.fresh(spark, "catalog")
    lake.create_layers(S.BRONZE)
    lake.append(catalog.ingest_catalog(tables.catalog_pages(spark, root)), S.BRONZE, S.CATALOG_TABLE)
    return lake.read(S.BRONZE, S.CATALOG_TABLE)


def widen_catalog_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Catalog payload fields of every ingested entry as typed columns."""
    return catalog.widen_attributes(catalog.catalog_entries(tables.catalog_pages(spark, root)))


def profile_catalog_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog payload field with its presence, nulls and narrowest column type."""
    return catalog.profile_fields(catalog.catalog_entries(tables.catalog_pages(spark, root)))


def catalog_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Apps listed more than once within one crawl, with the pages holding them."""
    return catalog.catalog_repeats(catalog.catalog_entries(tables.catalog_pages(spark, root)))


def catalog_crawl_report(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl: pages fetched and kept, where and why ingestion stopped, entries kept."""
    return catalog.crawl_report(tables.catalog_pages(spark, root))


def upsert_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Merge every crawl's entries into a current catalog keyed by appid; the newest entry wins."""
    lake = Lakehouse.fresh(spark, "current-catalog")
    lake.create_layers(S.SILVER)
    earlier, newest = lookups.earlier_and_newest_run(catalog.catalog_entries(tables.catalog_pages(spark, root)))
    lake.replace(catalog.latest_entries(earlier), S.SILVER, "current_catalog")
    merged = catalog.merge_catalog(lake.read(S.SILVER, "current_catalog"), catalog.latest_entries(newest))
    lake.replace(merged, S.SILVER, "current_catalog_next")
    return lake.read(S.SILVER, "current_catalog_next")


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which an app kept its name and price, with each crawl merged into the stored history of the earlier ones."""
    lake = Lakehouse.fresh(spark, "catalog-history")
    lake.create_layers(S.SILVER)
    lake.replace(catalog.priced_entries(catalog.catalog_entries(tables.catalog_pages(spark, root))),
                 S.SILVER, "priced_entries")
    entries, fetched = lake.read(S.SILVER, "priced_entries"), F.col("fetched_at")
    # Merges go forward in time, also where two crawls overlap: each takes what was fetched until the next crawl began.
    starts = [r.start for r in entries.groupBy("load_id").agg(F.min("fetched_at").alias("start")).orderBy("start").collect()]
    history, names = None, ("catalog_history", "catalog_history_next")  # written in turn, since a merge reads the last one
    for k, (start, end) in enumerate(zip(starts, [*starts[1:], None])):
        seen = entries.where(fetched >= start) if end is None else entries.where((fetched >= start) & (fetched < end))
        lake.replace(catalog.merge_history(history, seen), S.SILVER, names[k % 2])
        history = lake.read(S.SILVER, names[k % 2])
    return (catalog.merge_history(None, entries) if history is None else history).drop("load_id", "source_page")


def dashboard_games(spark: SparkSession, root: str) -> DataFrame:
    """Every game of the gold summary with its current catalog attributes, as a gold table for charts."""
    lake = Lakehouse.fresh(spark, "dashboard")
    lake.create_layers(S.GOLD)
    attributes = catalog.current_attributes(catalog.catalog_entries(tables.catalog_pages(spark, root)))
    lake.replace(_summary(spark, root).join(attributes, "appid", "left"), S.GOLD, "dashboard_games")
    return lake.read(S.GOLD, "dashboard_games")


def grow_catalog_table(spark: SparkSession, root: str) -> DataFrame:
    """Store every payload field of each crawl in one table; the columns' types and filled entries as of each crawl."""
    return growth.grow_catalog_table(Lakehouse.fresh(spark, "catalog-growth"), tables.catalog_pages(spark, root))


# --- lookups -------------------------------------------------------------------

def player_lookup_worklist(spark: SparkSession, root: str) -> DataFrame:
    """The catalog entries a player-count run looks up, in call order, within one day's budget."""
    return lookups.player_worklist(tables.app_catalog(spark, root))


def achievement_lookup_worklist(spark: SparkSession, root: str) -> DataFrame:
    """The player-count rows an achievement run looks up, most played first."""
    return lookups.achievement_worklist(tables.player_counts(spark, root))


def ingest_player_counts(spark: SparkSession, root: str) -> DataFrame:
    """Append each catalog entry's count from every landed player run to the bronze table."""
    lake = Lakehouse.fresh(spark, "player-counts")
    lake.create_layers(S.BRONZE)
    rows = lookups.ingest_player_counts(tables.app_catalog(spark, root), tables.player_responses(spark, root))
    lake.append(rows, S.BRONZE, S.PLAYER_COUNT_TABLE)
    return lake.read(S.BRONZE, S.PLAYER_COUNT_TABLE)


def ingest_achievements(spark: SparkSession, root: str) -> DataFrame:
    """Append the flattened achievement lists of each run, within its success budget, to bronze."""
    lake = Lakehouse.fresh(spark, "achievements")
    lake.create_layers(S.BRONZE)
    rows = lookups.ingest_achievements(tables.player_counts(spark, root),
                                       tables.achievement_responses(spark, root))
    lake.append(rows, S.BRONZE, S.ACHIEVEMENTS_TABLE)
    return lake.read(S.BRONZE, S.ACHIEVEMENTS_TABLE)


def parse_player_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed player lookup with the count it reports, 0 when it reports none."""
    return lookups.parse_player_responses(tables.player_responses(spark, root))


def parse_achievement_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed achievement lookup: whether it succeeded and how many elements it has."""
    return lookups.parse_achievement_responses(tables.achievement_responses(spark, root))


def flatten_achievement_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every successful achievement lookup as one row per achievement."""
    return lookups.flatten_achievement_responses(tables.achievement_responses(spark, root))


def classify_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed lookup of both kinds with its outcome."""
    return lookups.classify_responses(tables.player_responses(spark, root),
                                      tables.achievement_responses(spark, root))


def lookup_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and apps per kind, run and outcome: how much quota failures used."""
    return lookups.lookup_outcomes(classify_responses(spark, root))


def repeated_achievement_names(spark: SparkSession, root: str) -> DataFrame:
    """Names occurring more than once inside one successful lookup response."""
    looked = lookups.with_lookup(tables.achievement_responses(spark, root))
    return quality.repeated_achievement_names(looked)


def union_responses_query(spark: SparkSession, root: str) -> DataFrame:
    """Land all raw responses in one table partitioned by kind and return it."""
    path = new_run_dir(spark, "responses")
    write_responses(union_responses(tables.catalog_pages(spark, root), tables.player_responses(spark, root),
                                    tables.achievement_responses(spark, root)), path)
    return read_responses(spark, path)


def daily_quota_usage(spark: SparkSession, root: str) -> DataFrame:
    """Calls per UTC day of both kinds, failures, and days over the call quota."""
    return lookups.daily_quota_usage(tables.player_responses(spark, root), tables.achievement_responses(spark, root))


def plan_lookup_days(spark: SparkSession, root: str) -> DataFrame:
    """The day each achievement worklist row is looked up when each day allows the quota of successes."""
    return lookups.plan_lookup_days(tables.player_counts(spark, root), tables.achievement_responses(spark, root))


def resume_achievement_load(spark: SparkSession, root: str) -> DataFrame:
    """Worklist rows still to look up after a stopped achievement run."""
    return lookups.resume_achievement_load(tables.player_counts(spark, root), tables.achievement_rates(spark, root))


def resume_player_count_load(spark: SparkSession, root: str) -> DataFrame:
    """The next catalog entries to look up after a stopped player-count run."""
    return lookups.resume_player_count_load(tables.app_catalog(spark, root), tables.player_counts(spark, root))


def lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per lookup run, how many worklist apps got an attempt, to show where a run stopped."""
    return lookups.lookup_coverage(tables.app_catalog(spark, root), tables.player_counts(spark, root),
                                   tables.player_responses(spark, root), tables.achievement_responses(spark, root))


def build_lookup_requests(spark: SparkSession, root: str, base_url: str = S.STATS_BASE_URL) -> DataFrame:
    """The player-count and achievement lookup URLs of every named catalog app."""
    return lookups.build_lookup_requests(tables.app_catalog(spark, root), base_url)


def player_count_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per app, the change of its player count between consecutive lookup runs."""
    return lookups.player_count_changes(tables.player_responses(spark, root))


def achievement_rate_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per achievement, the change of its unlock rate between consecutive lookup runs."""
    return lookups.achievement_rate_drift(tables.achievement_responses(spark, root))


def upsert_player_counts(spark: SparkSession, root: str) -> DataFrame:
    """Seed a current table from bronze counts, then merge the landed runs into it."""
    lake = Lakehouse.fresh(spark, "current-players")
    lake.create_layers(S.SILVER)
    lake.replace(lookups.seed_player_counts(tables.player_counts(spark, root)), S.SILVER, "current_player_counts")
    merged = lookups.merge_player_counts(lake.read(S.SILVER, "current_player_counts"),
                                         lookups.counted_runs(tables.player_responses(spark, root)))
    lake.replace(merged, S.SILVER, "current_player_counts_next")
    return lake.read(S.SILVER, "current_player_counts_next").drop("requested_at")


def stale_player_counts(spark: SparkSession, root: str) -> DataFrame:
    """Apps whose newest counted player lookup is over a week behind, to schedule refreshes."""
    return lookups.stale_player_counts(tables.player_responses(spark, root))


def upsert_achievement_rates(spark: SparkSession, root: str) -> DataFrame:
    """Merge the newest run's successful lists into the current rates of the earlier runs.

    Both sides' lists are stored as tables first: the merge reads them several
    times, and the empty ones, which leave no rows, still replace older lists.
    """
    lake = Lakehouse.fresh(spark, "current-rates")
    lake.create_layers(S.SILVER)
    sides = {}
    for name, responses in zip(("current", "incoming"), lookups.earlier_and_newest_run(tables.achievement_responses(spark, root))):
        lake.replace(lookups.latest_achievement_lists(responses), S.SILVER, f"{name}_achievement_lists")
        sides[name] = lake.read(S.SILVER, f"{name}_achievement_lists")
    lake.replace(lookups.listed_rates(sides["current"]), S.SILVER, "current_achievement_rates")
    merged = lookups.merge_achievement_rates(lake.read(S.SILVER, "current_achievement_rates"), lookups.listed_rates(sides["incoming"]),
                                             sides["incoming"], sides["current"])
    lake.replace(merged, S.SILVER, "current_achievement_rates_next")
    return lake.read(S.SILVER, "current_achievement_rates_next")


def plan_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every app's two lookups in the order in which to refresh them, and the quota day of each."""
    return lookups.plan_full_refresh(tables.app_catalog(spark, root), tables.player_responses(spark, root),
                                     tables.achievement_responses(spark, root))


def rates_with_players_at_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every looked-up achievement rate with the player count that its game had at that time."""
    return asof.rates_with_players(tables.achievement_responses(spark, root), tables.player_responses(spark, root))


def achievement_list_changes(spark: SparkSession, root: str) -> DataFrame:
    """Achievements that a game gained or lost between successful lookups."""
    return asof.achievement_list_changes(tables.achievement_responses(spark, root))


def salvage_cut_responses(spark: SparkSession, root: str) -> DataFrame:
    """The achievements that arrived whole in responses that were cut off."""
    return repairs.salvage_cut_responses(tables.achievement_responses(spark, root))


def wrongly_inactive_games(spark: SparkSession, root: str) -> DataFrame:
    """Games that silver leaves out for lack of players although a landed lookup counted some."""
    return repairs.wrongly_inactive_games(tables.achievement_rates(spark, root), tables.player_responses(spark, root))


# --- jobs that go on in a lake -------------------------------------------------

def repair_inactive_games(spark: SparkSession, root: str) -> DataFrame:
    """Correct the counts that wrongly keep games out of silver, rebuild silver and gold, and mark the restored games."""
    lake = Lakehouse.fresh(spark, "repaired")
    return runs.repair_inactive_games(lake, tables.achievement_rates(spark, root), tables.player_responses(spark, root))


def _load_runs(spark: SparkSession, root: str, after_each: Callable[[Lakehouse, int], None]) -> Lakehouse:
    """Load every achievement lookup run into one lake, each as a start of its own."""
    first = Lakehouse.fresh(spark, "runs")
    counts, responses = tables.player_counts(spark, root), tables.achievement_responses(spark, root)
    for load_id in runs.lookup_runs(responses):
        lake = Lakehouse(spark, first.location, first.namespaces)
        runs.load_achievement_run(lake, counts, responses, load_id)
        after_each(lake, load_id)
    return first


def refresh_lake_by_run(spark: SparkSession, root: str) -> DataFrame:
    """The gold summary as it stood after each achievement lookup run."""
    lake = _load_runs(spark, root, lambda lake, load_id: None)
    return lake.read(S.GOLD, S.HISTORY_TABLE).select("load_id", *marts.GAME, *marts.SUMMARY_RATES)


def completion_chart_moves(spark: SparkSession, root: str) -> DataFrame:
    """After each run, the 100 games easiest to complete, with those that entered, moved or left."""
    lake = _load_runs(spark, root, runs.update_completion_chart)
    return lake.read(S.GOLD, S.CHART_TABLE).select("load_id", *marts.GAME, "rank", "previous_rank", "avg_completion_percent")


def publish_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """The games that each day of lookups added to the current summary, changed or removed."""
    lake = Lakehouse.fresh(spark, "daily-changes")
    changes = runs.publish_daily_changes(lake, tables.player_responses(spark, root), tables.achievement_responses(spark, root))
    return changes.select("day", "appid", "change", *GAME_VALUES)


# --- whole refresh -------------------------------------------------------------

def refresh_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every layer from landed responses into empty layers; row counts of all seven tables."""
    lake = Lakehouse.fresh(spark, "refresh")
    return jobs.refresh_layers(lake, tables.catalog_pages(spark, root), tables.player_responses(spark, root),
                               tables.achievement_responses(spark, root))
