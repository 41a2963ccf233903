"""Silver: achievement rows of actively played games with enough rows to compare.

The threshold counts rows per app with a partial (map-side) aggregation and
keeps the qualifying apps with a semi-join.  A window count over the app
would shuffle every row by app id, so one very popular app would land in a
single task; the aggregate shuffles one partial count per app and task
instead.  The join hashes the short app lists and lets the rows pass by, so
it never holds or sorts all rows of a popular app.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unlockstats import settings
from unlockstats.schemas import RATE_COLUMNS


def active_rows(rates: DataFrame, min_players: int = settings.MIN_PLAYERS) -> DataFrame:
    """Rows with strictly more players than ``min_players``; a null count is not active."""
    return rates.filter(F.col("player_count") > F.lit(min_players))


def rows_per_app(rows: DataFrame) -> DataFrame:
    """Row count per app id, repeated rows and null achievement names included."""
    return rows.groupBy("appid").agg(F.count(F.lit(1)).alias("rows"))


def qualifying_apps(counts: DataFrame, min_achievements: int = settings.MIN_ACHIEVEMENTS) -> DataFrame:
    """App ids whose row count reaches ``min_achievements`` (inclusive)."""
    return counts.filter(F.col("rows") >= F.lit(min_achievements)).select("appid")


def keep_apps(rows: DataFrame, app_ids: DataFrame) -> DataFrame:
    """Rows whose app id is in ``app_ids``; null ids never match."""
    return rows.join(app_ids.hint("shuffle_hash"), "appid", "left_semi")


def eligible_apps(rates: DataFrame, min_players: int = settings.MIN_PLAYERS,
                  min_achievements: int = settings.MIN_ACHIEVEMENTS) -> DataFrame:
    """App ids with at least ``min_achievements`` active rows (null ids never qualify)."""
    active = active_rows(rates, min_players).filter(F.col("appid").isNotNull())
    return qualifying_apps(rows_per_app(active), min_achievements)


def eligible_achievements(rates: DataFrame, min_players: int = settings.MIN_PLAYERS,
                          min_achievements: int = settings.MIN_ACHIEVEMENTS) -> DataFrame:
    """The silver table: every active row of a qualifying app, unchanged."""
    active = active_rows(rates, min_players)
    return keep_apps(active, eligible_apps(rates, min_players, min_achievements)).select(*RATE_COLUMNS)


def silver_rejections(rates: DataFrame, min_players: int = settings.MIN_PLAYERS,
                      min_achievements: int = settings.MIN_ACHIEVEMENTS) -> DataFrame:
    """Rows the silver filter drops, with the rule that dropped each.

    Together with :func:`eligible_achievements` this accounts for every
    input row exactly once.
    """
    active = F.coalesce(F.col("player_count") > F.lit(min_players), F.lit(False))
    inactive = rates.filter(~active).withColumn("reason", F.lit("inactive"))
    too_few = (rates.filter(active)
               .join(eligible_apps(rates, min_players, min_achievements).hint("shuffle_hash"), "appid", "left_anti")
               .withColumn("reason", F.lit("too_few_rows")))
    return inactive.select(*RATE_COLUMNS, "reason").unionByName(too_few.select(*RATE_COLUMNS, "reason"))


def quarantine_reason():
    """First failing validation check of a bronze achievement row, or null."""
    pct = F.col("percentage")
    return (F.when(F.col("achievement_name").isNull(), "null_name")
            .when(pct.isNull(), "null_percentage")
            .when((pct < 0) | (pct > 100), "out_of_range"))


def split_quarantine(rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reason); each input row lands in one."""
    tagged = rates.withColumn("reason", quarantine_reason())
    clean = tagged.filter(F.col("reason").isNull()).select(*RATE_COLUMNS)
    quarantined = tagged.filter(F.col("reason").isNotNull()).select(*RATE_COLUMNS, "reason")
    return clean, quarantined


def dedupe_rows(rates: DataFrame) -> DataFrame:
    """One row per distinct row over all five columns; two nulls count as equal."""
    return rates.select(*RATE_COLUMNS).dropDuplicates()


# SQL (DuckDB dialect, tables as views by name) stating the same
# results, used to test the operators above.
ELIGIBLE_ROWS_SQL = """
WITH active AS (SELECT * FROM achievement_rates WHERE player_count > 1),
qualifying AS (SELECT appid FROM active WHERE appid IS NOT NULL GROUP BY appid HAVING COUNT(*) >= 10),
silver AS (SELECT appid, game_name, achievement_name, percentage, player_count
           FROM active WHERE appid IN (SELECT appid FROM qualifying))
"""

ELIGIBLE_ACHIEVEMENTS_SQL = ELIGIBLE_ROWS_SQL + "SELECT * FROM silver"

SILVER_REJECTIONS_SQL = """
WITH counted AS (
  SELECT appid, COUNT(*) AS n FROM achievement_rates WHERE player_count > 1 GROUP BY appid)
SELECT r.appid, r.game_name, r.achievement_name, r.percentage, r.player_count,
       CASE WHEN r.player_count IS NULL OR r.player_count <= 1 THEN 'inactive' ELSE 'too_few_rows' END AS reason
FROM achievement_rates r LEFT JOIN counted c ON r.appid = c.appid
WHERE r.player_count IS NULL OR r.player_count <= 1 OR c.n IS NULL OR c.n < 10
"""

QUARANTINED_ROWS_SQL = """
SELECT appid, game_name, achievement_name, percentage, player_count,
       CASE WHEN achievement_name IS NULL THEN 'null_name'
            WHEN percentage IS NULL THEN 'null_percentage'
            ELSE 'out_of_range' END AS reason
FROM achievement_rates
WHERE achievement_name IS NULL OR percentage IS NULL OR percentage < 0 OR percentage > 100
"""

DISTINCT_RATE_ROWS_SQL = "SELECT DISTINCT appid, game_name, achievement_name, percentage, player_count FROM achievement_rates"
