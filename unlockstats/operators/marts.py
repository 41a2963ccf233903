"""Gold: per-game summaries, hardest achievements and rankings over silver rows.

Aggregations group by ``(appid, game_name)`` and rely on Spark's partial
aggregation, including its two-step plan for exact distinct counts, so a
hot game is combined on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unlockstats import settings
from unlockstats.operators import curate
from unlockstats.operators.ranking import number_rows, top_rows
from unlockstats.schemas import RATE_COLUMNS

GAME = ["appid", "game_name"]
SUMMARY_RATES = ["total_achievements", "avg_completion_percent", "hardest_achievement_percent", "easiest_achievement_percent"]


def game_order(metric: Column) -> list[Column]:
    """A metric's order, ties by app id and game name."""
    return [metric, F.col("appid").asc_nulls_last(), F.col("game_name").asc_nulls_last()]


def distinct_achievements() -> Column:
    """Exact number of distinct non-null achievement names."""
    return F.count_distinct("achievement_name")


def mean_within(mean: Column, least: Column, greatest: Column) -> Column:
    """The mean held between the least and greatest value, which rounding of sums can leave by one digit."""
    return F.greatest(F.least(mean, greatest), least)


def game_summary(silver: DataFrame) -> DataFrame:
    """Per game: distinct achievements, mean, lowest and highest unlock rate, players.

    The mean is unweighted (repeats count, nulls do not); the lowest rate may
    be 0.  ``player_count`` is the greatest of the game's values, which is
    always one of them.
    """
    return silver.groupBy(*GAME).agg(
        distinct_achievements().alias("total_achievements"),
        mean_within(F.avg("percentage"), F.min("percentage"), F.max("percentage")).alias("avg_completion_percent"),
        F.min("percentage").alias("hardest_achievement_percent"),
        F.max("percentage").alias("easiest_achievement_percent"),
        F.max("player_count").alias("player_count"),
    )


def unlocked_rows(silver: DataFrame) -> DataFrame:
    """Rows with a positive unlock rate; zero, negative and null rates are dropped."""
    return silver.filter(F.col("percentage") > 0).select(*RATE_COLUMNS)


def rarest_order() -> list[Column]:
    """Ascending rate, ties broken by every other column, nulls last."""
    return [F.col(c).asc_nulls_last() for c in ("percentage", "appid", "game_name",
                                                 "achievement_name", "player_count")]


def hardest_achievements(silver: DataFrame, limit: int | None = None) -> DataFrame:
    """Every row with a positive unlock rate, rarest first."""
    rows = unlocked_rows(silver).orderBy(*rarest_order())
    return rows.limit(limit) if limit is not None else rows


def easiest_order() -> list[Column]:
    """Descending mean rate, nulls last, ties by app id and game name."""
    return game_order(F.col("avg_completion_percent").desc_nulls_last())


def completion_friendly_games(summary: DataFrame, limit: int | None = None) -> DataFrame:
    """Games by mean unlock rate, highest first, from the game summary."""
    games = summary.select(
        *GAME, "avg_completion_percent",
        F.col("total_achievements").alias("achievement_count"), "player_count",
    ).orderBy(*easiest_order())
    return games.limit(limit) if limit is not None else games


def rarest_achievements_top_k(silver: DataFrame, k: int = settings.TOP_K) -> DataFrame:
    """The ``k`` rarest unlocked rows, numbered in a total order."""
    return top_rows(unlocked_rows(silver), rarest_order(), k)


def easiest_games_top_k(summary: DataFrame, k: int = settings.TOP_K) -> DataFrame:
    """The ``k`` games with the highest mean unlock rate, numbered in a total order."""
    games = summary.select(*GAME, "avg_completion_percent",
                           F.col("total_achievements").alias("achievement_count"), "player_count")
    return top_rows(games, easiest_order(), k)


def hardest_achievement_per_game(silver: DataFrame) -> DataFrame:
    """Per game, the achievement name or names at its least positive rate.

    Rows are first reduced to one per (game, name) with its least rate, so
    the join with the per-game minimum only sees distinct names.
    """
    names = (unlocked_rows(silver).groupBy(*GAME, "achievement_name")
             .agg(F.min("percentage").alias("percentage")))
    least = names.groupBy(*GAME).agg(F.min("percentage").alias("least"))
    cond = [names[c].eqNullSafe(least[c]) for c in GAME] + [names["percentage"] == least["least"]]
    return names.join(least, cond, "left_semi").select(*GAME, "achievement_name", "percentage")


def most_difficult_games(silver: DataFrame, k: int = settings.TOP_K) -> DataFrame:
    """The ``k`` games whose least positive unlock rate is lowest."""
    games = silver.groupBy(*GAME).agg(
        F.min(F.when(F.col("percentage") > 0, F.col("percentage"))).alias("hardest_positive_percent"),
        distinct_achievements().alias("achievement_count"),
    ).filter(F.col("hardest_positive_percent").isNotNull())
    return top_rows(games, game_order(F.col("hardest_positive_percent").asc()), k)


def full_completion_ranking(summary: DataFrame) -> DataFrame:
    """All games by the rate of their hardest achievement, highest first, numbered."""
    games = summary.select(*GAME, "hardest_achievement_percent", "total_achievements")
    ranked = number_rows(games, game_order(F.col("hardest_achievement_percent").desc_nulls_last()))
    return ranked.select("position", *GAME, "hardest_achievement_percent", "total_achievements")


def unlock_rate_bands(silver: DataFrame) -> DataFrame:
    """Rows and distinct names per game and ten-point band of unlock rate (0 to 100)."""
    pct = F.col("percentage")
    band = F.least(F.floor(pct / 10) * 10, F.lit(90)).cast("int")
    return (silver.filter((pct >= 0) & (pct <= 100))
            .groupBy(*GAME, band.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("rows"), distinct_achievements().alias("distinct_names")))


def preview_order() -> list[Column]:
    """App id, achievement name, rate, game name, players; ascending, nulls last."""
    return [F.col(c).asc_nulls_last() for c in ("appid", "achievement_name", "percentage",
                                                 "game_name", "player_count")]


def preview(rows: DataFrame, n: int = settings.PREVIEW_ROWS, order: list[Column] | None = None) -> DataFrame:
    """Up to ``n`` rows in a stated order, numbered as ``position``."""
    return top_rows(rows, order or preview_order(), n, rank="position")


def unobtained_achievements(silver: DataFrame) -> DataFrame:
    """Distinct (game, name) with an unlock rate of exactly 0, and how many such rows."""
    return (silver.filter(F.col("percentage") == 0)
            .groupBy(*GAME, "achievement_name").agg(F.count(F.lit(1)).alias("rows")))


def approx_distinct_achievements(silver: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimate of each game's distinct names from sketches that stay small for small games.

    The standard error is about 1.04 / sqrt(2 ** ``log_size``), 0.8 % by default.
    Names are hashed first, since a sketch leaves out empty texts.
    """
    name = F.col("achievement_name")
    sketch = F.hll_sketch_agg(F.when(name.isNotNull(), F.xxhash64(name)), log_size)
    return silver.groupBy(*GAME).agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_achievements"))


def approx_unlock_rate_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact n and approximate quartiles of each game's non-null unlock rates."""
    q = F.percentile_approx("percentage", [0.25, 0.5, 0.75], accuracy)
    return silver.groupBy(*GAME).agg(F.count("percentage").alias("n"), q.alias("q")).select(
        *GAME, "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def approx_player_count_quantiles(counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row: exact n, zeros and max, approximate median, p90 and p99 of player counts."""
    pc = F.col("player_count")
    q = F.percentile_approx(pc, [0.5, 0.9, 0.99], accuracy)
    return counts.agg(
        F.count(pc).alias("n"),
        F.count(F.when(pc == 0, F.lit(1))).alias("zeros"),
        q.alias("q"), F.max(pc).alias("max"),
    ).select("n", "zeros", *[F.col("q")[i].cast("bigint").alias(a)
                             for i, a in enumerate(("p50", "p90", "p99"))], "max")


# SQL (DuckDB dialect) stating the results of the gold tables and reports above; each
# extends the eligible-rows prefix of the silver table.
GAME_SUMMARY_SQL = curate.ELIGIBLE_ROWS_SQL + """
SELECT appid, game_name, COUNT(DISTINCT achievement_name) AS total_achievements,
       AVG(percentage) AS avg_completion_percent, MIN(percentage) AS hardest_achievement_percent,
       MAX(percentage) AS easiest_achievement_percent, MAX(player_count) AS player_count
FROM silver GROUP BY appid, game_name
"""

HARDEST_ACHIEVEMENTS_SQL = curate.ELIGIBLE_ROWS_SQL + """
SELECT * FROM silver WHERE percentage > 0 ORDER BY percentage
"""

COMPLETION_FRIENDLY_GAMES_SQL = curate.ELIGIBLE_ROWS_SQL + """
SELECT appid, game_name, AVG(percentage) AS avg_completion_percent,
       COUNT(DISTINCT achievement_name) AS achievement_count, MAX(player_count) AS player_count
FROM silver GROUP BY appid, game_name ORDER BY avg_completion_percent DESC NULLS LAST
"""

HARDEST_ACHIEVEMENT_PER_GAME_SQL = curate.ELIGIBLE_ROWS_SQL + """,
positive AS (SELECT * FROM silver WHERE percentage > 0),
least AS (SELECT appid, game_name, MIN(percentage) AS m FROM positive GROUP BY appid, game_name)
SELECT DISTINCT p.appid, p.game_name, p.achievement_name, p.percentage
FROM positive p JOIN least l ON p.appid = l.appid AND p.game_name = l.game_name AND p.percentage = l.m
"""

MOST_DIFFICULT_GAMES_SQL = curate.ELIGIBLE_ROWS_SQL + """,
games AS (
  SELECT appid, game_name, MIN(CASE WHEN percentage > 0 THEN percentage END) AS hardest_positive_percent,
         COUNT(DISTINCT achievement_name) AS achievement_count
  FROM silver GROUP BY appid, game_name),
ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY hardest_positive_percent, appid, game_name) AS INTEGER) AS rank, *
  FROM games WHERE hardest_positive_percent IS NOT NULL)
SELECT rank, appid, game_name, hardest_positive_percent, achievement_count FROM ranked WHERE rank <= 100
"""

RAREST_ACHIEVEMENTS_TOP_K_SQL = curate.ELIGIBLE_ROWS_SQL + """,
ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY percentage ASC NULLS LAST, appid ASC NULLS LAST,
         game_name ASC NULLS LAST, achievement_name ASC NULLS LAST, player_count ASC NULLS LAST) AS INTEGER) AS rank, *
  FROM silver WHERE percentage > 0)
SELECT rank, appid, game_name, achievement_name, percentage, player_count FROM ranked WHERE rank <= 100
"""

EASIEST_GAMES_TOP_K_SQL = curate.ELIGIBLE_ROWS_SQL + """,
games AS (
  SELECT appid, game_name, AVG(percentage) AS avg_completion_percent,
         COUNT(DISTINCT achievement_name) AS achievement_count, MAX(player_count) AS player_count
  FROM silver GROUP BY appid, game_name),
ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_completion_percent DESC NULLS LAST, appid, game_name) AS INTEGER)
         AS rank, * FROM games)
SELECT rank, appid, game_name, avg_completion_percent, achievement_count, player_count FROM ranked WHERE rank <= 100
"""

FULL_COMPLETION_RANKING_SQL = curate.ELIGIBLE_ROWS_SQL + """,
games AS (
  SELECT appid, game_name, MIN(percentage) AS hardest_achievement_percent,
         COUNT(DISTINCT achievement_name) AS total_achievements
  FROM silver GROUP BY appid, game_name)
SELECT ROW_NUMBER() OVER (ORDER BY hardest_achievement_percent DESC NULLS LAST, appid, game_name) AS position, *
FROM games
"""

UNLOCK_RATE_BANDS_SQL = curate.ELIGIBLE_ROWS_SQL + """
SELECT appid, game_name, CAST(LEAST(FLOOR(percentage / 10) * 10, 90) AS INTEGER) AS band_start,
       COUNT(*) AS rows, COUNT(DISTINCT achievement_name) AS distinct_names
FROM silver WHERE percentage BETWEEN 0 AND 100 GROUP BY 1, 2, 3
"""

PREVIEW_ELIGIBLE_ROWS_SQL = curate.ELIGIBLE_ROWS_SQL + """,
ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY appid ASC NULLS LAST, achievement_name ASC NULLS LAST,
         percentage ASC NULLS LAST, game_name ASC NULLS LAST, player_count ASC NULLS LAST) AS INTEGER) AS position, *
  FROM silver)
SELECT position, appid, game_name, achievement_name, percentage, player_count FROM ranked WHERE position <= 100
"""

UNOBTAINED_ACHIEVEMENTS_SQL = curate.ELIGIBLE_ROWS_SQL + """
SELECT appid, game_name, achievement_name, COUNT(*) AS rows FROM silver WHERE percentage = 0 GROUP BY 1, 2, 3
"""

MOST_PLAYED_APPS_SQL = """
WITH apps AS (SELECT appid, MAX(player_count) AS player_count FROM player_counts GROUP BY appid),
ranked AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY player_count DESC, appid) AS INTEGER) AS rank, *
           FROM apps WHERE player_count IS NOT NULL)
SELECT rank, appid, player_count FROM ranked WHERE rank <= 100
"""


def app_genres(catalog: DataFrame) -> DataFrame:
    """Distinct (appid, genre) from the catalog's comma-separated genre lists, over all entries."""
    listed = F.transform(F.split(F.col("genre"), ","), lambda g: F.trim(g))
    return (catalog.filter(F.col("appid").isNotNull()).select("appid", F.explode(listed).alias("genre"))
            .filter(F.col("genre") != "").distinct())


def genre_completion_summary(summary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog genre: eligible apps and games, their mean completion rate and the hardest rate.

    ``mean_completion_percent`` is the unweighted mean of the games' mean
    rates; ``lowest_hardest_percent`` the least of their hardest rates.
    """
    games = summary.join(app_genres(catalog), "appid")
    return games.groupBy("genre").agg(
        F.count_distinct("appid").alias("apps"),
        F.count(F.lit(1)).alias("games"),
        F.avg("avg_completion_percent").alias("mean_completion_percent"),
        F.min("hardest_achievement_percent").alias("lowest_hardest_percent"))


def developer_completion_summary(summary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per developer named in the catalog: eligible apps and games, mean completion and hardest rate.

    An app counts for every distinct non-empty developer name its catalog
    entries carry (names compared exactly).
    """
    developers = (catalog.filter(F.col("appid").isNotNull() & (F.col("developer") != ""))
                  .select("appid", "developer").distinct())
    games = summary.join(developers, "appid")
    return games.groupBy("developer").agg(
        F.count_distinct("appid").alias("apps"),
        F.count(F.lit(1)).alias("games"),
        F.avg("avg_completion_percent").alias("mean_completion_percent"),
        F.min("hardest_achievement_percent").alias("lowest_hardest_percent"))


# Price bands in cents: free, under 10, 10 to under 30, and 30 or more currency units.
PRICE_BANDS = (("free", 0, 0), ("under_10", 1, 999), ("10_to_30", 1000, 2999), ("30_and_up", 3000, None))
# Rarity tiers by least positive unlock rate, in percent: [low, high).
RARITY_TIERS = (("under_1", 0, 1), ("1_to_5", 1, 5), ("5_to_20", 5, 20), ("20_and_up", 20, None))


def _banded(value: Column, bands) -> Column:
    out = None
    for name, low, high in bands:
        test = value >= low if high is None else (value >= low) & (value <= high)
        out = F.when(test, name) if out is None else out.when(test, name)
    return out


def price_band_completion(summary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog price band, how completable its eligible games are.

    An app counts in every band its catalog entries' prices fall into;
    entries without a price are left out.
    """
    bands = (catalog.filter(F.col("appid").isNotNull() & F.col("price").isNotNull() & (F.col("price") >= 0))
             .select("appid", _banded(F.col("price"), PRICE_BANDS).alias("price_band")).distinct())
    games = summary.join(bands, "appid")
    return games.groupBy("price_band").agg(
        F.count_distinct("appid").alias("apps"),
        F.count(F.lit(1)).alias("games"),
        F.avg("avg_completion_percent").alias("mean_completion_percent"),
        F.min("hardest_achievement_percent").alias("lowest_hardest_percent"))


def rarity_tiers_per_game(silver: DataFrame) -> DataFrame:
    """Per game, its achievements counted by rarity tier of each name's least positive rate."""
    names = (unlocked_rows(silver).filter(F.col("achievement_name").isNotNull())
             .groupBy(*GAME, "achievement_name").agg(F.min("percentage").alias("least")))
    tier = None
    for name, low, high in RARITY_TIERS:
        test = F.col("least") >= low if high is None else (F.col("least") >= low) & (F.col("least") < high)
        tier = F.when(test, name) if tier is None else tier.when(test, name)
    return names.groupBy(*GAME, tier.alias("tier")).agg(F.count(F.lit(1)).alias("achievements"))


def shared_achievement_names(silver: DataFrame) -> DataFrame:
    """Achievement names used by more than one eligible app, with their spread of unlock rates."""
    return (silver.filter(F.col("achievement_name").isNotNull())
            .groupBy("achievement_name").agg(
                F.count_distinct("appid").alias("apps"), F.count(F.lit(1)).alias("rows"),
                F.avg("percentage").alias("mean_percentage"), F.min("percentage").alias("lowest_percentage"),
                F.max("percentage").alias("highest_percentage"))
            .filter(F.col("apps") >= 2))


GENRE_COMPLETION_SUMMARY_SQL = curate.ELIGIBLE_ROWS_SQL + """,
games AS (
  SELECT appid, game_name, AVG(percentage) AS avg_completion_percent, MIN(percentage) AS hardest
  FROM silver GROUP BY appid, game_name),
genres AS (
  SELECT DISTINCT appid, trim(g) AS genre
  FROM app_catalog, unnest(string_split(genre, ',')) AS t(g)
  WHERE appid IS NOT NULL AND trim(g) <> '')
SELECT genre, COUNT(DISTINCT g.appid) AS apps, COUNT(*) AS games,
       AVG(avg_completion_percent) AS mean_completion_percent, MIN(hardest) AS lowest_hardest_percent
FROM games JOIN genres g ON games.appid = g.appid GROUP BY genre
"""

DEVELOPER_COMPLETION_SUMMARY_SQL = curate.ELIGIBLE_ROWS_SQL + """,
games AS (
  SELECT appid, game_name, AVG(percentage) AS avg_completion_percent, MIN(percentage) AS hardest
  FROM silver GROUP BY appid, game_name),
developers AS (
  SELECT DISTINCT appid, developer FROM app_catalog WHERE appid IS NOT NULL AND developer <> '')
SELECT developer, COUNT(DISTINCT d.appid) AS apps, COUNT(*) AS games,
       AVG(avg_completion_percent) AS mean_completion_percent, MIN(hardest) AS lowest_hardest_percent
FROM games JOIN developers d ON games.appid = d.appid GROUP BY developer
"""

PRICE_BAND_COMPLETION_SQL = curate.ELIGIBLE_ROWS_SQL + """,
games AS (
  SELECT appid, game_name, AVG(percentage) AS avg_completion_percent, MIN(percentage) AS hardest
  FROM silver GROUP BY appid, game_name),
bands AS (
  SELECT DISTINCT appid, CASE WHEN price = 0 THEN 'free' WHEN price <= 999 THEN 'under_10'
                              WHEN price <= 2999 THEN '10_to_30' ELSE '30_and_up' END AS price_band
  FROM app_catalog WHERE appid IS NOT NULL AND price >= 0)
SELECT price_band, COUNT(DISTINCT b.appid) AS apps, COUNT(*) AS games,
       AVG(avg_completion_percent) AS mean_completion_percent, MIN(hardest) AS lowest_hardest_percent
FROM games JOIN bands b ON games.appid = b.appid GROUP BY price_band
"""

RARITY_TIERS_PER_GAME_SQL = curate.ELIGIBLE_ROWS_SQL + """,
names AS (
  SELECT appid, game_name, achievement_name, MIN(percentage) AS least FROM silver
  WHERE percentage > 0 AND achievement_name IS NOT NULL GROUP BY 1, 2, 3)
SELECT appid, game_name,
       CASE WHEN least < 1 THEN 'under_1' WHEN least < 5 THEN '1_to_5' WHEN least < 20 THEN '5_to_20'
            ELSE '20_and_up' END AS tier, COUNT(*) AS achievements
FROM names GROUP BY 1, 2, 3
"""

SHARED_ACHIEVEMENT_NAMES_SQL = curate.ELIGIBLE_ROWS_SQL + """
SELECT achievement_name, COUNT(DISTINCT appid) AS apps, COUNT(*) AS rows, AVG(percentage) AS mean_percentage,
       MIN(percentage) AS lowest_percentage, MAX(percentage) AS highest_percentage
FROM silver WHERE achievement_name IS NOT NULL GROUP BY achievement_name HAVING COUNT(DISTINCT appid) >= 2
"""
