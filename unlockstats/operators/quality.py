"""Data-quality reports over the bronze tables.

Each report first reduces rows to one per distinct key (a partial
aggregation), so apps that were loaded many times are combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


from unlockstats.operators import curate
from unlockstats.schemas import RATE_COLUMNS


def duplicate_rate_rows(rates: DataFrame) -> DataFrame:
    """Apps whose achievement rows contain exact repeats (nulls compare equal)."""
    distinct = rates.groupBy(*RATE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_app = distinct.groupBy("appid").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return (per_app.select("appid", F.col("rows").cast("bigint"), "distinct_rows",
                           (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("copies"))
            .filter(F.col("copies") > 0))


def renamed_games(rates: DataFrame) -> DataFrame:
    """Apps under more than one exact game name, with the names in binary order."""
    names = rates.groupBy("appid", "game_name").agg(F.count(F.lit(1)).alias("n"))
    per_app = names.groupBy("appid").agg(
        F.sort_array(F.collect_list("game_name")).alias("names"), F.sum("n").cast("bigint").alias("rows"))
    return per_app.filter(F.size("names") >= 2)


def catalog_name_conflicts(catalog: DataFrame) -> DataFrame:
    """Catalog apps with at least two distinct non-null names."""
    names = catalog.groupBy("appid", "name").agg(F.count(F.lit(1)).alias("n"))
    per_app = names.groupBy("appid").agg(
        F.sort_array(F.collect_list("name")).alias("names"),
        F.sum("n").cast("bigint").alias("entries"),
        F.coalesce(F.sum(F.when(F.col("name").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_names"))
    return per_app.filter(F.size("names") >= 2)


def apps_without_achievements(counts: DataFrame, rates: DataFrame) -> DataFrame:
    """Counted apps with no achievement row at all."""
    rated = rates.select("appid").distinct()
    per_app = counts.groupBy("appid").agg(F.max("player_count").alias("max_player_count"),
                                          F.count(F.lit(1)).alias("entries"))
    return per_app.join(rated, "appid", "left_anti")


def achievement_list_sizes(rates: DataFrame) -> DataFrame:
    """How many apps have each number of distinct non-null achievement names."""
    names = rates.select("appid", "achievement_name").distinct()
    sizes = names.groupBy("appid").agg(F.count("achievement_name").alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("apps"))


def achievement_coverage(catalog: DataFrame, counts: DataFrame, rates: DataFrame,
                         silver: DataFrame) -> DataFrame:
    """One-row funnel from catalog apps to eligible apps and rows."""
    def scalar(df, *aggs):
        return df.agg(*aggs).scalar()
    return catalog.sparkSession.range(1).select(
        scalar(catalog, F.count_distinct("appid")).alias("catalog_apps"),
        scalar(catalog.filter(F.col("name").isNotNull()), F.count_distinct("appid")).alias("named_apps"),
        scalar(counts, F.count_distinct("appid")).alias("counted_apps"),
        scalar(rates, F.count_distinct("appid")).alias("rated_apps"),
        scalar(rates, F.count(F.lit(1))).alias("rate_rows"),
        scalar(silver, F.count_distinct("appid")).alias("eligible_apps"),
        scalar(silver, F.count(F.lit(1))).alias("eligible_rows"))


def compare_catalog_ccu(catalog: DataFrame, counts: DataFrame) -> DataFrame:
    """Catalog concurrent-player figure against the looked-up count, per app in both."""
    ccu = catalog.groupBy("appid").agg(F.max("ccu").alias("catalog_ccu"))
    players = counts.groupBy("appid").agg(F.max("player_count").alias("player_count"))
    joined = ccu.join(players, "appid")
    return joined.select("appid", "catalog_ccu", "player_count",
                         (F.col("catalog_ccu") - F.col("player_count")).alias("difference"),
                         F.col("catalog_ccu").isNull().alias("catalog_missing"))


def repeated_achievement_names(lookups: DataFrame) -> DataFrame:
    """Per ok lookup row, names occurring at least twice in its list.

    Only lists that hold a repeat are taken apart.  Rows are keyed by a row id
    so copies of an input row stay separate.
    """
    row = ["load_id", "appid", "requested_at"]
    named = F.filter("l.elements.name", lambda name: name.isNotNull())
    lists = lookups.filter(F.col("l.ok")).select(*row, named.alias("names")).filter(
        F.size(F.array_distinct("names")) < F.size("names"))
    names = lists.withColumn("_row", F.monotonically_increasing_id()).select(
        "_row", *row, F.explode("names").alias("achievement_name"))
    counted = names.groupBy("_row", *row, "achievement_name").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.filter(F.col("occurrences") >= 2).drop("_row")


# SQL (DuckDB dialect) stating the same reports, used in tests.
DUPLICATE_RATE_ROWS_SQL = """
WITH d AS (SELECT appid, game_name, achievement_name, percentage, player_count, COUNT(*) AS n
           FROM achievement_rates GROUP BY ALL)
SELECT appid, SUM(n)::BIGINT AS rows, COUNT(*) AS distinct_rows, (SUM(n) - COUNT(*))::BIGINT AS copies
FROM d GROUP BY appid HAVING SUM(n) > COUNT(*)
"""

RENAMED_GAMES_SQL = """
SELECT appid, list_sort(list(DISTINCT game_name)) AS names, COUNT(*) AS rows
FROM achievement_rates GROUP BY appid HAVING COUNT(DISTINCT game_name) >= 2
"""

CATALOG_NAME_CONFLICTS_SQL = """
SELECT appid, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names, COUNT(*) AS entries,
       COUNT(*) FILTER (WHERE name IS NULL) AS null_names
FROM app_catalog GROUP BY appid HAVING COUNT(DISTINCT name) >= 2
"""

APPS_WITHOUT_ACHIEVEMENTS_SQL = """
SELECT appid, MAX(player_count) AS max_player_count, COUNT(*) AS entries FROM player_counts
WHERE appid NOT IN (SELECT appid FROM achievement_rates WHERE appid IS NOT NULL) GROUP BY appid
"""

ACHIEVEMENT_LIST_SIZES_SQL = """
WITH s AS (SELECT appid, COUNT(DISTINCT achievement_name) AS size FROM achievement_rates GROUP BY appid)
SELECT size, COUNT(*) AS apps FROM s GROUP BY size
"""

ACHIEVEMENT_COVERAGE_SQL = curate.ELIGIBLE_ROWS_SQL + """
SELECT (SELECT COUNT(DISTINCT appid) FROM app_catalog) AS catalog_apps,
       (SELECT COUNT(DISTINCT appid) FROM app_catalog WHERE name IS NOT NULL) AS named_apps,
       (SELECT COUNT(DISTINCT appid) FROM player_counts) AS counted_apps,
       (SELECT COUNT(DISTINCT appid) FROM achievement_rates) AS rated_apps,
       (SELECT COUNT(*) FROM achievement_rates) AS rate_rows,
       (SELECT COUNT(DISTINCT appid) FROM silver) AS eligible_apps,
       (SELECT COUNT(*) FROM silver) AS eligible_rows
"""

COMPARE_CATALOG_CCU_SQL = """
WITH c AS (SELECT appid, MAX(ccu) AS catalog_ccu FROM app_catalog GROUP BY appid),
     p AS (SELECT appid, MAX(player_count) AS player_count FROM player_counts GROUP BY appid)
SELECT c.appid, catalog_ccu, player_count, catalog_ccu - player_count AS difference,
       catalog_ccu IS NULL AS catalog_missing
FROM c JOIN p ON c.appid = p.appid
"""
