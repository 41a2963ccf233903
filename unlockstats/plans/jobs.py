"""Layer rebuilds as Spark applications.

Silver is replaced before gold; the three gold tables read the stored
silver table, and the completion ranking is derived from the stored
summary instead of aggregating silver a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unlockstats import settings as S
from unlockstats.operators import catalog, curate, lookups, marts
from unlockstats.sources.storage import Lakehouse

SILVER_GOLD_TABLES = [
    (S.SILVER, S.ACHIEVEMENTS_TABLE),
    (S.GOLD, S.SUMMARY_TABLE),
    (S.GOLD, S.HARDEST_TABLE),
    (S.GOLD, S.FRIENDLY_TABLE),
]

BRONZE_TABLES = [
    (S.BRONZE, S.CATALOG_TABLE),
    (S.BRONZE, S.PLAYER_COUNT_TABLE),
    (S.BRONZE, S.ACHIEVEMENTS_TABLE),
]


def build_silver(lake: Lakehouse, bronze_rates: DataFrame, min_players: int = S.MIN_PLAYERS,
                 min_achievements: int = S.MIN_ACHIEVEMENTS) -> None:
    """Replace the silver table with the eligible rows of ``bronze_rates``."""
    lake.replace(curate.eligible_achievements(bronze_rates, min_players, min_achievements),
                 S.SILVER, S.ACHIEVEMENTS_TABLE)


def build_gold(lake: Lakehouse) -> None:
    """Replace the three gold tables from the stored silver table."""
    silver = lake.read(S.SILVER, S.ACHIEVEMENTS_TABLE)
    lake.replace(marts.game_summary(silver), S.GOLD, S.SUMMARY_TABLE)
    lake.replace(marts.hardest_achievements(silver), S.GOLD, S.HARDEST_TABLE)
    summary = lake.read(S.GOLD, S.SUMMARY_TABLE)
    lake.replace(marts.completion_friendly_games(summary), S.GOLD, S.FRIENDLY_TABLE)


def rebuild_silver_gold(lake: Lakehouse, bronze_rates: DataFrame, **thresholds) -> DataFrame:
    """Replace silver, then the three gold tables; report each table's row count."""
    lake.create_layers(S.SILVER, S.GOLD)
    build_silver(lake, bronze_rates, **thresholds)
    build_gold(lake)
    return lake.row_counts(SILVER_GOLD_TABLES)


def refresh_layers(lake: Lakehouse, catalog_pages: DataFrame, player_responses: DataFrame,
                   achievement_responses: DataFrame) -> DataFrame:
    """Append landed responses to the three bronze tables, rebuild silver and gold; every table's row count."""
    lake.create_layers()
    lake.append(catalog.ingest_catalog(catalog_pages), S.BRONZE, S.CATALOG_TABLE)
    lake.append(lookups.ingest_player_counts(lake.read(S.BRONZE, S.CATALOG_TABLE), player_responses),
                S.BRONZE, S.PLAYER_COUNT_TABLE)
    lake.append(lookups.ingest_achievements(lake.read(S.BRONZE, S.PLAYER_COUNT_TABLE), achievement_responses),
                S.BRONZE, S.ACHIEVEMENTS_TABLE)
    rebuild_silver_gold(lake, lake.read(S.BRONZE, S.ACHIEVEMENTS_TABLE).drop("load_id"))
    return lake.row_counts(BRONZE_TABLES + SILVER_GOLD_TABLES)


CONSISTENCY_RULES = ("min_le_avg_le_max", "same_games", "same_counts",
                     "hardest_positive", "hardest_from_silver")


class ConsistencyError(RuntimeError):
    """A gold build whose tables disagree with each other or with silver."""


def consistency_report(silver: DataFrame, summary: DataFrame, hardest: DataFrame,
                       friendly: DataFrame) -> DataFrame:
    """Violations per rule; a correct build has 0 everywhere."""
    key = marts.GAME
    avg, lo, hi = (F.col(c) for c in ("avg_completion_percent", "hardest_achievement_percent",
                                      "easiest_achievement_percent"))
    bad_range = summary.filter(avg.isNotNull() & ((avg < lo) | (avg > hi)))
    s_keys, f_keys = summary.select(*key), friendly.select(*key)
    one_side = s_keys.join(f_keys, key, "left_anti").unionByName(f_keys.join(s_keys, key, "left_anti"))
    s, f = summary.alias("s"), friendly.alias("f")
    shared = s.join(f, [F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}")) for c in key])
    bad_counts = shared.filter(
        (F.col("s.total_achievements") != F.col("f.achievement_count"))
        | ~F.col("s.avg_completion_percent").eqNullSafe(F.col("f.avg_completion_percent")))
    not_positive = hardest.filter(~F.coalesce(F.col("percentage") > 0, F.lit(False)))
    outside = hardest.exceptAll(silver)

    def rule(name, df):
        return df.groupBy().count().select(F.lit(name).alias("rule"),
                                           F.col("count").cast("bigint").alias("violations"))

    parts = [rule("min_le_avg_le_max", bad_range), rule("same_games", one_side),
             rule("same_counts", bad_counts), rule("hardest_positive", not_positive),
             rule("hardest_from_silver", outside)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_consistency(report: DataFrame) -> DataFrame:
    """Fail when any rule has violations; return the (materialized) report."""
    rows = report.collect()
    broken = {r["rule"]: r["violations"] for r in rows if r["violations"]}
    if broken:
        raise ConsistencyError(f"gold tables disagree: {broken}")
    return report.sparkSession.createDataFrame(rows, report.schema)
