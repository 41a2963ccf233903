"""The per-game summary kept current while bronze achievement rows arrive.

Exact distinct counts cannot be added up, so the lake keeps totals for every (app,
game, achievement name): active rows, sum, count, least and greatest rate, greatest
player count.  They are far fewer than the rows, because repeats collapse into one
entry.  A batch adds to the totals of the apps in it, and the summary is derived
anew for the buckets of these apps; all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unlockstats import schemas, settings
from unlockstats.operators import curate, marts
from unlockstats.session import written_once
from unlockstats.sources.storage import Lakehouse
from unlockstats.sources.versions import VersionedTable
from unlockstats.streaming.loads import read_landing

TRIPLE = ["appid", "game_name", "achievement_name"]


def name_totals(rates: DataFrame, min_players: int = settings.MIN_PLAYERS) -> DataFrame:
    """Totals of active rows per (app, game, name)."""
    active = curate.active_rows(rates, min_players).filter(F.col("appid").isNotNull())
    return active.groupBy(*TRIPLE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("percentage").alias("pct_sum"),
        F.count("percentage").alias("pct_n"),
        F.min("percentage").alias("pct_min"),
        F.max("percentage").alias("pct_max"),
        F.max("player_count").alias("players"),
    )


def add_totals(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Totals of the rows behind both."""
    merged = {"rows": F.sum, "pct_sum": F.sum, "pct_n": F.sum, "pct_min": F.min, "pct_max": F.max, "players": F.max}
    return current.unionByName(incoming).groupBy(*TRIPLE).agg(*[merge(c).alias(c) for c, merge in merged.items()])


def summary_from_totals(totals: DataFrame, min_achievements: int = settings.MIN_ACHIEVEMENTS) -> DataFrame:
    """The game summary of everything added up so far."""
    apps = totals.groupBy("appid").agg(F.sum("rows").alias("rows"))
    eligible = totals.join(curate.qualifying_apps(apps, min_achievements), "appid", "left_semi")
    games = eligible.groupBy("appid", "game_name").agg(
        F.count("achievement_name").alias("total_achievements"),
        F.sum("pct_sum").alias("pct_sum"), F.sum("pct_n").alias("pct_n"),
        F.min("pct_min").alias("hardest_achievement_percent"),
        F.max("pct_max").alias("easiest_achievement_percent"),
        F.max("players").alias("player_count"))
    return games.select(
        "appid", "game_name", "total_achievements",
        marts.mean_within(F.when(F.col("pct_n") > 0, F.col("pct_sum") / F.col("pct_n")),
                          F.col("hardest_achievement_percent"), F.col("easiest_achievement_percent"),
                          ).alias("avg_completion_percent"),
        "hardest_achievement_percent", "easiest_achievement_percent", "player_count")


def _replace_apps(games: DataFrame, incoming: DataFrame) -> DataFrame:
    """An app that is in the summary stays there, since its active rows only grow."""
    return games.join(incoming.select("appid").distinct(), "appid", "left_anti").unionByName(incoming)


def take_rates(lake: Lakehouse, rates: DataFrame, batch_id: int) -> None:
    """Add one batch of bronze achievement rows to the totals and bring the gold summary up to date."""
    totals = VersionedTable(lake.spark, lake.folder(settings.SILVER, "name_totals"), schemas.NAME_TOTALS)
    games = VersionedTable(lake.spark, lake.folder(settings.GOLD, "summary_versions"), schemas.GAME_SUMMARY)
    touched = totals.update(batch_id, written_once(name_totals(rates), "arrived-totals"), add_totals)
    summary = written_once(summary_from_totals(totals.read(batch_id, touched)), "touched-games")
    lake.show_versions(settings.GOLD, settings.SUMMARY_TABLE, games, games.update(batch_id, summary, _replace_apps))


def maintain_game_summary(lake: Lakehouse, landing: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, pattern: str | None = None) -> None:
    """Update the gold summary table after every micro-batch of arriving rows, and stop when all are taken.

    A batch replayed after a crash finishes the table versions that are missing of it.
    """
    stream = read_landing(lake.spark, landing, schemas.ACHIEVEMENT_RATES, max_files_per_trigger, pattern)
    lake.create_layers()
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, batch_id: take_rates(lake.within(batch.sparkSession), batch, batch_id))
             .trigger(availableNow=True).start())
    query.awaitTermination()
