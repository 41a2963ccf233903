"""Jobs that a scheduler starts again and again over one lake, each going on where the last one ended.

What a run or a day adds is a part of its own in the tables that keep it, so a
repeated start replaces that part and leaves all others as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unlockstats import schemas
from unlockstats import settings as S
from unlockstats.operators import current, lookups, marts, repairs
from unlockstats.operators.ranking import top_rows
from unlockstats.plans import jobs
from unlockstats.session import new_run_dir, written_once
from unlockstats.sources.storage import Lakehouse
from unlockstats.streaming.games import merge_arrived


def load_achievement_run(lake: Lakehouse, counts: DataFrame, responses: DataFrame, load_id: int) -> None:
    """Add one achievement lookup run to bronze, rebuild silver and gold, and keep the summary as of this run."""
    lake.create_layers()
    rows = lookups.ingest_achievements(counts, responses.where(F.col("load_id") == load_id), max_calls=None)
    lake.replace_part(rows, S.BRONZE, S.ACHIEVEMENTS_TABLE, "load_id", load_id)
    jobs.rebuild_silver_gold(lake, lake.read(S.BRONZE, S.ACHIEVEMENTS_TABLE).drop("load_id"))
    lake.replace_part(lake.read(S.GOLD, S.SUMMARY_TABLE).drop("player_count"), S.GOLD, S.HISTORY_TABLE, "load_id", load_id)


def lookup_runs(responses: DataFrame) -> list[int]:
    """The ids of the lookup runs, in order."""
    return [r.load_id for r in responses.select("load_id").distinct().orderBy("load_id").collect()]


def completion_chart(summary: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """The ``k`` games easiest to complete; means that differ by rounding alone are equal."""
    mean = F.round("avg_completion_percent", 9)
    return top_rows(summary.select(*marts.GAME, "avg_completion_percent"), marts.game_order(mean.desc_nulls_last()), k)


def update_completion_chart(lake: Lakehouse, load_id: int, k: int = S.TOP_K) -> None:
    """Store the chart as of a run, with each game's place in the chart of the run before.

    Games that left the chart keep a row without a rank, so that a chart tells all its moves.
    """
    summary = lake.read(S.GOLD, S.HISTORY_TABLE).where(F.col("load_id") == load_id).drop("load_id")
    chart = completion_chart(summary, k).select(*marts.GAME, "rank")
    before = lake.spark.createDataFrame([], "appid bigint, game_name string, previous_rank int")
    if lake.exists(S.GOLD, S.CHART_TABLE):
        earlier = lake.read(S.GOLD, S.CHART_TABLE).where((F.col("load_id") < load_id) & F.col("rank").isNotNull())
        last = earlier.select(F.max("load_id")).scalar()
        before = earlier.where(F.col("load_id") == last).select(*marts.GAME, F.col("rank").alias("previous_rank"))
    same = lambda a, b: [a[c].eqNullSafe(b[c]) for c in marts.GAME]
    both = chart.join(before, same(chart, before), "full").select(
        *[F.coalesce(chart[c], before[c]).alias(c) for c in marts.GAME], "rank", "previous_rank")
    means = summary.select(*marts.GAME, "avg_completion_percent")
    rows = both.join(means, same(both, means), "left").select(*[both[c] for c in marts.GAME], "rank", "previous_rank", "avg_completion_percent")
    lake.replace_part(written_once(rows, "chart"), S.GOLD, S.CHART_TABLE, "load_id", load_id)  # the table is read for the rows


def repair_inactive_games(lake: Lakehouse, rates: DataFrame, responses: DataFrame) -> DataFrame:
    """Store the repaired bronze rows, rebuild silver and gold from them, and return the summary with the ``restored`` games marked."""
    lake.create_layers()
    wrong = written_once(repairs.wrongly_inactive_games(rates, responses), "wrongly-inactive")
    lake.replace(repairs.repair_player_counts(rates, wrong), S.BRONZE, S.ACHIEVEMENTS_TABLE)
    jobs.rebuild_silver_gold(lake, lake.read(S.BRONZE, S.ACHIEVEMENTS_TABLE))
    restored = wrong.select("appid", F.lit(True).alias("restored"))
    summary = lake.read(S.GOLD, S.SUMMARY_TABLE).join(restored, "appid", "left")
    return summary.withColumn("restored", F.coalesce("restored", F.lit(False)))


def publish_daily_changes(lake: Lakehouse, players: DataFrame, achievements: DataFrame) -> DataFrame:
    """Bring the current summary up to date with each UTC day of lookups, and keep what every day changed.

    Days that were published before are finished, not repeated.
    """
    lake.create_layers()
    looked = lookups.with_lookup(achievements.select("load_id", "appid", "requested_at", "status", "body"))
    arrived = current.player_states(players).unionByName(current.list_states(looked))
    by_day = new_run_dir(lake.spark, "states-by-day")
    day = lookups.utc_day(F.coalesce("players.requested_at", "list.requested_at"))
    arrived.withColumn("day", F.unix_date(day)).write.partitionBy("day").parquet(by_day)
    states = lake.spark.read.schema(T.StructType([*schemas.APP_STATES, T.StructField("day", T.IntegerType())])).parquet(by_day)
    for row in states.select("day").distinct().orderBy("day").collect():
        changes = merge_arrived(lake, row.day, states.where(F.col("day") == row.day).drop("day"))
        lake.replace_part(changes, S.GOLD, S.CHANGES_TABLE, "day", row.day)
    return lake.read(S.GOLD, S.CHANGES_TABLE).withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))
