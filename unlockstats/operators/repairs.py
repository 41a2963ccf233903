"""Repairs of what failed lookups leave behind.

The service client reports every failure as 0 players, so an outage while counts
were loaded makes a game look unplayed and keeps it out of silver.  Landed lookups
tell the two apart.  Responses that broke off in transit count as failures, though
most of their achievements may have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unlockstats import settings as S
from unlockstats.functions import payloads as P
from unlockstats.functions.salvage import CUT, completed_body
from unlockstats.operators import lookups
from unlockstats.schemas import RATE_COLUMNS


def wrongly_inactive_games(rates: DataFrame, responses: DataFrame, min_players: int = S.MIN_PLAYERS,
                           min_achievements: int = S.MIN_ACHIEVEMENTS) -> DataFrame:
    """Apps with enough achievement rows, too few of them active, for which some lookup counted players.

    ``player_count`` and ``counted_at`` are those of the latest such lookup.
    """
    active = F.count(F.when(F.col("player_count") > min_players, 1)).alias("active_rows")
    apps = rates.where("appid IS NOT NULL").groupBy("appid").agg(F.count(F.lit(1)).alias("rows"), active)
    left_out = apps.where((F.col("rows") >= min_achievements) & (F.col("active_rows") < min_achievements))
    counted = lookups.parse_player_responses(responses).where(F.col("player_count") > min_players)
    latest = counted.groupBy("appid").agg(F.max(F.struct("requested_at", "player_count")).alias("seen"))
    return left_out.join(latest, "appid").select("appid", "rows", "active_rows", "seen.player_count", F.col("seen.requested_at").alias("counted_at"))


def repair_player_counts(rates: DataFrame, wrong: DataFrame, min_players: int = S.MIN_PLAYERS) -> DataFrame:
    """Achievement rows in which inactive rows of the wrongly inactive apps carry the count that was seen.

    All other rows stay as they are; repairing repaired rows changes nothing.
    The join hashes the short list of apps, so no task sorts all rows of a popular one.
    """
    seen = wrong.select("appid", F.col("player_count").alias("_seen"))
    active = F.coalesce(F.col("player_count") > min_players, F.lit(False))
    count = F.when(active | F.col("_seen").isNull(), F.col("player_count")).otherwise(F.col("_seen"))
    return rates.join(seen.hint("shuffle_hash"), "appid", "left").withColumn("player_count", count).select(*RATE_COLUMNS)


def salvage_cut_responses(responses: DataFrame) -> DataFrame:
    """The achievements that arrived whole in responses that were cut off, with their place in the list."""
    rows = responses.where((F.col("status") < 400) & F.col("body").isNotNull() & P.json_value(F.col("body")).isNull())
    rows = rows.select("load_id", "appid", "requested_at", completed_body(F.col("body")).alias("body"))
    element = f"array<struct<name:string,percent:string,{CUT}:int>>"
    items = F.try_variant_get(P.json_object(F.col("body")), "$.achievementpercentages.achievements", element)
    found = rows.select("load_id", "appid", "requested_at", F.posexplode(items).alias("place", "e"))
    return found.where(F.col("e").isNotNull() & F.col(f"e.{CUT}").isNull()).select(
        "load_id", "appid", "requested_at", (F.col("place") + 1).alias("position"), F.col("e.name").alias("achievement_name"),
        P.percent_value(F.col("e.percent")).alias("percentage"))
