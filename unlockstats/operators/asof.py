"""Carrying the last known value forward in time, without gathering a key in one task.

Events are range-partitioned by key and time, so one busy key spans many
partitions.  Within a partition a window carries values forward.  What a partition
needs from earlier ones is at most one value, that of the key it shares with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unlockstats.operators import lookups
from unlockstats.session import written_once


def carry_forward(events: DataFrame, key: str, at: str, value: str, carried: str, own: bool = True) -> DataFrame:
    """Add ``carried``: the last non-null ``value`` of the same key up to each event, or before it unless ``own``.

    A key must have one event at most for each time.
    """
    ranged = events.repartitionByRange(key, at).withColumn("_part", F.spark_partition_id())
    ranged = written_once(ranged, "events-by-time")  # bounds are sampled, so both uses must see the same partitions
    until = Window.partitionBy("_part", key).orderBy(at).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col(value).isNotNull(), F.struct(at, value))
    ends = ranged.groupBy("_part", key).agg(F.max(known).alias("_end"))
    # Only a key that goes on from one partition to the next has an entry, so there are fewer than partitions.
    before = ends.select("_part", key, F.last(F.col(f"_end.{value}"), ignorenulls=True).over(earlier).alias("_before")).where("_before IS NOT NULL")
    joined = ranged.withColumn(carried, F.last(value, ignorenulls=True).over(until)).join(F.broadcast(before), ["_part", key], "left")
    return joined.withColumn(carried, F.coalesce(carried, "_before")).drop("_part", "_before")


def rates_with_players(achievements: DataFrame, players: DataFrame) -> DataFrame:
    """Every row of the successful achievement lookups with the app's newest player count at that time.

    ``counted_at`` is when that count was looked up; both are null if no lookup had counted players by then.
    """
    counts = lookups.parse_player_responses(players).where("counted").groupBy("appid", "requested_at").agg(
        F.max(F.struct("load_id", "player_count")).alias("seen"))
    counts = counts.select("appid", "requested_at", F.struct(F.col("seen.player_count").alias("player_count"),
                                                             F.col("requested_at").alias("counted_at")).alias("count"))
    asked = achievements.select("appid", "requested_at", F.lit(None).cast(counts.schema["count"].dataType).alias("count"))
    events = counts.unionByName(asked).groupBy("appid", "requested_at").agg(F.max("count").alias("count"))
    known = carry_forward(events, "appid", "requested_at", "count", "newest").select("appid", "requested_at", "newest")
    looked = lookups.with_lookup(achievements.select("load_id", "appid", "requested_at", "status", "body")).where("l.ok")
    joined = looked.drop("status", "body").join(known, ["appid", "requested_at"], "left")
    rows = lookups.achievement_rows(joined, "load_id", "appid", "requested_at", "newest")
    return rows.select("load_id", "appid", "requested_at", "achievement_name", "percentage", "newest.player_count", "newest.counted_at")


def achievement_list_changes(responses: DataFrame) -> DataFrame:
    """Achievement names that an app's list gained or lost since its previous successful lookup."""
    looked = lookups.with_lookup(responses.select("load_id", "appid", "requested_at", "status", "body")).where("l.ok")
    names = F.array_distinct(F.filter("l.elements.name", lambda name: name.isNotNull()))
    lists = looked.groupBy("appid", "requested_at").agg(F.max(F.struct("load_id", "body", names.alias("names"))).alias("w"))
    lists = lists.select("appid", "requested_at", F.struct("requested_at", "w.names").alias("list"))
    paired = carry_forward(lists, "appid", "requested_at", "list", "previous", own=False).where("previous IS NOT NULL")
    change = lambda side, a, b: F.transform(F.array_except(f"{a}.names", f"{b}.names"), lambda name: F.struct(name.alias("achievement_name"), F.lit(side).alias("change")))
    changes = F.concat(change("added", "list", "previous"), change("removed", "previous", "list"))
    return paired.select("appid", "requested_at", F.col("previous.requested_at").alias("previous_requested_at"), F.inline(changes)).select(
        "appid", "achievement_name", "requested_at", "previous_requested_at", "change")
