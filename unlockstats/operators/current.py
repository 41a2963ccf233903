"""What is known of each app now, from lookups that arrive in any order.

An app's state is one row: its newest counted player lookup and its newest
successful achievement lookup with the summary of that list.  States merge by
taking the newer of each, so copies and late arrivals need no special care, and
a newer list replaces an older one in full, also when it is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unlockstats import schemas
from unlockstats import settings as S
from unlockstats.functions import payloads as P
from unlockstats.operators import lookups, marts
from unlockstats.session import written_once
from unlockstats.sources.versions import VersionedTable

_PLAYERS, _LIST = (schemas.APP_STATES[side].dataType for side in ("players", "list"))
GAME_VALUES = [f.name for f in schemas.CURRENT_GAMES.fields if f.name != "appid"]


def list_summary(percentages: Column, names: Column) -> list[Column]:
    """Size, mean, least and greatest rate of a list held in one row."""
    least, greatest = F.array_min(percentages), F.array_max(percentages)
    total = F.aggregate(percentages, F.lit(0.0), lambda total, p: total + p)
    mean = F.when(F.size(percentages) > 0, total / F.size(percentages))
    return [F.size(names).cast("bigint").alias("total_achievements"), marts.mean_within(mean, least, greatest).alias("avg_completion_percent"),
            least.alias("hardest_achievement_percent"), greatest.alias("easiest_achievement_percent")]


def player_states(responses: DataFrame) -> DataFrame:
    """Each counted player lookup as the state of its app."""
    counted = lookups.parse_player_responses(responses).where("counted")
    return counted.select("appid", F.struct("requested_at", "load_id", "player_count").alias("players"), F.lit(None).cast(_LIST).alias("list"))


def list_states(looked: DataFrame) -> DataFrame:
    """Each successful achievement lookup (as :func:`lookups.with_lookup` parses it) as the state of its app."""
    lists = lookups.distinct_elements(looked.where("l.ok"), "appid", "requested_at", "load_id", "body")
    rates = F.transform("elements", lambda e: P.percent_value(e["percent"]))
    lists = lists.withColumn("rates", F.filter(rates, lambda p: p.isNotNull()))
    summary = F.struct("requested_at", "load_id", "body", *list_summary(F.col("rates"), F.col("elements")))
    return lists.select("appid", F.lit(None).cast(_PLAYERS).alias("players"), summary.alias("list"))


def merge_states(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per app: the newest counted lookup and the newest list (then greater run, then greater count or body)."""
    return current.unionByName(incoming).groupBy("appid").agg(F.max("players").alias("players"), F.max("list").alias("list"))


def current_games(states: DataFrame, min_players: int = S.MIN_PLAYERS, min_achievements: int = S.MIN_ACHIEVEMENTS) -> DataFrame:
    """The summary of every actively played app with enough achievements in its current list."""
    kept = states.where((F.col("players.player_count") > min_players) & (F.col("list.total_achievements") >= min_achievements))
    return kept.select("appid", *[f"list.{c}" for c in GAME_VALUES[:-1]], "players.player_count")


def game_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Apps whose summary was added, changed or removed, with their new values; means count as equal within rounding."""
    old, new = before.alias("old"), after.alias("new")
    a, b = F.col("old.avg_completion_percent"), F.col("new.avg_completion_percent")
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in GAME_VALUES if c != "avg_completion_percent"]
    same.append(F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), a.isNull() & b.isNull()))
    equal = same[0]
    for one in same[1:]:
        equal = equal & one
    change = F.when(F.col("old.appid").isNull(), "added").when(F.col("new.appid").isNull(), "removed").when(~equal, "changed")
    joined = old.join(new, F.col("old.appid") == F.col("new.appid"), "full")
    return joined.select(F.coalesce("new.appid", "old.appid").alias("appid"), change.alias("change"),
                         *[F.col(f"new.{c}") for c in GAME_VALUES]).where("change IS NOT NULL")


def apply_changes(games: DataFrame, changes: DataFrame) -> DataFrame:
    """The summary after changes of :func:`game_changes`."""
    kept = games.join(changes.select("appid"), "appid", "left_anti")
    return kept.unionByName(changes.where("change != 'removed'").drop("change"))


def advance(states: VersionedTable, games: VersionedTable, version: int, incoming: DataFrame) -> DataFrame:
    """Merge incoming app states, which must be stored, as the next version, bring the summary up to date and return its changes.

    Only buckets with incoming apps are read, and only those with changed games are
    rewritten in the summary.  Both tables must have the same number of buckets.
    Repeating a version after a stop finishes what is missing of it.
    """
    touched = states.update(version, incoming, merge_states)
    changes = written_once(game_changes(games.read(version - 1, touched), current_games(states.read(version, touched))), "game-changes")
    games.update(version, changes, apply_changes)
    return changes
