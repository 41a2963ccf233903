"""The summary of actively played games, kept current while lookups of both kinds arrive.

Each micro-batch holds whole responses.  Their parsed rows become a part of the
bronze lookup tables, named by the batch id; the states of the apps among them are
merged, and the summary changes where these apps' games do.  All of it can be
repeated: a batch that a stop cut short replaces its own parts and finishes the
table versions that are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unlockstats import schemas
from unlockstats import settings as S
from unlockstats.operators import current, lookups
from unlockstats.session import written_once
from unlockstats.sources.storage import Lakehouse
from unlockstats.sources.tables import spread
from unlockstats.sources.versions import VersionedTable
from unlockstats.streaming.loads import player_rows, read_landing


def game_tables(lake: Lakehouse) -> tuple[VersionedTable, VersionedTable]:
    """The lake's table of app states and its current summary."""
    return (VersionedTable(lake.spark, lake.folder(S.SILVER, "app_states"), schemas.APP_STATES),
            VersionedTable(lake.spark, lake.folder(S.GOLD, "current_games_versions"), schemas.CURRENT_GAMES))


def merge_arrived(lake: Lakehouse, version: int, arrived: DataFrame) -> DataFrame:
    """Merge arrived app states, which must be stored, into the lake and show the new summary as its gold table; what changed in it."""
    states, games = game_tables(lake)
    changes = current.advance(states, games, version, arrived)
    lake.show_versions(S.GOLD, S.CURRENT_TABLE, games, games.written(version))
    return changes


def take_batch(lake: Lakehouse, responses: DataFrame, batch_id: int) -> None:
    """Load one batch of responses (with their ``kind``) into bronze and bring the summary up to date."""
    players, lists = (responses.where(F.col("kind") == kind).drop("kind") for kind in ("players", "achievements"))
    lake.replace_part(player_rows(players), S.BRONZE, S.PLAYER_LOOKUPS_TABLE, "batch_id", batch_id)
    looked = lookups.with_lookup(spread(lists)).persist()
    rows = lookups.achievement_rows(looked, "load_id", "appid", "requested_at")
    lake.replace_part(rows, S.BRONZE, S.ACHIEVEMENT_LOOKUPS_TABLE, "batch_id", batch_id)
    arrived = current.player_states(players).unionByName(current.list_states(looked))
    merge_arrived(lake, batch_id, written_once(arrived, "arrived-states"))
    looked.unpersist()


def maintain_current_games(lake: Lakehouse, players: str, achievements: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Take everything that has landed in the two folders into the lake, piece by piece, and stop."""
    streams = [read_landing(lake.spark, folder, schemas.LOOKUP_RESPONSES, max_files_per_trigger).withColumn("kind", F.lit(kind))
               for kind, folder in (("players", players), ("achievements", achievements))]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        take_batch(lake.within(batch.sparkSession), batch, batch_id)

    lake.create_layers()
    query = (streams[0].unionByName(streams[1]).writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(each_batch).trigger(availableNow=True).start())
    query.awaitTermination()
