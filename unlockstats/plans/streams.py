"""The streaming loads as named jobs over a data folder.

Each streams the landed table's files out of the folder ``root`` into a table of a
fresh lakehouse, in pieces of ``FILES_PER_COMMIT`` files, runs to the end of what
has landed, and returns the table.  A table may be one file or a folder of files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from unlockstats import settings as S
from unlockstats.session import is_folder, new_run_dir
from unlockstats.sources.storage import Lakehouse
from unlockstats.sources.tables import table_path
from unlockstats.streaming import catalog, loads, summary

# A crash repeats the files of one commit at most.
FILES_PER_COMMIT = 64


def _run(spark: SparkSession, root: str, table: str, load: Callable[..., None], layer: str, target: str) -> DataFrame:
    lake = Lakehouse.fresh(spark, f"stream-{table}")
    path = table_path(root, table)
    landing, _, name = path.rpartition("/")
    if is_folder(spark, path):
        landing, name = path, None
    load(lake, landing, new_run_dir(spark, "checkpoint"), max_files_per_trigger=FILES_PER_COMMIT, pattern=name)
    return lake.read(layer, target).drop("batch_id", "bucket")


def stream_catalog_pages(spark: SparkSession, root: str) -> DataFrame:
    """Bronze catalog rows from catalog pages streamed out of ``root``."""
    return _run(spark, root, "catalog_pages", catalog.load_catalog_pages, S.BRONZE, S.CATALOG_TABLE)


def stream_player_responses(spark: SparkSession, root: str) -> DataFrame:
    """Bronze player-count rows from player lookups streamed out of ``root``."""
    return _run(spark, root, "player_responses", loads.load_player_responses, S.BRONZE, S.PLAYER_LOOKUPS_TABLE)


def stream_achievement_responses(spark: SparkSession, root: str) -> DataFrame:
    """Achievement rows from achievement lookups streamed out of ``root``."""
    return _run(spark, root, "achievement_responses", loads.load_achievement_responses, S.BRONZE, S.ACHIEVEMENT_LOOKUPS_TABLE)


def stream_game_summary(spark: SparkSession, root: str) -> DataFrame:
    """The per-game summary maintained over achievement rates streamed out of ``root``."""
    return _run(spark, root, "achievement_rates", summary.maintain_game_summary, S.GOLD, S.SUMMARY_TABLE)
