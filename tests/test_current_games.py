"""The current summary while lookups arrive in pieces, with stops in mid-load, and tables rewritten bucket by bucket."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests import bruteforce_lake as L
from tests.compare import assert_same, rows_of
from unlockstats.operators import current, lookups
from unlockstats.sources import tables
from unlockstats.sources.storage import Lakehouse
from unlockstats.sources.versions import VersionedTable
from unlockstats.streaming import games


@pytest.mark.parametrize("stopped_in", ["merge_states", "apply_changes"])
def test_stops_lose_and_repeat_nothing(spark, data_root, tmp_path, monkeypatch, stopped_in):
    root, lake = os.path.join(data_root, "odd"), Lakehouse.fresh(spark, "current-games")
    for name in ("player_responses", "achievement_responses"):
        tables.read_table(spark, root, name).repartition(3).write.parquet(str(tmp_path / name))
    run = lambda: games.maintain_current_games(lake, str(tmp_path / "player_responses"), str(tmp_path / "achievement_responses"),
                                               str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    work, calls = getattr(current, stopped_in), []

    def stops_once(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return work(*args)

    monkeypatch.setattr(current, stopped_in, stops_once)
    with pytest.raises(Exception, match="stopped"):
        run()
    run()
    assert_same(rows_of(lake.read("gold", "current_games"), ["appid", *current.GAME_VALUES]), L.stream_responses_to_gold(root))
    players, achievements = lake.read("bronze", "player_lookups"), lake.read("bronze", "achievement_lookups")
    assert players.select("batch_id").distinct().count() == 3
    assert players.count() == tables.player_responses(spark, root).count()
    expected = lookups.flatten_achievement_responses(tables.achievement_responses(spark, root))
    assert_same(rows_of(achievements, expected.columns), rows_of(expected))


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), T.StructType().add("appid", "long").add("value", "integer"), buckets=8)
    rows = lambda ids, value: spark.createDataFrame([(i, value) for i in ids], table.schema)
    newer = lambda old, new: old.join(new, "appid", "left_anti").unionByName(new).where("value >= 0")
    assert table.read().count() == 0
    table.update(1, rows(range(50), 1), newer)
    files = set(table.read().inputFiles())
    touched = table.update(2, rows([3], 2), newer)
    assert len(touched) == 1 and len(files - set(table.read().inputFiles())) == 1
    assert table.update(2, rows(range(50), 9), newer) == touched  # a finished version stays as it is
    assert {r.appid: r.value for r in table.read().collect()} == {i: 1 + (i == 3) for i in range(50)}
    assert table.read(1).where("value != 1").isEmpty()
    table.update(5, rows(range(50), -1), newer)
    assert table.read().isEmpty() and table.read(4).count() == 50


def test_parts_are_replaced_and_found_by_later_sessions(spark, tmp_path):
    names = {"bronze": "parts_bronze"}
    for turn in range(2):
        lake = Lakehouse(spark, str(tmp_path), names)
        lake.create_layers("bronze")
        for part, rows in ((1, 3), (2, 4), (2, 5)):
            lake.replace_part(spark.range(rows + turn), "bronze", "numbers", "batch_id", part)
        lake.add_columns("bronze", "numbers", spark.range(1).withColumn("note", F.lit("x")))
        counts = {r.batch_id: r["count"] for r in lake.read("bronze", "numbers").groupBy("batch_id").count().collect()}
        assert counts == {1: 3 + turn, 2: 5 + turn}
        assert Path(lake.folder("bronze", "numbers"), "batch_id=2").is_dir()
        if not turn:
            spark.sql(f"DROP TABLE {lake.table_name('bronze', 'numbers')}")
