"""Lakes used by several sessions, tables stored as folders, and means at the edge of their range."""

import os

from pyspark.sql import functions as F

from unlockstats.operators import lookups, marts
from unlockstats.plans import jobs, queries, streams
from unlockstats.sources import tables
from unlockstats.sources.storage import Lakehouse

RATES = "appid bigint, game_name string, achievement_name string, percentage double, player_count bigint"


def test_a_later_session_goes_on_with_the_lake(spark, tmp_path):
    rows = spark.range(3)
    for expected in (3, 6):
        lake = Lakehouse(spark, str(tmp_path), {"bronze": "reopened_bronze", "silver": "reopened_silver"})
        lake.create_layers("bronze", "silver")
        lake.append(rows, "bronze", "numbers")
        lake.replace(rows, "silver", "numbers")
        assert lake.read("bronze", "numbers").count() == expected
        assert lake.read("silver", "numbers").count() == 3
        for layer in ("bronze", "silver"):  # a new session's catalog does not know the tables
            spark.sql(f"DROP TABLE {lake.table_name(layer, 'numbers')}")


def test_streams_read_folders_of_files_in_pieces(spark, data_root, tmp_path, monkeypatch):
    source = os.path.join(data_root, "sf0.001")
    tables.player_responses(spark, source).repartition(3).write.parquet(str(tmp_path / "player_responses.parquet"))
    monkeypatch.setattr(streams, "FILES_PER_COMMIT", 1)
    found, expected = streams.stream_player_responses(spark, str(tmp_path)), streams.stream_player_responses(spark, source)
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty()
    assert found.select(F.input_file_name().alias("f")).select(F.regexp_extract("f", "batch_id=(\\d+)", 1)).distinct().count() == 3


def test_a_mean_of_equal_rates_is_that_rate(spark):
    silver = spark.createDataFrame([(1, "g", f"a{k}", 0.1, 5) for k in range(10)], RATES)
    summary = marts.game_summary(silver)
    assert summary.first().avg_completion_percent == 0.1
    report = jobs.consistency_report(silver, summary, marts.hardest_achievements(silver), marts.completion_friendly_games(summary))
    jobs.check_consistency(report)


def test_a_newer_empty_list_removes_rows(spark):
    frame = lambda rows: spark.createDataFrame(rows, "appid bigint, achievement_name string, percentage double, load_id bigint, day int").select(
        "appid", "achievement_name", "percentage", "load_id", F.expr("make_timestamp_ntz(2026, 3, day, 0, 0, 0)").alias("requested_at"))
    current = frame([(1, "a", 5.0, 21, 1), (2, "b", 6.0, 21, 1), (3, "c", 7.0, 21, 9)])
    incoming = frame([(2, "b", 8.0, 21, 1), (3, "c", 9.0, 22, 5)])
    lists = frame([(1, None, None, 22, 2), (2, None, None, 21, 1), (3, None, None, 22, 5)])
    merged = lookups.merge_achievement_rates(current, incoming, lists)
    assert {(r.appid, r.percentage) for r in merged.collect()} == {(2, 8.0), (3, 7.0)}


def test_an_older_list_does_not_return_after_an_empty_newer_one(spark, tmp_path):
    # Made-up lookups: run 21 ends with an empty list, run 22 holds a list from before that.
    full = '{"achievementpercentages":{"achievements":[{"name":"a","percent":1}]}}'
    rows = [(21, 1, 2, full), (21, 1, 10, "{}"), (22, 1, 5, full), (21, 2, 3, "{}"), (22, 2, 4, full)]
    responses = spark.createDataFrame(rows, "load_id bigint, appid bigint, day int, body string").selectExpr(
        "load_id", "appid", "CAST(make_timestamp_ntz(2026, 3, day, 0, 0, 0) AS TIMESTAMP) AS requested_at", "200 AS status", "body", "CAST(NULL AS STRING) AS error")
    responses.write.parquet(tables.table_path(str(tmp_path), "achievement_responses"))
    assert [(r.appid, r.load_id) for r in queries.upsert_achievement_rates(spark, str(tmp_path)).collect()] == [(2, 22)]
