"""Layer jobs: appends and replaces, rebuilds, the consistency check, approximations and fetching."""

from __future__ import annotations

import math
import tempfile
import os

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as B
from tests.oracle import run_sql
from unlockstats.operators import curate, lookups, marts
from unlockstats.plans import jobs
from unlockstats.plans import queries as Q
from unlockstats.sources import tables
from unlockstats.sources.fetch import fetch_responses
from unlockstats.sources.storage import Lakehouse


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_append_doubles_replace_does_not(spark):
    lake = Lakehouse.fresh(spark, "storage-test")
    lake.create_layers()
    lake.create_layers()
    df = spark.createDataFrame([(1, "a"), (2, "b")], "appid bigint, name string")
    lake.append(df, "bronze", "t")
    lake.append(df, "bronze", "t")
    lake.replace(df, "silver", "t")
    lake.replace(df, "silver", "t")
    assert lake.read("bronze", "t").count() == 4
    assert lake.read("silver", "t").count() == 2
    assert [r.tableName for r in lake.list_tables("silver").collect()] == ["t"]


def test_rebuild_twice_gives_same_counts(spark, root):
    lake = Lakehouse.fresh(spark, "rebuild-test")
    rates = tables.achievement_rates(spark, root)
    first = {r.table_name: r.row_count for r in jobs.rebuild_silver_gold(lake, rates).collect()}
    second = {r.table_name: r.row_count for r in jobs.rebuild_silver_gold(lake, rates).collect()}
    assert first == second
    sql = curate.ELIGIBLE_ROWS_SQL
    assert first["silver.global_achievements"] == run_sql(root, sql + "SELECT COUNT(*) FROM silver")[0][0]
    assert first["gold.app_achievement_summary"] == first["gold.completion_friendly_games"]
    assert [r.tableName for r in lake.list_tables("gold").orderBy("tableName").collect()] == sorted(
        ["app_achievement_summary", "hardest_achievements", "completion_friendly_games"])


def test_refresh_chains_the_layers(spark, root):
    counts = {r.table_name: r.row_count for r in Q.refresh_from_responses(spark, root).collect()}
    assert counts == B.refresh_counts(root)


def test_consistency_check_passes_and_fails(spark, root):
    report = Q.gold_consistency_check(spark, root).collect()
    assert {r.rule: r.violations for r in report} == dict.fromkeys(jobs.CONSISTENCY_RULES, 0)
    silver = curate.eligible_achievements(tables.achievement_rates(spark, root))
    summary = marts.game_summary(silver)
    broken_hardest = marts.hardest_achievements(silver).union(
        silver.filter(F.col("percentage") == 0).limit(1))
    bad = jobs.consistency_report(silver, summary, broken_hardest,
                                  marts.completion_friendly_games(summary).limit(3))
    with pytest.raises(jobs.ConsistencyError):
        jobs.check_consistency(bad)


def test_approx_distinct_within_five_percent(spark, root):
    approx = Q.approx_distinct_achievements(spark, root)
    exact = Q.game_summary(spark, root)
    joined = approx.join(exact, ["appid", "game_name"]).collect()
    assert joined
    for r in joined:
        assert abs(r.approx_achievements - r.total_achievements) <= 0.05 * r.total_achievements


def test_approx_quartiles_within_rank_error(spark, root):
    silver = curate.eligible_achievements(tables.achievement_rates(spark, root))
    values = {}
    for r in silver.filter(F.col("percentage").isNotNull()).collect():
        values.setdefault((r.appid, r.game_name), []).append(r.percentage)
    for r in marts.approx_unlock_rate_quantiles(silver).collect():
        v = sorted(values.get((r.appid, r.game_name), []))
        assert r.n == len(v)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            if not v:
                assert got is None
                continue
            target, slack = math.ceil(q * len(v)), max(1, 0.01 * len(v))
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(p - target) <= slack for p in positions)


def test_player_count_quantiles(spark, root):
    row = Q.approx_player_count_quantiles(spark, root).collect()[0]
    v = sorted(r.player_count for r in tables.player_counts(spark, root).collect() if r.player_count is not None)
    assert (row.n, row.zeros, row.max) == (len(v), v.count(0), v[-1])
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        positions = [i + 1 for i, x in enumerate(v) if x == got]
        assert any(abs(p - math.ceil(q * len(v))) <= max(1, 0.01 * len(v)) for p in positions)


def made_up_service(url):
    """Made-up stand-in for the stats service: even ids answer, odd ids time out."""
    appid = int(url.rsplit("=", 1)[1])
    if appid % 2:
        raise TimeoutError("read timed out")
    return 200, '{"response":{"player_count":%d}}' % appid, None


def test_fetch_lands_one_row_per_request(spark):
    apps = spark.createDataFrame([(i, f"app{i}") for i in range(1, 41)], "appid bigint, name string")
    requests = lookups.build_lookup_requests(apps, "https://stats.example.invalid/").filter(
        F.col("kind") == "players")
    landed = fetch_responses(requests, made_up_service, load_id=99, parallelism=4).collect()
    assert len(landed) == 40
    assert {r.appid for r in landed} == set(range(1, 41))
    failures = [r for r in landed if r.status is None]
    assert len(failures) == 20 and all(r.error.startswith("TimeoutError") for r in failures)
    parsed = lookups.parse_player_responses(spark.createDataFrame(landed).drop("kind")).collect()
    assert {(r.appid, r.player_count) for r in parsed if r.counted} == {(i, i) for i in range(2, 41, 2)}


def test_request_urls(spark):
    apps = spark.createDataFrame([(7, "x"), (7, "y"), (8, None)], "appid bigint, name string")
    urls = lookups.build_lookup_requests(apps, "https://h.example//", "/p/", "a/").collect()
    assert sorted((r.kind, r.url) for r in urls) == [
        ("achievements", "https://h.example/a/?gameid=7"), ("players", "https://h.example/p/?appid=7")]


def test_command_line_rebuild(spark, root, capsys):
    from unlockstats.__main__ import main

    lake_dir = tempfile.mkdtemp(prefix="cli-lake-")
    main(["rebuild", "--data", root, "--lake", lake_dir])
    out = capsys.readouterr().out
    assert "silver.global_achievements" in out and "gold.completion_friendly_games" in out


def test_spread_only_when_asked_to(spark):
    from unlockstats.sources.tables import PARSE_PARTITIONS, spread

    rows = spark.range(100).coalesce(1)
    assert spread(rows) is rows
    assert spread(rows, partitions=4).rdd.getNumPartitions() == 4
    spark.conf.set(PARSE_PARTITIONS, "3")
    try:
        assert spread(rows).rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset(PARSE_PARTITIONS)


def test_run_folders_live_under_the_checkpoint_folder(spark):
    from unlockstats.session import new_run_dir, shared_dir

    base = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark).endswith(base.rstrip("/").split(":", 1)[-1])
    first, second = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert first != second and first.startswith(shared_dir(spark))


def test_fetch_calls_the_service_once_per_request(spark):
    calls = tempfile.mkdtemp(prefix="fetch-calls-")
    log = os.path.join(calls, "calls.txt")

    def counting_service(url):
        """Made-up stand-in that records every call it receives."""
        with open(log, "a") as f:
            f.write(url + "\n")
        return 200, '{"response":{"player_count":1}}', None

    apps = spark.createDataFrame([(i, f"app{i}") for i in range(1, 26)], "appid bigint, name string")
    requests = lookups.build_lookup_requests(apps, "https://stats.example.invalid")
    fetch_responses(requests, counting_service, load_id=7, parallelism=3).write.format("noop").mode(
        "overwrite").save()
    with open(log) as f:
        urls = f.read().split()
    assert len(urls) == 50 and len(set(urls)) == 50
