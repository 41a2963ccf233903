"""Silver and gold on hand-built rows covering the threshold and aggregation edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from unlockstats.operators import curate, marts
from unlockstats.schemas import ACHIEVEMENT_RATES


def _rows():
    rows = []

    def add(appid, game, names, pcts, players):
        for n, p, c in zip(names, pcts, players):
            rows.append((appid, game, n, p, c))

    ten = [f"A{i}" for i in range(10)]
    add(1, "One", ten, [float(10 * i) for i in range(10)], [100] * 10)       # inclusive threshold, 0%
    add(2, "Two", ten[:9], [50.0] * 9, [100] * 9)                            # one row short
    add(3, "Three", ten, [50.0] * 10, [1] * 10)                              # 1 player is not active
    add(4, "Four", ten, [50.0] * 10, [2] * 10)                               # boundary, ties
    add(5, "Five", ten, [50.0] * 10, [None] * 10)                            # null players
    five = ten[:5]
    add(6, "Six", five * 2, [20.0, 40.0, 60.0, 80.0, 100.0] * 2, [7] * 10)   # loaded twice
    add(7, "Seven", ten, [None] * 10, [5] * 10)                              # null rates
    add(8, "Old", ten[:6], [25.0] * 6, [3] * 6)                              # renamed game
    add(8, "New", ten[6:], [75.0] * 4, [3] * 4)
    add(9, "Nine", ten, [50.0] * 10, [4] * 6 + [0] * 4)                      # filter before count
    add(10, "Ten", [None] * 10, [10.0] * 10, [3] * 5 + [8] * 5)              # null names
    add(None, "Nobody", ten, [50.0] * 10, [9] * 10)                          # null key
    return rows


@pytest.fixture(scope="module")
def bronze(spark):
    return spark.createDataFrame(_rows(), ACHIEVEMENT_RATES)


def test_silver_rows(bronze):
    silver = curate.eligible_achievements(bronze)
    assert silver.count() == 60
    assert sorted(r.appid for r in silver.select("appid").distinct().collect()) == [1, 4, 6, 7, 8, 10]


def test_rejections_account_for_every_row(bronze):
    silver = curate.eligible_achievements(bronze)
    rejected = curate.silver_rejections(bronze)
    assert silver.count() + rejected.count() == bronze.count()
    reasons = {(r.appid, r.reason) for r in rejected.select("appid", "reason").distinct().collect()}
    assert (3, "inactive") in reasons and (2, "too_few_rows") in reasons
    assert (9, "inactive") in reasons and (9, "too_few_rows") in reasons


def test_summary_values(bronze):
    summary = marts.game_summary(curate.eligible_achievements(bronze))
    got = {(r.appid, r.game_name): (r.total_achievements, r.avg_completion_percent, r.hardest_achievement_percent,
                                    r.easiest_achievement_percent, r.player_count) for r in summary.collect()}
    assert got == {
        (1, "One"): (10, 45.0, 0.0, 90.0, 100),
        (4, "Four"): (10, 50.0, 50.0, 50.0, 2),
        (6, "Six"): (5, 60.0, 20.0, 100.0, 7),
        (7, "Seven"): (10, None, None, None, 5),
        (8, "Old"): (6, 25.0, 25.0, 25.0, 3),
        (8, "New"): (4, 75.0, 75.0, 75.0, 3),
        (10, "Ten"): (0, 10.0, 10.0, 10.0, 8),
    }


def test_hardest_list_drops_zero_and_null(bronze):
    hardest = marts.hardest_achievements(curate.eligible_achievements(bronze))
    assert hardest.count() == 49
    pcts = [r.percentage for r in hardest.collect()]
    assert pcts == sorted(pcts) and min(pcts) > 0


def test_completion_order(bronze):
    summary = marts.game_summary(curate.eligible_achievements(bronze))
    order = [(r.appid, r.game_name) for r in marts.completion_friendly_games(summary).collect()]
    assert order == [(8, "New"), (6, "Six"), (4, "Four"), (1, "One"), (8, "Old"), (10, "Ten"), (7, "Seven")]


def test_hardest_per_game_keeps_ties(bronze):
    per_game = marts.hardest_achievement_per_game(curate.eligible_achievements(bronze))
    four = per_game.filter(F.col("appid") == 4).collect()
    assert len(four) == 10 and {r.percentage for r in four} == {50.0}
    one = per_game.filter(F.col("appid") == 1).collect()
    assert [(r.achievement_name, r.percentage) for r in one] == [("A1", 10.0)]
    ten = per_game.filter(F.col("appid") == 10).collect()
    assert [(r.achievement_name, r.percentage) for r in ten] == [(None, 10.0)]
    assert per_game.filter(F.col("appid") == 7).count() == 0


def test_bands_put_100_in_band_90(bronze):
    bands = marts.unlock_rate_bands(curate.eligible_achievements(bronze))
    six = {r.band_start: (r.rows, r.distinct_names) for r in bands.filter(F.col("appid") == 6).collect()}
    assert six == {20: (2, 1), 40: (2, 1), 60: (2, 1), 80: (2, 1), 90: (2, 1)}


def test_unobtained(bronze):
    zero = marts.unobtained_achievements(curate.eligible_achievements(bronze)).collect()
    assert [(r.appid, r.achievement_name, r.rows) for r in zero] == [(1, "A0", 1)]


def test_silver_is_idempotent(bronze):
    silver = curate.eligible_achievements(bronze)
    again = curate.eligible_achievements(silver)
    assert sorted(map(tuple, silver.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_quarantine_reasons(spark):
    rows = [(1, "G", None, 5.0, 3), (1, "G", "a", None, 3), (1, "G", "b", -1.0, 3), (1, "G", "c", 100.5, 3),
            (1, "G", "d", 0.0, 3), (1, "G", "e", 100.0, 3), (1, "G", "", 1.0, 3), (1, "G", None, None, 3)]
    clean, quarantined = curate.split_quarantine(spark.createDataFrame(rows, ACHIEVEMENT_RATES))
    assert sorted(r.achievement_name for r in clean.collect()) == ["", "d", "e"]
    assert sorted((r.achievement_name or "-", r.reason) for r in quarantined.collect()) == [
        ("-", "null_name"), ("-", "null_name"), ("a", "null_percentage"), ("b", "out_of_range"), ("c", "out_of_range")]
