"""Streaming loads: rows landing in pieces, with stops and restarts from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, rows_of
from unlockstats.operators import catalog, curate, lookups, marts
from unlockstats.sources import tables
from unlockstats.sources.storage import Lakehouse
from unlockstats.streaming import catalog as catalog_stream
from unlockstats.streaming import loads, summary


def land_in_pieces(root: str, table: str, pieces: int, order: str | None = None):
    """Split a table into ``pieces`` Parquet files; return the landing folder and the file paths."""
    data = pq.read_table(tables.table_path(root, table))
    if order:
        data = data.sort_by([(order.lstrip("-"), "descending" if order.startswith("-") else "ascending")])
    folder = tempfile.mkdtemp(prefix=f"landing-{table}-")
    staged = tempfile.mkdtemp(prefix=f"staged-{table}-")
    step = -(-data.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(staged, f"part-{i:04d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return folder, paths


def arrive(folder: str, path: str):
    """Make a staged file appear in the landing folder at once (write, then rename)."""
    target = os.path.join(folder, os.path.basename(path))
    tmp = os.path.join(folder, "." + os.path.basename(path) + ".tmp")
    with open(path, "rb") as src, open(tmp, "wb") as dst:
        dst.write(src.read())
    os.replace(tmp, target)


def run_in_stages(spark, load, folder, paths, stages, table, layer="bronze"):
    lake, checkpoint = Lakehouse.fresh(spark, "streamed"), tempfile.mkdtemp(prefix="checkpoint-")
    landed = 0
    for upto in stages:
        for path in paths[landed:upto]:
            arrive(folder, path)
        landed = upto
        load(lake, folder, checkpoint, max_files_per_trigger=1)
    # A run with nothing new adds nothing.
    load(lake, folder, checkpoint, max_files_per_trigger=1)
    return lake.read(layer, table)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_player_stream_restarts(spark, root):
    folder, paths = land_in_pieces(root, "player_responses", 5)
    got = run_in_stages(spark, loads.load_player_responses, folder, paths, [2, 3, 5], "player_lookups")
    expected = lookups.parse_player_responses(tables.player_responses(spark, root)).drop("counted")
    assert_same(rows_of(got, expected.columns), rows_of(expected))


def test_achievement_stream_restarts(spark, root):
    folder, paths = land_in_pieces(root, "achievement_responses", 4)
    got = run_in_stages(spark, loads.load_achievement_responses, folder, paths, [1, 4],
                        "achievement_lookups")
    expected = lookups.flatten_achievement_responses(tables.achievement_responses(spark, root))
    assert_same(rows_of(got, expected.columns), rows_of(expected))


@pytest.mark.parametrize("order", ["page", "fetched_at", "-page"])
def test_catalog_stream_waits_for_earlier_pages(spark, root, order):
    # Pages arrive in several pieces, interleaved across crawls or in reverse page order.
    folder, paths = land_in_pieces(root, "catalog_pages", 6, order=order)
    got = run_in_stages(spark, catalog_stream.load_catalog_pages, folder, paths, [1, 2, 4, 6], "catalog")
    expected = catalog.ingest_catalog(tables.catalog_pages(spark, root))
    assert_same(rows_of(got, expected.columns), rows_of(expected))


def test_summary_stream_matches_batch(spark, root):
    folder, paths = land_in_pieces(root, "achievement_rates", 3)
    got = run_in_stages(spark, summary.maintain_game_summary, folder, paths, [2, 3], "app_achievement_summary", "gold")
    expected = marts.game_summary(curate.eligible_achievements(tables.achievement_rates(spark, root)))
    assert_same(rows_of(got, expected.columns), rows_of(expected))
