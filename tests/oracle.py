"""Runs SQL in DuckDB over the test tables, registered as views by name."""

from __future__ import annotations

import os

import duckdb

TABLES = ["catalog_pages", "app_catalog", "player_responses", "achievement_responses",
          "player_counts", "achievement_rates"]


def run_sql(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
