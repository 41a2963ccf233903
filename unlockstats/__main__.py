"""Command line: run the pipeline's layer jobs against a data folder.

    python -m unlockstats rebuild --data /data/landing --lake /data/lakehouse
    python -m unlockstats refresh --data /data/landing --lake /data/lakehouse

``rebuild`` replaces silver and gold from the bronze achievement rows of the
data folder; ``refresh`` loads all three bronze tables from landed responses
and then rebuilds.  Both finish with the gold consistency rules, failing the
run when any is broken, and print the row counts of the tables they wrote.
The layers are namespaces of the session's catalog; later runs on the same lake
append to its bronze tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from unlockstats import settings as S
from unlockstats.plans import jobs
from unlockstats.session import build_session
from unlockstats.sources import tables
from unlockstats.sources.storage import Lakehouse


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen layer job."""
    parser = argparse.ArgumentParser(prog="unlockstats")
    parser.add_argument("command", choices=["rebuild", "refresh"])
    parser.add_argument("--data", help="folder of landed and bronze tables")
    parser.add_argument("--lake", required=True, help="storage location of the bronze, silver and gold layers")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    had_session = SparkSession.getActiveSession() is not None
    spark = build_session(master=args.master)
    lake = Lakehouse(spark, args.lake)
    if args.command == "rebuild":
        counts = jobs.rebuild_silver_gold(lake, tables.achievement_rates(spark, args.data))
    else:
        counts = jobs.refresh_layers(lake, tables.catalog_pages(spark, args.data), tables.player_responses(spark, args.data),
                                     tables.achievement_responses(spark, args.data))
    report = jobs.consistency_report(
        lake.read(S.SILVER, S.ACHIEVEMENTS_TABLE), lake.read(S.GOLD, S.SUMMARY_TABLE),
        lake.read(S.GOLD, S.HARDEST_TABLE), lake.read(S.GOLD, S.FRIENDLY_TABLE))
    jobs.check_consistency(report)
    counts.show(truncate=False)
    if not had_session:
        spark.stop()


if __name__ == "__main__":
    main()
