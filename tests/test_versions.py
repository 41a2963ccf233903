"""How current tables are stored."""

from __future__ import annotations

from unlockstats import schemas
from unlockstats.sources.versions import VersionedTable


def test_every_version_is_stored_tightly(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), schemas.CURRENT_GAMES, buckets=2)
    rows = spark.createDataFrame([(1, 10, 5.0, 1.0, 9.0, 7)], schemas.CURRENT_GAMES)
    table.update(0, rows, lambda current, incoming: current.unionByName(incoming))
    files = list(tmp_path.glob("rows/version=0/bucket=*/*.parquet"))
    assert files and all(".zstd." in f.name for f in files)
