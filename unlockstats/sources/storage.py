"""The bronze, silver and gold layers as catalog namespaces.

Raw tables are appended to; derived tables are replaced in full.  The table
format is an argument (Parquet by default, since it needs no extra jars).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unlockstats import settings
from unlockstats.session import is_folder, new_run_dir
from unlockstats.sources.versions import VersionedTable

LAYERS = (settings.BRONZE, settings.SILVER, settings.GOLD)


class Lakehouse:
    """Namespaces for the three layers, rooted at one storage location.

    ``namespaces`` maps each logical layer name to the catalog namespace that
    holds it, so a test or a one-off rebuild can use namespaces of its own
    while reports still speak of ``bronze``, ``silver`` and ``gold``.
    """

    def __init__(self, spark: SparkSession, location: str, namespaces: dict[str, str] | None = None,
                 fmt: str = "parquet"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.namespaces = {layer: layer for layer in LAYERS}
        self.namespaces.update(namespaces or {})
        self.fmt = fmt

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "lakehouse", fmt: str = "parquet") -> "Lakehouse":
        """Empty layers in a new folder, with namespaces no earlier run used."""
        tag = uuid.uuid4().hex[:10]
        return cls(spark, new_run_dir(spark, purpose),
                   {layer: f"{layer}_{tag}" for layer in LAYERS}, fmt)

    def within(self, session: SparkSession) -> "Lakehouse":
        """The same layers for the session that a stream gives its batches."""
        return Lakehouse(session, self.location, self.namespaces, self.fmt)

    def create_layers(self, *layers: str) -> None:
        """Create the namespaces if missing (idempotent)."""
        for layer in layers or LAYERS:
            ns = self.namespaces[layer]
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION '{self.location}/{ns}.db'")

    def table_name(self, layer: str, table: str) -> str:
        """Quoted catalog name of a layer table."""
        return f"`{self.namespaces[layer]}`.`{table}`"

    def exists(self, layer: str, table: str) -> bool:
        """True when the layer holds the table."""
        return self.spark.catalog.tableExists(table, self.namespaces[layer])

    def folder(self, layer: str, table: str) -> str:
        """Where a layer table's files are."""
        return f"{self.location}/{self.namespaces[layer]}.db/{table}"

    def reopen(self, layer: str, table: str) -> None:
        """Enter a table that an earlier session wrote into this session's catalog."""
        folder, name = self.folder(layer, table), self.table_name(layer, table)
        if not self.exists(layer, table) and is_folder(self.spark, folder):
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {self.fmt} LOCATION '{folder}'")
            if self.spark.sql(f"DESCRIBE {name}").where("col_name = '# Partition Information'").count():
                self.spark.catalog.recoverPartitions(name)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        """Create the table or add rows to it, also one of an earlier session; nothing is deduplicated."""
        self.reopen(layer, table)
        df.write.format(self.fmt).mode("append").option("path", self.folder(layer, table)).saveAsTable(self.table_name(layer, table))

    def replace(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace a derived table in full, also one of an earlier session."""
        df.write.format(self.fmt).mode("overwrite").option("path", self.folder(layer, table)).saveAsTable(self.table_name(layer, table))

    def add_columns(self, layer: str, table: str, df: DataFrame) -> None:
        """Give an existing table the columns that only ``df`` has; stored rows hold null there."""
        if self.exists(layer, table):
            known = set(self.read(layer, table).columns)
            new = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in known)
            if new:
                self.spark.sql(f"ALTER TABLE {self.table_name(layer, table)} ADD COLUMNS ({new})")

    def replace_part(self, df: DataFrame, layer: str, table: str, part: str, value: int) -> None:
        """Make ``df`` the rows of the table that have ``part = value``; the other rows and their files stay.

        The table is partitioned by ``part`` and created if missing.  A load that
        writes each piece as a part of its own can be repeated after a crash.
        """
        self.reopen(layer, table)
        name, df = self.table_name(layer, table), df.drop(part)
        if not self.exists(layer, table):
            empty = df.limit(0).withColumn(part, F.lit(value).cast("bigint"))
            empty.write.format(self.fmt).partitionBy(part).option("path", self.folder(layer, table)).saveAsTable(name)
        columns = ", ".join(f"`{c}`" for c in self.spark.table(name).columns if c != part)
        df.sparkSession.sql(f"INSERT OVERWRITE {name} PARTITION (`{part}` = {int(value)}) SELECT {columns} FROM {{rows}}", rows=df)

    def show_versions(self, layer: str, table: str, versions: VersionedTable, changed: list[int] | None = None) -> None:
        """Make a layer table show the newest buckets of a versioned table: no file is copied, its partitions move.

        ``changed`` names the buckets to move; without it, or where the session
        does not know the table yet, all are set.
        """
        name = self.table_name(layer, table)
        if not self.exists(layer, table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in versions.schema)
            self.spark.sql(f"CREATE TABLE {name} ({columns}, bucket INT) USING parquet PARTITIONED BY (bucket) LOCATION '{versions.path}/table'")
            changed = None
        places = versions.places(buckets=changed)
        for bucket, path in places.items():
            part = f"PARTITION (bucket = {bucket})"
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part} LOCATION '{path}'" if path else f"ALTER TABLE {name} DROP IF EXISTS {part}")
            if path:
                self.spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{path}'")

    def read(self, layer: str, table: str) -> DataFrame:
        """Scan a layer table."""
        return self.spark.table(self.table_name(layer, table))

    def list_tables(self, layer: str) -> DataFrame:
        """The tables of one layer, as ``SHOW TABLES`` lists them."""
        return self.spark.sql(f"SHOW TABLES IN `{self.namespaces[layer]}`")

    def row_counts(self, tables: list[tuple[str, str]]) -> DataFrame:
        """One row per (layer, table): its logical name and current row count."""
        parts = None
        for layer, table in tables:
            part = self.read(layer, table).groupBy().count().selectExpr(
                f"'{layer}.{table}' AS table_name", "CAST(count AS BIGINT) AS row_count")
            parts = part if parts is None else parts.unionByName(part)
        return parts
