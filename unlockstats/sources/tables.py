"""Scans of the landed and bronze tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unlockstats import schemas
from unlockstats.session import configure


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables whose rows carry raw response bodies, parsed row by row.
RAW_BODY_TABLES = frozenset({"catalog_pages", "player_responses", "achievement_responses"})


# Session setting: over how many partitions raw bodies are spread before they are parsed.
PARSE_PARTITIONS = "spark.unlockstats.parsePartitions"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin rows over ``partitions``, by default those of the session setting ``PARSE_PARTITIONS``.

    Parsing JSON bodies is CPU work per row; a table of a few files with one row
    group each parses in as few tasks.  Set it for such tables.  Without it, rows
    stay in the splits of their scan and are not shuffled.
    """
    partitions = partitions or int(df.sparkSession.conf.get(PARSE_PARTITIONS, "0"))
    return df.repartition(partitions) if partitions else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one of the known tables under ``root`` with its declared schema.

    Filters and projections applied later reach the Parquet scan, so only
    the needed columns and row groups are read.  Raw response tables are
    spread as :func:`spread` describes.
    """
    configure(spark)
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))
    return spread(df) if name in RAW_BODY_TABLES else df


def catalog_pages(spark: SparkSession, root: str) -> DataFrame:
    """Scan the landed ``catalog_pages`` table under ``root``."""
    return read_table(spark, root, "catalog_pages")


def app_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Scan the landed ``app_catalog`` table under ``root``."""
    return read_table(spark, root, "app_catalog")


def player_responses(spark: SparkSession, root: str) -> DataFrame:
    """Scan the landed ``player_responses`` table under ``root``."""
    return read_table(spark, root, "player_responses")


def achievement_responses(spark: SparkSession, root: str) -> DataFrame:
    """Scan the landed ``achievement_responses`` table under ``root``."""
    return read_table(spark, root, "achievement_responses")


def player_counts(spark: SparkSession, root: str) -> DataFrame:
    """Scan the landed ``player_counts`` table under ``root``."""
    return read_table(spark, root, "player_counts")


def achievement_rates(spark: SparkSession, root: str) -> DataFrame:
    """Scan the landed ``achievement_rates`` table under ``root``."""
    return read_table(spark, root, "achievement_rates")
