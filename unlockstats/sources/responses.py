"""One responses table for all three kinds of raw API responses.

Partitioned by ``kind`` so a job that parses one kind prunes the other
partitions at planning time; never partitioned by app id, which would make
one tiny file per app.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unlockstats import schemas
from unlockstats.session import configure


def union_responses(pages: DataFrame, players: DataFrame, achievements: DataFrame) -> DataFrame:
    """All rows of the three landed tables, keyed by kind, run and request key."""
    cols = ["status", "body", "error"]
    return (pages.select(F.lit("catalog").alias("kind"), "load_id", F.col("page").alias("request_key"),
                         F.col("fetched_at").alias("at"), *cols)
            .unionByName(players.select(F.lit("players").alias("kind"), "load_id",
                                        F.col("appid").alias("request_key"),
                                        F.col("requested_at").alias("at"), *cols))
            .unionByName(achievements.select(F.lit("achievements").alias("kind"), "load_id",
                                             F.col("appid").alias("request_key"),
                                             F.col("requested_at").alias("at"), *cols)))


def write_responses(responses: DataFrame, path: str, mode: str = "append") -> None:
    """Write the responses table partitioned by kind (bodies stored byte for byte)."""
    responses.write.mode(mode).partitionBy("kind").parquet(path)


def read_responses(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """Scan the responses table, optionally one kind (partition pruning)."""
    configure(spark)
    df = spark.read.schema(schemas.RESPONSES).parquet(path).select(*schemas.RESPONSES.fieldNames())
    return df.filter(F.col("kind") == kind) if kind else df
