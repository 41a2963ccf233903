"""Streaming bronze loads of lookup responses: player counts and achievement rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from unlockstats import schemas
from unlockstats import settings as S
from unlockstats.operators import lookups
from unlockstats.session import configure
from unlockstats.sources.storage import Lakehouse
from unlockstats.sources.tables import spread


def read_landing(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    """The landing folder as a stream of arriving rows (declared schema, no inference).

    ``pattern`` restricts the stream to file names matching a glob, for a
    folder that lands several tables side by side.
    """
    configure(spark)
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_batches(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], lake: Lakehouse, table: str, checkpoint: str) -> None:
    """Process everything landed so far into a bronze table and stop.

    Each micro-batch is transformed and becomes the part of the table that its
    batch id names, so a batch replayed after a crash writes the same rows again
    instead of adding them twice; the checkpoint records which files each batch
    read, so a restart resumes after the last committed batch.  Rows are spread
    first if the session asks for it, since every row is parsed.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lake.within(batch.sparkSession).replace_part(transform(spread(batch)), S.BRONZE, table, "batch_id", batch_id)

    lake.create_layers(S.BRONZE)
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(each_batch).trigger(availableNow=True).start())
    query.awaitTermination()


def player_rows(responses: DataFrame) -> DataFrame:
    """Bronze rows of player lookups: one per landed row, 0 when no count was reported."""
    return lookups.parse_player_responses(responses).select(
        "load_id", "appid", "requested_at", "status", "player_count")


def load_player_responses(lake: Lakehouse, landing: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, pattern: str | None = None) -> None:
    """Take the landed player lookups into the bronze table ``player_lookups`` and stop."""
    stream = read_landing(lake.spark, landing, schemas.LOOKUP_RESPONSES, max_files_per_trigger, pattern)
    run_batches(stream, player_rows, lake, S.PLAYER_LOOKUPS_TABLE, checkpoint)


def load_achievement_responses(lake: Lakehouse, landing: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, pattern: str | None = None) -> None:
    """Take the landed achievement lookups into the bronze table ``achievement_lookups``, a row per element, and stop.

    A response's rows stay in one batch.
    """
    stream = read_landing(lake.spark, landing, schemas.LOOKUP_RESPONSES, max_files_per_trigger, pattern)
    run_batches(stream, lookups.flatten_achievement_responses, lake, S.ACHIEVEMENT_LOOKUPS_TABLE, checkpoint)
