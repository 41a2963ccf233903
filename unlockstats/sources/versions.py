"""Current tables keyed by one column, of which a change rewrites only the buckets that it touches.

Rows lie in buckets by a hash of their key.  Every version of the table writes the
buckets that changed to a folder of its own and then notes them in a small list;
the table as of a version takes each bucket from the newest version that has it.
A version counts once it is noted, so a job that stops before that leaves the
table as it was, and one that repeats a finished version changes nothing.  Files
of unchanged buckets stay as they are, and earlier versions can still be read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unlockstats.session import is_folder

# Session setting: over how many buckets current tables are spread.
BUCKETS = "spark.unlockstats.buckets"

_NOTE = "version bigint, bucket int, filled boolean"


class VersionedTable:
    """A current table at ``path`` with a declared ``schema``.

    ``buckets``, by default those of the session setting ``BUCKETS``, must stay the
    same over the table's life; choose it so that a bucket's rows fit one task.  One job at a time may write the table, and an
    object sees the versions that others finished before its first use.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str = "appid", buckets: int | None = None):
        buckets = buckets or int(spark.conf.get(BUCKETS, "16"))
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets
        self._known: dict[int, dict[int, bool]] | None = None

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _notes(self) -> dict[int, dict[int, bool]]:
        """For each finished version, the buckets that it rewrote and whether they hold rows; read once, as a file listing is."""
        if self._known is None:
            self._known = {}
            if is_folder(self.spark, f"{self.path}/versions"):
                for note in self.spark.read.schema(_NOTE).parquet(f"{self.path}/versions").collect():
                    own = self._known.setdefault(note.version, {})
                    if note.bucket is not None:
                        own[note.bucket] = note.filled
        return self._known

    def written(self, version: int) -> list[int] | None:
        """The buckets that a finished version rewrote; None if it is not finished."""
        return sorted(self._notes()[version]) if version in self._notes() else None

    def places(self, version: int | None = None, buckets: list[int] | None = None) -> dict[int, str | None]:
        """The folder that holds each bucket as of a version, None for a bucket that has become empty."""
        places: dict[int, str | None] = {}
        for at in sorted(self._notes()):
            if version is None or at <= version:
                places |= {bucket: f"{self.path}/rows/version={at}/bucket={bucket}" if filled else None
                           for bucket, filled in self._notes()[at].items() if buckets is None or bucket in buckets}
        return places

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The table as of a version (the newest by default), or only some of its buckets."""
        paths = [path for path in self.places(version, buckets).values() if path]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def update(self, version: int, incoming: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Merge ``incoming`` rows into the buckets of their keys as a new version; the buckets that were rewritten.

        ``merge`` takes these buckets' rows and the incoming ones and returns what the
        buckets hold from now on.  ``incoming`` is computed twice, so it should be stored.
        """
        done = self.written(version)
        if done is not None:
            return done
        touched = sorted(r.bucket for r in incoming.select(self._bucket().alias("bucket")).distinct().collect())
        folder = f"{self.path}/rows/version={version}"
        rows = merge(self.read(version - 1, touched), incoming).select(*self.schema.fieldNames())
        rows.withColumn("bucket", self._bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder, compression="zstd")
        notes = [(version, b, is_folder(self.spark, f"{folder}/bucket={b}")) for b in touched] or [(version, None, False)]
        self.spark.createDataFrame(notes, _NOTE).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        self._notes()[version] = {bucket: filled for _, bucket, filled in notes if bucket is not None}
        return touched
