"""Catalog pages ingested as they land, each crawl released in page order.

A page may only be emitted once every earlier page of its crawl is known,
and nothing after the crawl's first bad or missing page may ever appear.
Each micro-batch therefore

1. parses its pages once and stages their status (one small row per page)
   and their entries, in folders named by the batch id;
2. recomputes every crawl's cut from the staged page statuses, before and
   after this batch;
3. appends the entries of the pages between the two cuts, reading only the
   staged batches that hold those pages.

Every write replaces a folder or part of a table named by the batch id, so a
batch replayed after a crash writes the same rows again instead of adding
them twice; the stream's checkpoint records which files each batch read.
No crawl is gathered into one task: the cuts are aggregations over page
statuses and the entries move by joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unlockstats import schemas
from unlockstats import settings as S
from unlockstats.operators import catalog
from unlockstats.sources.storage import Lakehouse
from unlockstats.streaming.loads import read_landing

_STAGED_PAGES = T.StructType([
    T.StructField("load_id", T.LongType()), T.StructField("page", T.LongType()),
    T.StructField("problem", T.StringType()), T.StructField("batch_id", T.LongType()),
])
_STAGED_ENTRIES = T.StructType([
    T.StructField("load_id", T.LongType()), T.StructField("page", T.LongType()),
    T.StructField("appid", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _stage(batch: DataFrame, batch_id: int, staging: str) -> None:
    checked = catalog.checked_pages(batch).persist()
    checked.select("load_id", "page", "problem").write.mode("overwrite").parquet(
        _batch_folder(f"{staging}/pages", batch_id))
    entries = checked.filter(F.col("problem").isNull()).select(
        "load_id", "page", F.explode("entries").alias("key", "payload"))
    entries.select("load_id", "page", catalog.app_key(F.col("key")).alias("appid"),
                   catalog.entry_name(F.col("payload")).alias("name")).write.mode("overwrite").parquet(
        _batch_folder(f"{staging}/entries", batch_id))
    checked.unpersist()


def released_pages(pages: DataFrame, batch_id: int) -> DataFrame:
    """Pages whose entries this batch releases: between each crawl's cut before and after it.

    ``pages`` are the staged statuses; a page staged twice counts from its
    first arrival.
    """
    first = pages.filter(F.col("batch_id") <= batch_id).groupBy("load_id", "page").agg(
        F.min(F.struct("batch_id", "problem")).alias("f"))
    first = first.select("load_id", "page", F.col("f.batch_id").alias("batch_id"), F.col("f.problem").alias("problem"))
    now = catalog.crawl_cuts(first).select("load_id", F.col("stop_page").alias("end"))
    before = catalog.crawl_cuts(first.filter(F.col("batch_id") < batch_id)).select(
        "load_id", F.col("stop_page").alias("start"))
    ranges = now.join(before, "load_id", "left").select(
        "load_id", F.coalesce("start", F.lit(0).cast("bigint")).alias("start"), "end")
    return (first.join(ranges, "load_id")
            .filter((F.col("page") >= F.col("start")) & (F.col("page") < F.col("end")))
            .select("load_id", "page", "batch_id"))


def _release(lake: Lakehouse, batch_id: int, staging: str) -> None:
    spark = lake.spark
    pages = spark.read.schema(_STAGED_PAGES).parquet(f"{staging}/pages")
    released = released_pages(pages, batch_id)
    # Only the staged batches holding released pages are read (a short list of batch ids).
    holding = [r.batch_id for r in released.select("batch_id").distinct().collect()]
    entries = spark.read.schema(_STAGED_ENTRIES).parquet(f"{staging}/entries").filter(
        F.col("batch_id").isin(holding))
    rows = entries.join(released, ["load_id", "page", "batch_id"], "left_semi").select(
        "load_id", F.col("page").alias("source_page"), "appid", "name")
    lake.replace_part(rows, S.BRONZE, S.CATALOG_TABLE, "batch_id", batch_id)


def load_catalog_pages(lake: Lakehouse, landing: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, pattern: str | None = None) -> None:
    """Take the catalog pages landed so far into the bronze catalog table and stop."""
    staging = f"{checkpoint}/crawl_pages"
    stream = read_landing(lake.spark, landing, schemas.CATALOG_PAGES, max_files_per_trigger, pattern)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _stage(batch, batch_id, staging)
        _release(lake.within(batch.sparkSession), batch_id, staging)

    lake.create_layers(S.BRONZE)
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(each_batch).trigger(availableNow=True).start())
    query.awaitTermination()
