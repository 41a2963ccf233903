"""From raw documents to training windows: the stages of the corpus pipeline, in order.

Each stage takes a session, the documents that its predecessor kept and the
folder of the other tables.  All but the last return documents with the columns
they came with.  Null and empty texts pass all stages unless the quality judges
reject them.  Of documents with equal texts one stays; rows with the same id count
as one document and stay or go together.  Without documents no stage returns rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unlockstats.llm import decontamination, lines, neardup, packing, quality
from unlockstats.llm.files import stored
from unlockstats.llm.joins import broadcast_if_small


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifiers reject."""
    judges = quality.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, judges).where("quality_score >= 0.5").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that earlier documents hold; documents of which nothing is left go."""
    found = lines.remove_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & (F.trim(F.translate("text", "\n\r\t", "   ")) == "")
    found = found.where(~F.coalesce(emptied, F.lit(False)))
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.withColumn("n_chars", length).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every class of near-equal texts."""
    copies = stored(neardup.near_duplicates(docs).where("NOT kept").select("doc_id"), "near-copies")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of the benchmark, or a whole item of fewer.

    Items of one to four words count only where they fill a line.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.find_passages(docs, benchmark, shortest=5).where("n_hit = 0").select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into windows of 1024 token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
