"""Corpus jobs by name: each applies one operator to a whole table of a data folder.

Every function takes a session and the folder that holds the tables as
``<name>.parquet``, and returns the result as a DataFrame.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unlockstats.llm import (
    clusters,
    decontamination,
    language,
    lines,
    neardup,
    packing,
    quality,
    sharding,
    topk,
    toxicity,
    warc,
    wavelet,
)
from unlockstats.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into windows of 1024 ids: a row per piece, with a checksum of its ids."""
    windows = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer())
    pieces = windows.select("sequence_id", "ids", F.explode("pieces").alias("piece"))
    own = F.expr("substring(ids, int(4 * piece.offset + 1), int(4 * piece.length))")
    return pieces.select(
        "piece.doc_id", "piece.start", "piece.length", F.crc32(own).alias("ids_crc32"),
        "piece.doc_tokens", "sequence_id", "piece.offset",
    )


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents written as wavelet matrix files and read back: a checksum per document."""
    target = new_run_dir(spark, "token-ids")
    wavelet.write_token_files(_table(spark, folder, "documents"), _tokenizer(), target)
    ids = F.col("ids")
    return wavelet.read_token_files(spark, target).select(
        "doc_id", "start", (F.octet_length(ids) / 4).cast("bigint").alias("n_tokens"), F.crc32(ids).alias("ids_crc32")
    )


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items that it repeats and how many of its words they cover."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85 of 100 three-word shingles, directly or through others."""
    return neardup.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that earlier documents or lines already hold."""
    found = lines.remove_repeated_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "text", "n_lines", "n_removed")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    documents = _table(spark, folder, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    languages, chances = language.learn_languages(documents.where(_fold(4) != 2), vocabulary)
    found = language.identify_language(documents, languages, chances, vocabulary)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether a corpus should keep it."""
    documents = _table(spark, folder, "documents")
    judges = quality.learn_quality(documents, _table(spark, folder, "labels"))
    scored = quality.score_quality(documents.select("doc_id", "text", "lang", "source", "n_chars"), judges)
    return scored.select("doc_id", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).alias("kept"))


def score_toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    field = toxicity.learn_toxicity(documents.select("doc_id", "text").join(labels, "doc_id"))
    found = toxicity.score_toxicity(documents, field)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to compressed web archives and read back: its record's kind and payload."""
    target = new_run_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), target, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read_archives(spark, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """Add ``vector``: each component times ``scale``, rounded down; rows with a null or non-finite component are left out."""
    valid = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(valid).withColumn("vector", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by rounded inner product."""
    valid = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = _table(spark, folder, "embeddings").where(valid).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return topk.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to 16 shards of near-equal bytes and read back: their place, size and a checksum."""
    shards = sharding.write_shards(_table(spark, folder, "documents"), new_run_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of 64 components in 16 clusters, refined over three rounds from rows chosen by a hash of their ids."""
    vectors = whole_vectors(_table(spark, folder, "embeddings").where("size(embedding) = 64"), 64).select("vec_id", "vector")
    first = vectors.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)).limit(16).collect()
    found, centroids = clusters.cluster_vectors(vectors, np.array([r.vector for r in first], np.int64))
    named = spark.createDataFrame([(k, ",".join(map(str, c))) for k, c in enumerate(centroids.tolist())], "cluster int, centroid string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    about = named.join(sums, "cluster").select("cluster", "cluster_inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
    total = found.agg(F.sum("distance").alias("inertia"))
    return found.join(F.broadcast(about), "cluster").crossJoin(F.broadcast(total)).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
