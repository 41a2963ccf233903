"""Shards on small made-up rows: every record once, sizes near equal, places without gaps."""

import numpy as np
from pyspark.sql import functions as F

from unlockstats.llm import sharding

DOCUMENTS = "doc_id bigint, text string, shard string, tie int"


def placed(frame):
    """The shards' rows, after checking that slots have no gaps."""
    rows = frame.collect()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    return rows


def test_shards_hold_every_record_once_in_equal_sizes(spark, tmp_path):
    texts = [None, "", "é" * 40] + ["x" * (k % 97) for k in range(900)] + ["long " * 400] * 3
    docs = spark.createDataFrame([(k, t, "old", k) for k, t in enumerate(texts)], DOCUMENTS)
    rows = placed(sharding.write_shards(docs, str(tmp_path / "shards"), shards=4))
    assert sorted((r.doc_id, r.text, r.tie) for r in rows) == [(k, t, k) for k, t in enumerate(texts)]
    sizes = [sum(len((r.text or "").encode()) + 1 for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 0.05 * max(sizes)


def test_a_text_of_most_records_is_spread_over_all_shards(spark, tmp_path):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "the same text").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    rows = placed(sharding.write_shards(docs, str(tmp_path / "shards"), shards=5))
    counts = np.bincount([r.shard for r in rows], minlength=5)
    assert len(rows) == 3000 and counts.max() - counts.min() < 60


def test_large_shards_have_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "TASK_BYTES", 500)
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    shards = sharding.write_shards(docs, str(tmp_path / "shards"), shards=2)
    assert len(placed(shards)) == 400 and len(shards.inputFiles()) > 4


def test_few_repeated_or_no_records(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", "", 0), (1, "a", "", 0), (None, None, None, None)], DOCUMENTS)
    assert len(placed(sharding.write_shards(docs, str(tmp_path / "few")))) == 3
    empty = sharding.write_shards(docs.limit(0), str(tmp_path / "none"))
    assert empty.columns == ["doc_id", "text", "tie", "slot", "shard"] and empty.count() == 0


def test_a_key_that_fills_whole_ranges_gets_its_own():
    keys = np.array([5] * 50 + list(range(100, 150)))
    splitters = sharding.choose_splitters(keys, np.ones(100), 10)
    assert {5, 6} <= set(splitters.tolist())
