"""Settings that jobs give their session."""

from __future__ import annotations

from unlockstats.session import configure

FILES, SHUFFLES = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_tasks_get_small_pieces_unless_the_session_says_otherwise(spark):
    own = spark.newSession()
    own.conf.set(SHUFFLES, "8m")
    configure(own)
    assert (own.conf.get(FILES), own.conf.get(SHUFFLES)) == ("16m", "8m")


def test_many_small_files_share_a_task(spark, tmp_path):
    own = configure(spark.newSession())
    own.range(128).repartition(128).write.parquet(str(tmp_path / "replies"))
    assert own.read.parquet(str(tmp_path / "replies")).rdd.getNumPartitions() <= 16
