"""Session settings and the shared working folder of a run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: a repeated key in a JSON body keeps its last
# value, as a JSON decoder does.  Day boundaries are computed in UTC by the
# jobs themselves, whatever the session time zone.
JOB_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Repetitive names and bodies take many times their size in files and shuffles once
# a task sorts or groups them, so tasks get smaller pieces than Spark's defaults.
# Replies land in many small files, and Spark counts 4 MB for opening each, which
# gives a task four of them; counted as less, some sixty share a task.
# A session that sets its own sizes keeps them.
PIECE_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the operators depend on."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    for key, size in PIECE_SIZES.items():
        spark.conf.set(key, spark.conf.get(key, size))
    return spark


def build_session(app_name: str = "unlockstats", master: str | None = None, **conf) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and the job settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        **JOB_SETTINGS,
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Without one, a local session
    uses its warehouse folder; on a cluster that may be a folder of one machine,
    so the setting is required there.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is an existing folder of its file system."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return store.exists(location) and store.getFileStatus(location).isDirectory()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder of its own for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/unlockstats/{purpose}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once into Parquet files in a folder of this run, then scanned."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
