"""Files and intermediate tables on storage shared by the cluster."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from unlockstats.session import new_run_dir


def write_file(path: str, data: bytes) -> None:
    """Write a file whole or not at all; a repeated task replaces it by the same bytes.

    ``path`` is a URI, or an absolute path on a file system that all executors mount.
    """
    store, inner = fs.FileSystem.from_uri(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    part = f"{inner}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, inner)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result as a table in the run's shared folder, and read it from there."""
    folder = new_run_dir(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
