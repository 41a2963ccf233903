"""Calling the stats service from executors, one call per request row.

The caller supplies ``fetch(url) -> (status, body, error)``; it holds any
credentials, so none appear in the request table.  A failure becomes a
response row with a null status instead of failing the job.  Calls are
side effects in a lazy plan: write the result straight to storage before
any other use (``plans.service`` does), or a retried or re-evaluated task
calls the service again.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Fetch = Callable[[str], "tuple[int | None, str | None, str | None]"]

_OUT = "kind string, load_id bigint, appid bigint, requested_at timestamp, status int, body string, error string"


def _caller(fetch: Fetch):
    def call(batches):
        for batch in batches:
            statuses, bodies, errors, times = [], [], [], []
            for url in batch["url"]:
                times.append(datetime.now(timezone.utc))
                try:
                    status, body, error = fetch(url)
                except Exception as exc:  # the outcome is data, not a job failure
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                statuses.append(status)
                bodies.append(body)
                errors.append(error)
            yield pd.DataFrame({
                "kind": batch["kind"], "load_id": batch["load_id"], "appid": batch["appid"],
                "requested_at": pd.to_datetime(times, utc=True),
                "status": pd.array(statuses, dtype="Int32"), "body": bodies, "error": errors,
            })
    return call


def fetch_responses(requests: DataFrame, fetch: Fetch, load_id: int | None = None, parallelism: int | None = None) -> DataFrame:
    """One response row per request row (``kind, load_id, appid, url``), failures included.

    ``load_id`` sets the run of all requests.  ``parallelism`` bounds how many
    tasks call the service at once.
    """
    spread = requests if load_id is None else requests.withColumn("load_id", F.lit(load_id).cast("bigint"))
    if parallelism:
        spread = spread.repartition(parallelism)
    return spread.select("kind", "load_id", "appid", "url").mapInPandas(_caller(fetch), _OUT)


# Executors run the calling function without needing this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
