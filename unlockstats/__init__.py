"""Unlock statistics lakehouse on Spark.

Turns raw stats-service responses (a paged game catalog, current player
counts and per-achievement unlock rates) into bronze, silver and gold
tables, plus the reports a data team runs over them.  Every step is a
DataFrame-to-DataFrame function, so Catalyst plans the whole job and the
work runs on executors.
"""

__all__ = ["settings"]
