"""Keep a computed result for the rest of a session under a name."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def keep_for_session(df: DataFrame, name: str) -> DataFrame:
    """Persist ``df`` (memory, spilling to disk) and register it as a temporary view.

    Meant for small results such as the report, which later session queries
    read repeatedly; large intermediates are better written with
    :mod:`tributary.sinks.store`.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.createOrReplaceTempView(name)
    return kept
