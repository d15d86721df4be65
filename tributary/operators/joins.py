"""Lookup joins that stay balanced when a few keys carry a large share of rows.

A remittance account can be the contributor of a large share of all gifts.  A
plain shuffle join sends all of its rows to one task.  Here the rows of such
*hot* keys are spread over ``buckets`` salt values, derived deterministically
from the row itself (so a recomputed task salts identically), and only the
dimension rows of the hot keys are replicated once per salt value.  Other
keys keep salt 0 and join as usual.  The extra dimension rows are bounded by
``len(hot) * buckets``; results are exactly those of the plain left join.

Hot keys are configuration (:attr:`ReportRules.hot_contacts`); keys that turn
hot unexpectedly are still split at runtime by adaptive execution's skew-join
handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def salt_rows(fact: DataFrame, key: str, hot: tuple[int, ...], buckets: int,
              spread_by: tuple[str, ...]) -> DataFrame:
    """Add the salt column: a row hash of ``spread_by`` for hot and null keys, 0 otherwise.

    Null keys match nothing, so they need no copies on the other side.
    """
    spread = F.pmod(F.xxhash64(*spread_by), F.lit(buckets)).cast("int")
    return fact.withColumn(SALT, F.when(F.col(key).isNull() | F.col(key).isin(*hot), spread).otherwise(F.lit(0)))


def salt_dimension(dim: DataFrame, key: str, hot: tuple[int, ...], buckets: int) -> DataFrame:
    """Replicate the dimension rows of hot keys once per salt value."""
    if not hot:
        return dim.withColumn(SALT, F.lit(0))
    salts = F.when(F.col(key).isin(*hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(
        F.array(F.lit(0)))
    return dim.withColumn(SALT, F.explode(salts))
