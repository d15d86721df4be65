"""Salted lookups give the plain join's rows and spread a hot key over many tasks."""

from __future__ import annotations

import dataclasses

from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from tributary import queries
from tributary.operators.joins import SALT, salt_dimension, salt_rows
from tributary.rules import DEFAULT_RULES


def test_salting_changes_no_eligible_row(spark, sf001):
    plain = dataclasses.replace(DEFAULT_RULES, hot_contacts=())
    wide = dataclasses.replace(DEFAULT_RULES, salt_buckets=7)
    base = sorted(rows_of_spark(queries.eligible_contributions(spark, sf001, plain)), key=str)
    assert sorted(rows_of_spark(queries.eligible_contributions(spark, sf001, DEFAULT_RULES)), key=str) == base
    assert sorted(rows_of_spark(queries.eligible_contributions(spark, sf001, wide)), key=str) == base


def test_hot_key_rows_spread_over_partitions(spark):
    # made-up facts: key 1 holds nine rows in ten
    facts = spark.range(0, 20000).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(F.lit(1)).alias("k"))
    dim = spark.range(0, 20000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    previous = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = (salt_rows(facts, "k", (1,), 16, ("row_id",))
                  .join(salt_dimension(dim, "k", (1,), 16), ["k", SALT], "left"))
        sizes = [r["n"] for r in joined.groupBy(F.spark_partition_id().alias("p"))
                 .agg(F.count(F.lit(1)).alias("n")).collect()]
        assert joined.where(F.col("v").isNull()).count() == 0
        assert joined.count() == 20000
        assert max(sizes) < 0.5 * 20000
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
