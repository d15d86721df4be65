"""What each merger correction still changes, so that those the registry has caught up with can go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.measures import MONEY
from tributary.operators.hierarchy import fired_correction
from tributary.operators.totals import Pipeline
from tributary.operators.trailing import local_trailing_average
from tributary.rules import ReportRules
from tributary.sources.tables import Tables


def merger_correction_impact(tables: Tables, rules: ReportRules) -> DataFrame:
    """Per id that a correction is listed under: the units and money it moves, and the members it leaves behind.

    A row falls to the first correction that matches it, and is moved if it isn't at the
    target already.  Corrections that move nothing are listed too.  Sizes follow the
    registry alone, so ``left_size`` counts members whom the report still shows at the old root.
    """
    listed = tables.spark.createDataFrame(
        [(s, r.target) for r in rules.root_rules for s in r.sources], "source_id bigint, target_id bigint")

    def moved(rows: DataFrame, *measures) -> DataFrame:
        # the corrections are a few rows of configuration
        return (rows.withColumn("source_id", fired_correction("root_id", "unit_id", rules)).join(listed, "source_id")
                .where(~F.col("root_id").eqNullSafe(F.col("target_id"))).groupBy("source_id").agg(*measures))

    units = moved(tables["unit_rollup"], F.countDistinct("unit_id").alias("units"))
    money = moved(Pipeline(tables, rules).merged, F.sum("total_contrib_amt").cast(MONEY).alias("moved_amount"))
    sizes = moved(local_trailing_average(tables, rules), F.sum("trailing_average").alias("left_size"))
    found = listed.join(units, "source_id", "left").join(money, "source_id", "left").join(sizes, "source_id", "left")
    return found.select("source_id", "target_id", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                        F.coalesce("moved_amount", F.lit(0)).cast(MONEY).alias("moved_amount"),
                        F.coalesce("left_size", F.lit(0)).cast("bigint").alias("left_size"))
