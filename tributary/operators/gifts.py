"""Gift sizes per source bucket and money per source code.

Gift values are distinct (contribution, code, amount) triples of the ordinary
credited rows, so a gift credited to two parties counts once per code.  The
bucket of a code comes from the rule set as a ``CASE`` expression, so no
lookup table is joined.

Exact lower medians come from a running count over each bucket's distinct
amounts in order.  Gifts are counted per amount before they move, and the
sorted amounts spill to disk, so a bucket never has to fit in a task's memory.
The approximate variant uses ``percentile_approx`` sketches with a rank
error of ``1/accuracy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.measures import MONEY
from tributary.operators.totals import Pipeline
from tributary.rules import ReportRules
from tributary.sources.tables import Tables


def bucket_of(code: Column, rules: ReportRules) -> Column:
    expr = None
    for b in rules.buckets:
        cond = code.isin(*b.codes)
        expr = F.when(cond, F.lit(b.name)) if expr is None else expr.when(cond, F.lit(b.name))
    return expr


def bucket_medians(values: DataFrame, col: str) -> DataFrame:
    """Per bucket its ``gifts`` and ``median``, the smallest value with at least half of all at or below it."""
    bucket = Window.partitionBy("bucket")
    placed = values.groupBy("bucket", col).agg(F.count(F.lit(1)).alias("n")).select(
        "bucket", col, F.sum("n").over(bucket.orderBy(col)).alias("upto"), F.sum("n").over(bucket).alias("gifts"))
    return (placed.where(2 * F.col("upto") >= F.col("gifts"))
            .groupBy("bucket").agg(F.max("gifts").alias("gifts"), F.min(col).alias("median")))


def gift_values(tables: Tables, rules: ReportRules, pipeline: Pipeline | None = None) -> DataFrame:
    rows = (pipeline or Pipeline(tables, rules)).credited
    return (rows.select("contribution_id", "code", "amount").distinct()
            .withColumn("bucket", bucket_of(F.col("code"), rules))
            .where(F.col("bucket").isNotNull()))


def median_gift_by_bucket(tables: Tables, rules: ReportRules) -> DataFrame:
    return bucket_medians(gift_values(tables, rules), "amount").select(
        "bucket", "gifts", F.col("median").cast("decimal(18,2)").alias("median_amount"))


def approx_gift_quantiles_by_bucket(tables: Tables, rules: ReportRules, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (gift_values(tables, rules).groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("gifts"), q.alias("q"))
            .select("bucket", "gifts",
                    *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                      for i, n in enumerate(("p50", "p90", "p99"))]))


def amount_outliers_by_bucket(tables: Tables, rules: ReportRules, factor: int = 10) -> DataFrame:
    """Gifts further than ``factor`` median absolute deviations from their bucket's median."""
    values = gift_values(tables, rules)
    med = bucket_medians(values, "amount").select("bucket", F.col("median").cast("decimal(18,2)").alias("m"))
    dev = values.join(med, "bucket").withColumn("absdev", F.abs(F.col("amount") - F.col("m")))
    mad = bucket_medians(dev, "absdev").select("bucket", F.col("median").cast("decimal(19,2)").alias("mad"))
    return (dev.join(mad, "bucket")
            .where((F.col("mad") > 0) & (F.col("absdev") > F.lit(factor) * F.col("mad")))
            .select("bucket", "contribution_id", "code", "amount",
                    ((F.col("amount") - F.col("m")).cast("double") / F.col("mad").cast("double"))
                    .alias("deviation")))


def code_totals(tables: Tables, rules: ReportRules) -> DataFrame:
    """Eligible money per code, once per contribution and as counted over rows."""
    rows = Pipeline(tables, rules).eligible
    per_gift = (rows.groupBy("code", "contribution_id")
                .agg(F.count(F.lit(1)).alias("n"), F.max("amount").alias("amount"),
                     F.sum("amount").alias("counted")))
    return per_gift.groupBy("code").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("contributions"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.sum("counted").cast(MONEY).alias("counted_amount"))
