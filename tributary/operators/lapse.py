"""Risk that a recurring contributor stops giving, learned from past lapses.

A *snapshot* describes each recurring contributor at a cutoff date by the
months and money of their recurring gifts before it.  Contributors who gave
recurring gifts in the three months before a past cutoff are labelled
*lapsed* when they gave none in the six months after it.  A logistic
regression (Spark ML, trained where the data lives) learns from that past
snapshot and scores the snapshot at the end of the reporting period.

Features are conditional aggregates of one grouped pass per snapshot; no
per-contributor Python runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.dates import month_index_of, ts_month_index
from tributary.operators.eligibility import valid_gifts
from tributary.rules import ReportRules
from tributary.session import checkpoint_root
from tributary.sources.tables import Tables

FEATURES = ("months_3", "months_6", "months_12", "gifts_12", "amount_12", "months_since_last",
            "tenure_months")


def recurring_gift_months(tables: Tables, rules: ReportRules) -> DataFrame:
    """Per contributor and month: recurring gifts and their money (valid gifts only)."""
    gifts = valid_gifts(tables, rules)
    codes = (tables["contribution_codes"].where(F.col("code").isin(*rules.recurring_codes))
             .select("contribution_id"))
    return (gifts.join(codes, "contribution_id", "left_semi")
            .groupBy("contributor_id", ts_month_index(F.col("received_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("gifts"), F.sum("amount").alias("amount")))


def snapshot(months: DataFrame, cutoff: dt.date, horizon: int = 6) -> DataFrame:
    """Features before ``cutoff`` and the lapse label over the ``horizon`` months after it.

    Only contributors with a recurring gift in the three months before the
    cutoff are described.
    """
    c = month_index_of(cutoff)
    m = F.col("month")
    before = m < c

    def months_in(k):
        return F.countDistinct(F.when(before & (m >= c - k), m)).cast("double")

    feats = months.groupBy("contributor_id").agg(
        months_in(3).alias("months_3"), months_in(6).alias("months_6"),
        months_in(12).alias("months_12"),
        F.coalesce(F.sum(F.when(before & (m >= c - 12), F.col("gifts"))), F.lit(0)).cast("double")
        .alias("gifts_12"),
        F.coalesce(F.sum(F.when(before & (m >= c - 12), F.col("amount"))), F.lit(0)).cast("double")
        .alias("amount_12"),
        (F.lit(c) - F.max(F.when(before, m))).cast("double").alias("months_since_last"),
        (F.lit(c) - F.min(F.when(before, m))).cast("double").alias("tenure_months"),
        F.count(F.when((m >= c) & (m < c + horizon), F.lit(1))).alias("after"))
    return (feats.where(F.col("months_3") > 0)
            .withColumn("lapsed", (F.col("after") == 0).cast("double"))
            .drop("after"))


def lapse_model(train: DataFrame) -> MLPipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="lapsed", maxIter=50, regParam=0.01)
    return MLPipeline(stages=[assembler, scaler, lr]).fit(train)


def lapse_risk_scores(tables: Tables, rules: ReportRules,
                      train_cutoff: dt.date = dt.date(2022, 1, 1),
                      score_cutoff: dt.date | None = None) -> DataFrame:
    """Risk of lapsing per currently recurring contributor, from a model of past lapses."""
    score_cutoff = score_cutoff or (rules.period.end + dt.timedelta(days=1)).date().replace(day=1)
    checkpoint_root(tables.spark)
    months = recurring_gift_months(tables, rules).checkpoint()  # read for scaling, fitting and scoring
    model = lapse_model(snapshot(months, train_cutoff))
    current = snapshot(months, score_cutoff).drop("lapsed")
    scored = model.transform(current)
    return scored.select("contributor_id", *FEATURES,
                         vector_to_array("probability")[1].alias("risk_score"))
