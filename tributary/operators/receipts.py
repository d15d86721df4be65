"""Gifts that must be itemised, and cancelled gifts with the gifts that replaced them.

Both follow one contributor's gifts through time.  A remittance account can hold a large
share of all gifts, so they are never put in order in one place: days are totalled
first, what came before each day is settled on these totals, and only gifts of the same
day are then put in order.
"""

from __future__ import annotations

from collections import deque
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.measures import MONEY
from tributary.operators.eligibility import valid_contribution
from tributary.rules import ReportRules
from tributary.session import checkpoint_root
from tributary.sources.tables import Tables


def itemized_federal_receipts(tables: Tables, rules: ReportRules, threshold: Decimal = Decimal("200.00")) -> DataFrame:
    """Federal gifts with which their contributor's total for the period is above ``threshold``.

    ``ytd_amount`` is the contributor's total up to and including the gift, in the order of
    receipt.  A gift counts if any of its codes is not a suppressed one.
    """
    codes = tables["contribution_codes"].where(~F.col("code").isin(*rules.suppressed_codes)).select("contribution_id")
    gifts = (tables["contributions"]
             .where(valid_contribution(F.col("amount"), rules, rules.period) & (F.col("program_id") == rules.federal_program))
             .select("contributor_id", "contribution_id", "received_at", "amount")
             .repartition("contribution_id").distinct()
             .join(codes.repartition("contribution_id"), "contribution_id", "left_semi")
             .withColumn("day", F.to_date("received_at")))
    checkpoint_root(tables.spark)
    gifts = gifts.checkpoint()  # totalled by day, then listed
    days = gifts.groupBy("contributor_id", "day").agg(F.sum("amount").alias("on_day"))
    so_far = F.sum("on_day").over(Window.partitionBy("contributor_id").orderBy("day"))
    above = days.select("contributor_id", "day", so_far.alias("upto"), (so_far - F.col("on_day")).alias("earlier")).where(
        F.col("upto") > threshold)
    in_order = Window.partitionBy("contributor_id", "day").orderBy("received_at", "contribution_id").rowsBetween(
        Window.unboundedPreceding, 0)
    return (gifts.join(above, ["contributor_id", "day"])
            .withColumn("ytd_amount", (F.col("earlier") + F.sum("amount").over(in_order)).cast(MONEY))
            .where(F.col("ytd_amount") > threshold)
            .select("contributor_id", "contribution_id", "received_at", "amount", "ytd_amount"))


def _match_days(max_days: int):
    """Which cancelled gifts of a day take which valid gifts of a day, from the days' counts in order."""
    def match(batches):
        group, waiting = None, deque()
        for batch in batches:
            found = []
            for *now, day, canceled, valid in zip(*(c.to_pylist() for c in batch.columns)):
                if now != group:
                    group, waiting = now, deque()
                if canceled:
                    waiting.append([day, 0, canceled])  # day, taken so far, all
                taken = 0
                while waiting and taken < valid:
                    since, done, all_of_day = waiting[0]
                    if (day - since).days > max_days:
                        waiting.popleft()
                        continue
                    count = min(all_of_day - done, valid - taken)
                    found.append((*now, since, done, day, taken, count))
                    waiting[0][1], taken = done + count, taken + count
                    if done + count == all_of_day:
                        waiting.popleft()
            columns = zip(*found) if found else [[]] * 7
            types = [batch.schema.field(0).type, batch.schema.field(1).type, pa.date32(), pa.int64(), pa.date32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["contributor_id", "amount", "day", "first", "valid_day", "valid_first", "count"])
    return match


def canceled_gift_replacements(tables: Tables, rules: ReportRules, max_days: int = 14) -> DataFrame:
    """Every cancelled gift with the valid gift that replaced it, if any.

    A replacement has the same contributor and amount and came on the same day or up to
    ``max_days`` later.  Cancelled gifts choose in the order of receipt, each the first
    that is left, so no gift replaces two.
    """
    same = ["contributor_id", "amount"]
    gifts = tables["contributions"].where("amount > 0").select(
        "contribution_id", *same, "received_at", "canceled_at").distinct().withColumn("day", F.to_date("received_at"))
    rank = F.row_number().over(Window.partitionBy(*same, "day").orderBy("contribution_id")).cast("long") - 1
    checkpoint_root(tables.spark)
    canceled = gifts.where("canceled_at is not null").withColumn("place", rank).checkpoint()
    # only valid gifts of a day on which some cancelled gift could take them
    wanted = canceled.select(*same, F.explode(F.sequence("day", F.date_add("day", max_days))).alias("day")).distinct()
    valid = gifts.where("canceled_at is null").drop("canceled_at", "received_at").join(wanted, [*same, "day"], "left_semi").withColumn(
        "place", rank).checkpoint()
    counts = canceled.select(*same, "day", F.lit(1).alias("c"), F.lit(0).alias("v")).union(
        valid.select(*same, "day", F.lit(0), F.lit(1))).groupBy(*same, "day").agg(F.sum("c").alias("c"), F.sum("v").alias("v"))
    taken = counts.repartition(*same).sortWithinPartitions(*same, "day").mapInArrow(
        _match_days(max_days), "contributor_id long, amount decimal(18,2), day date, first long, valid_day date, valid_first long, count long")
    pairs = taken.withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1))).select(
        *same, "day", (F.col("first") + F.col("step")).alias("place"), "valid_day", (F.col("valid_first") + F.col("step")).alias("valid_place"))
    replacements = pairs.join(valid.select(*same, F.col("day").alias("valid_day"), F.col("place").alias("valid_place"),
                                           F.col("contribution_id").alias("replacement_id")), [*same, "valid_day", "valid_place"])
    return canceled.join(replacements, [*same, "day", "place"], "left").select(
        "contribution_id", *same, "received_at", "canceled_at", "replacement_id",
        F.date_diff("valid_day", "day").alias("days_later"))


# Reference SQL (DuckDB) for the default rules.
ITEMIZED_FEDERAL_RECEIPTS_SQL = """
WITH receipts AS (
  SELECT DISTINCT contributor_id, contribution_id, received_at, amount
  FROM contributions c
  WHERE amount > 0 AND canceled_at IS NULL AND program_id = 42
    AND received_at BETWEEN TIMESTAMP '2022-01-01' AND TIMESTAMP '2022-09-30'
    AND EXISTS (SELECT 1 FROM contribution_codes k WHERE k.contribution_id = c.contribution_id
                AND k.code NOT IN (1004993, 1004994, 1004995, 1004996, 1005012))
)
SELECT * FROM (
  SELECT *, SUM(amount) OVER (PARTITION BY contributor_id ORDER BY received_at, contribution_id
                              ROWS UNBOUNDED PRECEDING) AS ytd_amount
  FROM receipts)
WHERE ytd_amount > 200.00"""
