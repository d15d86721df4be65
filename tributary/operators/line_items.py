"""The gifts behind the report's totals: traced, counted once, or missing for want of a credit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.measures import MONEY
from tributary.operators.attribution import credit_rows, credited_rows
from tributary.operators.eligibility import eligible_rows
from tributary.operators.gifts import bucket_of
from tributary.operators.hierarchy import active_root_spine, corrected_root, with_roots
from tributary.operators.totals import Pipeline
from tributary.rules import ReportRules
from tributary.sources.tables import Tables

LINE_ITEM_COLUMNS = ("root_id", "credited_id", "credited_name", "unit_id", "bucket", "code", "contribution_id", "contributor_id",
                     "attributed_id", "received_at", "program_id", "payment_type_id", "amount")


def rooted_gifts(tables: Tables, rules: ReportRules, how: str = "inner") -> DataFrame:
    """Credited rows of both branches, each once for every roll-up row of its unit, with corrected root and bucket.

    With ``how="left"`` rows whose unit is in no roll-up row stay, with what root the corrections give them.
    """
    rows = with_roots(credited_rows(eligible_rows(tables, rules), rules), tables["unit_rollup"], how)
    return rows.withColumns({"root_id": corrected_root("root_id", "unit_id", rules), "bucket": bucket_of(F.col("code"), rules)})


def report_line_items(tables: Tables, rules: ReportRules) -> DataFrame:
    """One row per gift, code, credit and roll-up row that the totals of an active affiliate count."""
    spine = active_root_spine(tables, rules).select("root_id")
    return rooted_gifts(tables, rules).join(spine, "root_id", "left_semi").select(*LINE_ITEM_COLUMNS)


def single_count_report(tables: Tables, rules: ReportRules) -> DataFrame:
    """Money per affiliate and source with every gift counted once.

    A gift is split equally over the roots and buckets it counts for, in whole cents; cents
    left over go to the first of them.  Shares without a root count only if there is no other.
    """
    share = F.struct(F.col("root_id").isNull().alias("rootless"), "root_id", F.col("bucket").isNull().alias("bucketless"), "bucket")
    gifts = rooted_gifts(tables, rules, "left").groupBy("contribution_id").agg(
        F.max("amount").alias("amount"), F.collect_set(share).alias("found"))  # a few per gift
    rooted = F.filter("found", lambda s: ~s["rootless"])
    cents = (F.col("amount") * 100).cast("long")
    parts = gifts.select(cents.alias("cents"), F.array_sort(F.when(F.size(rooted) > 0, rooted).otherwise(F.col("found"))).alias("shares"))
    placed = parts.select("cents", F.size("shares").alias("n"), F.posexplode("shares").alias("place", "share"))
    own = F.expr("cents div n") + (F.col("place") < F.col("cents") % F.col("n")).cast("long")
    return placed.groupBy(F.col("share.root_id").alias("root_id"), F.col("share.bucket").alias("bucket")).agg(
        F.count(F.lit(1)).alias("gifts"), (F.sum(own).cast("decimal(36,0)") / 100).cast(MONEY).alias("amount"))


def unattributed_money_by_root(tables: Tables, rules: ReportRules) -> DataFrame:
    """Gifts that credit nobody, under the roots of their contributor's own units.

    The report finds no unit for these gifts.  Those whose contributor leads to no root are
    under the null root.  Gifts are totalled per contributor before roots are looked up, so a
    contributor with very many gifts is one row by then.
    """
    pipeline = Pipeline(tables, rules)
    gifts = credit_rows(pipeline.eligible, rules).groupBy("contribution_id").agg(
        F.count("attributed_id").alias("credits"), F.max("contributor_id").alias("contact_id"), F.max("amount").alias("amount"))
    givers = gifts.where("credits = 0").groupBy("contact_id").agg(F.count(F.lit(1)).alias("gifts"), F.sum("amount").alias("amount"))
    units = tables["contact_units"].where("unit_id is not null").select("contact_id", "unit_id")
    roots = with_roots(units, tables["unit_rollup"], "inner").select(
        "contact_id", corrected_root("root_id", "unit_id", rules).alias("root_id")).distinct()
    missing = givers.join(roots, "contact_id", "left").groupBy("root_id").agg(
        F.sum("gifts").alias("gifts"), F.sum("amount").cast(MONEY).alias("missing_amount"))
    reported = pipeline.audit.groupBy("root_id").agg(F.sum("total_contrib_amt").cast(MONEY).alias("reported_total"))
    return missing.join(reported, "root_id", "left").select("root_id", "gifts", "missing_amount", "reported_total")
