"""Eligible contributions: the validity rules and the bridge joins of the report.

A contribution is paired with each of its credited contacts (attributions),
each of its source codes and each unit of the credited contact.  Money is
*repeated* across these pairs, never split: two credited contacts and two codes
give four rows carrying the full amount.  Only exact repeats collapse.

Plan shape.  The three fact inputs (contributions, attributions, codes) are
each hash-partitioned once on ``contribution_id`` and de-duplicated inside
that partitioning by the sort that the joins need anyway, so the two bridge joins need no further exchange and the
result needs no final ``distinct`` over all columns: once every input is free
of exact repeats, the join of them is too.  The contact and unit lookups then
re-key the rows on the credited contact and on the contributor.  A contributor
can hold a large share of all rows (a remittance account): the lookups spread
the rows of configured hot contacts over salt values (:mod:`.joins`), adaptive
execution splits any other skewed partition at runtime, and every aggregate
downstream combines map-side before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.dates import in_period
from tributary.operators.joins import SALT, salt_dimension, salt_rows
from tributary.rules import Period, ReportRules
from tributary.sources.tables import Tables

ELIGIBLE_COLUMNS = (
    "contribution_id", "contributor_id", "contributor_mode", "attributed_id", "attributed_mode",
    "amount", "received_at", "program_id", "payment_type_id", "code", "unit_id",
)


def valid_contribution(c: Column, rules: ReportRules, period: Period | None = None) -> Column:
    """Row-level validity of a contribution (period optional)."""
    cond = (
        (F.col("amount") > 0)
        & F.col("canceled_at").isNull()
        & F.col("program_id").isin(*rules.programs)
    )
    if period is not None:
        cond = in_period(F.col("received_at"), period) & cond
    if rules.payment_types is not None:
        cond = cond & F.col("payment_type_id").isin(*rules.payment_types)
    return cond


def valid_gifts(tables: Tables, rules: ReportRules, period: Period | None = None,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct valid contribution rows (exact repeats count once)."""
    cols = ["contribution_id", "contributor_id", "amount", "received_at", "program_id",
            "payment_type_id", *extra]
    return (tables["contributions"]
            .where(valid_contribution(F.col("amount"), rules, period))
            .select(*cols)
            .distinct())


def distinct_by_gift(rows: DataFrame) -> DataFrame:
    """Distinct rows, partitioned and sorted by contribution id as a join on it needs them.

    A ``distinct`` would hold a partition's rows in hash tables before the join sorts them;
    here one sort, which spills, serves both.
    """
    rows = rows.repartition("contribution_id")
    others = [c for c in rows.columns if c != "contribution_id"]
    copies = Window.partitionBy("contribution_id", *others).orderBy("contribution_id")
    return rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def eligible_rows(tables: Tables, rules: ReportRules, period: Period | None = None,
                  carry: tuple[str, ...] = (), deduplicated: bool = False) -> DataFrame:
    """Eligible combinations with the credited party's name columns kept for later stages.

    ``carry`` names extra contributions columns to keep (e.g. ``created_at``).
    ``deduplicated`` says the contributions input is already free of repeats,
    as a stream de-duplicated under a watermark is.
    """
    period = period or rules.period
    contributions = (
        tables["contributions"]
        .where(valid_contribution(F.col("amount"), rules, period))
        .select("contribution_id", "contributor_id", "amount", "received_at", "program_id",
                "payment_type_id", *carry)
    )
    if not deduplicated:
        contributions = distinct_by_gift(contributions)
    excluded = list(rules.suppressed_codes)
    codes = distinct_by_gift(
        tables["contribution_codes"]
        .where(F.col("code").isNotNull() & ~F.col("code").isin(*excluded))
        .select("contribution_id", "code")
    )
    attributions = distinct_by_gift(
        tables["attributions"].select("contribution_id", "attributed_id", "suppressed_at"))
    contacts = tables["contacts"].select("contact_id", "contact_mode", "official_name")
    hot, buckets = rules.hot_contacts, rules.salt_buckets
    # contacts take their units along, so the rows need one lookup for both
    units = tables["contact_units"].select("contact_id", "unit_id").distinct()
    attributed = salt_dimension(contacts.join(units, "contact_id", "left").select(
        F.col("contact_id").alias("attributed_id"),
        F.col("contact_mode").alias("attributed_mode"),
        F.col("official_name").alias("attributed_name"),
        "unit_id",
    ), "attributed_id", hot, buckets)
    contributor = salt_dimension(contacts.select(
        F.col("contact_id").alias("contributor_id"),
        F.col("contact_mode").alias("contributor_mode"),
        F.col("official_name").alias("contributor_name"),
    ), "contributor_id", hot, buckets)
    mode = rules.organisation_mode
    spread = ("contribution_id", "code", "attributed_id")

    bridged = (
        contributions
        .join(codes, "contribution_id", "inner")
        .join(attributions, "contribution_id", "left")
        # suppression is tested after the join: a contribution whose credits are
        # all suppressed is dropped rather than falling back to the contributor
        .where(F.col("suppressed_at").isNull())
    )
    rows = (
        salt_rows(bridged, "attributed_id", hot, buckets, spread)
        .join(attributed, ["attributed_id", SALT], "left")
        .where((F.col("attributed_mode") == mode) | F.col("attributed_id").isNull())
        .drop(SALT)
    )
    rows = (
        salt_rows(rows, "contributor_id", hot, buckets, spread + ("unit_id",))
        .join(contributor, ["contributor_id", SALT], "left")
        .drop(SALT)
        .where((F.col("attributed_mode") == mode)
               | (F.col("attributed_id").isNull() & (F.col("contributor_mode") == mode)))
    )
    return rows.select(*ELIGIBLE_COLUMNS, "attributed_name", "contributor_name", *carry)


def eligible_contributions(tables: Tables, rules: ReportRules) -> DataFrame:
    """Valid contributions of the period at contribution x credit x code x unit grain."""
    return eligible_rows(tables, rules).select(*ELIGIBLE_COLUMNS)
