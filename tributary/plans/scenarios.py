"""The audit level under several periods or snapshots at once.

Each job tags eligible rows with a scenario key (a received month, a
month-end cutoff, a year, a load snapshot) and runs the money stages with that
key added to every grouping and de-duplication.  One scan and one set of
bridge joins then serve all scenarios, instead of one full pipeline per
scenario; rows of different scenarios never merge.  A row that belongs to
two or three scenarios (years, snapshots) is repeated after eligibility, when
every filter has passed; for cumulative cutoffs only sums are repeated.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.dates import in_period, moment
from tributary.functions.measures import MONEY
from tributary.operators.hierarchy import active_root_spine
from tributary.operators.totals import Pipeline
from tributary.plans.report import root_totals
from tributary.rules import Period, ReportRules
from tributary.session import checkpoint_root
from tributary.sources.tables import Tables

PROGRAM_TOTALS = ("federal_contrib_amt", "nonfederal_contrib_amt", "total_contrib_amt")


def monthly_root_totals(tables: Tables, rules: ReportRules) -> DataFrame:
    """Money per corrected root and received month of the period."""
    p = Pipeline(tables, rules, keys=("received_month",),
                 scenarios=lambda df: df.withColumn("received_month", F.month("received_at")))
    return root_totals(p.audit, PROGRAM_TOTALS, keys=("received_month",)).select(
        "root_id", F.col("received_month").cast("int").alias("received_month"), *PROGRAM_TOTALS)


def month_end_cutoffs(period: Period) -> list[dt.date]:
    out = []
    y, m = period.start.year, period.start.month
    while (y, m) <= (period.end.year, period.end.month):
        out.append(dt.date(y, m, calendar.monthrange(y, m)[1]))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def ytd_totals_by_month_end(tables: Tables, rules: ReportRules) -> DataFrame:
    """Year-to-date totals per corrected root at each month end of the period.

    A cutoff keeps rows received up to midnight at the start of the month's
    last day, as the report's own cutoff does.  Rows are summed under the first
    cutoff that keeps them; only these sums are then repeated for the later ones.
    """
    cutoffs = F.array(*[F.lit(d) for d in month_end_cutoffs(rules.period)])

    def first_cutoff(rows: DataFrame) -> DataFrame:
        keeping = F.filter(cutoffs, lambda d: F.col("received_at") <= F.to_timestamp_ntz(d.cast("string")))
        return rows.withColumn("cutoff_date", F.get(keeping, F.lit(0))).where("cutoff_date is not null")

    def later_cutoffs(groups: DataFrame) -> DataFrame:
        return groups.withColumn("cutoff_date", F.explode(F.filter(cutoffs, lambda d: d >= F.col("cutoff_date"))))

    p = Pipeline(tables, rules, keys=("cutoff_date",), scenarios=first_cutoff, spread=later_cutoffs)
    return root_totals(p.audit, PROGRAM_TOTALS, keys=("cutoff_date",)).select(
        "root_id", "cutoff_date", *PROGRAM_TOTALS)


def _yearly(tables: Tables, rules: ReportRules, periods: dict[str, Period]) -> Pipeline:
    """A pipeline keyed by ``scenario`` whose rows fall in any of ``periods``."""
    span = Period(min(p.start for p in periods.values()), max(p.end for p in periods.values()))

    def tag(df: DataFrame) -> DataFrame:
        r = F.col("received_at")
        names = F.array(*[F.when(in_period(r, p), F.lit(name))
                          for name, p in periods.items()])
        return df.withColumn("scenario", F.explode(F.filter(names, lambda x: x.isNotNull())))

    return Pipeline(tables, rules, keys=("scenario",), scenarios=tag, period=span)


def year_over_year_root_totals(tables: Tables, rules: ReportRules) -> DataFrame:
    """Each corrected root's period money against the same span a year earlier."""
    cur = rules.period
    prev = Period(cur.start.replace(year=cur.start.year - 1), cur.end.replace(year=cur.end.year - 1))
    totals = root_totals(_yearly(tables, rules, {"prev": prev, "cur": cur}).audit,
                         keys=("scenario",))
    wide = totals.groupBy("root_id").agg(
        F.sum(F.when(F.col("scenario") == "prev", F.col("total_contrib_amt"))).cast(MONEY).alias("total_2021"),
        F.sum(F.when(F.col("scenario") == "cur", F.col("total_contrib_amt"))).cast(MONEY).alias("total_2022"))
    return wide.select("root_id", "total_2021", "total_2022",
                       (F.coalesce("total_2022", F.lit(0)) - F.coalesce("total_2021", F.lit(0)))
                       .cast(MONEY).alias("change"))


def report_restatement_between_loads(tables: Tables, rules: ReportRules,
                                     load_cutoff: dt.datetime = dt.datetime(2022, 10, 15)) -> DataFrame:
    """How rows loaded after ``load_cutoff`` changed each root's period total."""
    def tag(df: DataFrame) -> DataFrame:
        snaps = F.array(F.lit("now"), F.when(F.col("created_at") <= moment(load_cutoff), F.lit("then")))
        return df.withColumn("snapshot", F.explode(F.filter(snaps, lambda x: x.isNotNull())))

    p = Pipeline(tables, rules, keys=("snapshot",), scenarios=tag, carry=("created_at",))
    totals = root_totals(p.audit, keys=("snapshot",))
    wide = totals.groupBy("root_id").agg(
        F.sum(F.when(F.col("snapshot") == "then", F.col("total_contrib_amt"))).cast(MONEY).alias("total_at_cutoff"),
        F.sum(F.when(F.col("snapshot") == "now", F.col("total_contrib_amt"))).cast(MONEY).alias("total_now"))
    return wide.select("root_id", "total_at_cutoff", "total_now",
                       (F.coalesce("total_now", F.lit(0)) - F.coalesce("total_at_cutoff", F.lit(0)))
                       .cast(MONEY).alias("restated"))


def year_end_forecast_by_root(tables: Tables, rules: ReportRules) -> DataFrame:
    """Full-year forecast per active affiliate from its year-to-date money.

    The forecast scales this year's money to date by how the affiliate's own
    previous year grew from the same date to year end.  Affiliates without a
    usable previous year use the ratio of all affiliates together; with no
    history at all the ratio is 1.
    """
    cur = rules.period
    prev_ytd = Period(cur.start.replace(year=cur.start.year - 1), cur.end.replace(year=cur.end.year - 1))
    prev_full = Period(prev_ytd.start, dt.datetime(prev_ytd.start.year, 12, 31, 23, 59, 59, 999999))
    totals = root_totals(_yearly(tables, rules, {"ytd": cur, "prev_ytd": prev_ytd,
                                                 "prev_full": prev_full}).audit, keys=("scenario",))
    wide = totals.groupBy("root_id").agg(*[
        F.sum(F.when(F.col("scenario") == s, F.col("total_contrib_amt"))).cast(MONEY).alias(s)
        for s in ("ytd", "prev_ytd", "prev_full")])
    # kept in the shared folder, as both the overall ratio and the result need the totals
    checkpoint_root(tables.spark)
    wide = wide.checkpoint()
    prev = wide.agg(F.sum("prev_ytd").alias("a"), F.sum("prev_full").alias("b")).first()
    overall = float(prev["b"]) / float(prev["a"]) if prev["a"] else 1.0
    spine = active_root_spine(tables, rules).select("root_id", "short_name")
    own = F.when(F.col("prev_ytd") > 0, F.col("prev_full").cast("double") / F.col("prev_ytd").cast("double"))
    ratio = F.coalesce(own, F.lit(overall))
    return spine.join(wide, "root_id", "left").select(
        "root_id", "short_name", F.col("ytd").alias("ytd_amount"), "prev_ytd", "prev_full",
        ratio.alias("growth_ratio"),
        (F.coalesce(F.col("ytd"), F.lit(0)).cast("double") * ratio).alias("forecast_amount"))
