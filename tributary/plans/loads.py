"""Reports as of earlier loads: stored versions compared, and totals kept current from changes alone.

The tables record when a gift entered the system, when it was cancelled and when a credit
was suppressed.  So each load can be seen as it was: later gifts are absent, and
later cancellations and suppressions have not happened yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.dates import moment
from tributary.functions.measures import MONEY, measure_names, report_measures
from tributary.operators.eligibility import eligible_rows
from tributary.operators.totals import PARTY_KEYS, Pipeline, branch_rows
from tributary.operators.trailing import root_trailing_size
from tributary.plans.report import REPORT_KEYS, contribution_report
from tributary.plans.runs import period_label
from tributary.rules import ReportRules
from tributary.session import checkpoint_root
from tributary.sinks.store import Run, choose_run, finished_runs, write_version
from tributary.sources.tables import Tables, load_tables

VERSION = ["period", "loaded_until"]
GROUP_KEYS = ("branch", "code", *PARTY_KEYS)


def _stamp(moment_: dt.datetime) -> str:
    return f"{moment_:%Y%m%dT%H%M%S}"


def compare_runs(spark: SparkSession, earlier: Run, later: Run, rules: ReportRules) -> DataFrame:
    """Per root and measure, what two stored reports of one period show, and the change.

    An amount is null where the report has no row of the root, or no money in any.  Rows that
    repeat a root's money count each time, as they do in the report.
    """
    if earlier.partition["period"] != later.partition["period"]:
        raise ValueError(f"reports of different periods: {earlier.partition['period']} and {later.partition['period']}")
    measures = report_measures(rules)

    def long(run: Run, amount: str) -> DataFrame:
        sums = run.read(spark).groupBy("root_id").agg(*[F.sum(m).cast(MONEY).alias(m) for m in measures])
        return sums.unpivot("root_id", measures, "measure", amount)

    both = long(earlier, "earlier_amount").join(long(later, "later_amount"), ["root_id", "measure"], "full")
    change = F.coalesce("later_amount", F.lit(0)) - F.coalesce("earlier_amount", F.lit(0))
    return both.select("root_id", "measure", "earlier_amount", "later_amount", change.cast(MONEY).alias("change"))


def report_diff_between_runs(spark: SparkSession, input_folder: str, store_folder: str, rules: ReportRules,
                             loads: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """Store the report with the gifts that two load times had brought, then compare the stored versions."""
    tables = load_tables(spark, input_folder).check()
    for until in loads:
        gifts = tables["contributions"].where(F.col("created_at") <= moment(until))
        report = contribution_report(tables.replace(contributions=gifts), rules)
        write_version(report, store_folder, {"period": period_label(rules), "loaded_until": _stamp(until)})
    runs = finished_runs(spark, store_folder, VERSION)
    earlier, later = (choose_run(runs, period=period_label(rules), loaded_until=_stamp(t)) for t in loads)
    return compare_runs(spark, earlier, later, rules)


def as_known(tables: Tables, until: dt.datetime) -> Tables:
    """The tables as they were after a load: nothing that happened later is in them."""
    def not_yet(c: str):
        return F.when(F.col(c) <= moment(until), F.col(c)).alias(c)

    gifts, credits = tables["contributions"], tables["attributions"]
    return tables.replace(
        contributions=gifts.where(F.col("created_at") <= moment(until)).withColumn("canceled_at", not_yet("canceled_at")),
        attributions=credits.withColumn("suppressed_at", not_yet("suppressed_at")))


def _only(tables: Tables, gifts: DataFrame) -> Tables:
    """The tables with the rows of some gifts only."""
    return tables.replace(**{n: tables[n].join(gifts, "contribution_id", "left_semi")
                             for n in ("contributions", "attributions", "contribution_codes")})


def changed_gifts(tables: Tables, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """``contribution_id`` of gifts that were loaded or cancelled, or lost a credit, after ``since`` up to ``until``."""
    def between(c: str):
        return (F.col(c) > moment(since)) & (F.col(c) <= moment(until))

    checkpoint_root(tables.spark)
    return (tables["contributions"].where(between("created_at") | between("canceled_at")).select("contribution_id")
            .union(tables["attributions"].where(between("suppressed_at")).select("contribution_id")).distinct().checkpoint())


def _partial_totals(rows: DataFrame, rules: ReportRules) -> DataFrame:
    """Signed sums per branch, code, party, unit and root; totals without any row left are dropped."""
    names = measure_names(rules)
    return rows.groupBy(*GROUP_KEYS).agg(
        F.sum("counted").alias("counted"), *[F.sum(n).cast(MONEY).alias(n) for n in names]).where("counted > 0")


def _signed_rows(tables: Tables, rules: ReportRules, sign: int) -> DataFrame:
    rows = branch_rows(eligible_rows(tables, rules), tables["unit_rollup"], rules)
    return rows.select(*GROUP_KEYS, F.lit(sign).cast("bigint").alias("counted"), *[
        (F.coalesce(n, F.lit(0)) * sign).cast(MONEY).alias(n) for n in measure_names(rules)])


def refresh_totals(tables: Tables, rules: ReportRules, until: dt.datetime, totals_folder: str) -> Run:
    """Bring the stored partial totals up to a load, and return the run that holds them.

    The newest totals of an earlier load are corrected: gifts that changed since are taken out
    as they were and put in as they are.  Without earlier totals all gifts are totalled.  A
    load that was finished before is not done again, so a restart counts nothing twice.
    """
    spark, mine = tables.spark, {"period": period_label(rules), "loaded_until": _stamp(until)}
    known = [r for r in finished_runs(spark, totals_folder, VERSION) if r.partition["period"] == mine["period"]]
    done = [r for r in known if r.partition == mine]
    if done:
        return done[-1]
    earlier = [r for r in known if r.partition["loaded_until"] < mine["loaded_until"]]
    if earlier:
        base = max(earlier, key=lambda r: r.partition["loaded_until"])
        since = dt.datetime.strptime(base.partition["loaded_until"], "%Y%m%dT%H%M%S")
        gifts = changed_gifts(tables, since, until)
        rows = (base.read(spark)
                .unionByName(_signed_rows(_only(as_known(tables, since), gifts), rules, -1))
                .unionByName(_signed_rows(_only(as_known(tables, until), gifts), rules, 1)))
    else:
        rows = _signed_rows(as_known(tables, until), rules, 1)
    write_version(_partial_totals(rows, rules), totals_folder, mine)
    return choose_run(finished_runs(spark, totals_folder, VERSION), **mine)


def incremental_report_refresh(spark: SparkSession, input_folder: str, work_folder: str, rules: ReportRules,
                               load_times: list[dt.datetime]) -> DataFrame:
    """The report after each load, with ``loaded_until``, from totals that each load only corrects."""
    tables = load_tables(spark, input_folder).check()
    sizes = root_trailing_size(tables, rules)
    found = None
    for until in sorted(load_times):
        totals = refresh_totals(tables, rules, until, f"{work_folder}/totals").read(spark).drop("counted")
        report = contribution_report(tables, rules, Pipeline.from_groups(tables, rules, totals), sizes).select(
            moment(until).alias("loaded_until"), *REPORT_KEYS, *report_measures(rules))
        found = report if found is None else found.unionByName(report)
    return found
