"""Report runs that validate their inputs and keep their outputs.

A run checks every input against its declared schema before computing
anything, takes the period and as-of date as parameters, and writes the
sorted report as a new version of its ``(period, as_of)`` partition, so a
rerun replaces the earlier result for the same parameters while results for
other parameters stay untouched (see :mod:`tributary.sinks.store`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.totals import Pipeline
from tributary.plans.report import REPORT_KEYS, contribution_report, sort_report
from tributary.rules import ReportRules
from tributary.sinks.store import read_latest, write_version
from tributary.sources.tables import load_tables


def period_label(rules: ReportRules) -> str:
    return f"{rules.period.start:%Y%m%d}-{rules.period.end:%Y%m%dT%H%M%S}"


def run_contribution_report(spark: SparkSession, input_folder: str, output_folder: str,
                            rules: ReportRules) -> DataFrame:
    """Validate inputs, compute the report, write it, and return the stored result, sorted."""
    tables = load_tables(spark, input_folder).check()
    report = contribution_report(tables, rules)
    partition = {"period": period_label(rules), "as_of": rules.as_of.isoformat()}
    write_version(report, output_folder, partition)
    stored = read_latest(spark, output_folder, ["period", "as_of"])
    mine = stored.where((F.col("period") == partition["period"])
                        & (F.col("as_of") == F.lit(rules.as_of)))
    return sort_report(mine.drop("period", "as_of"))


def report_history_upsert(spark: SparkSession, input_folder: str, history_folder: str,
                          rules: ReportRules, runs: list[dt.date]) -> DataFrame:
    """Run the report for each as-of date in ``runs``, in order, into a history table.

    The history is divided by as-of date; each run writes a new version of its
    partition, so rerunning a date replaces that date's rows and a restart
    after an interrupted run leaves no duplicates.  The money is the same on every
    date and computed once; only sizes follow the date.  Returns the history as it
    reads afterwards.
    """
    tables = load_tables(spark, input_folder).check()
    money = Pipeline(tables, rules).keep_audit()
    for d in runs:
        report = contribution_report(tables, rules.with_as_of(d), money)
        write_version(report, history_folder, {"as_of": d.isoformat()})
    history = read_latest(spark, history_folder, ["as_of"])
    return history.select("as_of", *REPORT_KEYS, *[c for c in history.columns
                                                   if c not in REPORT_KEYS and c != "as_of"])
