"""Zones, half-written outputs, missing columns, long chains, order of arrival and of the report."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.test_cases import PAYROLL, base, build
from tributary import queries
from tributary.functions.dates import DAY_MICROS, micros_between, moment
from tributary.operators.eligibility import eligible_contributions
from tributary.operators.joins import SALT, salt_rows
from tributary.operators.resolution import root_resolution_fixpoint
from tributary.rules import DEFAULT_RULES
from tributary.sinks.store import read_latest, write_version
from tributary.sources.tables import INPUT_TABLES


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_period_edges_hold_in_every_zone(spark, zone):
    data = base()
    times = [dt.datetime(2021, 12, 31, 23, 59, 59), dt.datetime(2022, 1, 1), dt.datetime(2022, 9, 30),
             dt.datetime(2022, 9, 30, 0, 0, 1)]
    data["contributions"] = [(i, 900, Decimal("1.00"), t, None, 42, 1, t) for i, t in enumerate(times)]
    data["attributions"] = [(i, 500, None) for i in range(4)]
    data["contribution_codes"] = [(i, PAYROLL) for i in range(4)]
    found = eligible_contributions(build(spark, data), DEFAULT_RULES)
    assert sorted(r.contribution_id for r in found.collect()) == [1, 2]


def test_seven_days_over_a_clock_change_are_seven_days(spark, zone):
    start, end = moment(dt.datetime(2022, 3, 10, 12)), moment(dt.datetime(2022, 3, 17, 12))
    assert spark.range(1).select(micros_between(start, end)).first()[0] == 7 * DAY_MICROS


def test_unfinished_runs_are_ignored_and_empty_ones_count(spark, tmp_path):
    folder = str(tmp_path / "out")
    write_version(spark.range(10), folder, {"day": "a"})
    broken = write_version(spark.range(5), folder, {"day": "a"})
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert read_latest(spark, folder, ["day"]).count() == 10
    write_version(spark.range(0), folder, {"day": "a"})
    assert read_latest(spark, folder, ["day"]).count() == 0


def test_long_chains_branches_and_cycles_are_followed_to_the_end(spark):
    data = base()
    data["unit_rollup"] = [*((i, i + 1) for i in range(1, 30)), (1, 50), (60, 61), (61, 60), (62, 60)]
    found = {(r.unit_id, r.final_root_id, r.hops) for r in root_resolution_fixpoint(build(spark, data), DEFAULT_RULES).collect()}
    chain = {(i, 30, 30 - i) for i in range(1, 30)}
    assert found == chain | {(1, 50, 1), (60, None, None), (61, None, None), (62, None, None)}


def test_null_keys_spread_over_salts(spark):
    rows = spark.range(1000).select("id", F.lit(None).cast("long").alias("key"))
    assert salt_rows(rows, "key", (), 16, ("id",)).select(SALT).distinct().count() == 16
