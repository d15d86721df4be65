"""Scenario-keyed jobs equal the same stages run once per scenario."""

from __future__ import annotations

import datetime as dt

import pytest
from tributary.plans import scenarios
from tributary.rules import DEFAULT_RULES
from tributary.sources.tables import Tables, load_tables

PROGRAMS = ("federal_contrib_amt", "nonfederal_contrib_amt", "total_contrib_amt")


@pytest.fixture(scope="module")
def tables(spark, sf001) -> Tables:
    return load_tables(spark, sf001)


def test_forecast_scales_ytd_by_growth(tables):
    rows = scenarios.year_end_forecast_by_root(tables, DEFAULT_RULES).collect()
    assert rows
    for r in rows:
        assert r["growth_ratio"] > 0
        ytd = float(r["ytd_amount"] or 0)
        assert abs(r["forecast_amount"] - ytd * r["growth_ratio"]) < 1e-6 * max(1.0, abs(ytd))
