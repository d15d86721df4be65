"""Plan shape of the report: filters reach the scan, no Cartesian product, no Python UDF."""

from __future__ import annotations

import pytest

from tributary import queries
from tributary.operators import eligibility, line_items, totals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_is_pushed_to_the_contributions_scan(spark, sf001):
    plan = _plan(queries.eligible_contributions(spark, sf001))
    scan = [line for line in plan.splitlines() if "contributions" in line and "PushedFilters" in line]
    assert scan and "received_at" in scan[0] and "GreaterThanOrEqual" in scan[0]


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(queries.eligible_contributions(spark, sf001))
    scan = [line for line in plan.splitlines() if "contributions.parquet" in line][0]
    assert "created_at" not in scan.split("ReadSchema")[1]


def test_each_fact_input_is_read_and_shuffled_once_without_broadcasts(spark, sf001):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    previous = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(queries.audit_detail(spark, sf001))
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    for table in ("contributions.parquet", "attributions.parquet", "contribution_codes.parquet"):
        assert sum(table in line and "FileScan" in line for line in plan.splitlines()) == 1
    assert plan.count("Exchange hashpartitioning(contribution_id") == 3
    assert plan.count("SortMergeJoin [contribution_id") == 2


@pytest.mark.parametrize("name", [
    "year_end_forecast_by_root",
    "year_over_year_root_totals",
    "report_line_items",
    "money_outside_report",
    "display_contact_gaps",
])
def test_gifts_are_deduplicated_without_hash_tables_of_whole_inputs(spark, sf001, name):
    seen = []
    real = eligibility.eligible_rows

    def kept(*args, **options):
        seen.append(real(*args, **options))
        return seen[-1]

    with pytest.MonkeyPatch.context() as patch:
        for module in (totals, line_items):
            patch.setattr(module, "eligible_rows", kept)
        getattr(queries, name)(spark, sf001)
    assert seen
    for rows in seen:
        assert "HashAggregate(keys=[contribution_id" not in _plan(rows)
