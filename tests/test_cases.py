"""Hand-computed cases on tiny inputs built here, one behaviour each.

Every case starts from one contribution of 100.00 received in the period,
programme 42 and code 1004914 (payroll deduction), credited to organisation
500 whose unit 10 rolls up to active root 20 with one display contact.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tributary.operators.eligibility import eligible_contributions
from tributary.operators.gifts import amount_outliers_by_bucket, median_gift_by_bucket
from tributary.operators.totals import Pipeline
from tributary.operators.trailing import local_trailing_average, root_trailing_size
from tributary.rules import DEFAULT_RULES
from tributary.sources.tables import SCHEMAS, Tables

D = Decimal
DAY = dt.datetime(2022, 3, 1)
PAYROLL, UPAY, DIRECT = 1004914, 1004992, 1004925


def base():
    return {
        "contributions": [(1, 900, D("100.00"), DAY, None, 42, 1, DAY)],
        "attributions": [(1, 500, None)],
        "contribution_codes": [(1, PAYROLL)],
        "contacts": [(500, 2, "Org Five Hundred"), (501, 2, "Org Five-O-One"), (900, 2, "Giver Org"),
                     (600, 1, "A Person")],
        "contact_units": [(500, 10), (501, 11)],
        "units": [(20, "C", "S1", "5", "", "Council Twenty", 17001),
                  (21, "L", "S1", "", "77", "Local Quiet", 17002)],
        "unit_rollup": [(10, 20), (11, 20), (20, 20), (21, 21)],
        "status_codes": [(17001, "Chartered"), (17002, "Not Chartered")],
        "root_contacts": [(700, "S1", "Display Twenty", 20)],
        "locals": [],
        "observations": [],
        "observation_flags": [],
    }


def build(spark, data) -> Tables:
    return Tables(spark, "", {n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in data.items()})


@pytest.mark.parametrize("change", [
    {"amount": D("0.00")}, {"amount": D("-5.00")}, {"canceled_at": DAY}, {"program_id": 44},
    {"received_at": dt.datetime(2021, 3, 1)}, {"received_at": dt.datetime(2022, 9, 30, 10, 0)},
])
def test_invalid_contribution_has_no_eligible_row(spark, change):
    data = base()
    cols = [f.name for f in SCHEMAS["contributions"].fields]
    row = dict(zip(cols, data["contributions"][0]))
    row.update(change)
    data["contributions"] = [tuple(row[c] for c in cols)]
    assert eligible_contributions(build(spark, data), DEFAULT_RULES).count() == 0


def test_cutoff_day_at_midnight_is_in(spark):
    data = base()
    data["contributions"] = [(1, 900, D("100.00"), dt.datetime(2022, 9, 30), None, 42, 1, DAY)]
    assert eligible_contributions(build(spark, data), DEFAULT_RULES).count() == 1


def test_credit_to_a_person_is_not_eligible(spark):
    data = base()
    data["attributions"] = [(1, 600, None)]
    assert eligible_contributions(build(spark, data), DEFAULT_RULES).count() == 0


def test_all_credits_suppressed_drops_the_contribution(spark):
    data = base()
    data["attributions"] = [(1, 500, DAY)]
    assert eligible_contributions(build(spark, data), DEFAULT_RULES).count() == 0


def test_transfer_without_override_keeps_money_and_unit_but_no_party(spark):
    data = base()
    data["contribution_codes"] = [(1, 1005001)]
    audit = Pipeline(build(spark, data), DEFAULT_RULES).audit.collect()
    [a] = audit
    assert a["credited_id"] is None and a["credited_name"] is None and a["root_id"] == 20
    assert a["payroll_deduction"] == D("100.00") and a["amt_recurring_or_online"] == D("100.00")
    assert a["amt_direct_contrib"] == D("100.00") and a["amt_other"] == D("-100.00")


def test_transfer_override_recredits_and_moves_unit(spark):
    data = base()
    data["contributions"] = [(1, 100000001, D("100.00"), DAY, None, 42, 5, DAY)]
    data["contacts"].append((100000001, 2, "Remittance"))
    data["contribution_codes"] = [(1, 1005002)]
    data["unit_rollup"].append((6857, 6857))
    [a] = Pipeline(build(spark, data), DEFAULT_RULES).audit.collect()
    assert (a["root_id"], a["credited_id"], a["credited_name"]) == (6857, 100000003, "Metro Retiree Association")
    assert a["payroll_deduction_retirees"] == D("100.00") and a["amt_direct_contrib"] == D("100.00")
    assert a["amt_recurring_or_online"] == D("0.00")


def test_trailing_average_weights_by_surviving_flags(spark):
    data = base()
    data["locals"] = [(1, 10, "Local One", "G1")]
    # as of 2022-11-02 the window is October 2021 to October 2022
    data["observations"] = [(1, 1, 10, 2022, 10), (2, 1, 20, 2022, 9), (3, 1, 0, 2022, 8),
                            (4, 1, 1000, 2022, 11), (5, 1, 50, 2021, 9), (6, 1, None, 2022, 7)]
    data["observation_flags"] = [(2, 5), (2, 6), (3, 9), (1, 2)]
    t = build(spark, data)
    [row] = local_trailing_average(t, DEFAULT_RULES).collect()
    # kept: obs 2 twice (flags 5 and 6, non-zero), obs 3 (flag 9 keeps a zero); obs 1 dropped by flag 2
    assert row["trailing_average"] == 14  # ceil((20 + 20 + 0) / 3)
    assert root_trailing_size(t, DEFAULT_RULES).collect()[0]["trailing_size"] == 14


def test_lower_medians_and_outliers(spark):
    data = base()
    amounts = ["1.00", "2.00", "2.00", "3.00", "4.00", "90.00"]
    data["contributions"] = [(i, 900, D(a), DAY, None, 42, 1, DAY) for i, a in enumerate(amounts)]
    data["attributions"] = [(i, 500, None) for i in range(6)]
    data["contribution_codes"] = [(i, PAYROLL) for i in range(6)]
    t = build(spark, data)
    assert [tuple(r) for r in median_gift_by_bucket(t, DEFAULT_RULES).collect()] == [("payroll_deduction", 6, D("2.00"))]
    # distances from 2.00 are 1, 0, 0, 1, 2 and 88, whose lower median is 1
    [far] = amount_outliers_by_bucket(t, DEFAULT_RULES).collect()
    assert (far["contribution_id"], far["deviation"]) == (5, 88.0)


def test_transfer_row_equal_to_a_main_row_counts_once(spark):
    data = base()
    data["contacts"] += [(100000002, 2, "Metro District Council Fund"), (100000001, 2, "Remittance")]
    data["contact_units"].append((100000002, 10))
    # main gift credited to the council fund, and a transfer re-credited to the same fund and unit
    data["contributions"] = [(1, 900, D("100.00"), DAY, None, 42, 7, DAY),
                             (2, 100000001, D("100.00"), DAY, None, 42, 7, DAY)]
    data["attributions"] = [(1, 100000002, None), (2, 500, None)]
    data["contribution_codes"] = [(1, PAYROLL), (2, 1005001)]
    data["contact_units"] = [(100000002, 10), (500, 10)]
    audit = Pipeline(build(spark, data), DEFAULT_RULES).audit.collect()
    fund = [a for a in audit if a["credited_id"] == 100000002]
    assert len(fund) == 1 and fund[0]["payroll_deduction"] == D("100.00")


def test_invariants_on_sample_inputs(spark, sf001):
    from pyspark.sql import functions as F

    from tributary.sources.tables import load_tables
    tables = load_tables(spark, sf001)
    audit = Pipeline(tables, DEFAULT_RULES).audit
    buckets = [b.name for b in DEFAULT_RULES.buckets]
    rows = audit.collect()
    for r in rows:
        # eligibility keeps programmes 42 and 43 only, so the two programme totals make the total
        assert r["federal_contrib_amt"] + r["nonfederal_contrib_amt"] == r["total_contrib_amt"]
        assert sum(r[b] for b in buckets) <= r["total_contrib_amt"] or r["total_contrib_amt"] < 0
    # repeating bridge rows and reshuffling the inputs change nothing
    doubled = tables.replace(
        attributions=tables["attributions"].unionByName(tables["attributions"]).repartition(5),
        contribution_codes=tables["contribution_codes"].unionByName(tables["contribution_codes"]),
        contributions=tables["contributions"].repartition(3, F.rand(seed=1)))
    again = Pipeline(doubled, DEFAULT_RULES).audit.collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
