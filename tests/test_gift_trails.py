"""Gifts traced, itemised, replaced, counted once or missing, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.test_cases import DAY, DIRECT, PAYROLL, UPAY, base, build
from tributary import queries
from tributary.functions.measures import bucket_names
from tributary.operators import line_items, receipts
from tributary.operators.corrections import merger_correction_impact
from tributary.operators.totals import Pipeline
from tributary.rules import DEFAULT_RULES
from tributary.sources.tables import load_tables


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def gifts(*changes):
    """Contributions from (id, contributor, amount, received_at) and any later columns."""
    return [(i, who, D(amount), when, *(rest or (None, 42, 1)), when) for i, who, amount, when, *rest in changes]


def test_itemized_receipts_start_above_the_threshold(spark):
    data = base()
    noon = dt.datetime(2022, 3, 2, 12)
    data["contributions"] = gifts(
        (1, 900, "150.00", DAY), (2, 900, "50.00", noon), (3, 900, "0.01", noon), (4, 900, "1.00", dt.datetime(2022, 5, 1)),
        (5, 901, "200.00", DAY), (6, 902, "500.00", DAY), (7, 903, "500.00", DAY, None, 43, 1), (8, 904, "300.00", DAY, DAY, 42, 1),
        (9, 905, "300.00", DAY)) * 2
    data["contribution_codes"] = [(i, PAYROLL) for i in range(1, 9)] + [(1, UPAY), (6, 1004996), (9, 1004996)]
    assert rows(receipts.itemized_federal_receipts(build(spark, data), DEFAULT_RULES)) == [
        (900, 3, noon, D("0.01"), D("200.01")), (900, 4, dt.datetime(2022, 5, 1), D("1.00"), D("201.01")),
        (902, 6, DAY, D("500.00"), D("500.00"))]


def test_itemized_receipts_match_reference_sql(spark, sf001, duck_sf001):
    assert_same_rows(queries.itemized_federal_receipts(spark, sf001), duck_sf001, receipts.ITEMIZED_FEDERAL_RECEIPTS_SQL)


def test_one_contributor_is_spread_over_days(spark):
    """The running total of a large contributor is put together from several partitions."""
    data = base()
    data["contributions"] = gifts(*((i, 900, "1.00", DAY + dt.timedelta(days=i % 100)) for i in range(2000)))
    data["contribution_codes"] = [(i, PAYROLL) for i in range(2000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    found = receipts.itemized_federal_receipts(build(spark, data), DEFAULT_RULES).select("ytd_amount", F.spark_partition_id()).collect()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(r.ytd_amount for r in found) == [D(n) for n in range(201, 2001)]
    assert len({r[1] for r in found}) > 4


def replaced(canceled, valid, days):
    """Each cancelled (day, id) with the first valid one left; None without."""
    left, found = sorted(valid), {}
    for day, i in sorted(canceled):
        found[i] = next((v for v in left if 0 <= (v[0] - day).days <= days), None)
        if found[i]:
            left.remove(found[i])
    return found


def test_cancelled_gifts_take_each_replacement_once(spark):
    rng = random.Random(6)
    data, want = base(), {}
    data["contributions"] = []
    for who, amount, size in [(900, "5.00", 400), (900, "6.00", 30), (901, "5.00", 60), (902, "5.00", 3)]:
        days = [dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(60)) for _ in range(size)]
        made = [(d, len(data["contributions"]) + k, rng.random() < 0.6) for k, d in enumerate(days)]
        data["contributions"] += gifts(*((i, who, amount, dt.datetime.combine(d, dt.time(i % 24)), DAY if c else None, 44, None)
                                         for d, i, c in made))
        pairs = replaced([m[:2] for m in made if m[2]], [m[:2] for m in made if not m[2]], 14)
        want |= {i: (v and v[1], v and (v[0] - next(d for d, j, _ in made if j == i)).days) for i, v in pairs.items()}
    data["contributions"] *= 2  # exact repeats change nothing
    found = receipts.canceled_gift_replacements(build(spark, data), DEFAULT_RULES).collect()
    assert {r.contribution_id: (r.replacement_id, r.days_later) for r in found} == want and len(found) == len(want)


def test_line_items_of_both_branches(spark):
    data = base()
    data["contributions"] = gifts((1, 900, "100.00", DAY), (2, 100000001, "70.00", DAY, None, 42, 7), (3, 900, "5.00", DAY))
    data["attributions"] = [(1, 500, None), (2, 501, None)]
    data["contribution_codes"] = [(1, PAYROLL), (1, 1004917), (2, 1005002), (3, PAYROLL)]
    data["unit_rollup"] += [(10, 20), (6857, 21)]
    columns = ["root_id", "credited_id", "unit_id", "bucket", "contribution_id", "amount"]
    assert rows(line_items.report_line_items(build(spark, data), DEFAULT_RULES).select(columns)) == sorted([
        (20, 500, 10, "payroll_deduction", 1, D("100.00")), (20, 500, 10, None, 1, D("100.00"))] * 2 + [
        (21, 100000003, 6857, "payroll_deduction_retirees", 2, D("70.00"))], key=str)


def test_line_items_cover_the_audit_level(spark, sf001):
    """Sums per party and bucket reach the audit figures; they exceed them only where equal rows were dropped."""
    tables = load_tables(spark, sf001)
    party = ["root_id", "credited_id", "credited_name"]
    items = line_items.report_line_items(tables, DEFAULT_RULES).where("bucket is not null").groupBy(*party, "bucket").agg(F.sum("amount").alias("items"))
    audit = Pipeline(tables, DEFAULT_RULES).audit.join(items.select("root_id").distinct(), "root_id", "left_semi").unpivot(
        party, bucket_names(DEFAULT_RULES), "bucket", "figure").groupBy(*party, "bucket").agg(F.sum("figure").alias("figure")).where("figure > 0")
    on = [audit[c].eqNullSafe(items[c]) for c in (*party, "bucket")]
    both = audit.join(items, on, "left").select("figure", "items").collect()
    assert len(both) > 100 and all(r["items"] is not None and r["items"] >= r["figure"] for r in both)
    assert sum(r["items"] == r["figure"] for r in both) > 0.9 * len(both)


def test_a_gift_is_split_in_whole_cents(spark):
    data = base()
    data["contributions"] = gifts((1, 900, "100.00", DAY), (2, 900, "0.02", DAY), (3, 900, "9.99", DAY))
    data["attributions"] = [(1, 500, None), (1, 502, None), (2, 500, None), (2, 502, None)] * 2
    data["contacts"].append((502, 2, "No Unit"))
    data["contact_units"] = [(500, 10), (500, 30), (500, 10)]
    data["unit_rollup"] = [(10, 20), (10, 21), (10, 20)]
    data["contribution_codes"] = [(1, PAYROLL), (2, PAYROLL), (2, 1004917), (3, DIRECT), (3, 1004917)]
    # gift 1: roots 20 and 21; gift 2: the same, each with and without a bucket; gift 3: no root at all
    assert rows(line_items.single_count_report(build(spark, data), DEFAULT_RULES)) == sorted([
        (20, "payroll_deduction", 2, D("50.01")), (20, None, 1, D("0.01")), (21, "payroll_deduction", 2, D("50.00")),
        (21, None, 1, D("0.00")), (None, "direct_contribution", 1, D("5.00")), (None, None, 1, D("4.99"))], key=str)


def test_single_counts_add_up_to_what_was_received(spark, sf001):
    tables = load_tables(spark, sf001)
    received = Pipeline(tables, DEFAULT_RULES).eligible.select("contribution_id", "amount").distinct().agg(F.sum("amount")).first()[0]
    assert line_items.single_count_report(tables, DEFAULT_RULES).agg(F.sum("amount")).first()[0] == received


def test_gifts_without_credit_follow_their_contributor(spark):
    data = base()
    data["contributions"] = gifts((1, 900, "100.00", DAY), (2, 900, "10.00", DAY), (3, 900, "1.00", DAY), (4, 901, "7.00", DAY))
    data["contacts"].append((901, 2, "Other Giver"))
    data["attributions"] = [(1, 500, None), (2, None, None), (3, None, None), (3, 500, None), (3, 500, None)]
    data["contribution_codes"] = [(i, c) for i in (1, 2, 3, 4) for c in (PAYROLL, UPAY)]
    data["contact_units"] += [(900, 10), (900, 11), (900, 22), (900, None)]
    data["unit_rollup"] += [(22, 673), (22, 673)]
    data = {n: r * 2 if n in ("contributions", "attributions", "contribution_codes", "contact_units") else r for n, r in data.items()}
    assert rows(line_items.unattributed_money_by_root(build(spark, data), DEFAULT_RULES)) == sorted([
        (20, 1, D("10.00"), D("202.00")), (4575, 1, D("10.00"), None), (None, 1, D("7.00"), None)], key=str)


def test_a_correction_counts_only_what_it_moves(spark):
    data = base()
    # unit 6863 is listed itself, so an earlier rule for its root wins over it; 8942 is idle
    data["unit_rollup"] = [(10, 673), (12, 673), (12, 673), (4575, 4575), (6863, 691), (15, 6847), (16, 15525)]
    data["locals"] = [(1, 10, "Local One", "G1"), (2, 15, "Local Two", "G2")]
    data["observations"] = [(1, 1, 40, 2022, 9), (2, 2, 5, 2022, 9)]
    found = {r.source_id: tuple(r)[1:] for r in merger_correction_impact(build(spark, data), DEFAULT_RULES).collect()}
    assert len(found) == 17
    assert {s: v for s, v in found.items() if any(v[1:])} == {
        673: (4575, 2, D("100.00"), 40), 691: (6880, 1, D("0.00"), 0), 6847: (6863, 1, D("0.00"), 5)}
    assert found[6863] == (6863, 0, D("0.00"), 0) and found[4603] == (15525, 0, D("0.00"), 0)
