"""Stored reports, refreshed totals and lists, and searches tested against brute force, on made-up inputs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D
from itertools import combinations
from statistics import median

import pyarrow.parquet as pq
import pytest

from tests.conftest import rows_of_spark
from tests.test_cases import DAY, PAYROLL, UPAY, base, build
from tributary import queries
from tributary.operators.levels import cut_levels, membership_level_shifts
from tributary.operators.merges import alike_names, org_merge_plan, smallest_in_reach
from tributary.plans.loads import compare_runs, incremental_report_refresh, refresh_totals
from tributary.rules import DEFAULT_RULES
from tributary.sinks.store import Run, finished_runs, read_latest
from tributary.sources.tables import SCHEMAS, SchemaMismatch, load_tables

LOADS = [dt.datetime(2022, 10, 1), dt.datetime(2022, 11, 1), dt.datetime(2022, 12, 1)]


def store(spark, data, folder):
    for name, rows in data.items():
        pq.write_table(spark.createDataFrame(rows, SCHEMAS[name]).toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def changing(spark, tmp_path):
    """Gifts that arrive, are cancelled or lose their credit between three loads."""
    early, later, last = LOADS
    data = base()
    data["contributions"] = [
        (1, 900, D("100.00"), DAY, None, 42, 1, early), (2, 900, D("20.00"), DAY, later, 42, 1, DAY),
        (3, 900, D("3.00"), DAY, None, 42, 1, later), (4, 900, D("0.40"), DAY, last, 42, 1, later),
        (5, 900, D("0.05"), DAY, None, 42, 1, DAY)]
    data["attributions"] = [(i, 500, None) for i in (1, 2, 3)] + [(4, 501, None), (5, 501, last)]
    data["contribution_codes"] = [(i, PAYROLL) for i in range(1, 6)] + [(3, UPAY)]
    data["root_contacts"] = []
    return store(spark, data, tmp_path)


def test_loads_can_be_repeated_or_left_out(spark, changing, tmp_path):
    tables, folder = load_tables(spark, changing), str(tmp_path / "totals")
    every = [refresh_totals(tables, DEFAULT_RULES, until, folder) for until in LOADS]
    assert refresh_totals(tables, DEFAULT_RULES, LOADS[1], folder) == every[1]
    assert len(finished_runs(spark, folder, ["period", "loaded_until"])) == 3
    alone = refresh_totals(tables, DEFAULT_RULES, LOADS[2], str(tmp_path / "others"))
    assert Counter(rows_of_spark(alone.read(spark))) == Counter(rows_of_spark(every[2].read(spark)))


def test_changes_between_stored_reports(spark, changing, tmp_path):
    folder = str(tmp_path / "versions")
    found = queries.report_diff_between_runs(spark, changing, store=folder, loads=(LOADS[0], LOADS[2])).collect()
    assert len(found) == 2 * 23 and all(r.earlier_amount is None and r.change == 0 for r in found if r.root_id == 21)
    # gifts 2 and 4 are cancelled by now, so neither version counts them
    assert {r.measure: (r.earlier_amount, r.later_amount, r.change) for r in found if r.root_id == 20 and r.change} == {
        "payroll_deduction": (D("100.00"), D("103.00"), D("3.00")), "upay": (D("0.00"), D("3.00"), D("3.00")),
        "federal_contrib_amt": (D("100.00"), D("106.00"), D("6.00"))}
    run, _ = finished_runs(spark, folder, ["period", "loaded_until"])
    assert compare_runs(spark, run, run, DEFAULT_RULES).where("change <> 0").count() == 0
    with pytest.raises(ValueError):
        compare_runs(spark, run, Run(run.path, {"period": "another"}), DEFAULT_RULES)


def test_display_contacts_are_proposed_where_missing(spark, tmp_path):
    data = base()
    data["contributions"] = [(i, 900, D(a), DAY, None, 42, 1, DAY) for i, a in ((1, "5.00"), (2, "9.00"), (3, "9.00"))]
    data["attributions"] = [(1, 510, None), (2, 511, None), (3, 512, None)]
    data["contribution_codes"] = [(i, PAYROLL) for i in (1, 2, 3)]
    data["contacts"] += [(510, 2, "Least"), (511, 2, "Most"), (512, 2, "Equal"), (513, 2, "  "), (514, 1, "Person"), (700, 2, "Seven")]
    data["contact_units"] = [(i, 21) for i in range(510, 515)] * 2 + [(500, 10)]
    data["units"].append((22, "L", "S2", "", "8", "Local Alone", 17001))
    data["unit_rollup"].append((22, 22))
    data["root_contacts"] = [(700, "S1", None, 20), (700, "S1", "Seven", 20), (1, None, None, 99)]
    folder, output = store(spark, data, tmp_path), str(tmp_path / "out")
    found = queries.refreshed_root_contacts(spark, folder, output=output)
    want = {(700, "S1", "Seven", 20, "kept"), (1, None, None, 99, "kept"), (511, "S1", "Most", 21, "proposed"), (None, "S2", None, 22, "open")}
    assert sorted(map(str, found.collect())) == sorted(str(r) for r in spark.createDataFrame(list(want), found.schema).collect())
    assert read_latest(spark, f"{output}/root_contacts", []).count() == 3
    assert spark.read.parquet(f"{folder}/root_contacts.parquet").count() == 3


def best_cuts(values):
    """The cheapest cuts by trying all of them, with exact numbers."""
    def cost(cuts):
        parts = [values[a:b] for a, b in zip([0, *cuts], [*cuts, len(values)])]
        return sum(abs(v - median(p)) for p in parts for v in p) + len(cuts) * abs(median(values)) / 2, len(cuts), cuts
    inner = range(3, len(values) - 2)
    options = [c for n in range(len(values) // 3 + 1) for c in combinations(inner, n) if all(b - a >= 3 for a, b in zip(c, c[1:]))]
    return [0, *min(map(cost, options))[2]] if options else [0]


def test_levels_are_cut_like_trying_every_cut():
    rng = random.Random(7)
    series = [[rng.choice([2, 4, 8, 40]) for _ in range(rng.randint(1, 13))] for _ in range(150)]
    series += [[4] * n + [rng.choice([4, 12])] * 5 for n in range(1, 7)]
    assert [s for s in series if cut_levels(s) != best_cuts(s)] == []


def test_level_shift_of_a_local(spark):
    data = base()
    sizes = [100, 101, 99, 100, 250, 251, 249, None, 250]
    data["observations"] = [(i, 1, q, 2022, i + 1) for i, q in enumerate(sizes)] + [(20, 1, 103, 2022, 1), (21, 2, 7, 2022, 1), (22, 2, 0, 2022, 2)]
    data["observation_flags"] = [(0, 5), (0, 6), (20, 2), (20, 9)]
    found = sorted(tuple(r) for r in membership_level_shifts(build(spark, data), DEFAULT_RULES).collect())
    month = lambda m: dt.date(2022, m, 1)
    assert found == [(1, month(1), month(4), 4, 100.5, None), (1, month(5), month(9), 4, 250.0, 149.5), (2, month(1), month(1), 1, 7.0, None)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_alike_names_equal_every_comparison(spark):
    rng = random.Random(8)
    names = {"".join(rng.choice("ab 1é") for _ in range(rng.randint(8, 16))) for _ in range(60)}
    for name in sorted(names):
        for _ in range(4):
            changed = list(name)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(changed))
                changed[at:at + rng.choice([0, 1])] = rng.choice(["", "a", "1", "z"])
            names.add("".join(changed))
    names = sorted(names)
    digits = ["".join(c for c in n if c in "0123456789") for n in names]
    want = {(i, j) for i, a in enumerate(names) for j in range(i + 1, len(names))
            if min(len(a), len(names[j])) >= 10 and digits[i] == digits[j] and edits(a, names[j]) <= 2}
    found = alike_names(spark.createDataFrame(list(enumerate(names)), "node long, name string"))
    assert {tuple(r) for r in found.collect()} == want and len(want) > 50


def test_links_are_followed_to_the_end(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (85, 90)], "a long, b long")
    assert {r.node: r.top for r in smallest_in_reach(edges).collect()} == {i: 0 for i in range(41)} | {80: 80, 85: 80, 90: 80}


def test_merge_plan_keeps_the_contact_with_most_money(spark):
    data = base()
    data["contacts"] += [(i, 2, n) for i, n in [(510, "Harbor Teachers 12"), (511, " harbor  TEACHERS 12"), (512, "Harbour Teachers 12"),
                                                (513, "Harbor Teachers 13"), (514, "Short"), (515, "SHORT"), (516, "Shorts"), (517, "")]]
    data["attributions"] = [(1, 512, None)]
    found = {tuple(r) for r in org_merge_plan(build(spark, data), DEFAULT_RULES).drop("official_name").collect()}
    assert found == {(510, 0, 512), (511, 0, 512), (512, D("100.00"), 512), (514, 0, 514), (515, 0, 514)}


def test_every_job_refuses_a_table_without_a_declared_column(spark, tmp_path):
    data = base()
    folder = store(spark, {n: r for n, r in data.items() if n != "contributions"}, tmp_path)
    gifts = spark.createDataFrame(data["contributions"], SCHEMAS["contributions"]).drop("canceled_at")
    pq.write_table(gifts.toArrow(), tmp_path / "contributions.parquet")
    for job in (queries.audit_detail, queries.eligible_contributions, queries.contributor_profile, queries.canceled_gift_replacements):
        with pytest.raises(SchemaMismatch):
            job(spark, folder)
    assert queries.active_root_spine(spark, folder).count() == 2  # reads no gifts
