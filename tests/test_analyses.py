"""Jobs without a SQL statement of their result: checked by brute force, bounds or round trips."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import unicodedata
from collections import defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import rows_of_spark
from tributary import queries
from tributary.operators import lapse
from tributary.operators.gifts import gift_values
from tributary.operators.totals import Pipeline
from tributary.plans import runs
from tributary.rules import DEFAULT_RULES
from tributary.sources.tables import SchemaMismatch, Tables, load_tables


@pytest.fixture(scope="module")
def tables(spark, sf001) -> Tables:
    return load_tables(spark, sf001)


def test_approx_distinct_within_five_percent_and_exact_when_small(spark, sf001):
    exact = {r["root_id"]: r["contributors"] for r in queries.distinct_contributors_by_root(spark, sf001).collect()}
    est = {r["root_id"]: r["contributors_estimate"]
           for r in queries.approx_distinct_contributors_by_root(spark, sf001).collect()}
    assert set(exact) == set(est)
    for root, n in exact.items():
        if n < 100:
            assert est[root] == n
        else:
            assert abs(est[root] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_tolerance(spark, sf001, tables):
    values = defaultdict(list)
    for r in gift_values(tables, DEFAULT_RULES).collect():
        values[r["bucket"]].append(r["amount"])
    got = queries.approx_gift_quantiles_by_bucket(spark, sf001).collect()
    assert {r["bucket"] for r in got} == set(values)
    for r in got:
        vs = sorted(values[r["bucket"]])
        n = len(vs)
        assert r["gifts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_contributors_cover_every_one_percent_giver(spark, sf001, duck_sf001):
    counts = duck_sf001.execute("""
        SELECT contributor_id, COUNT(*) FROM (SELECT DISTINCT * FROM contributions
        WHERE amount > 0 AND canceled_at IS NULL AND program_id IN (42, 43)) GROUP BY 1""").fetchall()
    total = sum(n for _, n in counts)
    share = {c: n / total for c, n in counts}
    got = {r["contributor_id"]: r["share_estimate"] for r in queries.approx_heavy_contributors(spark, sf001).collect()}
    assert {c for c, s in share.items() if s >= 0.01} <= set(got)
    for c, s in got.items():
        assert share[c] >= 0.005 and abs(s - share[c]) <= 0.001


def test_sample_audit_draws_min_k_n_distinct_ids_of_the_root(spark, sf001, tables):
    rows = Pipeline(tables, DEFAULT_RULES).main_rows().select("root_id", "contribution_id").distinct().collect()
    ids = defaultdict(set)
    for r in rows:
        ids[r["root_id"]].add(r["contribution_id"])
    first = queries.sample_audit_contributions(spark, sf001, k=5, seed=3).collect()
    again = queries.sample_audit_contributions(spark, sf001, k=5, seed=3).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    picked = defaultdict(list)
    for r in first:
        picked[r["root_id"]].append(r["contribution_id"])
    assert set(picked) == set(ids)
    for root, chosen in picked.items():
        assert len(chosen) == len(set(chosen)) == min(5, len(ids[root]))
        assert set(chosen) <= ids[root]


def test_org_name_matches_equal_brute_force(spark):
    # made-up organisation names for the test, with case, spacing and Unicode-form variants
    rows = [(1, 2, "Metro  Council"), (2, 2, " metro council "), (3, 2, "METRO COUNCIL"),
            (4, 2, "Ｍｅｔｒｏ Council"), (5, 2, "Café Union"), (6, 2, "Café Union"),
            (7, 2, "Cafe Union"), (8, 1, "Metro Council"), (9, 2, None), (10, 2, "   "),
            (11, None, "metro council"), (12, 2, "café\tunion")]
    schema = "contact_id bigint, contact_mode int, official_name string"
    tables = Tables(spark, "", {"contacts": spark.createDataFrame(rows, schema)})
    from tributary.operators.audits import org_name_matches
    got = {r["normalized_name"]: (r["contacts"], r["variants"], r["min_id"], r["max_id"])
           for r in org_name_matches(tables, DEFAULT_RULES).collect()}
    groups = defaultdict(list)
    for cid, mode, name in rows:
        if mode == 2 and name is not None:
            key = " ".join(unicodedata.normalize("NFKC", name).split()).lower()
            if key:
                groups[key].append((cid, name))
    want = {k: (len(v), len({n for _, n in v}), min(c for c, _ in v), max(c for c, _ in v))
            for k, v in groups.items() if len(v) >= 2}
    assert got == want


def _walk(edges, start):
    """Brute-force reference: every terminal reachable from ``start`` with fewest hops."""
    out, seen, frontier, hops = {}, {start}, [start], 0
    while frontier:
        nxt = []
        for node in frontier:
            if not edges.get(node):
                out.setdefault(node, hops)
            for d in edges.get(node, ()):
                if d not in seen:
                    seen.add(d)
                    nxt.append(d)
        frontier, hops = nxt, hops + 1
    return out, seen


def test_fixpoint_equals_brute_force(spark):
    # a small made-up hierarchy with a chain, a branch, a cycle and a self-loop
    rollup = [(1, 2), (2, 3), (3, 3), (4, 5), (4, 6), (7, 8), (8, 7), (9, 7), (10, 10), (673, 673)]
    tables = Tables(spark, "", {"unit_rollup": spark.createDataFrame(rollup, "unit_id bigint, root_id bigint")})
    from tributary.operators.resolution import root_resolution_fixpoint
    got = sorted(rows_of_spark(root_resolution_fixpoint(tables, DEFAULT_RULES)), key=str)
    edges = defaultdict(set)
    for u, r in rollup:
        if u != r:
            edges[u].add(r)
    for rule in DEFAULT_RULES.root_rules:
        if rule.on == "root":
            for s in rule.sources:
                edges[s].add(rule.target)
    def on_cycle(v):
        return v in _walk(edges, v)[1] - {v} or any(v in _walk(edges, d)[1] for d in edges.get(v, ()))
    want = []
    for u in sorted({u for u, _ in rollup}):
        ends, seen = _walk(edges, u)
        if any(on_cycle(v) for v in seen):
            want.append((u, None, None))
        else:
            want.extend((u, e, h) for e, h in ends.items())
    assert got == sorted(want, key=str)


def test_lapse_model_beats_chance_on_held_out_contributors(spark, sf001, tables):
    snap = lapse.snapshot(lapse.recurring_gift_months(tables, DEFAULT_RULES), dt.date(2022, 1, 1)).cache()
    held = F.xxhash64("contributor_id") % 5 == 0
    model = lapse.lapse_model(snap.where(~held))
    auc = BinaryClassificationEvaluator(labelCol="lapsed").evaluate(model.transform(snap.where(held)))
    assert auc > 0.55
    scores = queries.lapse_risk_scores(spark, sf001).collect()
    assert scores and all(0.0 <= r["risk_score"] <= 1.0 for r in scores)


def test_report_run_checks_schemas_before_writing(spark, sf001):
    bad = tempfile.mkdtemp(prefix="run-bad-")
    for name in os.listdir(sf001):
        os.symlink(os.path.join(sf001, name), os.path.join(bad, name))
    os.remove(os.path.join(bad, "units.parquet"))
    schema = T.StructType([T.StructField("unit_id", T.StringType())])
    spark.createDataFrame([("1",)], schema).write.parquet(os.path.join(bad, "units.parquet"))
    out = tempfile.mkdtemp(prefix="run-out-")
    with pytest.raises(SchemaMismatch):
        runs.run_contribution_report(spark, bad, os.path.join(out, "report"), DEFAULT_RULES)
    assert not os.path.exists(os.path.join(out, "report"))


def test_schema_check_reports_every_declared_column(spark, sf001):
    rows = queries.input_schema_check(spark, sf001).collect()
    assert rows and all(r["ok"] for r in rows)
    assert {(r["table_name"], r["column_name"]) for r in rows} >= {("contributions", "amount"),
                                                                    ("units", "status_code")}
