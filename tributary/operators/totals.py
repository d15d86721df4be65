"""Money totals: main and transfer branches, their merge, and the audit level.

Every function takes ``keys``: extra grouping columns carried through every
grouping and de-duplication step.  With no keys this is the report's own
computation; with a scenario key (a month, a cutoff, a load snapshot) one
pass over the data yields the report's totals for every scenario at once,
and rows of different scenarios never merge.

Both branches come out of one aggregation over a single pass of the eligible
rows (with map-side partial aggregation), so every later stage works on
already-aggregated rows, one per party, unit and root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.measures import (
    MONEY, main_measure_values, measure_names, plain_sums, transfer_measure_values,
)
from tributary.operators.attribution import credit_rows, credited_rows
from tributary.operators.eligibility import eligible_rows
from tributary.operators.hierarchy import corrected_root, with_roots
from tributary.rules import ReportRules
from tributary.session import checkpoint_root
from tributary.sources.tables import Tables

PARTY_KEYS = ("credited_id", "credited_name", "unit_id", "root_id")


def branch_rows(eligible: DataFrame, rollup: DataFrame, rules: ReportRules,
                keys: tuple[str, ...] = ()) -> DataFrame:
    """Both money branches from one pass over the eligible rows.

    A transfer row is re-credited by code and contributor and keeps its code,
    to be rooted only after aggregation; an ordinary row is credited to its
    attributed contact (else the contributor) and paired with the roots of its
    unit.  Each row carries its branch's per-row measure values, so one
    aggregation serves both branches and the eligible rows are read once.
    """
    names = measure_names(rules)
    main_vals, transfer_vals = main_measure_values(rules), transfer_measure_values(rules)
    rows = credited_rows(eligible, rules).select(
        *keys,
        F.when(F.col("is_transfer"), F.lit("transfer")).otherwise(F.lit("main")).alias("branch"),
        F.when(F.col("is_transfer"), F.col("code")).alias("code"),
        "credited_id", "credited_name", "unit_id",
        *[F.expr(f"CAST(CASE WHEN code IN ({', '.join(str(int(c)) for c in rules.transfer_codes)}) "
                 f"THEN {transfer_vals[n]} ELSE {main_vals[n]} END AS DECIMAL(18,2))").alias(n)
          for n in names])
    roots = rollup.select(F.col("unit_id").alias("_unit"), "root_id",
                          F.lit("main").alias("_branch"))
    # only ordinary rows meet the roll-up here; transfers are rooted after aggregation
    joined = rows.join(roots, (rows["unit_id"] == roots["_unit"]) & (rows["branch"] == roots["_branch"]),
                       "left")
    return joined.select(*keys, "branch", "code", *PARTY_KEYS, *names)


def branch_totals(rows: DataFrame, rules: ReportRules, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum branch rows per branch, code, party, unit and root (one shuffle for both branches)."""
    names = measure_names(rules)
    return rows.groupBy(*keys, "branch", "code", *PARTY_KEYS).agg(
        *[F.sum(n).alias(n) for n in names])


def split_branches(groups: DataFrame, rollup: DataFrame, rules: ReportRules,
                   keys: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Main totals per party, unit and root; transfer totals with the code dropped and rooted.

    Sums are zero-filled.  Transfer groups that differ only in code stay
    separate rows.
    """
    names = measure_names(rules)
    filled = [F.coalesce(F.col(n), F.lit(0)).cast(MONEY).alias(n) for n in names]
    main = groups.where(F.col("branch") == "main").select(*keys, *PARTY_KEYS, *filled)
    transfers = with_roots(
        groups.where(F.col("branch") == "transfer")
        .select(*keys, "credited_id", "credited_name", "unit_id", *filled), rollup)
    return main, transfers.select(*keys, *PARTY_KEYS, *names)


def rooted_rows(groups: DataFrame, rollup: DataFrame, rules: ReportRules,
                keys: tuple[str, ...] = ()) -> DataFrame:
    """Both branches' rows as one DataFrame: main rows as grouped, transfer rows rooted.

    Equivalent to the union of :func:`split_branches`'s two results, but built
    without filtering ``groups`` twice: two filtered uses of one aggregate would
    each recompute it, whereas this keeps a single consumer.  Only transfer
    rows meet the roll-up here; a transfer row whose unit has no roll-up row
    keeps a NULL root.
    """
    names = measure_names(rules)
    filled = [F.coalesce(F.col(n), F.lit(0)).cast(MONEY).alias(n) for n in names]
    roots = rollup.select(F.col("unit_id").alias("_unit"), F.col("root_id").alias("_root"),
                          F.lit("transfer").alias("_branch"))
    joined = groups.join(roots, (groups["unit_id"] == roots["_unit"])
                         & (groups["branch"] == roots["_branch"]), "left")
    root = F.when(F.col("branch") == "transfer", F.col("_root")).otherwise(F.col("root_id"))
    return joined.select(*keys, "credited_id", "credited_name", "unit_id", root.alias("root_id"),
                         *filled)


def merge_rows(rows: DataFrame, rules: ReportRules, keys: tuple[str, ...] = ()) -> DataFrame:
    """Drop rows repeated in all columns, then regroup per party, unit and root."""
    names = measure_names(rules)
    # One exchange on the credited party serves this de-duplication, the
    # regrouping and the audit level's de-duplication after root correction:
    # each needs rows clustered by a superset of these columns.  The rows are
    # already aggregated (one per party, unit and root), so no party is large.
    return (rows.select(*keys, *PARTY_KEYS, *names)
            .repartition(*keys, "credited_id", "credited_name")
            .distinct()
            .groupBy(*keys, *PARTY_KEYS)
            .agg(*plain_sums(names)))


def audit_rows(merged: DataFrame, rules: ReportRules, keys: tuple[str, ...] = ()) -> DataFrame:
    """Correct roots, add the residual channel, drop the unit and collapse equal rows."""
    names = measure_names(rules)
    other = (F.col("total_contrib_amt") - (F.col("amt_recurring_or_online")
             + F.col("amt_direct_contrib") + F.col("amt_pass_the_hat"))).cast(MONEY)
    return (merged
            .select(*keys,
                    corrected_root("root_id", "unit_id", rules).alias("root_id"),
                    "credited_id", "credited_name", *names, other.alias("amt_other"))
            .distinct())


class Pipeline:
    """The money stages of the report over one set of inputs.

    Stages are built lazily and once, so queries that share a stage share its
    plan; Spark reuses identical exchanges within one job.  ``scenarios`` tags the
    eligible rows with ``keys``; ``spread`` repeats their groups for the further
    scenarios that they count in.
    """

    def __init__(self, tables: Tables, rules: ReportRules, keys: tuple[str, ...] = (),
                 scenarios=None, period=None, carry: tuple[str, ...] = (), spread=None):
        self.tables, self.rules, self.keys = tables, rules, tuple(keys)
        self._scenarios = scenarios
        self._spread = spread
        self._period = period
        self._carry = carry
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_groups(cls, tables: Tables, rules: ReportRules, groups: DataFrame) -> Pipeline:
        """The stages after the aggregation, on totals that are known already."""
        pipeline = cls(tables, rules)
        pipeline._cache["groups"] = groups
        return pipeline

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def eligible(self) -> DataFrame:
        def build():
            df = eligible_rows(self.tables, self.rules, self._period, self._carry)
            return self._scenarios(df) if self._scenarios is not None else df
        return self._get("eligible", build)

    @property
    def credited(self) -> DataFrame:
        return self._get("credited", lambda: credit_rows(self.eligible, self.rules))

    @property
    def groups(self) -> DataFrame:
        """Both branches aggregated in one pass over the eligible rows."""
        def build():
            rows = branch_rows(self.eligible, self.tables["unit_rollup"], self.rules, self.keys)
            groups = branch_totals(rows, self.rules, self.keys)
            return branch_totals(self._spread(groups), self.rules, self.keys) if self._spread else groups
        return self._get("groups", build)

    def _branches(self) -> tuple[DataFrame, DataFrame]:
        return self._get("branches", lambda: split_branches(
            self.groups, self.tables["unit_rollup"], self.rules, self.keys))

    @property
    def main(self) -> DataFrame:
        return self._branches()[0]

    @property
    def transfers(self) -> DataFrame:
        return self._branches()[1]

    @property
    def merged(self) -> DataFrame:
        return self._get("merged", lambda: merge_rows(
            rooted_rows(self.groups, self.tables["unit_rollup"], self.rules, self.keys),
            self.rules, self.keys))

    @property
    def audit(self) -> DataFrame:
        return self._get("audit", lambda: audit_rows(self.merged, self.rules, self.keys))

    def keep_audit(self) -> Pipeline:
        """Compute the audit level now and keep it in the shared folder, for several reports on it."""
        checkpoint_root(self.tables.spark)
        self._cache["audit"] = self.audit.checkpoint()
        return self

    def main_rows(self) -> DataFrame:
        """Credited rows paired with each roll-up row, under their corrected root.

        Rows without a root are left out.  Used by the per-root contributor
        analyses, which look at ordinary money only.
        """
        return self._get("main_rows", lambda: with_roots(
            self.credited, self.tables["unit_rollup"], "inner").withColumn(
                "root_id", corrected_root("root_id", "unit_id", self.rules)))


def main_bucket_totals(tables: Tables, rules: ReportRules) -> DataFrame:
    return Pipeline(tables, rules).main


def transfer_totals(tables: Tables, rules: ReportRules) -> DataFrame:
    return Pipeline(tables, rules).transfers


def merged_branch_totals(tables: Tables, rules: ReportRules) -> DataFrame:
    return Pipeline(tables, rules).merged


def audit_detail(tables: Tables, rules: ReportRules) -> DataFrame:
    return Pipeline(tables, rules).audit
