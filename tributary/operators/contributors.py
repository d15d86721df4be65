"""Who gives: per-root contributor analyses and lifetime giving patterns.

Per-root analyses use the *main rows*: ordinary credited rows paired with
each roll-up row of their unit and placed under the corrected root (rows
without a root are left out).  Lifetime analyses use *valid gifts*: distinct
contribution rows with a positive amount, no cancellation and a known
programme, over all dates held.

Skew.  A single contributor can hold a large share of all rows.  Every
analysis first reduces to one row per (contributor, contribution) or
(contributor, month) with a map-side-combining aggregate, so a heavy
contributor becomes a handful of rows before any window or per-contributor
sort.  Top-k windows use a rank filter that Spark applies before the shuffle
(a partial window-group limit), so a root with many contributors ships only
``k`` rows per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.dates import moment, month_start_of_index, ts_month_index
from tributary.functions.measures import MONEY
from tributary.operators.eligibility import valid_gifts
from tributary.operators.totals import Pipeline
from tributary.rules import Period, ReportRules
from tributary.session import checkpoint_root
from tributary.sources.tables import Tables


def distinct_contributors_by_root(tables: Tables, rules: ReportRules,
                                  pipeline: Pipeline | None = None) -> DataFrame:
    rows = (pipeline or Pipeline(tables, rules)).main_rows()
    return rows.groupBy("root_id").agg(
        F.countDistinct("contributor_id").alias("contributors"),
        F.countDistinct("contribution_id").alias("gifts"))


def approx_distinct_contributors_by_root(tables: Tables, rules: ReportRules, lg_k: int = 14) -> DataFrame:
    """Distinct contributors per root from mergeable HyperLogLog sketches.

    Each partition builds one sketch per root and only sketches are shuffled.
    With ``lg_k=14`` the relative standard error is under 1%; small counts are
    held exactly by the sketch's list mode.
    """
    rows = Pipeline(tables, rules).main_rows()
    return rows.groupBy("root_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("contributor_id", lg_k)).cast("double")
        .alias("contributors_estimate"))


def contributor_amounts_by_root(tables: Tables, rules: ReportRules) -> DataFrame:
    """Per root and contributor, amount summed once per distinct contribution."""
    rows = Pipeline(tables, rules).main_rows()
    return (rows.select("root_id", "contributor_id", "contribution_id", "amount").distinct()
            .groupBy("root_id", "contributor_id")
            .agg(F.sum("amount").cast(MONEY).alias("amount")))


def _ranked(amounts: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("root_id").orderBy(F.desc("amount"), F.asc("contributor_id"))
    return amounts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_contributors_by_root(tables: Tables, rules: ReportRules, k: int = 5) -> DataFrame:
    return (_ranked(contributor_amounts_by_root(tables, rules), k)
            .select("root_id", F.col("rank").cast("int").alias("rank"), "contributor_id", "amount"))


def contributor_concentration_by_root(tables: Tables, rules: ReportRules, k: int = 10) -> DataFrame:
    amounts = contributor_amounts_by_root(tables, rules)
    per_root = amounts.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("contributors"), F.sum("amount").alias("all_amount"))
    top = _ranked(amounts, k).groupBy("root_id").agg(F.sum("amount").alias("top_amount"))
    share = F.when(F.col("all_amount") != 0,
                   F.col("top_amount").cast("double") / F.col("all_amount").cast("double"))
    return (per_root.join(top, "root_id", "left")
            .select("root_id", "contributors", share.alias("top10_share")))


def multi_root_contributions(tables: Tables, rules: ReportRules) -> DataFrame:
    rows = Pipeline(tables, rules).main_rows()
    return (rows.groupBy("contribution_id")
            .agg(F.countDistinct("root_id").alias("roots"),
                 F.max("amount").alias("amount"),
                 F.sum("amount").cast(MONEY).alias("counted_amount"))
            .where(F.col("roots") >= 2))


def payment_type_mix_by_root(tables: Tables, rules: ReportRules) -> DataFrame:
    rows = Pipeline(tables, rules).main_rows()
    return (rows.select("root_id", "payment_type_id", "contribution_id", "amount").distinct()
            .groupBy("root_id", "payment_type_id")
            .agg(F.count(F.lit(1)).alias("gifts"), F.sum("amount").cast(MONEY).alias("amount")))


def sample_audit_contributions(tables: Tables, rules: ReportRules, k: int = 5, seed: int = 17) -> DataFrame:
    """``min(k, n)`` distinct contributions per root, chosen uniformly by a seeded hash.

    Ordering by a seeded 64-bit hash of the id is a uniform random permutation
    that is the same for the same seed and input, with no driver-side state.
    """
    rows = Pipeline(tables, rules).main_rows()
    ids = rows.select("root_id", "contribution_id", "amount").distinct()
    order = Window.partitionBy("root_id").orderBy(F.xxhash64(F.lit(seed), "contribution_id"),
                                                  "contribution_id")
    return (ids.withColumn("pick", F.row_number().over(order)).where(F.col("pick") <= k)
            .select("root_id", "contribution_id", "amount"))


def recurring_donors(tables: Tables, rules: ReportRules, min_months: int = 6) -> DataFrame:
    rows = Pipeline(tables, rules).credited.where(F.col("code").isin(*rules.recurring_codes))
    gifts = (rows.select("contributor_id", "contribution_id", "amount",
                         ts_month_index(F.col("received_at")).alias("month")).distinct())
    return (gifts.groupBy("contributor_id")
            .agg(F.countDistinct("month").cast("int").alias("months"),
                 F.count(F.lit(1)).alias("gifts"),
                 F.sum("amount").cast(MONEY).alias("amount"))
            .where(F.col("months") >= min_months))


def _recurring_gifts(tables: Tables, rules: ReportRules) -> DataFrame:
    gifts = valid_gifts(tables, rules)
    codes = (tables["contribution_codes"].where(F.col("code").isin(*rules.recurring_codes))
             .select("contribution_id"))
    return gifts.join(codes, "contribution_id", "left_semi")


def lapsed_recurring_donors(tables: Tables, rules: ReportRules,
                            early: Period = Period(dt.datetime(2021, 10, 1), dt.datetime(2022, 1, 1)),
                            late: Period = Period(dt.datetime(2022, 7, 1), dt.datetime(2022, 10, 1)),
                            min_months: int = 2) -> DataFrame:
    """Recurring givers of an early window who gave nothing recurring in a late window.

    Window ends are exclusive here: ``early`` is October to December 2021 and
    ``late`` runs from 1 July up to 1 October 2022.
    """
    r = F.col("received_at")
    # a contributor with enough early gifts has one there, so older gifts change nothing
    g = _recurring_gifts(tables, rules).where((r >= moment(early.start)) & (r < moment(late.end))).select(
        "contributor_id", "received_at")
    in_early = (r >= moment(early.start)) & (r < moment(early.end))
    in_late = (r >= moment(late.start)) & (r < moment(late.end))
    return (g.groupBy("contributor_id")
            .agg(F.countDistinct(F.when(in_early, ts_month_index(r))).cast("int").alias("months_q4_2021"),
                 F.count(F.when(in_late, F.lit(1))).alias("late_gifts"),
                 F.max(F.when(r < moment(late.end), r)).alias("last_received_at"))
            .where((F.col("months_q4_2021") >= min_months) & (F.col("late_gifts") == 0))
            .select("contributor_id", "months_q4_2021", "last_received_at"))


def _gift_months(tables: Tables, rules: ReportRules) -> DataFrame:
    """One row per contributor and calendar month holding a valid gift."""
    return (valid_gifts(tables, rules)
            .select("contributor_id", ts_month_index(F.col("received_at")).alias("month"))
            .distinct())


def contributor_cohort_retention(tables: Tables, rules: ReportRules) -> DataFrame:
    """Contributors active each month after their first gift, per month of that gift.

    Gifts without a contributor count as one more member of the cohort, but never as active.
    """
    first = F.min("month").over(Window.partitionBy("contributor_id"))
    active = (_gift_months(tables, rules).withColumn("cohort", first)
              .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
              .agg(F.count("contributor_id").alias("active_contributors"), F.count(F.lit(1)).alias("members")))
    # all members of a cohort are there in its first month
    size = F.max(F.when(F.col("months_since") == 0, F.col("members"))).over(Window.partitionBy("cohort"))
    return (active.withColumn("cohort_size", size).where(F.col("active_contributors") > 0)
            .select(month_start_of_index(F.col("cohort")).alias("cohort_month"),
                    F.col("months_since").cast("int").alias("months_since"),
                    "active_contributors", "cohort_size"))


def contributor_profile(tables: Tables, rules: ReportRules) -> DataFrame:
    g = valid_gifts(tables, rules)
    return g.groupBy("contributor_id").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.countDistinct("contribution_id").alias("gifts"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.coalesce(F.sum(F.when(F.col("program_id") == rules.federal_program, F.col("amount"))),
                   F.lit(0)).cast(MONEY).alias("federal_amount"))


def giving_streaks(tables: Tables, rules: ReportRules) -> DataFrame:
    """Longest run of consecutive gift months per contributor (gaps and islands)."""
    months = _gift_months(tables, rules)
    w = Window.partitionBy("contributor_id").orderBy("month")
    islands = (months.withColumn("island", F.col("month") - F.row_number().over(w))
               .groupBy("contributor_id", "island")
               .agg(F.count(F.lit(1)).alias("length"), F.min("month").alias("start")))
    # longest first, then the earliest start: the largest (length, -start)
    best = (islands.groupBy("contributor_id")
            .agg(F.max(F.struct("length", (-F.col("start")).alias("neg_start"))).alias("b")))
    return best.select("contributor_id", F.col("b.length").cast("int").alias("longest_streak"),
                       month_start_of_index(-F.col("b.neg_start")).alias("streak_start"))


def near_duplicate_contributions(tables: Tables) -> DataFrame:
    c = (tables["contributions"].where(F.col("canceled_at").isNull())
         .select("contribution_id", "contributor_id", F.to_date("received_at").alias("received_date"),
                 "amount"))
    return (c.groupBy("contributor_id", "received_date", "amount")
            .agg(F.countDistinct("contribution_id").alias("n_contributions"),
                 F.min("contribution_id").alias("min_id"), F.max("contribution_id").alias("max_id"))
            .where(F.col("n_contributions") >= 2))


def daily_valid_contributions(tables: Tables, rules: ReportRules, year: int = 2022) -> DataFrame:
    period = Period(dt.datetime(year, 1, 1), dt.datetime(year, 12, 31, 23, 59, 59, 999999))
    g = valid_gifts(tables, rules, period)
    return (g.groupBy(F.to_date("received_at").alias("received_date"))
            .agg(F.countDistinct("contribution_id").alias("gifts"),
                 F.sum("amount").cast(MONEY).alias("amount"),
                 F.coalesce(F.sum(F.when(F.col("program_id") == rules.federal_program, F.col("amount"))),
                            F.lit(0)).cast(MONEY).alias("federal_amount")))


def approx_heavy_contributors(tables: Tables, rules: ReportRules, min_share: float = 0.0075) -> DataFrame:
    """Contributors holding at least ``min_share`` of valid gift rows.

    Counts combine map-side, so a contributor with a third of all rows costs one
    partial count per partition.  The total is one scalar from the same
    aggregated counts; the returned shares are exact, well within the
    tolerance of a monitoring estimate.
    """
    checkpoint_root(tables.spark)
    counts = (valid_gifts(tables, rules).groupBy("contributor_id")
              .agg(F.count(F.lit(1)).alias("n")))
    # the counts feed both the total and the filter; a reliable checkpoint in
    # the shared folder keeps them from being computed twice
    counts = counts.checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    # with no valid gifts there are no rows, so the denominator is never used
    return (counts.where(F.col("n") >= F.lit(min_share * total))
            .select("contributor_id", (F.col("n") / F.lit(float(max(total, 1)))).alias("share_estimate")))


def member_participation_rate(tables: Tables, rules: ReportRules) -> DataFrame:
    from tributary.operators.hierarchy import active_root_spine
    from tributary.operators.trailing import root_trailing_size
    spine = active_root_spine(tables, rules).select("root_id")
    contributors = distinct_contributors_by_root(tables, rules).select("root_id", "contributors")
    sizes = root_trailing_size(tables, rules)
    n = F.coalesce("contributors", F.lit(0))
    rate = F.when(F.col("trailing_size") != 0, n.cast("double") / F.col("trailing_size"))
    return (spine.join(contributors, "root_id", "left").join(sizes, "root_id", "left")
            .select("root_id", n.cast("bigint").alias("contributors"), "trailing_size",
                    rate.alias("rate")))


_VALID_GIFTS_CTE = """
WITH valid AS (
  SELECT DISTINCT contribution_id, contributor_id, amount, received_at, program_id
  FROM contributions
  WHERE amount > 0 AND canceled_at IS NULL AND program_id IN (42, 43)
)"""

_RECURRING = ("1004914, 1004923, 1004924, 1004926, 1004992, 1004999, 1005003, 1005004, 1005005, "
              "1005007, 1005009, 1005010, 1004998, 1004916")


LAPSED_RECURRING_DONORS_SQL = _VALID_GIFTS_CTE + f""",
rec AS (
  SELECT v.* FROM valid v
  WHERE EXISTS (SELECT 1 FROM contribution_codes k WHERE k.contribution_id = v.contribution_id
                AND k.code IN ({_RECURRING}))
)
SELECT contributor_id,
  CAST(COUNT(DISTINCT CASE WHEN received_at >= TIMESTAMP '2021-10-01' AND received_at < TIMESTAMP '2022-01-01'
                           THEN date_trunc('month', received_at) END) AS INT) AS months_q4_2021,
  MAX(CASE WHEN received_at < TIMESTAMP '2022-10-01' THEN received_at END) AS last_received_at
FROM rec GROUP BY contributor_id
HAVING COUNT(DISTINCT CASE WHEN received_at >= TIMESTAMP '2021-10-01' AND received_at < TIMESTAMP '2022-01-01'
                           THEN date_trunc('month', received_at) END) >= 2
   AND COUNT(CASE WHEN received_at >= TIMESTAMP '2022-07-01' AND received_at < TIMESTAMP '2022-10-01'
                  THEN 1 END) = 0"""

CONTRIBUTOR_COHORT_RETENTION_SQL = _VALID_GIFTS_CTE + """,
m AS (SELECT DISTINCT contributor_id, CAST(date_trunc('month', received_at) AS DATE) AS month FROM valid),
f AS (SELECT contributor_id, MIN(month) AS cohort_month FROM m GROUP BY contributor_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT f.cohort_month,
  CAST((year(m.month) - year(f.cohort_month)) * 12 + month(m.month) - month(f.cohort_month) AS INT) AS months_since,
  COUNT(*) AS active_contributors, MAX(s.cohort_size) AS cohort_size
FROM m JOIN f USING (contributor_id) JOIN s USING (cohort_month)
GROUP BY 1, 2"""

CONTRIBUTOR_PROFILE_SQL = _VALID_GIFTS_CTE + """
SELECT contributor_id, MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at,
  COUNT(DISTINCT contribution_id) AS gifts, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount,
  CAST(COALESCE(SUM(CASE WHEN program_id = 42 THEN amount END), 0) AS DECIMAL(38,2)) AS federal_amount
FROM valid GROUP BY contributor_id"""

GIVING_STREAKS_SQL = _VALID_GIFTS_CTE + """,
m AS (SELECT DISTINCT contributor_id, year(received_at) * 12 + month(received_at) - 1 AS idx FROM valid),
i AS (SELECT contributor_id, idx - ROW_NUMBER() OVER (PARTITION BY contributor_id ORDER BY idx) AS island, idx FROM m),
runs AS (SELECT contributor_id, COUNT(*) AS len, MIN(idx) AS start FROM i GROUP BY contributor_id, island),
best AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY contributor_id ORDER BY len DESC, start) AS rn FROM runs)
SELECT contributor_id, CAST(len AS INT) AS longest_streak,
  make_date(CAST(start // 12 AS INT), CAST(start % 12 + 1 AS INT), 1) AS streak_start
FROM best WHERE rn = 1"""

NEAR_DUPLICATE_CONTRIBUTIONS_SQL = """
SELECT contributor_id, CAST(received_at AS DATE) AS received_date, amount,
  COUNT(DISTINCT contribution_id) AS n_contributions, MIN(contribution_id) AS min_id,
  MAX(contribution_id) AS max_id
FROM (SELECT DISTINCT * FROM contributions WHERE canceled_at IS NULL) c
GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT contribution_id) >= 2"""

DAILY_VALID_CONTRIBUTIONS_SQL = _VALID_GIFTS_CTE + """
SELECT CAST(received_at AS DATE) AS received_date, COUNT(DISTINCT contribution_id) AS gifts,
  CAST(SUM(amount) AS DECIMAL(38,2)) AS amount,
  CAST(COALESCE(SUM(CASE WHEN program_id = 42 THEN amount END), 0) AS DECIMAL(38,2)) AS federal_amount
FROM valid WHERE year(received_at) = 2022 GROUP BY 1"""
