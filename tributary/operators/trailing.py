"""Trailing membership size: flag-filtered, rounded-up averages of monthly figures.

An observation is a local's average membership for one month.  The size of a
local at an as-of date is the mean of its figures 1 to 13 calendar months
before the as-of month, rounded up; the size of a root is the sum over its
locals.  An observation is weighted by its number of surviving flag rows.

For a series of as-of dates the observations are not re-read per date: each
kept observation is expanded to the (at most 13) as-of months whose window
holds it, which turns the range condition into an equi-grouping key and
computes every date in a single aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.dates import month_index, month_index_of, month_start_of_index
from tributary.rules import ReportRules
from tributary.sources.tables import Tables

LOCAL_KEYS = ("customer_ref", "unit_id", "local_name", "root_id")


def keep_observation(quantity: Column, flag: Column, rules: ReportRules) -> Column:
    """Keep always-keep flags; otherwise a non-zero figure whose flag is not a drop flag."""
    return flag.isin(*rules.keep_flags) | (
        quantity.isNotNull() & (quantity != 0)
        & (flag.isNull() | ~flag.isin(*rules.drop_flags)))


def flagged_observations(tables: Tables, rules: ReportRules,
                         observations: DataFrame | None = None) -> DataFrame:
    """Observation x flag pairs that survive the flag rules, with the month index."""
    obs = observations if observations is not None else tables["observations"]
    flags = tables["observation_flags"].select("observation_id", "flag_id")
    return (obs.select("observation_id", "local_id", "quantity", "obs_year", "obs_month")
            .join(flags, "observation_id", "left")
            .where(keep_observation(F.col("quantity"), F.col("flag_id"), rules))
            .withColumn("obs_index", month_index(F.col("obs_year"), F.col("obs_month"))))


def _ceil_avg(c: str) -> Column:
    return F.ceil(F.avg(F.col(c).cast("double"))).cast("bigint")


def _as_of_months(as_of_dates: list[dt.date], rules: ReportRules) -> tuple[list[int], int, int]:
    idx = sorted({month_index_of(d) for d in as_of_dates})
    return idx, rules.trailing_months[0], rules.trailing_months[1]


def expand_to_as_of(pairs: DataFrame, as_of_dates: list[dt.date], rules: ReportRules) -> DataFrame:
    """Pair each kept observation with every as-of month whose window contains it.

    Adds ``as_of_index``.  The expansion is bounded by the window length.
    """
    idx, lo, hi = _as_of_months(as_of_dates, rules)
    lo_obs, hi_obs = min(idx) - hi, max(idx) - lo
    offsets = F.sequence(F.lit(lo), F.lit(hi))
    return (pairs
            .where(F.col("obs_year").between(lo_obs // 12, hi_obs // 12)
                   & F.col("obs_index").between(lo_obs, hi_obs))
            .withColumn("as_of_index", F.explode(F.transform(offsets, lambda k: F.col("obs_index") + k)))
            .where(F.col("as_of_index").isin(*idx)))


def local_averages(tables: Tables, rules: ReportRules, as_of_dates: list[dt.date],
                   observations: DataFrame | None = None) -> DataFrame:
    """Rounded-up trailing average per local reference, unit, name, root and as-of month."""
    locals_ = tables["locals"].select("local_id", "unit_id", "local_name", "customer_ref")
    rollup = tables["unit_rollup"].select("unit_id", "root_id")
    pairs = expand_to_as_of(flagged_observations(tables, rules, observations), as_of_dates, rules)
    return (pairs
            .join(locals_, "local_id", "left")
            .join(rollup, "unit_id", "left")
            .groupBy("as_of_index", *LOCAL_KEYS)
            .agg(_ceil_avg("quantity").alias("trailing_average")))


def local_trailing_average(tables: Tables, rules: ReportRules, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or rules.as_of
    return local_averages(tables, rules, [as_of]).select(*LOCAL_KEYS, "trailing_average")


def root_sizes(tables: Tables, rules: ReportRules, as_of_dates: list[dt.date],
               observations: DataFrame | None = None) -> DataFrame:
    """Root size (sum of local averages, 0 when all are NULL) per root and as-of date."""
    return (local_averages(tables, rules, as_of_dates, observations)
            .groupBy("as_of_index", "root_id")
            .agg(F.coalesce(F.sum("trailing_average"), F.lit(0)).cast("bigint").alias("trailing_size"))
            .withColumn("as_of", month_start_of_index(F.col("as_of_index"))))


def root_trailing_size(tables: Tables, rules: ReportRules, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or rules.as_of
    return root_sizes(tables, rules, [as_of]).select("root_id", "trailing_size")


def rolling_local_size_series(tables: Tables, rules: ReportRules,
                              first: dt.date = dt.date(2021, 8, 1),
                              last: dt.date = dt.date(2023, 7, 1)) -> DataFrame:
    """Each local's trailing average at the start of every month from ``first`` to ``last``."""
    months = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        months.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    pairs = expand_to_as_of(flagged_observations(tables, rules), months, rules)
    return (pairs.groupBy("local_id", "as_of_index")
            .agg(_ceil_avg("quantity").alias("trailing_average"))
            .select("local_id", month_start_of_index(F.col("as_of_index")).alias("month_start"),
                    "trailing_average"))


def root_size_series(tables: Tables, rules: ReportRules, year: int = 2022) -> DataFrame:
    dates = [dt.date(year, m, 1) for m in range(1, 13)]
    return root_sizes(tables, rules, dates).select("root_id", "as_of", "trailing_size")


def size_change_by_root(tables: Tables, rules: ReportRules,
                        before: dt.date = dt.date(2021, 10, 1),
                        after: dt.date = dt.date(2022, 10, 1)) -> DataFrame:
    """Year-on-year change of root size; both dates come from one aggregation."""
    b, a = month_index_of(before), month_index_of(after)
    sizes = root_sizes(tables, rules, [before, after]).where(F.col("root_id").isNotNull())
    wide = sizes.groupBy("root_id").agg(
        F.max(F.when(F.col("as_of_index") == b, F.col("trailing_size"))).alias("size_2021"),
        F.max(F.when(F.col("as_of_index") == a, F.col("trailing_size"))).alias("size_2022"))
    change = F.coalesce("size_2022", F.lit(0)) - F.coalesce("size_2021", F.lit(0))
    return wide.select(
        "root_id", "size_2021", "size_2022", change.cast("bigint").alias("change"),
        F.when(F.col("size_2021") != 0, change.cast("double") / F.col("size_2021"))
        .alias("change_ratio"))


def observation_duplicates(tables: Tables) -> DataFrame:
    """Local-months reported under more than one observation id."""
    return (tables["observations"]
            .groupBy("local_id", "obs_year", "obs_month")
            .agg(F.countDistinct("observation_id").alias("reports"),
                 F.countDistinct("quantity").alias("distinct_quantities"),
                 F.min("quantity").alias("min_quantity"),
                 F.max("quantity").alias("max_quantity"))
            .where(F.col("reports") >= 2))


def observation_gaps(tables: Tables, rules: ReportRules, as_of: dt.date | None = None) -> DataFrame:
    """Months of the trailing window in which a local sent no figure at all."""
    as_of = as_of or rules.as_of
    a = month_index_of(as_of)
    lo, hi = rules.trailing_months
    wanted = (tables["locals"].select("local_id")
              .withColumn("month_idx", F.explode(F.sequence(F.lit(a - hi), F.lit(a - lo)))))
    seen = (tables["observations"]
            .where(F.col("obs_year").between((a - hi) // 12, (a - lo) // 12))
            .select("local_id", month_index(F.col("obs_year"), F.col("obs_month")).alias("month_idx"))
            .distinct())
    return (wanted.join(seen, ["local_id", "month_idx"], "left_anti")
            .select("local_id", month_start_of_index(F.col("month_idx")).alias("missing_month")))


def flag_summary(tables: Tables) -> DataFrame:
    """Use of each flag, and flag rows whose observation does not exist."""
    obs = tables["observations"].select("observation_id", "quantity",
                                        F.lit(True).alias("found"))
    f = tables["observation_flags"].select("observation_id", "flag_id")
    j = f.join(obs, "observation_id", "left")
    return j.groupBy("flag_id").agg(
        F.count(F.lit(1)).alias("flag_rows"),
        F.countDistinct(F.when(F.col("found"), F.col("observation_id"))).alias("observations"),
        F.count(F.when(F.col("found").isNull(), F.lit(1))).alias("orphan_rows"),
        F.countDistinct(F.when(F.col("quantity") == 0, F.col("observation_id"))).alias("zero_observations"))


# Reference SQL (DuckDB) for the default as-of date 2022-11-02, whose window is
# October 2021 through October 2022.
LOCAL_TRAILING_CTE = """
local_avg AS (
  SELECT l.customer_ref, l.unit_id, l.local_name, r.root_id,
         CAST(CEIL(AVG(CAST(o.quantity AS DOUBLE))) AS BIGINT) AS trailing_average
  FROM observations o
  LEFT JOIN locals l ON l.local_id = o.local_id
  LEFT JOIN observation_flags f ON f.observation_id = o.observation_id
  LEFT JOIN unit_rollup r ON r.unit_id = l.unit_id
  WHERE (2022 * 12 + 11) - (o.obs_year * 12 + o.obs_month) BETWEEN 1 AND 13
    AND (f.flag_id = 9 OR (o.quantity IS NOT NULL AND o.quantity <> 0
                           AND (f.flag_id IS NULL OR f.flag_id NOT IN (2, 3))))
  GROUP BY l.customer_ref, l.unit_id, l.local_name, r.root_id
),
root_size AS (
  SELECT root_id, CAST(COALESCE(SUM(trailing_average), 0) AS BIGINT) AS trailing_size
  FROM local_avg GROUP BY root_id
)"""

LOCAL_TRAILING_AVERAGE_SQL = "WITH " + LOCAL_TRAILING_CTE + "\nSELECT * FROM local_avg"
ROOT_TRAILING_SIZE_SQL = "WITH " + LOCAL_TRAILING_CTE + "\nSELECT * FROM root_size"

OBSERVATION_DUPLICATES_SQL = """
SELECT local_id, obs_year, obs_month, COUNT(DISTINCT observation_id) AS reports,
       COUNT(DISTINCT quantity) AS distinct_quantities, MIN(quantity) AS min_quantity,
       MAX(quantity) AS max_quantity
FROM observations GROUP BY local_id, obs_year, obs_month
HAVING COUNT(DISTINCT observation_id) >= 2"""

FLAG_SUMMARY_SQL = """
SELECT f.flag_id, COUNT(*) AS flag_rows,
       COUNT(DISTINCT o.observation_id) AS observations,
       COUNT(*) FILTER (WHERE o.observation_id IS NULL) AS orphan_rows,
       COUNT(DISTINCT CASE WHEN o.quantity = 0 THEN o.observation_id END) AS zero_observations
FROM observation_flags f LEFT JOIN observations o ON o.observation_id = f.observation_id
GROUP BY f.flag_id"""

OBSERVATION_GAPS_SQL = """
WITH months AS (SELECT UNNEST(range(2022 * 12 + 10 - 13, 2022 * 12 + 10)) AS idx)
SELECT l.local_id, make_date(CAST(m.idx // 12 AS INT), CAST(m.idx % 12 + 1 AS INT), 1) AS missing_month
FROM locals l, months m
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.local_id = l.local_id
                  AND o.obs_year * 12 + o.obs_month - 1 = m.idx)"""

_KEPT_PAIRS_CTE = """
kept AS (
  SELECT o.local_id, o.quantity, o.obs_year * 12 + o.obs_month - 1 AS oi
  FROM observations o LEFT JOIN observation_flags f ON f.observation_id = o.observation_id
  WHERE f.flag_id = 9 OR (o.quantity IS NOT NULL AND o.quantity <> 0
                          AND (f.flag_id IS NULL OR f.flag_id NOT IN (2, 3)))
)"""


def _sizes_at(months_sql: str) -> str:
    """Root sizes for as-of month indexes ``ai`` listed by ``months_sql``."""
    return "WITH as_of_months AS (" + months_sql + ")," + _KEPT_PAIRS_CTE + """,
la AS (
  SELECT a.ai, l.customer_ref, l.unit_id, l.local_name, r.root_id,
    CAST(CEIL(AVG(CAST(k.quantity AS DOUBLE))) AS BIGINT) AS trailing_average
  FROM as_of_months a JOIN kept k ON a.ai - k.oi BETWEEN 1 AND 13
  LEFT JOIN locals l ON l.local_id = k.local_id
  LEFT JOIN unit_rollup r ON r.unit_id = l.unit_id
  GROUP BY a.ai, l.customer_ref, l.unit_id, l.local_name, r.root_id
),
sizes AS (
  SELECT root_id, ai, CAST(COALESCE(SUM(trailing_average), 0) AS BIGINT) AS trailing_size
  FROM la GROUP BY root_id, ai
)"""


ROOT_SIZE_SERIES_SQL = _sizes_at("SELECT UNNEST(range(2022 * 12, 2022 * 12 + 12)) AS ai") + """
SELECT root_id, make_date(2022, CAST(ai % 12 + 1 AS INT), 1) AS as_of, trailing_size FROM sizes"""

SIZE_CHANGE_BY_ROOT_SQL = _sizes_at(
    "SELECT 2021 * 12 + 9 AS ai UNION ALL SELECT 2022 * 12 + 9") + """
SELECT COALESCE(a.root_id, b.root_id) AS root_id, a.trailing_size AS size_2021,
  b.trailing_size AS size_2022,
  CAST(COALESCE(b.trailing_size, 0) - COALESCE(a.trailing_size, 0) AS BIGINT) AS change,
  CASE WHEN a.trailing_size <> 0
       THEN CAST(COALESCE(b.trailing_size, 0) - COALESCE(a.trailing_size, 0) AS DOUBLE) / a.trailing_size
  END AS change_ratio
FROM (SELECT * FROM sizes WHERE ai = 2021 * 12 + 9 AND root_id IS NOT NULL) a
FULL JOIN (SELECT * FROM sizes WHERE ai = 2022 * 12 + 9 AND root_id IS NOT NULL) b
  ON a.root_id = b.root_id"""

ROLLING_LOCAL_SIZE_SERIES_SQL = ("WITH as_of_months AS (SELECT UNNEST(range(2021 * 12 + 7, 2023 * 12 + 7)) AS ai),"
                                 + _KEPT_PAIRS_CTE + """
SELECT k.local_id, make_date(CAST(a.ai // 12 AS INT), CAST(a.ai % 12 + 1 AS INT), 1) AS month_start,
  CAST(CEIL(AVG(CAST(k.quantity AS DOUBLE))) AS BIGINT) AS trailing_average
FROM as_of_months a JOIN kept k ON a.ai - k.oi BETWEEN 1 AND 13
GROUP BY k.local_id, a.ai""")
