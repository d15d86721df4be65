"""The affiliate hierarchy: pinned roll-up, merger corrections and the active spine.

Three views of the hierarchy coexist on purpose.  The list of active
affiliates (the spine) uses the roll-up with pinned units, money uses the raw
roll-up followed by the ordered merger corrections, and membership size uses
the raw roll-up alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.rules import ReportRules
from tributary.sources.tables import Tables


def pin_roots(unit: Column, root: Column, pinned: tuple[int, ...]) -> Column:
    """Pinned units become their own root."""
    return F.when(unit.isin(*pinned), unit).otherwise(root)


def pinned_rollup(tables: Tables, rules: ReportRules) -> DataFrame:
    """One row per roll-up row (repeats kept) with pinned units as their own root."""
    r = tables["unit_rollup"]
    return r.select("unit_id", pin_roots(F.col("unit_id"), F.col("root_id"),
                                         rules.pinned_units).alias("root_id"))


def corrected_root(root: str, unit: str, rules: ReportRules) -> Column:
    """Apply the ordered merger corrections to columns ``root`` and ``unit``.

    The first matching rule wins and its target is not corrected again.  The
    rules become one ``CASE`` expression.
    """
    arms = []
    for rule in rules.root_rules:
        subject = root if rule.on == "root" else unit
        values = ", ".join(str(int(v)) for v in rule.sources)
        arms.append(f"WHEN {subject} IN ({values}) THEN CAST({int(rule.target)} AS BIGINT)")
    if not arms:
        return F.col(root)
    return F.expr(f"CASE {' '.join(arms)} ELSE {root} END")


def fired_correction(root: str, unit: str, rules: ReportRules) -> Column:
    """The id that the first matching merger correction is listed under; NULL where none matches."""
    fired = F.lit(None).cast("bigint")
    for rule in reversed(rules.root_rules):
        subject = F.col(root if rule.on == "root" else unit)
        fired = F.when(subject.isin(*rule.sources), subject).otherwise(fired)
    return fired


def with_roots(df: DataFrame, rollup: DataFrame, how: str = "left") -> DataFrame:
    """Pair rows with every roll-up row of their unit; a repeated roll-up row repeats money.

    The roll-up is a fixed-size registry table; the planner broadcasts it when
    its size estimate is under the broadcast threshold and falls back to a
    shuffle join otherwise.
    """
    return df.join(rollup.select("unit_id", "root_id"), "unit_id", how)


def active_root_spine(tables: Tables, rules: ReportRules) -> DataFrame:
    """Active, non-excluded top-level affiliates with attributes and status text."""
    roots = pinned_rollup(tables, rules).select("root_id").distinct()
    units = tables["units"].select(
        F.col("unit_id").alias("root_id"), "unit_type", "state", "chapter", "subchapter",
        "short_name", "status_code")
    status = tables["status_codes"].select("status_code", "status")
    return (
        roots.join(units, "root_id", "inner")
        .where(F.col("status_code").isin(*rules.active_statuses)
               & ~F.col("root_id").isin(*rules.excluded_roots)
               & F.col("short_name").isNotNull()
               & (F.lower(F.col("short_name")) != F.lit(rules.excluded_name.lower())))
        .join(status, "status_code", "left")
        .select("root_id", "unit_type", "state", "chapter", "subchapter", "short_name", "status")
    )


# Reference SQL (DuckDB) for the default rules.
PINNED_ROLLUP_SQL = """
SELECT unit_id, CASE WHEN unit_id = 6863 THEN unit_id ELSE root_id END AS root_id
FROM unit_rollup"""

SPINE_CTE = """
spine AS (
  SELECT p.root_id, u.unit_type, u.state, u.chapter, u.subchapter, u.short_name, s.status
  FROM (SELECT DISTINCT CASE WHEN unit_id = 6863 THEN unit_id ELSE root_id END AS root_id
        FROM unit_rollup) p
  JOIN units u ON u.unit_id = p.root_id
  LEFT JOIN status_codes s ON s.status_code = u.status_code
  WHERE u.status_code IN (17001, 17002, 17007, 17010)
    AND p.root_id NOT IN (692, 6694, 14429)
    AND u.short_name IS NOT NULL
    AND lower(u.short_name) <> 'people unknown'
)"""

ACTIVE_ROOT_SPINE_SQL = "WITH " + SPINE_CTE + "\nSELECT * FROM spine"
