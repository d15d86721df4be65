"""Follow hierarchy links and merger corrections to each unit's final root.

The roll-up table is supposed to be flat (unit to top-level root), and the
merger corrections are applied once.  This job checks what happens when both
are followed to the end: from each unit it walks every edge (roll-up rows
with a different root, and each root correction read as an edge) until an id
without outgoing edges is reached.

Units from which a cycle can be reached are what is left after removing, again
and again, every edge into an id without edges of its own.  For the others the walk
runs backwards from the ends, so it keeps only pairs of the result.  Each round's rows
are checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.rules import ReportRules
from tributary.session import checkpoint_root
from tributary.sources.tables import Tables


def hierarchy_edges(tables: Tables, rules: ReportRules) -> DataFrame:
    rollup = (tables["unit_rollup"].where(F.col("unit_id") != F.col("root_id"))
              .select(F.col("unit_id").alias("src"), F.col("root_id").alias("dst")))
    spark = tables.spark
    rule_edges = [(s, r.target) for r in rules.root_rules if r.on == "root" for s in r.sources]
    corrections = spark.createDataFrame(rule_edges, "src bigint, dst bigint")
    return rollup.unionByName(corrections).distinct()


def _reaching_cycles(edges: DataFrame) -> DataFrame:
    """``node`` for every id from which some path never ends."""
    left, before = edges, None
    while (size := left.count()) != before:
        before = size
        alive = left.select(F.col("src").alias("dst")).distinct()
        left = left.join(alive, "dst", "left_semi").select("src", "dst").checkpoint()
    return left.select(F.col("src").alias("node")).distinct()


def root_resolution_fixpoint(tables: Tables, rules: ReportRules) -> DataFrame:
    """(unit, final root, fewest hops) per reachable end; NULLs for units that reach a cycle."""
    checkpoint_root(tables.spark)
    edges = hierarchy_edges(tables, rules).checkpoint()
    units = tables["unit_rollup"].select("unit_id").where("unit_id is not null").distinct()
    looping = _reaching_cycles(edges).checkpoint()
    inner = edges.join(looping.withColumnRenamed("node", "src"), "src", "left_anti").select("src", "dst")
    nodes = units.select(F.col("unit_id").alias("node")).union(edges.select("dst")).distinct()
    ends = nodes.join(edges.select(F.col("src").alias("node")), "node", "left_anti")
    frontier = ends.select("node", F.col("node").alias("end"), F.lit(0).alias("hops")).checkpoint()
    reached = frontier
    while not frontier.isEmpty():
        step = inner.join(frontier.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "end", (F.col("hops") + 1).alias("hops")).distinct()
        frontier = step.join(reached, ["node", "end"], "left_anti").checkpoint()
        reached = reached.unionByName(frontier).checkpoint()
    good = reached.join(units.withColumnRenamed("unit_id", "node"), "node", "left_semi").select(
        F.col("node").alias("unit_id"), F.col("end").alias("final_root_id"), "hops")
    bad = units.join(looping.withColumnRenamed("node", "unit_id"), "unit_id", "left_semi").select(
        "unit_id", F.lit(None).cast("bigint").alias("final_root_id"), F.lit(None).cast("int").alias("hops"))
    return good.unionByName(bad)


# Reference SQL (DuckDB) for the default rules: a recursive walk over simple
# paths, which also records walks that return to their start (cycles).
ROOT_RESOLUTION_FIXPOINT_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT unit_id AS src, root_id AS dst FROM unit_rollup WHERE unit_id <> root_id
  UNION
  SELECT CAST(src AS BIGINT), CAST(dst AS BIGINT) FROM (VALUES
    (673, 4575), (4579, 4576), (6694, 6693), (15416, 675), (4602, 4596), (700, 6857), (4595, 4598),
    (691, 6880), (4562, 15525), (9869, 4597), (674, 4568), (6847, 6863), (8942, 6842),
    (4593, 15525), (4601, 15525), (4603, 15525)) r(src, dst)
),
units AS (SELECT DISTINCT unit_id FROM unit_rollup),
starts AS (SELECT unit_id AS s FROM units UNION SELECT src FROM edges),
walk(start, node, hops, path, closed) AS (
  SELECT s, s, 0, [s], FALSE FROM starts
  UNION ALL
  SELECT w.start, e.dst, w.hops + 1, list_append(w.path, e.dst), e.dst = w.start
  FROM walk w JOIN edges e ON e.src = w.node
  WHERE NOT w.closed AND (e.dst = w.start OR NOT list_contains(w.path, e.dst))
),
on_cycle AS (SELECT DISTINCT start AS node FROM walk WHERE closed),
looping AS (SELECT DISTINCT w.start FROM walk w JOIN on_cycle c ON c.node = w.node),
terminal AS (
  SELECT start, node, MIN(hops) AS hops FROM walk
  WHERE NOT closed AND node NOT IN (SELECT src FROM edges)
  GROUP BY start, node
)
SELECT t.start AS unit_id, t.node AS final_root_id, CAST(t.hops AS INT) AS hops
FROM terminal t JOIN units u ON u.unit_id = t.start
WHERE t.start NOT IN (SELECT start FROM looping)
UNION ALL
SELECT l.start, CAST(NULL AS BIGINT), CAST(NULL AS INT)
FROM looping l JOIN units u ON u.unit_id = l.start"""
