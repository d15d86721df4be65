"""Which organisation contacts to merge: those with equal or misspelt names.

Two names within two edits of each other share at least two of four quarters, each moved by at
most two characters.  Names therefore meet only where two quarters, the length and all
digits agree, and the edit distance is computed for these few pairs.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.measures import MONEY
from tributary.operators.audits import normalized_name
from tributary.operators.totals import Pipeline
from tributary.rules import ReportRules
from tributary.session import checkpoint_root
from tributary.sources.tables import Tables

SHORTEST, EDITS, QUARTERS = 10, 2, 4


# (one quarter, another, how far each has moved, how much longer the name is): what two edits can do
_MOVES = [(i, j, a, b, longer) for i, j in combinations(range(QUARTERS), 2) for longer in range(EDITS + 1)
          for a, b in product(range(-EDITS, EDITS + 1), repeat=2)
          if abs(a) + abs(b - a) + abs(longer - b) <= EDITS and not (i == 0 and a < 0)]
_STILL = [(i, j, 0, 0, 0) for i, j in combinations(range(QUARTERS), 2)]


def _meeting_keys(names: DataFrame, moves: list[tuple[int, ...]]) -> DataFrame:
    """``node`` and ``key``, a hash of two quarters of its name, for each of ``moves``."""
    every = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("i", "j", "a", "b", "longer"), m)]) for m in moves])
    rows = names.select("node", "name", "digits", F.inline(every)).withColumn("size", F.length("name") - F.col("longer"))

    def quarter(i: str, moved: str) -> Column:
        start, end = (F.expr(f"cast(size * ({i} + {k}) div {QUARTERS} as int)") for k in (0, 1))
        return F.substr("name", start + F.col(moved) + 1, end - start)

    return rows.select("node", F.xxhash64("i", "j", "size", "digits", quarter("i", "a"), quarter("j", "b")).alias("key")).distinct()


def alike_names(names: DataFrame) -> DataFrame:
    """Pairs (a, b) of the ``node`` ids of different names that at most two edits turn into each other.

    Names shorter than ten characters, or with other digits, are never alike.
    """
    checkpoint_root(names.sparkSession)
    long = names.where(F.length("name") >= SHORTEST).withColumn("digits", F.regexp_replace("name", "[^0-9]", "")).checkpoint()
    held = _meeting_keys(long, _STILL).withColumnRenamed("node", "a")
    sought = _meeting_keys(long, _MOVES).withColumnRenamed("node", "b")
    met = held.join(sought, "key").where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    one, two = (long.select(F.col("node").alias(c), F.col("name").alias(f"name_{c}"), F.col("digits").alias(f"digits_{c}")) for c in "ab")
    return met.join(one, "a").join(two, "b").where(
        (F.col("digits_a") == F.col("digits_b")) & (F.levenshtein("name_a", "name_b", EDITS) >= 0)).select("a", "b")


def smallest_in_reach(edges: DataFrame) -> DataFrame:
    """``node`` and ``top``, the smallest node that it is linked with directly or through others."""
    checkpoint_root(edges.sparkSession)
    both = edges.union(edges.select("b", "a")).distinct().checkpoint()
    tops = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("top")).checkpoint()
    while True:
        near = both.join(tops.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("top").alias("near"))
        # each node also jumps to its top's top, so long chains need few rounds
        far = tops.select(F.col("node").alias("top"), F.col("top").alias("far"))
        after = tops.join(near, "node").join(far, "top", "left").select(
            "node", F.least("top", "near", "far").alias("top"), (F.least("top", "near", "far") < F.col("top")).alias("moved")).checkpoint()
        if after.where("moved").isEmpty():
            return after.select("node", "top")
        tops = after.select("node", "top")


def org_merge_plan(tables: Tables, rules: ReportRules) -> DataFrame:
    """Organisations with equal or misspelt names, the money credited to each, and which one to keep.

    Of each group the contact credited with most money survives, of equal ones the smallest id.
    """
    normalize = normalized_name.asNondeterministic()  # so that the filter below doesn't run it again
    checkpoint_root(tables.spark)
    orgs = (tables["contacts"].where((F.col("contact_mode") == rules.organisation_mode) & F.col("official_name").isNotNull())
            .select("contact_id", "official_name", normalize("official_name").alias("name")).where("name <> ''")).checkpoint()
    names = orgs.groupBy("name").agg(F.min("contact_id").alias("node"))
    tops = smallest_in_reach(alike_names(names))
    grouped = orgs.join(names.join(tops, "node", "left").select("name", F.coalesce("top", "node").alias("team")), "name")
    several = grouped.groupBy("team").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    money = Pipeline(tables, rules).audit.groupBy(F.col("credited_id").alias("contact_id")).agg(
        F.sum("total_contrib_amt").cast(MONEY).alias("credited_amount"))
    members = grouped.join(several, "team").join(money, "contact_id", "left").withColumn(
        "credited_amount", F.coalesce("credited_amount", F.lit(0)).cast(MONEY)).checkpoint()
    best = members.groupBy("team").agg(
        F.max_by("contact_id", F.struct("credited_amount", -F.col("contact_id"))).alias("surviving_id"))
    return members.join(best, "team").select("contact_id", "official_name", "credited_amount", "surviving_id")
