"""Lasting changes of level in a local's monthly membership.

A local's series has one value a month, so even decades of it are a short list, and each local is cut
into segments by itself.  Costs are compared as whole numbers, so equal ones are equal.
"""

from __future__ import annotations

import math
from bisect import insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.trailing import flagged_observations
from tributary.rules import ReportRules
from tributary.sources.tables import Tables

SHORTEST = 3  # values in a segment


def cut_levels(values: list[int], penalty_of_median: tuple[int, int] = (1, 2)) -> list[int]:
    """Where the segments of a series start.

    The cuts minimise the distances of values from their segment's median plus, per cut,
    half the median of the series.  Of equally good cuts the fewest and then the earliest count.
    """
    n, (over, under) = len(values), penalty_of_median
    if n < 2 * SHORTEST:
        return [0]
    ranked = sorted(values)
    penalty = abs(ranked[(n - 1) // 2] + ranked[n // 2]) * over  # in units of 1 / (2 * under)
    best: list[tuple | None] = [None] * n + [(0, 0, ())]
    for start in range(n - SHORTEST, -1, -1):
        held = sorted(values[start:start + SHORTEST - 1])
        for end in range(start + SHORTEST, n + 1):
            insort(held, values[end - 1])
            if best[end] is None:
                continue
            half = len(held) // 2
            spread = sum(held[-half:]) - sum(held[:half])
            cost, cuts, places = best[end]
            cut = end < n
            option = (cost + 2 * under * spread + penalty * cut, cuts + cut, (end, *places) if cut else ())
            best[start] = min(best[start] or option, option)
    return [0, *best[0][2]]


def median(values: list[int]) -> float:
    ranked = sorted(values)
    return (ranked[(len(ranked) - 1) // 2] + ranked[len(ranked) // 2]) / 2


def _segments(batches):
    for batch in batches:
        found = []
        for local_id, months in zip(batch["local_id"].to_pylist(), batch["months"].to_pylist()):
            scale = math.lcm(*(m["n"] for m in months))
            values = [m["total"] * (scale // m["n"]) for m in months]
            starts, before = cut_levels(values), None
            for start, end in zip(starts, [*starts[1:], len(values)]):
                level = median(values[start:end]) / scale
                found.append((local_id, months[start]["month"], months[end - 1]["month"], end - start, level,
                              None if before is None else level - before))
                before = level
        names = ["local_id", "first_month", "last_month", "months", "level", "change"]
        types = [pa.int64(), pa.date32(), pa.date32(), pa.int64(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 6, types)], names)


def membership_level_shifts(tables: Tables, rules: ReportRules) -> DataFrame:
    """The spans of months in which each local's membership kept its level, and by how much it then moved.

    Observations count by the same flags as for the trailing sizes, each once.
    """
    counted = flagged_observations(tables, rules).where("quantity is not null").select(
        "observation_id", "local_id", "quantity", "obs_year", "obs_month").distinct()
    month = F.make_date("obs_year", "obs_month", F.lit(1))
    monthly = counted.groupBy("local_id", month.alias("month")).agg(F.sum("quantity").alias("total"), F.count(F.lit(1)).alias("n"))
    series = monthly.groupBy("local_id").agg(F.array_sort(F.collect_list(F.struct("month", "total", "n"))).alias("months"))
    return series.mapInArrow(_segments, "local_id long, first_month date, last_month date, months long, level double, change double")
