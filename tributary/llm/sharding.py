"""Shards of equal row counts from a consistent-hash ring with bounded loads.

Every row's key has a place on a ring of cells, and every shard owns many places
(virtual nodes).  A row belongs to the first shard clockwise of its cell that is not
full.  Only the number of rows in each cell leaves the executors, so the walk round the
ring is planned from at most ``cells`` counters, whatever the size of the input.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.segments import mix
from tributary.llm.tables import read_table


def ring_plan(counts: np.ndarray, shards: int, virtual_nodes: int) -> pd.DataFrame:
    """Which shard takes which rows of each cell, given the number of rows per cell.

    Shards hold floor or ceil of the mean.  All cells first fill the shard that owns
    them; what does not fit continues clockwise.  One line per (cell, shard): the first
    row of the cell it covers, and the slot in the shard of that row.
    """
    total, cells = int(counts.sum()), len(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    nodes = np.arange(shards, dtype=np.uint64)[:, None] << np.uint64(32) | np.arange(virtual_nodes, dtype=np.uint64)
    places = mix(nodes + np.uint64(1)) % np.uint64(cells)  # a shard's places do not depend on the others
    ring = sorted((int(p), shard) for shard, own in enumerate(places) for p in own)
    taken, filled, lines = [0] * cells, [0] * shards, []

    def take(cell: int, shard: int) -> None:
        n = min(int(counts[cell]) - taken[cell], room[shard] - filled[shard])
        if n:
            lines.append((cell, taken[cell], taken[cell] + n, shard, filled[shard]))
            taken[cell] += n
            filled[shard] += n

    waiting = [int(c) for c in np.flatnonzero(counts)]
    for cell in waiting:
        take(cell, ring[bisect_left(ring, (cell, -1)) % len(ring)][1])
    ring = [x for x in ring if filled[x[1]] < room[x[1]]]
    for cell in waiting:
        while taken[cell] < counts[cell]:
            shard = ring[bisect_left(ring, (cell, -1)) % len(ring)][1]
            take(cell, shard)
            if filled[shard] == room[shard]:
                ring = [x for x in ring if x[1] != shard]
    return pd.DataFrame(lines, columns=["cell", "first", "last", "shard", "slot"]).astype("int64")


def assign_shards(rows: DataFrame, key: Column, order: list[Column], shards: int = 24,
                  virtual_nodes: int = 128, cells: int = 1 << 16) -> DataFrame:
    """``rows`` with ``shard`` and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by at most one row.  ``order`` settles which of a cell's rows go
    on when its shard is full; rows that tie in all of it are interchangeable.
    """
    placed = rows.withColumn("_cell", F.pmod(F.xxhash64(key), F.lit(cells)))
    counts = np.zeros(cells, np.int64)
    for cell, n in placed.groupBy("_cell").count().toPandas().itertuples(index=False):
        counts[cell] = n
    if not counts.any():
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    # at most one line per cell and a few per shard: a size set by ``cells``
    plan = F.broadcast(rows.sparkSession.createDataFrame(ring_plan(counts, shards, virtual_nodes)).alias("plan"))
    ranked = placed.withColumn("_rank", F.row_number().over(Window.partitionBy("_cell").orderBy(*order)) - 1)
    inside = ((F.col("_cell") == F.col("plan.cell")) & (F.col("_rank") >= F.col("plan.first"))
              & (F.col("_rank") < F.col("plan.last")))
    return ranked.alias("row").join(plan, inside).select(
        *(F.col(f"row.{c}") for c in rows.columns), F.col("plan.shard").cast("int").alias("shard"),
        (F.col("plan.slot") + F.col("_rank") - F.col("plan.first")).alias("slot"))


def document_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Place every document in one of ``shards`` shards with equal numbers of documents.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A null text has no bytes
    and the checksum of an empty one.  Rows with a null ``doc_id`` take their place on
    the ring from their text.  An empty table gives no rows.  Documents with equal texts
    are placed one by one, each by its own id.
    """
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    rows = documents.select("doc_id", (F.octet_length(data) + 8).cast("long").alias("size"),
                            F.crc32(data).alias("text_crc32"))
    key = F.coalesce("doc_id", -1 - F.col("text_crc32"))
    placed = assign_shards(rows, key, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write placed rows as one folder per shard, in files of up to ``rows_per_file`` rows in slot order."""
    part = F.floor(F.col("slot") / rows_per_file)
    (placed.repartition("shard", part).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by at most one."""
    return document_shards(read_table(spark, folder, "documents"))
