"""Groups of near-equal embeddings, found by refining a neighbour graph (NN-descent).

Every vector starts with neighbours from a few random cells of its label.  Each round then
compares the neighbours of a vector with each other, since neighbours of neighbours are
likely to be close, and keeps everyone's nearest.  Vectors linked so far form groups.  A list
that is saturated with members of its own group is enlarged by as many neighbours from
outside, so groups keep growing together.

Twins planted exactly at the threshold audit the recall, however rare links are: the search
goes on until nearly all twins have found a link.  Where a round helps little, lists grow and
new cells are dealt.  A sample compared with all vectors then checks the links themselves.
Within a group all links are counted, in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.segments import mix
from tributary.llm.tables import keep, read_table

THRESHOLD = 0.93
NEIGHBOURS = 16
CELLS = 3          # sets of cells that the search starts from
CELL = 512         # vectors of a cell, or of a part of a crowded one
PLANTED = 1_000    # twins that audit the recall, about
BLOCK = 128        # vectors compared exhaustively at once
AUDITED = 256      # vectors of the recall audit
RECALL = 0.998
NO_ID = 2**63 - 1


def _vectors(column: pa.Array) -> np.ndarray:
    """A list column whose rows have one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _groups(batches, name: str, most: int | None = None):
    """Tables of successive rows with one value of ``name``, of at most ``most`` rows; rows come sorted by it."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([waiting, table]).combine_chunks() if waiting is not None else table
        values = table[name].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        for first, last in zip(cuts[:-1], cuts[1:]):
            yield from _blocks(table.slice(first, last - first), most)
        rest = table.slice(cuts[-1])
        while most and len(rest) >= 2 * most:
            yield rest.slice(0, most).combine_chunks()
            rest = rest.slice(most)
        waiting = rest
    if waiting is not None:
        yield from _blocks(waiting, most)


def _blocks(table: pa.Table, most: int | None):
    for first in range(0, len(table), most or len(table)):
        yield table.slice(first, most).combine_chunks()


def _linked(link: np.ndarray) -> np.ndarray:
    """The smallest row of the component of each row."""
    link = link | np.eye(len(link), dtype=bool)
    root = np.arange(len(link))
    while True:
        least = np.where(link, root, len(link)).min(1)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _nearest_in(batches, group: str, most: int | None, count: int, threshold: float):
    """(a, b, near): each row's ``count`` nearest others in its group of rows that have another root.

    Rows that links of ``threshold`` connect within the group also get an edge to one of them, with NaN for near.
    """
    found, size = [], 0
    for table in _groups(batches, group, most):
        keys, roots = table["key"].to_numpy(), table["root"].to_numpy()
        if (roots == roots[0]).all():
            continue
        x = _vectors(table["unit"].chunk(0))
        near = np.where(roots[:, None] == roots, -2, x @ x.T)
        take = min(count, len(keys) - 1)
        best = np.argpartition(-near, take - 1, axis=1)[:, :take]
        edges = np.repeat(keys, take), keys[best].ravel(), np.take_along_axis(near, best, 1).ravel()
        found.append([e[edges[2] > -2] for e in edges])
        if near.max() >= threshold:
            real = keys & 1 == 0
            root = _linked((near >= threshold) & real[:, None] & real)
            hung = np.flatnonzero(root != np.arange(len(root)))
            found.append((keys[hung], keys[root[hung]], np.full(len(hung), np.nan)))
        size += len(keys) * take
        if size > 50_000:
            yield _edges(found)
            found, size = [], 0
    if found:
        yield _edges(found)


def _edges(found: list) -> pa.RecordBatch:
    a, b, near = (np.concatenate(x) for x in zip(*found))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(near.astype(np.float64))], ["a", "b", "near"])


EDGES = "a long, b long, near double"


def vector_key(vector: str | Column) -> Column:
    """An even number for each label and vector; the odd one after it is for the vector's planted twin."""
    return F.shiftleft(F.xxhash64("label", vector), 1)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row per distinct usable vector and label: key, space, unit (length one), copies, first id."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usable = (vectors.select(F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("id"), "label",
                             F.col("embedding").cast("array<double>").alias("vector"))
              .where(F.col("label").isNotNull()).withColumn("norm", norm)
              .where("norm > 0 and norm < double('Infinity')"))  # a null component makes norm null, NaN is above infinity
    return (usable.groupBy(vector_key("vector").alias("key")).agg(
        F.xxhash64(F.any_value("label"), F.size(F.any_value("vector"))).alias("space"),
        F.any_value(F.struct("vector", "norm")).alias("one"),
        F.count("*").alias("copies"), F.min("id").alias("first"))
        .select("key", "space", F.transform("one.vector", lambda x: x / F.col("one.norm")).alias("unit"), "copies", "first"))


def planted_twins(units: DataFrame, threshold: float) -> DataFrame:
    """About ``PLANTED`` vectors, each barely linked to one of ``units`` in a random direction."""
    near = min(1.0, threshold + 1e-3)

    def turn(batches):
        for batch in batches:
            twins = []
            for key, unit in zip(batch["key"].to_pylist(), batch["unit"].to_pylist()):
                unit, aside = np.array(unit), np.random.default_rng(key % 2**64).standard_normal(len(unit))
                aside -= aside @ unit * unit
                far = np.linalg.norm(aside)
                twins.append(near * unit + (1 - near**2) ** 0.5 * aside / far if far > 1e-9 else unit)
            yield pa.RecordBatch.from_arrays(
                [batch["space"], pa.array(batch["key"].to_numpy() | 1), pa.array(twins, pa.list_(pa.float64()))], ["space", "key", "unit"])

    every = max(1, units.count() // PLANTED)
    chosen = units.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0)
    return chosen.select("space", "key", "unit").mapInArrow(turn, "space long, key long, unit array<double>")


def first_neighbours(units: DataFrame, count: int, threshold: float, turn: int) -> DataFrame:
    """Edges within random cells, other ones in each turn."""
    largest = units.groupBy("space").count().agg(F.max("count")).first()[0] or 1
    bits = int(np.clip(np.ceil(np.log2(largest / CELL * 2)), 0, 40))
    cells = CELLS if bits else 1

    def deal(batches):
        for batch in batches:
            spaces, keys = batch["space"].to_numpy(), batch["key"].to_numpy()
            sizes = np.diff(batch["unit"].offsets.to_numpy())
            for size in np.unique(sizes):
                rows = pa.array(np.flatnonzero(sizes == size))
                part = batch.take(rows)
                x = _vectors(part["unit"])
                for cell in range(turn * cells, (turn + 1) * cells):
                    planes = np.random.default_rng([cell, int(size)]).standard_normal((int(size), bits))
                    code = (x @ planes > 0) @ (1 << np.arange(bits, dtype=np.uint64)) if bits else np.zeros(len(x), np.uint64)
                    place = mix(spaces[rows].view(np.uint64) + mix(code.astype(np.uint64) + np.uint64(cell << 41)))
                    order = mix(keys[rows].view(np.uint64) + np.uint64(cell))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(place.view(np.int64)), pa.array(order.view(np.int64)), part["key"], part["root"], part["unit"]],
                        ["cell", "order", "key", "root", "unit"])

    dealt = units.select("space", "key", "root", "unit").mapInArrow(deal, "cell long, order long, key long, root long, unit array<double>")
    # a crowded cell is cut into parts, and each two parts meet
    parts = F.ceil(F.count("*").over(Window.partitionBy("cell")) / CELL)
    spread = (dealt.withColumn("parts", parts).withColumn("own", F.pmod("order", "parts"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .withColumn("cell", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))))
    return (spread.repartition("cell").sortWithinPartitions("cell").select("cell", "key", "root", "unit")
            .mapInArrow(lambda b: _nearest_in(b, "cell", None, count, threshold), EDGES))


def nearest(edges: DataFrame, roots: DataFrame, count: int) -> DataFrame:
    """Everyone's ``count`` nearest neighbours inside their group, and as many outside it."""
    once = edges.groupBy("a", "b").agg(F.max("near").alias("near"))
    named = once.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left")
    rank = F.row_number().over(Window.partitionBy("a", "inside").orderBy(F.desc("near"), "b"))
    inside = F.coalesce(F.col("root_a") == F.col("root_b"), F.lit(False))
    return named.withColumn("inside", inside).withColumn("rank", rank).where(F.col("rank") <= count).select("a", "b", "near")


def refine(units: DataFrame, graph: DataFrame, count: int, threshold: float) -> DataFrame:
    """One round: edges from comparing every vector's neighbours, in both directions, with each other."""
    both = graph.select(F.col("a").alias("hub"), F.col("b").alias("key")).union(
        graph.select(F.col("b").alias("hub"), F.col("a").alias("key"))).union(
        graph.select(F.col("a").alias("hub"), F.col("a").alias("key"))).distinct()
    # many may name the same vector: they meet in blocks, dealt by their own keys
    size = both.groupBy("hub").agg(F.ceil(F.count("*") / (4 * count)).alias("blocks"))
    dealt = both.join(size, "hub").select(F.xxhash64("hub", F.pmod(F.xxhash64("key", "hub"), "blocks")).alias("hub"), "key")
    met = dealt.join(units.select("key", "root", "unit"), "key").repartition("hub").sortWithinPartitions("hub")
    return met.mapInArrow(lambda b: _nearest_in(b, "hub", BLOCK, max(2, count // 2), threshold), EDGES)


def count_links(units: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """For each vector of a component, the copies of other vectors at least ``threshold`` near."""
    members = units.join(roots, "key")
    size = roots.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    dealt = members.join(size, "root").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(F.xxhash64("root", F.least("own", F.col("other")), F.greatest("own", F.col("other"))).alias("pair"),
                         "own", (F.col("own") != F.col("other")).alias("across"), "key", "unit", "copies")

    def count(batches):
        for table in _groups(batches, "pair"):
            own, copies = table["own"].to_numpy(), table["copies"].to_numpy()
            x = _vectors(table["unit"].chunk(0))
            near = x @ x.T >= threshold
            np.fill_diagonal(near, False)
            if table["across"][0].as_py():
                near &= own[:, None] != own
            yield pa.RecordBatch.from_arrays([table["key"].chunk(0), pa.array(near @ copies)], ["key", "links"])

    return (dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(count, "key long, links long")
            .groupBy("key").agg(F.sum("links").alias("links")))


def missed_links(units: DataFrame, roots: DataFrame, threshold: float) -> tuple[int, int]:
    """(missed, all) links between a sample of vectors and all others."""
    sample = units.orderBy(F.xxhash64("key"), "key").limit(AUDITED).select("space", "key", "unit").toArrow()
    spaces, keys = sample["space"].to_numpy(), sample["key"].to_numpy()
    rows = {s: np.flatnonzero(spaces == s) for s in np.unique(spaces)}
    matrix = {s: np.array(sample["unit"].take(pa.array(r)).to_pylist()) for s, r in rows.items()}

    def compare(batches):
        for batch in batches:
            space = batch["space"].to_numpy()
            for s in np.intersect1d(space, list(rows)):
                part = batch.take(pa.array(np.flatnonzero(space == s)))
                one, two = np.nonzero(_vectors(part["unit"]) @ matrix[s].T >= threshold)
                a, b = part["key"].to_numpy()[one], keys[rows[s]][two]
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    links = units.select("space", "key", "unit").mapInArrow(compare, "a long, b long")
    named = links.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left")
    apart = (~F.col("root_a").eqNullSafe(F.col("root_b"))) | F.col("root_a").isNull()
    return named.agg(F.count(F.when(apart, 1)), F.count("*")).first()


def linked_groups(units: DataFrame, threshold: float) -> DataFrame:
    """key and root of all vectors that links of ``threshold`` connect with others."""
    searched = keep(units.select("space", "key", "unit").union(planted_twins(units, threshold)), "searched-vectors")
    twins = searched.where("key & 1 = 1").count()
    roots = units.select("key", F.col("key").alias("root")).limit(0)
    graph, count, deals, missing = None, NEIGHBOURS, 0, None

    def unite(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The graph and groups after ``edges`` were found."""
        edges = keep(edges, "found-neighbours")
        links = edges.where((F.isnan("near") | (F.col("near") >= threshold)) & ((F.col("a") % 2 == 0) & (F.col("b") % 2 == 0)))
        joined = roots
        if not links.isEmpty():
            joined = keep(connected_components(links.select("a", "b").union(roots)).withColumnRenamed("node", "key"), "vector-groups")
        edges = edges.where(~F.isnan("near"))
        return keep(nearest(graph.union(edges) if graph else edges, joined, count), "neighbours"), joined

    def grouped() -> DataFrame:
        return searched.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))

    while True:
        if missing is None:
            graph, roots = unite(first_neighbours(grouped(), count, threshold, deals))
            deals, missing = deals + 1, twins
        graph, roots = unite(refine(grouped(), graph, count, threshold))
        found = graph.where((F.col("a") % 2 != 0) & (F.col("near") >= threshold - 1e-9)).select("a").distinct().count()
        before, missing = missing, twins - found
        if missing <= (1 - RECALL) * twins:
            missed, links = missed_links(units, roots, threshold)
            if missed <= (1 - RECALL) * links:
                return roots
            missing = before
        if missing > before * 0.7:
            count, missing = min(2 * count, BLOCK), None


def near_vector_groups(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    Only vectors of one label and length are compared.  A null label, and a vector that
    is null, zero or holds a null or non-finite number, links with nothing.  Repeated
    rows are linked copies.  A null id counts as the largest.  An empty table gives no rows.
    """
    named = vectors.select("vec_id", "label", "embedding")
    units = keep(distinct_vectors(named), "vectors")
    roots = linked_groups(units, threshold)
    linked = count_links(units.select("key", "unit", "copies"), roots, threshold)
    lowest = units.join(roots, "key").groupBy("root").agg(F.min("first").alias("component"))
    found = units.select("key", "copies", "first").join(roots.join(lowest, "root"), "key", "left").join(linked, "key", "left")
    found = found.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                         F.coalesce("component", "first").alias("component"))
    key = vector_key(F.col("embedding").cast("array<double>"))
    rows = named.select("vec_id", F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("id"),
                        F.when(F.col("label").isNotNull(), key).alias("key"))
    component = F.coalesce("component", "id")
    return rows.join(found, "key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.nullif(component, F.lit(NO_ID)).alias("component_id"), (F.col("id") == component).alias("kept"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.93 or more within their label."""
    return near_vector_groups(read_table(spark, folder, "embeddings"))
