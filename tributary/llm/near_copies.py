"""Groups of near copies among documents, by a chosen-path similarity join.

A document is the set of its distinct five-word shingles.  Independent trees branch the
documents by selected minwise shingles, so similar ones stay together with a known
chance, from which the number of trees follows.  Nodes are small enough to be compared in one task,
by estimates from minwise values, and links are confirmed on the full sets.

This is done in two steps.  First only pairs that connect a node's documents are confirmed,
about two for each document.  Most groups are found by then.  Then the documents of different
groups in a node are compared by all their shingles.  Equal sets are one from the start,
and only components are returned, so a group of copies never becomes all its pairs.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.segments import find_words, hash_spans, hash_windows, mix, row_chunks, text_bytes
from tributary.llm.tables import boxed, keep, read_table, unboxed

SHINGLE = 5
PERCENT = 75          # shared shingles of all shingles from which documents are linked
VALUES = 64           # minwise values per document
RECALL = 0.9995       # chance that two documents that are just alike meet in a node
BRANCHES = 3          # children a document gets in each node, by two minwise values each
LARGE = 2048          # nodes up to this size are compared exhaustively
DEPTH = 6             # nodes still larger at this depth are compared exhaustively too
# estimates: worth confirming, surely linked, and for a set to be alike one that is surely linked to a third
MAYBE, SURE, BESIDE = 0.53, 0.9, 0.45
NO_ID = 2**63 - 1

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**63, VALUES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in row order, and where each row's begin.

    A text of fewer than five words has one shingle, the whole; without words none.
    """
    starts, ends, before = find_words(raw, offsets)
    words = hash_spans(raw, starts, ends, lower=True)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    whole = np.flatnonzero(rows[:max(len(rows) - SHINGLE + 1, 0)] == rows[SHINGLE - 1:])
    hashes, owners = hash_windows(words, SHINGLE)[whole], rows[whole]
    size = np.diff(before)
    for n in range(1, SHINGLE):
        few = np.flatnonzero(size == n)
        if len(few):
            at = before[few]
            total = np.full(len(few), n, np.uint64)
            for k in range(n):
                total = mix(total + words[at + k])
            hashes, owners = np.concatenate([hashes, total]), np.concatenate([owners, few])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(offsets)))


def _sets(batch: pa.RecordBatch):
    raw, offsets = text_bytes(batch["text"])
    for first, last in row_chunks(offsets):
        bounds = offsets[first:last + 1]
        yield first, last, *shingle_sets(raw[bounds[0]:bounds[-1]], bounds - bounds[0])


def _fixed(rows: np.ndarray) -> pa.Array:
    """Rows of a table of numbers as a binary column."""
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _signatures(column: pa.Array) -> np.ndarray:
    return text_bytes(column)[0].view("<u4").reshape(-1, VALUES)


def sign(documents: DataFrame) -> DataFrame:
    """id, mark, n_shingles, key (a hash of the whole set) and minwise values of each document."""
    def compute(batches):
        for batch in batches:
            for first, last, hashes, cuts in _sets(batch):
                size = np.diff(cuts)
                key = np.zeros(last - first, np.uint64)
                least = np.zeros((last - first, VALUES), "<u4")
                held = size > 0
                if held.any():
                    at = cuts[:-1][held]
                    key[held] = mix(np.add.reduceat(mix(hashes), at) + size[held].astype(np.uint64))
                    for i in range(VALUES):
                        least[held, i] = np.minimum.reduceat(hashes * _FACTORS[i], at) >> np.uint64(32)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, last - first), batch["mark"].slice(first, last - first),
                     pa.array(size, pa.int64()), pa.array(key.view(np.int64)), _fixed(least)],
                    ["id", "mark", "n_shingles", "key", "least"])

    return _marked(documents).mapInArrow(compute, "id long, mark long, n_shingles long, key long, least binary")


def _marked(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                            F.xxhash64("text").alias("mark"), "text")


def _children(nodes: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The child nodes of each row: two minwise values, selected by the node, name a child."""
    out = []
    for branch in range(BRANCHES):
        choice = mix(nodes + np.uint64(branch + 1))
        row = np.arange(len(nodes))
        one = least[row, (choice % np.uint64(VALUES)).astype(int)].astype(np.uint64)
        two = least[row, (choice // np.uint64(VALUES) % np.uint64(VALUES)).astype(int)].astype(np.uint64)
        out.append(mix(choice ^ (one << np.uint64(32) | two)))
    return np.concatenate(out)


def trees_for(recall: float) -> int:
    """Independent trees needed for a pair at the least likeness to meet in some node, branched to any depth."""
    meet = 1.0
    for _ in range(DEPTH):
        meet = 1 - (1 - (PERCENT / 100) ** 2 * meet) ** BRANCHES
    return ceil(log(1 - recall) / log(1 - meet))


def _roots(batches):
    for batch in batches:
        least, keys = _signatures(batch["least"]), batch["key"].to_numpy()
        for tree in range(trees_for(RECALL)):
            nodes = _children(np.full(len(keys), tree * 1000 + 1, np.uint64), least)
            yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(np.tile(keys, BRANCHES))], ["node", "key"])


def _branch(batches):
    """Settle what is surely alike a large node's pivot, and branch the rest.

    The former go to parts, each compared later with all that may be alike any of them.
    """
    for batch in batches:
        nodes, keys, pivots, parts = (batch[c].to_numpy() for c in ("node", "key", "pivot", "parts"))
        least = _signatures(batch["least"])
        near = (least == _signatures(batch["pivot_least"])).mean(1)
        sure, beside = near >= SURE, (near >= BESIDE) & (near < SURE)
        part = mix(keys.view(np.uint64)) % parts.astype(np.uint64)
        every = np.repeat(np.flatnonzero(beside), parts[beside])
        first = np.cumsum(parts[beside]) - parts[beside]
        settled = np.concatenate([np.flatnonzero(sure), every])
        part = np.concatenate([part[sure], (np.arange(len(every)) - np.repeat(first, parts[beside])).astype(np.uint64)])
        ends = mix(mix(nodes[settled].view(np.uint64)) + part)
        children = _children(nodes[~sure].view(np.uint64), least[~sure])
        star = sure & (keys != pivots)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([ends.view(np.int64), children.view(np.int64), nodes[star]])),
             pa.array(np.concatenate([keys[settled], np.tile(keys[~sure], BRANCHES), keys[star]])),
             pa.array(np.concatenate([np.full(len(ends) + len(children), -1), pivots[star]]), mask=np.arange(
                 len(ends) + len(children) + int(star.sum())) < len(ends) + len(children)),
             pa.array(np.arange(len(ends) + len(children) + int(star.sum())) < len(ends))], ["node", "key", "other", "settled"])


def meeting_nodes(signed: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``node`` and ``key`` of sets that are to be compared with each other, and pairs found on the way.

    Sets that are alike by PERCENT meet in a node with a chance of RECALL.  A node of more than
    LARGE sets branches on.
    """
    rows, found, pairs = signed.mapInArrow(_roots, "node long, key long"), [], []
    for depth in range(DEPTH + 1):
        size = rows.groupBy("node").agg(F.count("*").alias("size"), F.min_by("key", F.xxhash64("key", "node")).alias("pivot"))
        rows = keep(rows.join(size.where("size > 1"), "node"), "tree-nodes")
        if depth == DEPTH:
            found.append(rows.select("node", "key"))
            break
        found.append(rows.where(F.col("size") <= LARGE).select("node", "key"))
        rest = rows.where(F.col("size") > LARGE)
        if rest.isEmpty():
            break
        pivots = rest.select("node", "pivot").distinct().join(
            signed.select(F.col("key").alias("pivot"), F.col("least").alias("pivot_least")), "pivot")
        sent = rest.select("node", "key", F.ceil(F.col("size") / LARGE).cast("long").alias("parts")).join(signed, "key").join(
            pivots, "node").select("node", "key", "least", "pivot", "pivot_least", "parts")
        done = keep(sent.mapInArrow(_branch, "node long, key long, other long, settled boolean"), "tree-branches")
        found.append(done.where("settled").select("node", "key"))
        pairs.append(done.where("other is not null").select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")))
        rows = done.where("not settled and other is null").select("node", "key").distinct()
    return reduce(DataFrame.union, found), reduce(DataFrame.union, pairs) if pairs else None


def _compare(batches, pairs):
    """``pairs`` of each node's rows; rows come sorted by node."""
    waiting = []
    for batch in batches:
        nodes = batch["node"].to_numpy()
        waiting.append(batch)
        if len(nodes) and nodes[0] != nodes[-1]:
            cut = int(np.searchsorted(nodes, nodes[-1]))
            waiting[-1] = batch.slice(0, cut)
            yield _by_node(pa.Table.from_batches(waiting).combine_chunks(), pairs)
            waiting = [batch.slice(cut)]
    if waiting:
        yield _by_node(pa.Table.from_batches(waiting).combine_chunks(), pairs)


def _by_node(table: pa.Table, pairs) -> pa.RecordBatch:
    nodes, keys, groups = (table[c].to_numpy() for c in ("node", "key", "group"))
    raw, offsets = text_bytes(table["content"])
    numbers, offsets = raw.view("<u4"), offsets // 4
    cuts = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1).tolist(), len(nodes)]
    found = [np.empty((2, 0), np.int64)]
    for first, last in zip(cuts, cuts[1:]):
        bounds = offsets[first:last + 1]
        one, two = pairs(numbers[bounds[0]:bounds[-1]], bounds - bounds[0], groups[first:last])
        found.append(np.sort([keys[first + one], keys[first + two]], axis=0))
    a, b = np.concatenate(found, axis=1)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _spanning(numbers: np.ndarray, bounds: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect what may be alike: each row with the two likest of those before it.

    Rows are taken by their likeness to any row before them, as in Prim's algorithm, so the
    pairs are at most twice the rows, and those likely to be confirmed come first.
    """
    n, least = len(groups), numbers.reshape(-1, VALUES)
    best, second = np.full(n, -1.0), np.full(n, -1.0)
    parent, other = np.zeros(n, int), np.zeros(n, int)
    left, at, found = np.ones(n, bool), 0, []
    for _ in range(n):
        left[at] = False
        found += [(p, at) for near, p in ((best[at], parent[at]), (second[at], other[at])) if near >= MAYBE]
        rest = np.flatnonzero(left)
        if not len(rest):
            break
        near = (least[rest] == least[at]).mean(1)
        first = near > best[rest]
        then = ~first & (near > second[rest])
        up = rest[first]
        second[up], other[up], best[up], parent[up] = best[up], parent[up], near[first], at
        second[rest[then]], other[rest[then]] = near[then], at
        at = int(rest[np.argmax(best[rest])])
    one, two = np.array(found, int).reshape(-1, 2).T
    return one, two


def _between(numbers: np.ndarray, bounds: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between different groups by the overlap of their shingles, the best for each row and other group."""
    names, group, held = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.argsort(held[group], kind="stable")  # rows of the largest group need no turn of their own
    size, later = np.diff(bounds), np.ones(len(groups), bool)
    _, shingle = np.unique(numbers, return_inverse=True)
    own, ones, twos = np.zeros(int(shingle.max()) + 1, bool), [], []
    for row in order[:len(order) - held.max()].tolist():
        later[row] = False
        mine = shingle[bounds[row]:bounds[row + 1]]
        own[mine] = True
        common = np.add.reduceat(own[shingle], bounds[:-1], dtype=np.int64)
        own[mine] = False
        share = common / (size + size[row] - common)
        rows = np.flatnonzero(later & (group != group[row]) & (share >= PERCENT / 100 - 1e-9))
        rows = rows[np.lexsort((-share[rows], group[rows]))]
        rows = rows[np.unique(group[rows], return_index=True)[1]]
        ones.append(np.full(len(rows), row))
        twos.append(rows)
    return np.concatenate(ones), np.concatenate(twos)


def candidates(rows: DataFrame, pairs) -> DataFrame:
    """``pairs`` (a, b) of the keys in each node; ``rows`` are node, key, group and content."""
    rows = rows.select("node", "key", "group", "content").repartition("node").sortWithinPartitions("node")
    return rows.mapInArrow(lambda batches: _compare(batches, pairs), "a long, b long").distinct()


def shingles_of(documents: DataFrame, owners: DataFrame) -> DataFrame:
    """``key``, ``shingles`` and, as ``content``, their upper halves of the documents (id, mark) that ``owners`` names for each key."""
    def compute(batches):
        for batch in batches:
            for first, last, hashes, cuts in _sets(batch):
                short = (hashes >> np.uint64(32)).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(first, last - first),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashes.view(np.int64))),
                     pa.array([short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["key", "shingles", "content"])

    return _marked(documents).join(owners, ["id", "mark"]).select("key", "text").mapInArrow(
        compute, "key long, shingles array<long>, content binary")


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""
    sets = sets.select("key", "shingles")
    both = pairs.join(sets.toDF("a", "in_a"), "a").join(sets.toDF("b", "in_b"), "b")
    common = F.size(F.array_intersect("in_a", "in_b"))
    return (both.select("a", "b", common.alias("common"), (F.size("in_a") + F.size("in_b") - common).alias("either"))
            .where(100 * F.col("common") >= PERCENT * F.col("either")).select("a", "b"))


def find_groups(documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The signed documents, the first (id, mark) of each distinct set, and the root of each set that is linked."""
    signed = keep(sign(documents), "signatures")
    owners = keep(signed.where("n_shingles > 0").groupBy("key").agg(
        F.min(F.struct("id", "mark")).alias("first"), F.any_value("least").alias("least")), "distinct-sets")
    known = owners.select("key", "least")
    nodes, pairs = meeting_nodes(known)
    met = nodes.select("key").distinct().join(owners.select("key", "first.id", "first.mark"), "key")
    sets = keep(shingles_of(documents, met), "shingle-sets")
    likely = candidates(nodes.join(known, "key").select("node", "key", F.col("key").alias("group"), F.col("least").alias("content")), _spanning)
    likely = keep(likely.union(pairs).distinct() if pairs else likely, "candidate-pairs")
    roots = keep(connected_components(keep(confirm(likely, sets), "confirmed-links")).withColumnRenamed("node", "key"), "groups")

    # groups that are still apart in some node are compared by all their shingles
    grouped = nodes.join(roots, "key", "left").select("node", "key", F.coalesce("root", "key").alias("group"))
    mixed = grouped.groupBy("node").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    apart = grouped.join(mixed.select("node"), "node", "left_semi").join(sets, "key")
    links = keep(confirm(candidates(apart, _between), sets), "confirmed-links")
    if links.isEmpty():
        return signed, owners, roots
    return signed, owners, connected_components(links.union(roots.select("key", "root"))).withColumnRenamed("node", "key")


def grouped_rows(documents: DataFrame) -> DataFrame:
    """id, n_shingles and component, the smallest id of the group, of every document."""
    signed, owners, roots = find_groups(documents)
    grouped = owners.select("key", "first.id").join(roots, "key")
    lowest = grouped.groupBy("root").agg(F.min("id").alias("component"))
    grouped = grouped.join(lowest, "root").select("key", "component")
    named = owners.select("key", F.col("first.id").alias("own")).join(grouped, "key", "left").select(
        "key", F.coalesce("component", "own").alias("component"))
    rows = signed.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("key")).alias("key"))
    return rows.join(named, "key", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Needs ``doc_id`` and ``text``.  Documents without words link with nothing.  Repeated
    rows are copies of each other.  A null id counts as the largest, and such a document
    is kept only if its group has no other.
    """
    return grouped_rows(documents).select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_shingles",
        F.nullif("component", F.lit(NO_ID)).alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def without_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each group of near copies, unchanged; of rows with equal id and text one stays.

    Different texts are told apart also where their ids are null or equal.
    """
    signed, owners, roots = find_groups(documents)
    first = owners.join(roots, "key", "left").groupBy(F.coalesce("root", "key")).agg(F.min("first").alias("first"))
    kept = first.select("first.id", "first.mark").union(signed.where("n_shingles = 0").select("id", "mark").distinct())
    rows = boxed(documents).withColumns({"id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "mark": F.xxhash64("text")})
    once = F.row_number().over(Window.partitionBy("id", "mark").orderBy("id"))
    return unboxed(rows.join(kept, ["id", "mark"]).withColumn("copy", once).where("copy = 1"), documents.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one document kept of it."""
    return near_copy_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
