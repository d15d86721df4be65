"""Severity of toxic language, predicted by cumulative-link ordinal regression.

One weight per text feature is shared by all severity thresholds:
P(grade >= k) = sigmoid(w . x - t_k), with t_1 < t_2 < ...  The expected severity is the
sum of these chances.  Features are the words of a text and their openings, each counted
once a text, so a few words weigh the same in a short and in a long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.segments import find_words, hash_spans, mix, row_chunks, text_bytes
from tributary.llm.tables import boxed, keep, read_table, unboxed

LABELLED_TEXTS = 8_000  # bound on the labelled texts the model is fitted on
GRADES = 3
ORDERS = 16             # orders of the features by whose least ones copies are told
OPENINGS = (4, 5)       # lengths in bytes of a word's openings

_OUTSIDE = np.zeros(256, bool)
_OUTSIDE[:128] = ~np.array([chr(c).isalnum() for c in range(128)])


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature hashes, their weights, and the rising thresholds of the grades."""
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, total: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1.. from each text's summed weights."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - total[:, None], -30, 30)))


def text_features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every distinct lower-case word and word opening of each text."""
    starts, ends, before = find_words(raw, offsets, _OUTSIDE)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    words = hash_spans(raw, starts, ends, lower=True)
    found = [(rows, words)]
    for size in OPENINGS:
        long = ends - starts > size
        found.append((rows[long], hash_spans(raw, starts[long], starts[long] + size, lower=True) ^ np.uint64(size)))
    rows, hashes = (np.concatenate(x) for x in zip(*found))
    return rows, hashes


def _distinct(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def labelled_sample(documents: DataFrame, labels: DataFrame, size: int = LABELLED_TEXTS) -> DataFrame:
    """Features of up to ``size`` labelled texts, at most a quarter of them toxic, kept in the shared folder.

    Columns are a row number, ``toxic`` (0 or 1), the distinct feature hashes, and the least of them by several orders.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = known.where("toxic = 1").orderBy(*order).limit(size // 4).union(
        known.where("toxic = 0").orderBy(*order).limit(size - size // 4))
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most ``size`` rows

    def features(batches):
        for batch in batches:
            raw, offsets = text_bytes(batch["text"])
            for first, last in row_chunks(offsets):
                bounds = offsets[first:last + 1]
                rows, hashes = _distinct(*text_features(raw[bounds[0]:bounds[-1]], bounds - bounds[0]))
                held, begins = np.unique(rows, return_index=True)
                least = [np.minimum.reduceat(mix(hashes + np.uint64(i)), begins) for i in range(ORDERS)] if len(held) else []
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(first, last - first).take(pa.array(held)),
                     batch["toxic"].slice(first, last - first).take(pa.array(held)).cast(pa.int32()),
                     pa.array([hashes[a:b].tobytes() for a, b in zip(begins, [*begins[1:], len(hashes)])], pa.binary()),
                     pa.array([x.tobytes() for x in np.stack(least, axis=1)] if least else [], pa.binary())],
                    ["row", "toxic", "features", "least"])

    rows = texts.select(F.monotonically_increasing_id().alias("row"), "text", "toxic")
    return keep(rows.mapInArrow(features, "row long, toxic int, features binary, least binary"), "labelled-texts")


def _copies(least: np.ndarray) -> np.ndarray:
    """Which rows are near copies of an earlier one, whose words would pass for markers."""
    copy = np.zeros(len(least), bool)
    for i in range(ORDERS):
        _, first, place = np.unique(least[:, i], return_index=True, return_inverse=True)
        earlier = first[place]
        copy |= (earlier < np.arange(len(least))) & ((least == least[earlier]).sum(1) >= ORDERS / 2)
    return copy


def find_markers(sample: DataFrame, rows: set[int], toxic: int, clean: int) -> np.ndarray:
    """Sorted hashes of the features that are much more common in toxic texts; counted where the sample lies."""
    def count(batches):
        for batch in batches:
            held = [(f, t) for r, t, f in zip(*(batch[c].to_pylist() for c in ("row", "toxic", "features"))) if r in rows]
            hashes = np.frombuffer(b"".join(f for f, _ in held), np.int64)
            marks = np.repeat(np.array([t for _, t in held], np.int64), [len(f) // 8 for f, _ in held])
            names, place = np.unique(hashes, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.bincount(place, marks, len(names)).astype(np.int64)),
                                              pa.array(np.bincount(place, 1 - marks, len(names)).astype(np.int64))], ["feature", "toxic", "clean"])

    found = sample.mapInArrow(count, "feature long, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # a text has some hundred features, and a marker is in one toxic text of a hundred
    marks = found.where((F.col("toxic") >= max(3, toxic // 100)) & (
        (F.col("toxic") + 0.5) / (toxic + 1) > 8 * (F.col("clean") + 0.5) / (clean + 1))).select("feature").toArrow()
    return np.sort(marks["feature"].to_numpy().view(np.uint64))


def fit_severity(sample: DataFrame, grades: int = GRADES) -> SeverityModel:
    """Fit on a :func:`labelled_sample` of texts labelled toxic or not.

    Features that are much more common in toxic texts are the markers.  Labels say only
    yes or no, so toxic texts are graded 1 to ``grades`` by how many different markers
    they hold, in equal parts; others have grade 0.  Without any toxic text, nothing is toxic.
    Only what tells copies and the markers that each text holds come to the driver.
    """
    none = SeverityModel(np.empty(0, np.uint64), np.empty(0), np.full(grades, 30.0))
    known = sample.select("row", "toxic", "least").toArrow().sort_by("row")
    if not len(known):
        return none
    single = ~_copies(np.frombuffer(b"".join(known["least"].to_pylist()), np.uint64).reshape(-1, ORDERS))
    ids, toxic = known["row"].to_numpy()[single], known["toxic"].to_numpy()[single] == 1
    markers = find_markers(sample, set(ids.tolist()), int(toxic.sum()), int((~toxic).sum())) if toxic.any() else none.features
    if not len(markers):
        return none

    def places(batches):
        for batch in batches:
            hashes = [np.frombuffer(f, np.uint64) for f in batch["features"].to_pylist()]
            held = [np.flatnonzero(np.isin(markers, h)).astype(np.int32).tobytes() for h in hashes]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(held, pa.binary())], ["row", "held"])

    held = dict(zip(*(c.to_pylist() for c in sample.mapInArrow(places, "row long, held binary").toArrow().columns)))
    marks = [np.frombuffer(held[i], np.int32) for i in ids.tolist()]
    count = np.array([len(m) for m in marks])
    cuts = np.quantile(count[toxic], np.arange(1, grades) / grades)
    grade = np.where(toxic, 1 + np.searchsorted(cuts, count, side="left"), 0)
    weights, thresholds = _fit_ordinal(np.repeat(np.arange(len(ids)), count), np.concatenate(marks), grade, len(markers), grades)
    return SeverityModel(markers, weights, thresholds)


def _fit_ordinal(rows: np.ndarray, columns: np.ndarray, grade: np.ndarray, width: int, grades: int,
                 rounds: int = 1500, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood of the shared weights and thresholds, by Adam steps."""
    above = grade[:, None] >= np.arange(1, grades + 1)
    n = len(grade)
    # each class weighs the same in every threshold's question
    balance = np.where(above, 0.5 / np.maximum(above.sum(0), 1), 0.5 / np.maximum((~above).sum(0), 1))
    x = np.concatenate([np.full(width, 0.5), np.linspace(1, 2, grades)])
    mean, spread = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, rounds + 1):
        total = np.bincount(rows, x[columns], minlength=n)
        miss = (1 / (1 + np.exp(np.clip(x[width:] - total[:, None], -30, 30))) - above) * balance
        slope = np.concatenate([np.bincount(columns, miss.sum(1)[rows], minlength=width) + decay * x[:width] / width,
                                -miss.sum(0)])
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        x -= 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    return x[:width], np.maximum.accumulate(x[width:])


def score_severity(documents: DataFrame, model: SeverityModel, columns: list[str]) -> DataFrame:
    """``columns`` of every document with ``severity``, 0 (clean) to the number of grades; null text has 0."""
    def score(batches):
        for batch in batches:
            raw, offsets = text_bytes(batch["text"])
            for first, last in row_chunks(offsets):
                bounds = offsets[first:last + 1]
                rows, hashes = text_features(raw[bounds[0]:bounds[-1]], bounds - bounds[0])
                total = np.zeros(last - first)
                if len(model.features):
                    place = np.minimum(np.searchsorted(model.features, hashes), len(model.features) - 1)
                    held = model.features[place] == hashes
                    rows, place = _distinct(rows[held], place[held])
                    total = np.bincount(rows, model.weights[place], minlength=last - first)
                severity = model.chances(total).sum(1)
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(first, last - first) for c in columns),
                                                  pa.array(severity, pa.float64())], [*columns, "severity"])

    schema = documents.select(*columns).withColumn("severity", F.lit(0.0)).schema
    return documents.select(*dict.fromkeys([*columns, "text"])).mapInArrow(score, schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected severity, and whether it is toxic (severity of 0.5 or more).

    The model is fitted on the folder's ``labels``.  An empty table gives no rows;
    repeated rows each give a row.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_severity(labelled_sample(documents, read_table(spark, folder, "labels")))
    return score_severity(documents, model, ["doc_id"]).withColumn("toxic", F.col("severity") >= 0.5)


def clean_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` with a severity under 0.5, unchanged; ``labels`` cover some of them."""
    rows = boxed(documents)
    model = fit_severity(labelled_sample(rows, labels))
    return unboxed(score_severity(rows, model, ["text", "others"]).where("severity < 0.5"), documents.columns)
