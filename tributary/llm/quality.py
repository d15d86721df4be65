"""Document quality without labels: vote, weigh the voters, then train one scorer.

Simple heuristics (labellers) vote good, bad or nothing on each text.  They overlap, so
expectation-maximisation over the counts of vote patterns of the whole corpus estimates
how accurate each is.  The posterior of each pattern labels a bounded sample of texts,
on which a linear model over hashed word shapes and repetitions is trained; that model
scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.segments import find_words, hash_spans, hash_windows, mix, row_chunks, text_bytes
from tributary.llm.tables import boxed, read_table, unboxed

FEATURES = 1024
TRAINING_TEXTS = 4_000  # bound on the texts the scorer is fitted on
PRIOR_WORDS = 20  # a text of so few words is judged half by the share of good texts in the corpus

# (share measured, bad from, good up to); between the two the labeller abstains
LABELLERS = {
    "capitals among letters": (0.5, 0.2),
    "symbols among characters": (0.12, 0.07),
    "words without a letter or digit": (0.1, 0.03),
    "words ending in two or more symbols": (0.3, 0.05),
    "words that repeat the word before": (0.3, 0.05),
    "three-word runs seen before in the text": (0.3, 0.15),
    "digits among characters": (0.3, 0.15),
}

_KIND = np.full(256, ord("a"), np.uint8)  # letters, also every non-ASCII byte
_KIND[:128] = np.arange(128)
_KIND[ord("a"):ord("z") + 1] = ord("a")
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("0"):ord("9") + 1] = ord("0")
_IS_SYMBOL = ~np.isin(_KIND, [ord("a"), ord("A"), ord("0"), *range(33), 127])


@dataclass(frozen=True)
class Measured:
    """One chunk of texts: labeller shares per text, and per word a hashed feature with its text."""
    shares: np.ndarray
    words: np.ndarray
    features: np.ndarray
    rows: np.ndarray


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[bounds[1:]] - total[bounds[:-1]]


def measure(raw: np.ndarray, offsets: np.ndarray) -> Measured:
    starts, ends, before = find_words(raw, offsets)
    words = np.diff(before)
    kinds = _KIND[raw]
    symbol = _IS_SYMBOL[raw]
    rows = np.repeat(np.arange(len(words)), words)
    hashes = hash_spans(raw, starts, ends)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    runs = hash_windows(hashes, 3)
    inside = rows[2:] == rows[:len(runs)]
    seen = np.zeros(len(hashes), bool)
    keyed = mix(runs + rows[:len(runs)].astype(np.uint64))
    firsts = np.unique(keyed, return_index=True)[1]
    seen[:len(runs)] = True
    seen[firsts] = False
    seen[:len(runs)] &= inside

    letters = _per_row((kinds == ord("a")) | (kinds == ord("A")), offsets)
    size = np.maximum(np.diff(offsets), 1)
    count = np.maximum(words, 1)
    marks = np.concatenate([[0], np.cumsum(symbol)])
    bare = marks[ends] - marks[starts] == ends - starts
    trailing = symbol[ends - 1] & symbol[np.maximum(ends - 2, 0)] & (ends - starts > 2)
    shares = np.stack([
        _per_row(kinds == ord("A"), offsets) / np.maximum(letters, 1),
        _per_row(symbol, offsets) / size,
        _per_row(bare, before) / count,
        _per_row(trailing, before) / count,
        _per_row(again, before) / count,
        _per_row(seen, before) / count,
        _per_row(kinds == ord("0"), offsets) / size,
    ], axis=1)

    # the shape of a word: runs of one kind of character shrink to one
    keep = np.ones(len(raw), bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    keep[starts] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    shapes = hash_spans(kinds[keep], place[starts], place[ends])
    habits = mix(again.astype(np.uint64) * np.uint64(2) + seen + np.uint64(1))
    features = np.concatenate([shapes, habits]) % np.uint64(FEATURES)
    return Measured(shares, words, features.astype(np.int64), np.concatenate([rows, rows]))


def votes(shares: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each text's votes as one number in base three: 0 nothing, 1 good, 2 bad."""
    bad, good = np.array(list(LABELLERS.values())).T
    cast = np.where(shares >= bad, 2, np.where(shares <= good, 1, 0)) * (words > 0)[:, None]
    return cast @ 3 ** np.arange(len(LABELLERS))


def pattern_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that texts with each vote pattern are good, by expectation-maximisation.

    Labellers are taken to vote independently given the true class; each starts as
    right more often than wrong.
    """
    cast = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    weight = counts / counts.sum()
    bad, good = (cast == 2).sum(1), (cast == 1).sum(1)
    chance = np.where(bad >= 1, 0.1 ** bad, 0.95) * (good + bad > 0) + 0.5 * (good + bad == 0)
    for _ in range(rounds):
        share = np.clip(weight @ chance, 1e-3, 1 - 1e-3)
        log_odds = np.full(len(patterns), np.log(share / (1 - share)))
        for vote in range(3):
            hit = cast == vote
            in_good = (weight * chance) @ hit + 1e-4
            in_bad = (weight * (1 - chance)) @ hit + 1e-4
            log_odds += hit @ np.log(in_good / share * (1 - share) / in_bad)
        new = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(new - chance).max() < 1e-6:
            break
        chance = new
    return chance


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Measured]]:
    for batch in batches:
        raw, offsets = text_bytes(batch["text"])
        for first, last in row_chunks(offsets):
            bounds = offsets[first:last + 1]
            yield batch.slice(first, last - first), measure(raw[bounds[0]:bounds[-1]], bounds - bounds[0])


def fit_scorer(documents: DataFrame, training_texts: int = TRAINING_TEXTS) -> np.ndarray:
    """Weights of the hashed features, then the intercept and the log-odds of the corpus; positive means good."""
    def cast_votes(batches):
        for rows, m in _chunks(batches):
            yield pa.RecordBatch.from_pydict({"pattern": pa.array(votes(m.shares, m.words), pa.int64())})

    voted = documents.select("text").mapInArrow(cast_votes, "pattern long")
    found = voted.groupBy("pattern").count().toPandas()  # at most 3 ** labellers rows
    if found.empty:
        return np.zeros(FEATURES + 2)
    patterns, counts = found["pattern"].to_numpy(), found["count"].to_numpy()
    posterior = pattern_posteriors(patterns, counts)
    # half of the sample from each class, as far as there are rows
    bad = posterior < 0.5
    want = np.where(bad, training_texts / 2 / max(counts[bad].sum(), 1), training_texts / 2 / max(counts[~bad].sum(), 1))
    chance = dict(zip(patterns.tolist(), np.minimum(want, 1).tolist()))
    label = dict(zip(patterns.tolist(), posterior.tolist()))

    most = max(chance.values())

    def sample(batches):
        for batch in batches:
            drawn = _draw(batch["text"])
            some = np.flatnonzero(drawn < most)
            part = pa.RecordBatch.from_arrays([batch["text"].take(pa.array(some)), pa.array(drawn[some])], ["text", "draw"])
            for rows, m in _chunks(iter([part])):
                pattern = votes(m.shares, m.words)
                enough = np.array([chance.get(p, 0.0) for p in pattern.tolist()])
                take = np.flatnonzero((rows["draw"].to_numpy() < enough) & (m.words > 0))
                table = np.bincount(m.rows * FEATURES + m.features, minlength=len(m.words) * FEATURES)
                table = table.reshape(-1, FEATURES)[take] / m.words[take, None]
                yield pa.RecordBatch.from_pydict({
                    "x": pa.array([row.astype(np.float32).tobytes() for row in table], pa.binary()),
                    "y": pa.array([label[p] for p in pattern[take].tolist()], pa.float64())})

    taken = documents.select("text").mapInArrow(sample, "x binary, y double").limit(2 * training_texts).toPandas()
    if taken.empty:
        return np.zeros(FEATURES + 2)
    x = np.frombuffer(b"".join(taken["x"]), np.float32).reshape(-1, FEATURES)
    share = np.clip(posterior @ counts / counts.sum(), 0.01, 0.99)
    return np.append(_fit(x, taken["y"].to_numpy()), np.log(share / (1 - share)))


def _draw(texts: pa.Array) -> np.ndarray:
    """A number in [0, 1) for each text, set by its first and last bytes and its length."""
    raw, offsets = text_bytes(texts)
    size = np.diff(offsets)
    ends = np.zeros((len(size), 16), np.uint64)
    for i in range(8):
        has = size > i
        ends[has, i] = raw[offsets[:-1][has] + i]
        ends[has, 8 + i] = raw[offsets[1:][has] - 1 - i]
    mixed = mix((ends << (np.arange(16, dtype=np.uint64) % np.uint64(8) * np.uint64(8))).sum(1) + size.astype(np.uint64))
    return (mixed >> np.uint64(11)) / 2.0**53


def _fit(x: np.ndarray, y: np.ndarray, rounds: int = 600, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels, by gradient descent with momentum and per-feature scale."""
    scale = np.sqrt((x ** 2).mean(0)) + 1e-3
    z = np.hstack([x / scale, np.ones((len(x), 1), np.float32)]).astype(np.float32)
    w, speed = np.zeros(z.shape[1]), np.zeros(z.shape[1])
    rate = 4 / np.square(z).sum(1).mean()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        speed = 0.9 * speed - rate * (z.T @ (p - y) / len(y) + decay * w)
        w = w + speed
    return np.append(w[:-1] / scale, w[-1])


def score_quality(documents: DataFrame, weights: np.ndarray, columns: list[str]) -> DataFrame:
    """``columns`` of every document with ``quality``, the estimated chance that it is good.

    Texts that are null or hold no word score 0.
    """
    def score(batches):
        for rows, m in _chunks(batches):
            total = np.bincount(m.rows, weights[m.features], minlength=len(m.words))
            own = total + m.words * weights[-2]
            z = (own + PRIOR_WORDS * weights[-1]) / (m.words + PRIOR_WORDS)
            quality = np.where(m.words > 0, 1 / (1 + np.exp(-np.clip(z, -30, 30))), 0.0)
            yield pa.RecordBatch.from_arrays([*(rows[c] for c in columns), pa.array(quality)], [*columns, "quality"])

    schema = documents.select(*columns).withColumn("quality", F.lit(0.0)).schema
    return documents.select(*dict.fromkeys([*columns, "text"])).mapInArrow(score, schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality and whether it is kept (quality of 0.5 or more).

    An empty table gives no rows; repeated rows each give a row.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(documents, fit_scorer(documents), ["doc_id"]).withColumn("kept", F.col("quality") >= 0.5)


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose quality is 0.5 or more, unchanged."""
    rows = boxed(documents)
    scored = score_quality(rows, fit_scorer(rows), ["text", "others"])
    return unboxed(scored.where("quality >= 0.5"), documents.columns)
