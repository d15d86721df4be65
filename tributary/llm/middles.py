"""Rearrange documents so that a model learns to fill in their middle.

A text is cut at two places counted in characters, but lies in memory as UTF-8, where
characters have one to four bytes.  A learned index finds the bytes: straight segments are
fitted to where all characters begin, halved until no prediction is off by more than a
fixed error, and what each prediction is off by is stored.  A cut is then predicted from its
segment and corrected exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.segments import row_chunks, text_bytes
from tributary.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MOST_OFF = 127  # bytes that a prediction may be off by, so that a correction fits in one byte
_FINE = 20      # binary digits of a slope after the point


class RankIndex:
    """Places of an ascending array, by segments that start at ``starts`` or inside them."""

    def __init__(self, places: np.ndarray, starts: np.ndarray):
        self.off = np.empty(len(places), np.int8)
        first, end = np.unique(starts), len(places)
        last, fitted = np.append(first[1:], end) - 1, []
        while len(first):
            slope = (places[last] - places[first] << _FINE) // np.maximum(last - first, 1)
            size = last - first + 1
            begins = np.cumsum(size) - size
            rank = np.arange(int(size.sum())) + np.repeat(first - begins, size)
            off = places[rank] - np.repeat(places[first], size) - (
                np.repeat(slope, size) * (rank - np.repeat(first, size)) >> _FINE)
            good = np.maximum.reduceat(np.abs(off), begins) <= MOST_OFF
            held = np.repeat(good, size)
            self.off[rank[held]] = off[held]
            fitted.append(np.stack([first, places[first], slope])[:, good])
            first, last = first[~good], last[~good]
            half = (first + last + 1) // 2
            first, last = np.concatenate([first, half]), np.concatenate([half - 1, last])
        lines = np.concatenate(fitted, axis=1) if fitted else np.empty((3, 0), np.int64)
        self.first, self.base, self.slope = lines[:, np.argsort(lines[0])]

    def __getitem__(self, rank: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, rank, side="right") - 1
        return self.base[line] + (self.slope[line] * (rank - self.first[line]) >> _FINE) + self.off[rank]


def _draws(seed: int, doc_id) -> tuple[int, ...]:
    """Four numbers under 2**32 that depend on the seed and the document's id alone."""
    return tuple(np.frombuffer(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16], ">u4").tolist())


def fill_in_middle(documents: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output of every document.

    Needs ``doc_id`` and ``text``; other columns are ignored.  ``percent`` of the texts are
    cut into prefix, middle and suffix, and ``suffix_first`` percent of those begin with
    the suffix (form ``spm``, else ``psm``).  The rest stay ``plain``, as do empty texts and those that
    hold one of the marks.  A null text is empty, repeated rows each give an equal row, rows
    with a null id share their draws, and an empty table gives no rows.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches):
        for batch in batches:
            raw, offsets = text_bytes(batch["text"])
            for first, last in row_chunks(offsets):
                yield from _rearranged(batch.slice(first, last - first), raw[offsets[first]:offsets[last]],
                                       offsets[first:last + 1] - offsets[first])

    def _rearranged(batch, raw, offsets):
        begins = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        before = np.searchsorted(begins, offsets)
        chars = np.diff(before)
        draws = np.array([_draws(seed, i) for i in batch["doc_id"].to_pylist()], np.int64).reshape(-1, 4)
        cuts = np.sort(draws[:, :2] % (chars[:, None] + 1), axis=1)
        index = RankIndex(begins, before[:-1])
        places = index[before[:-1, None] + cuts]
        whole = raw.tobytes()
        forms, outputs = [], []
        for (start, end), (one, two), (_, _, keep, order) in zip(
                zip(offsets[:-1].tolist(), offsets[1:].tolist()), places.tolist(), draws.tolist()):
            text = whole[start:end]
            if not text or keep % 100 >= percent or any(m in text for m in marks):
                forms.append("plain")
                outputs.append(text)
                continue
            prefix, middle, suffix = marks[0] + whole[start:one], marks[2] + whole[one:two], marks[1] + whole[two:end]
            spm = order % 100 < suffix_first
            forms.append("spm" if spm else "psm")
            outputs.append(suffix + prefix + middle if spm else prefix + suffix + middle)
        plain = np.array([f == "plain" for f in forms], bool)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(chars, pa.int64()), pa.array(forms, pa.string()),
             pa.array(cuts[:, 0], pa.int64(), mask=plain), pa.array(cuts[:, 1] - cuts[:, 0], pa.int64(), mask=plain),
             pa.array(outputs, pa.string())], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        rearrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of :func:`fill_in_middle`."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def parts(mark: str) -> tuple[Column, Column]:
        return F.substring_index(F.substr(head, F.lit(len(PREFIX) + 1)), mark, 1), F.substring_index(head, mark, -1)

    prefix, suffix = parts(SUFFIX)
    late_suffix, late_prefix = parts(PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(output))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was rearranged, with digests of the output and of the text restored from it."""
    found = fill_in_middle(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
