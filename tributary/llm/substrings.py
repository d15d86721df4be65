"""Remove passages that already occur in an earlier document.

A passage is found by its windows of 13 words.  Neighbouring windows mostly share their
minimiser, here the longest of their words, so they travel together: one packed string
to the bucket of that word, where sorting brings equal windows next to each other.  The
windows of very common minimisers travel one by one instead, each to the bucket of its
own hash.  Of a window that recurs in the text gathered by a task only the smallest id
leaves, since the others are known to repeat it, so a notice on a third of all pages does
not fill a bucket.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.segments import find_words, hash_spans, hash_windows, mix, row_chunks, text_bytes
from tributary.llm.tables import boxed, keep, read_table, unboxed

WINDOW = 13
BUCKET_RUNS = 10_000      # packed strings a bucket holds on average
MOST_CELLS = 2**26        # counters for minimisers; those in use take 8 MB in each task
SHIPPED_BYTES = 16_000_000  # text gathered before its packed strings leave for their buckets
NO_ID = 2**63 - 1         # stands for a null id, which counts as the largest

_HEADER = np.dtype([("id", "<i8"), ("mark", "<i8"), ("start", "<i4"), ("size", "<i4")])
_SPANS = pa.schema({"id": pa.int64(), "mark": pa.int64(), "start": pa.int32(), "count": pa.int32()})


def minimisers(words: np.ndarray, lengths: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """The minimiser of every window: the hash of its longest word, the least hash among equals."""
    best = ((np.uint64(255) - np.minimum(lengths, 255).astype(np.uint64)) << np.uint64(56)) | (words >> np.uint64(8))
    step = 1
    while 2 * step <= width:
        best = np.minimum(best[:-step], best[step:])
        step *= 2
    rest = width - step
    return best[:len(best) - rest] if not rest else np.minimum(best[:-rest], best[rest:])


def runs(raw: np.ndarray, offsets: np.ndarray, width: int):
    """The longest runs of windows with one minimiser in each text.

    Returns minimiser, row, first word in the row, number of windows and first word in all
    of each run, then hash, first and last byte of each word.
    """
    starts, ends, before = find_words(raw, offsets)
    count = len(starts) - width + 1
    if count <= 0:
        return None
    words = hash_spans(raw, starts, ends)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    whole = rows[:count] == rows[width - 1:]
    least = minimisers(words, ends - starts, width)
    first = whole.copy()
    first[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (rows[1:count] != rows[:count - 1])
    last = whole.copy()
    last[:-1] &= ~whole[1:] | first[1:]
    a, b = np.flatnonzero(first), np.flatnonzero(last)
    return mix(least[a]), rows[a], a - before[rows[a]], b - a + 1, a, words, starts, ends


def repeats(ids: np.ndarray, hashes: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """Which windows also occur under a smaller id; ``checks`` is a second hash of each window."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if (checks[order[1:]] != checks[order[:-1]])[same].any():
        order = np.lexsort((checks, hashes))
        same = (hashes[order[1:]] == hashes[order[:-1]]) & (checks[order[1:]] == checks[order[:-1]])
    opens = np.flatnonzero(np.concatenate([[True], ~same]))
    least = np.minimum.reduceat(ids[order], opens)
    found = np.empty(len(ids), bool)
    found[order] = ids[order] > np.repeat(least, np.diff(np.append(opens, len(ids))))
    return found


def _second(words: np.ndarray, width: int) -> np.ndarray:
    return hash_windows(mix(words ^ np.uint64(0xA5A5A5A5)), width)


def _marked(documents: DataFrame) -> DataFrame:
    """id and mark tell rows apart when joining: rows equal in both hold the same text.

    Few rows share an id, so a short mark does for them; any number may lack one.
    """
    mark = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.hash("text"))
    return documents.withColumns({"id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "mark": mark})


def repeated_windows(documents: DataFrame, width: int = WINDOW) -> DataFrame:
    """id, mark, start and count: runs of windows that also start in a document with a smaller id."""
    texts = _marked(documents).select("id", "mark", "text")
    cells = min(MOST_CELLS, 1 << max(16, math.ceil(math.log2(max(documents.count(), 1) / 16))))

    def count_cells(batches):
        for batch in batches:
            raw, offsets = text_bytes(batch["text"])
            for first, last in row_chunks(offsets):
                bounds = offsets[first:last + 1]
                found = runs(raw[bounds[0]:bounds[-1]], bounds - bounds[0], width)
                if found:
                    held, count = np.unique((found[0] % np.uint64(cells)).astype(np.int64), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(count)], ["cell", "runs"])

    counted = texts.select("text").mapInArrow(count_cells, "cell long, runs long").groupBy("cell").agg(F.sum("runs").alias("runs"))
    counted = keep(counted, "minimiser-counts")
    total = counted.agg(F.sum("runs")).first()[0] or 0
    buckets = max(1, total // BUCKET_RUNS)
    limit = max(2 * BUCKET_RUNS, 8 * total // cells)
    common = np.zeros(cells, bool)
    common[counted.where(F.col("runs") > limit).select("cell").toArrow()["cell"].to_numpy()] = True  # under cells / 8
    common = np.packbits(common, bitorder="little")

    def ship(batches):
        waiting, size = [], 0
        for batch in batches:
            raw, offsets = text_bytes(batch["text"])
            ids, marks = batch["id"].to_numpy(), batch["mark"].to_numpy()
            for first, last in row_chunks(offsets):
                bounds = offsets[first:last + 1]
                part = raw[bounds[0]:bounds[-1]]
                found = runs(part, bounds - bounds[0], width)
                if not found:
                    continue
                least, rows, start, count, place, words, starts, ends = found
                cell = (least % np.uint64(cells)).astype(np.int64)
                alone = (common[cell >> 3] >> (cell & 7) & 1).astype(bool)
                if alone.any():  # runs of common minimisers become runs of one window
                    parts = np.where(alone, count, 1)
                    run = np.repeat(np.arange(len(parts)), parts)
                    step = np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts)
                    alone, rows, start, place = alone[run], rows[run], start[run] + step, place[run] + step
                    count = np.where(alone, 1, count[run])
                    least = np.where(alone, hash_windows(words, width)[place], least[run])
                header = np.zeros(len(rows), _HEADER)
                header["id"], header["mark"], header["start"] = ids[first + rows], marks[first + rows], start
                header["size"] = ends[place + count + width - 2] - starts[place]
                check = _second(words, width)[place[alone]] if alone.any() else np.empty(0, np.uint64)
                waiting.append((least, header, part, starts[place], alone, check))
                size += len(part)
                if size > SHIPPED_BYTES:
                    yield from _packed(waiting, buckets)
                    waiting, size = [], 0
        yield from _packed(waiting, buckets)

    shipped = texts.mapInArrow(ship, "bucket long, packed binary, id long, mark long, start int, count int")

    def sort_bucket(table: pa.Table) -> pa.Table:
        known = table.filter(pc.is_null(table["packed"]))
        known = pa.Table.from_arrays([known[c] for c in _SPANS.names], schema=_SPANS)
        packed = table["packed"].drop_null().to_pylist()
        if not packed:
            return known
        headers, texts = zip(*map(_unpack, packed))
        header = np.concatenate(headers)
        raw = np.frombuffer(b"".join(texts), np.uint8)
        starts, ends, before = find_words(raw, np.concatenate([[0], np.cumsum(header["size"], dtype=np.int64)]))
        words = hash_spans(raw, starts, ends)
        rows = np.repeat(np.arange(len(header)), np.diff(before))
        at = np.flatnonzero(rows[:len(rows) - width + 1] == rows[width - 1:])
        again = repeats(header["id"][rows[at]], hash_windows(words, width)[at], _second(words, width)[at])
        at = at[again]
        own = header[rows[at]]
        return pa.concat_tables([known, pa.Table.from_batches([_spans(own, own["start"] + at - before[rows[at]])])])

    return shipped.groupBy("bucket").applyInArrow(sort_bucket, "id long, mark long, start int, count int")


def _spans(windows: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Windows, given by headers and first words, with successive ones of a text as one row."""
    opens = np.ones(len(start), bool)
    opens[1:] = (windows[["id", "mark"]][1:] != windows[["id", "mark"]][:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(opens)
    columns = windows["id"][first], windows["mark"][first], start[first], np.diff(np.append(first, len(start)))
    return pa.RecordBatch.from_arrays([pa.array(c.astype(k.to_pandas_dtype())) for c, k in zip(columns, _SPANS.types)], schema=_SPANS)


def _rows(bucket, packed=None, spans: pa.RecordBatch | None = None) -> pa.RecordBatch:
    """Rows for the buckets: packed strings, or spans already known to repeat."""
    size = len(bucket)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket, pa.int64()), pa.nulls(size, pa.binary()) if packed is None else pa.array(packed, pa.binary()),
         *(spans.columns if spans else [pa.nulls(size, k) for k in _SPANS.types])], ["bucket", "packed", *_SPANS.names])


def _packed(waiting: list, buckets: int):
    """One compressed row for each bucket that the waiting runs go to, and what repeats among single windows."""
    if not waiting:
        return
    least = np.concatenate([w[0] for w in waiting])
    bucket = ((least >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
    header = np.concatenate([w[1] for w in waiting])
    raw = np.concatenate([w[2] for w in waiting])
    base = np.cumsum([0, *(len(w[2]) for w in waiting)])[:-1]
    a = np.concatenate([w[3] + s for w, s in zip(waiting, base)])
    alone = np.flatnonzero(np.concatenate([w[4] for w in waiting]))
    if len(alone):
        again = alone[repeats(header["id"][alone], least[alone], np.concatenate([w[5] for w in waiting]))]
        spans = _spans(header[again], header["start"][again])
        yield _rows(mix(spans["id"].to_numpy().view(np.uint64)) % np.uint64(buckets), spans=spans)
        bucket, header, a = (np.delete(x, again) for x in (bucket, header, a))
    order = np.argsort(bucket, kind="stable")
    bucket, header, a = bucket[order], header[order], a[order]
    opens = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else []
    view, names, packed = raw.data, [], []
    for first, last in zip(opens, np.append(opens[1:], len(bucket))):
        text = b"".join([view[s:s + n] for s, n in zip(a[first:last].tolist(), header["size"][first:last].tolist())])
        body = np.int64(last - first).tobytes() + header[first:last].tobytes() + text
        names.append(int(bucket[first]))
        packed.append(np.int64(len(body)).tobytes() + pa.compress(body, codec="zstd", asbytes=True))
        if len(packed) == 500:
            yield _rows(names, packed)
            names, packed = [], []
    if packed:
        yield _rows(names, packed)


def _unpack(packed: bytes) -> tuple[np.ndarray, bytes]:
    body = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    count = int.from_bytes(body[:8], "little")
    cut = 8 + count * _HEADER.itemsize
    return np.frombuffer(body[8:cut], _HEADER), body[cut:]


def remove_repeats(documents: DataFrame, columns: list[str], width: int = WINDOW) -> DataFrame:
    """``columns`` of every document with n_words, n_removed and kept_text.

    Each word covered by a repeated window goes; kept words are joined by one space.
    Words are runs without ASCII white space, and a null text has none.  A null id counts
    as larger than any other.  Rows with the same id do not remove each other's words.
    """
    spans = repeated_windows(documents, width).groupBy("id", "mark").agg(
        F.collect_list(F.struct("start", "count")).alias("spans"))  # at most one a word of the text
    joined = _marked(documents.select(*dict.fromkeys(["doc_id", "text", *columns])))
    joined = joined.join(spans, ["id", "mark"], "left")

    def cut(batches):
        for batch in batches:
            words_in, removed, kept = [], [], []
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for text, found in zip(texts, batch["spans"].to_pylist()):
                words = (text or b"").split()
                words_in.append(len(words))
                if found:
                    keeps = np.ones(len(words), bool)
                    for span in found:
                        keeps[span["start"]:span["start"] + span["count"] + width - 1] = False
                    words = list(compress(words, keeps.tolist()))
                removed.append(words_in[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(words_in, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], [*columns, "n_words", "n_removed", "kept_text"])

    schema = documents.select(*columns).withColumns(
        {"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "kept_text": F.lit("")}).schema
    return joined.select(*dict.fromkeys([*columns, "text", "spans"])).mapInArrow(cut, schema)


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated passages, and with ``n_chars`` to match where there is such a column.

    Texts that lose nothing stay as they are.  A text that only repeats others becomes empty.
    """
    cut = remove_repeats(boxed(documents), ["text", "others"])
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    new = {"text": text}
    if "n_chars" in documents.columns:
        own = cut["others"]["n_chars"]
        new["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length("kept_text")).otherwise(own).cast(documents.schema["n_chars"].dataType)
    return unboxed(cut, documents.columns, **new)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of the words it keeps."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(documents, ["doc_id"]).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
