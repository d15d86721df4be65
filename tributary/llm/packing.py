"""Pack documents into fixed-length token sequences with a steady mixture of sources.

Each source is a queue of tokens.  Deficit round-robin gives every source a quantum of tokens per
window in proportion to its share, and the fraction of a token that it could not send is carried
on.  So the token at place ``t`` of its queue is sent in the window ``t / quantum``: this
needs only running totals, and all partitions are scheduled at once, with deficits carried
across them.  Documents are cut where a quantum ends.  The windows form one stream, which
is cut into sequences.

With up to ``SOURCES`` queues, each task works out from their lengths and quanta alone where
its documents go, and no document is shuffled.  More queues are put in order by Spark.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.tables import keep, read_table

LENGTH = 1024
END_OF_DOCUMENT = 0
SOURCES = 1_000  # queues that every task may know
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ranks_file() -> str:
    """The vocabulary used unless another is given."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The vocabulary of a ``.tiktoken`` file, with the special tokens that the ``.json`` beside it adds."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(vocabulary.removesuffix(".tiktoken") + ".json", encoding="utf-8") as described:
        special = {t["content"]: t["id"] for t in json.load(described)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, special_tokens=special,
                             mergeable_ranks={t: r for t, r in ranks.items() if r not in special.values()})


def tokenize(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of each document and its place in its source's queue.

    ``row`` numbers the rows; ``part`` is the partition that read the row and ``ahead``
    the tokens of the same source before it in that partition.  Ids are little-endian,
    two bytes each if the vocabulary allows it.
    """
    def encode(batches):
        encoding = load_encoding(vocabulary)
        kind = np.dtype("<u2" if encoding.n_vocab <= 2**16 else "<u4")
        part, row, sent = TaskContext.get().partitionId(), 0, {}
        for batch in batches:
            for first in range(0, len(batch), 500):
                some = batch.slice(first, 500)
                sources, ids, ahead, sizes = some["source"].to_pylist(), [], [], []
                for text, source in zip(some["text"].to_pylist(), sources):
                    found = encoding.encode_to_numpy(text or "", allowed_special="all")
                    ids.append(np.append(found, END_OF_DOCUMENT).astype(kind).tobytes())
                    sizes.append(len(found) + 1)
                    ahead.append(sent.get(source, 0))
                    sent[source] = ahead[-1] + len(found) + 1
                rows = np.arange(row, row + len(some)) + (part << 33)
                row += len(some)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), pa.array([part] * len(some), pa.int32()), some["doc_id"].cast(pa.int64()),
                     some["source"], pa.array(sizes, pa.int64()), pa.array(ahead, pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([kind.itemsize] * len(some), pa.int32())],
                    ["row", "part", "doc_id", "source", "doc_tokens", "ahead", "ids", "width"])

    columns = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                               "text")
    return columns.mapInArrow(encode, "row long, part int, doc_id long, source string, doc_tokens long, ahead long, "
                                      "ids binary, width int")


@dataclass(frozen=True)
class Queues:
    """All sources' queues: their names, tokens, tokens sent per window, and the windows in which they start."""
    names: dict[str, int]
    tokens: np.ndarray
    quantum: np.ndarray
    opens: np.ndarray

    def chunks(self, sources: list[str], first: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, size and place of the stretches of documents that begin at ``first`` in their queues."""
        queue = np.array([self.names[s] for s in sources])
        quantum, last = self.quantum[queue], first + tokens
        low = np.maximum(first // quantum - 1, 0).astype(np.int64)
        count = (last // quantum).astype(np.int64) + 2 - low
        row = np.repeat(np.arange(len(queue)), count)
        window = np.arange(len(row)) - np.repeat(np.cumsum(count) - count - low, count)
        opens = np.ceil(window * quantum[row]).astype(np.int64)
        start = np.maximum(first[row], opens)
        size = np.minimum(last[row], np.ceil((window + 1) * quantum[row]).astype(np.int64)) - start
        row, window, opens, start, size = (x[size > 0] for x in (row, window, opens, start, size))
        place = self._before(queue[row], window + self.opens[queue[row]]) + start - opens
        return row, size, place

    def _before(self, queue: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """Tokens that all queues send before ``queue`` has its turn."""
        found, step = np.empty(len(turn), np.int64), max(1, 2_000_000 // len(self.tokens))
        for first in range(0, len(turn), step):
            turns, at = np.unique(turn[first:first + step], return_inverse=True)
            sent, after = (np.clip(np.ceil((turns[:, None] + k - self.opens) * self.quantum), 0, self.tokens).astype(np.int64)
                           for k in (0, 1))
            ahead = np.cumsum(after - sent, axis=1) - (after - sent) + sent.sum(1)[:, None]
            found[first:first + step] = ahead[at, queue[first:first + step]]
        return found


def queue_parts(queued: DataFrame, mixture: dict[str, float] | None, length: int) -> DataFrame:
    """For each source and partition: the source's tokens in earlier partitions and in all, its quantum and first window."""
    parts = queued.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.partitionBy("source").orderBy("part")
    parts = parts.select("source", "part", (F.sum("tokens").over(before) - F.col("tokens")).alias("carried"),
                         F.sum("tokens").over(Window.partitionBy("source")).alias("in_source"))
    total = queued.agg(F.sum("doc_tokens")).first()[0] or 0
    if mixture is None:
        share = F.col("in_source") / F.lit(float(max(total, 1)))
    else:
        given = F.create_map(*(F.lit(x) for pair in mixture.items() for x in pair))
        share = F.coalesce(F.try_element_at(given, F.col("source")), F.lit(0.0))
    late = F.lit(total * 1000 // length + 1).cast("long")
    return parts.select("source", "part", "carried", "in_source",
                        F.when(share > 0, share * length).otherwise(float(length)).alias("quantum"),
                        F.when(share > 0, F.lit(0).cast("long")).otherwise(late).alias("opens"))


def schedule(queued: DataFrame, parts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row`` and ``chunks``: (start, size, place) of each stretch of a document, with its place in the packed stream."""
    queues = queued.select("row", "part", "source", "doc_tokens", "ahead").join(parts, ["source", "part"]).withColumn(
        "first", F.col("carried") + F.col("ahead"))
    # window w of a source holds its tokens from ceil(w * quantum) on, up to those of window w + 1
    last = F.col("first") + F.col("doc_tokens")
    windows = F.sequence(F.floor(F.col("first") / F.col("quantum")) - 1, F.floor(last / F.col("quantum")) + 1)
    window = lambda w: F.ceil(w * F.col("quantum"))
    start, end = F.greatest("first", window(F.col("w"))), F.least(last, window(F.col("w") + 1))
    chunks = queues.withColumn("w", F.explode(windows)).where(start < end).select(
        "row", "source", (start - F.col("first")).alias("start"), (end - start).alias("size"), (F.col("w") + F.col("opens")).alias("turn"))

    # running total over the windows: totals of equal groups of windows first, then inside each
    spark = queued.sparkSession
    groups = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = parts.agg(F.sum(F.when(F.col("carried") == 0, F.col("in_source")))).first()[0] or 0
    wide = max(1, -(-total // (length * groups)))
    chunks = chunks.withColumn("group", F.floor(F.col("turn") / wide))
    sums = chunks.groupBy("group").agg(F.sum("size").alias("tokens"))
    starts = sums.select("group", (F.sum("tokens").over(Window.orderBy("group")) - F.col("tokens")).alias("begin"))
    inside = Window.partitionBy("group").orderBy("turn", "source", "row", "start").rowsBetween(Window.unboundedPreceding, 0)
    placed = chunks.withColumn("upto", F.sum("size").over(inside)).join(starts, "group")
    return placed.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", "size", (F.col("begin") + F.col("upto") - F.col("size")).alias("place")))).alias("chunks"))


def cut_pieces(placed: DataFrame, queues: Queues | None, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """The pieces of each document, cut also where a sequence of ``length`` tokens is full.

    Places come from ``queues``, or from the column ``chunks`` where that is None.
    ``with_ids`` adds the ids of each piece, for writing the sequences themselves.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]

    def cut(batches):
        for batch in batches:
            for first in range(0, len(batch), 500):
                some = batch.slice(first, 500)
                if queues:
                    row, size, place = queues.chunks(
                        some["source"].to_pylist(), some["first"].to_numpy(), some["doc_tokens"].to_numpy())
                else:
                    size, place = (some["chunks"].flatten().field(c).to_numpy() for c in ("size", "place"))
                    row = np.repeat(np.arange(len(some)), pc.list_value_length(some["chunks"]).to_numpy())
                # stretches that follow each other also in the stream are one
                opens = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (place[1:] != place[:-1] + size[:-1])))
                row, place, size = row[opens], place[opens], np.add.reduceat(size, opens)
                held = (place + size - 1) // length - place // length + 1
                piece = np.repeat(np.arange(len(row)), held)
                sequence = np.arange(len(piece)) - np.repeat(np.cumsum(held) - held - place // length, held)
                begin = np.maximum(place[piece], sequence * length)
                size = np.minimum((place + size)[piece], (sequence + 1) * length) - begin
                # pieces lie in the order of their documents' ids
                row, cuts = row[piece], np.append(0, np.cumsum(size))
                tokens = some["doc_tokens"].to_numpy()
                start = cuts[:-1] - (np.cumsum(tokens) - tokens)[row]
                ids = np.frombuffer(b"".join(some["ids"].to_pylist()), f"<u{some['width'][0].as_py()}").astype("<u4")
                view, ends = memoryview(ids.tobytes()), (4 * cuts).tolist()
                sums = [zlib.crc32(view[a:b]) for a, b in zip(ends, ends[1:])]
                columns = [some["doc_id"].take(pa.array(row)), *map(pa.array, (start, size, sums, tokens[row], sequence, begin - sequence * length))]
                if with_ids:
                    columns.append(pa.LargeListArray.from_arrays(cuts, pa.array(ids.astype(np.int64))).cast(pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    needed = ["source", "first"] if queues else ["chunks"]
    return placed.select("doc_id", "doc_tokens", "ids", "width", *needed).mapInArrow(cut, schema + ", ids array<long>" * with_ids)


def pack_documents(documents: DataFrame, vocabulary: str | None = None, length: int = LENGTH,
                   mixture: dict[str, float] | None = None, with_ids: bool = False) -> DataFrame:
    """Pack all documents; each token lies in exactly one piece, and only the last sequence is short.

    ``mixture`` gives the sources' target shares; without it they are the shares of the
    corpus, which all queues then keep up to their ends.  A source missing from
    ``mixture`` follows when the named ones are used up.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  A null text is
    empty and gives only the end-of-document id; a null source is a source of its own.
    Repeated rows are packed each.  An empty table gives no rows.  ``vocabulary``
    defaults to byte_bpe_50k.tiktoken in the folder of environment variable TOKENIZER_DIR;
    the .json file of the same name lies beside it.
    """
    queued = keep(tokenize(documents, vocabulary or ranks_file()), "tokens")
    parts = keep(queue_parts(queued, mixture, length), "queues")  # a small table, which Spark sends to all tasks
    known = parts.select("source", "in_source", "quantum", "opens").distinct().limit(SOURCES + 1).toPandas()
    if len(known) > SOURCES:
        return cut_pieces(queued.join(schedule(queued, parts, length), "row"), None, length, with_ids)
    known = known.sort_values("source", key=lambda names: names.str.encode("utf-8"))
    queues = Queues({s: i for i, s in enumerate(known["source"])}, *(known[c].to_numpy() for c in ("in_source", "quantum", "opens")))
    placed = queued.join(parts.select("source", "part", "carried"), ["source", "part"])
    return cut_pieces(placed.withColumn("first", F.col("carried") + F.col("ahead")), queues, length, with_ids)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, every source spread evenly over them."""
    return pack_documents(read_table(spark, folder, "documents"))
