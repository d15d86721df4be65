"""SentencePiece ids of texts, for byte-pair models with byte fallback.

The distinct words of a batch are joined into one text, whose suffixes are sorted.  Each
piece of the vocabulary then finds its occurrences by binary search, since they are
neighbours in that order.  Put in order of position, the occurrences are the edges of a
graph over the text; relaxing it replaces, word by word, the best-scored edge that spans
exactly two current pieces, until none is left.
"""

from __future__ import annotations

import heapq
import os
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tributary.llm.segments import hash_spans, row_chunks, text_bytes
from tributary.llm.tables import read_table

SPACE = "▁"  # stands for a space in pieces
BATCH_BYTES = 4_000_000
STRETCH = 500_000  # characters whose suffixes are sorted at once
LONG_WORD = 200  # characters from which a word is relaxed by itself
NONE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Pieces numbered from 1 by their packed characters, with ids and ranks (equal scores share a rank)."""
    alphabet: np.ndarray   # number of each code point that occurs in pieces, else 0
    packed: np.ndarray     # characters of each piece as big-endian pairs of bytes
    lengths: np.ndarray
    ids: np.ndarray        # by number; number 0 stands for no piece
    ranks: np.ndarray
    longest: int
    byte_ids: np.ndarray
    texts: tuple[bytes, ...]


@lru_cache(maxsize=2)
def load_vocabulary(model_file: str) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.get_piece_size())
    normal = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    names = [model.id_to_piece(i).replace(SPACE, " ") for i in normal]
    alphabet = np.zeros(0x110000, np.uint16)
    letters = sorted({ord(c) for n in names for c in n})
    alphabet[letters] = np.arange(1, len(letters) + 1)
    longest = (max(map(len, names)) // 4 + 1) * 4  # one more than the longest piece, in whole eight bytes
    packed = np.zeros((len(names), longest), ">u2")
    for row, name in enumerate(names):
        packed[row, :len(name)] = alphabet[[ord(c) for c in name]]
    scores = np.array([model.get_score(i) for i in normal])
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    texts = [b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
    for b, i in enumerate(byte_ids.tolist()):
        texts[i] = bytes([b])
    packed = packed.view(f"S{2 * longest}").ravel()
    order = np.argsort(packed)
    lengths = np.array([len(n) for n in names])
    ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
    ids = np.concatenate([[-1], np.array(normal)[order]]).astype(np.int32)
    return Vocabulary(alphabet, packed[order], lengths[order], ids, np.concatenate([[NONE], ranks[order]]).astype(np.int32),
                      longest, byte_ids, tuple(texts))


def find_edges(letters: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Number of the piece that starts at each position with each length (row, length - 1).

    Suffixes are sorted by stretches of the text, and reach as far beyond a stretch as the
    longest piece does, so memory for sorting stays the same however long a word is.
    """
    longest = vocabulary.longest
    padded = np.concatenate([letters, np.zeros(longest, np.uint16)])
    after = vocabulary.packed.view(">u2").reshape(-1, longest).copy()
    after[np.arange(longest) >= vocabulary.lengths[:, None]] = 0xFFFF
    after = after.view(f"S{2 * longest}").ravel()
    edges = np.zeros((len(letters), longest), np.min_scalar_type(len(vocabulary.packed)))
    filled = np.flatnonzero(letters)
    for at in (filled[i:i + STRETCH] for i in range(0, len(filled), STRETCH)):
        keys = np.empty((len(at), longest), ">u2")
        for i in range(longest):
            keys[:, i] = padded[at + i]
        # a suffix ends where its word does
        keys *= np.logical_and.accumulate(keys > 0, axis=1)
        order = np.lexsort(keys.view(">u8").astype(np.uint64).T[::-1])
        suffixes = np.ascontiguousarray(keys[order]).view(f"S{2 * longest}").ravel()
        first = np.searchsorted(suffixes, vocabulary.packed)
        count = np.searchsorted(suffixes, after) - first
        piece = np.repeat(np.arange(len(count)), count)
        inner = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        edges[at[order[first[piece] + inner]], vocabulary.lengths[piece] - 1] = piece + 1
    return edges


def _rank(edges: np.ndarray, ranks: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    fits = length <= edges.shape[1]
    return np.where(fits, ranks[edges[start, np.minimum(length, edges.shape[1]) - 1]], NONE)


def relax(edges: np.ndarray, ranks: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Length of the piece that starts at each position, 0 inside a piece; words are given by start and length."""
    size = np.zeros(len(edges), np.int32)
    for start, length in zip(starts[lengths > LONG_WORD].tolist(), lengths[lengths > LONG_WORD].tolist()):
        size[start:start + length] = _relax_long(edges[start:start + length], ranks)
    starts, lengths = starts[lengths <= LONG_WORD], lengths[lengths <= LONG_WORD]
    word = np.repeat(np.arange(len(starts)), lengths)
    begin = np.arange(len(word)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    long = np.ones(len(word), np.int64)
    pair = np.full(len(word), NONE, np.int32)
    if len(word) > 1:
        pair[:-1] = np.where(word[1:] == word[:-1], _rank(edges, ranks, begin[:-1], long[:-1] + long[1:]), NONE)
    while len(word):
        heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        counts = np.diff(np.append(heads, len(word)))
        best = np.minimum.reduceat(pair, heads)
        done = np.repeat(best == NONE, counts)
        size[begin[done]] = long[done]
        hit = np.flatnonzero((pair == np.repeat(best, counts)) & ~done)
        if not len(hit):
            break
        hit = hit[np.concatenate([[True], word[hit[1:]] != word[hit[:-1]]])]  # the leftmost of each word
        long[hit] += long[hit + 1]
        stay = ~done
        stay[hit + 1] = False
        merged = np.zeros(len(word), bool)
        merged[hit] = True
        word, begin, long, pair, merged = (x[stay] for x in (word, begin, long, pair, merged))
        merged[:-1] |= merged[1:]  # the pair before a merged one changes too
        changed = np.flatnonzero(merged)
        after = np.minimum(changed + 1, len(word) - 1)
        joined = (after > changed) & (word[after] == word[changed])
        pair[changed] = np.where(joined, _rank(edges, ranks, begin[changed], long[changed] + long[after]), NONE)
    return size


def _relax_long(edges: np.ndarray, ranks: np.ndarray) -> array:
    """The same for one word, with its edges in a queue instead of a pass over the word for each.

    An edge waits as one number made of rank, position and length, so the least is the next.
    """
    end, longest = edges.shape
    own = array("i", [1]) * end
    before = array("i", range(-1, end - 1))
    pairs = ranks[edges[:-1, 1]].astype(np.int64)
    at = np.flatnonzero(pairs != NONE)
    queue = np.sort(pairs[at] << 44 | at << 12 | 2).tolist()

    def offer(at: int) -> None:
        after = at + own[at]
        if after < end and (span := own[at] + own[after]) <= longest and (piece := edges[at, span - 1]):
            heapq.heappush(queue, int(ranks[piece]) << 44 | at << 12 | span)

    while queue:
        edge = heapq.heappop(queue)
        at, span = edge >> 12 & 0xFFFFFFFF, edge & 0xFFF
        after = at + own[at]
        if not own[at] or after >= end or own[at] + own[after] != span:
            continue
        own[at], own[after] = span, 0
        if at + span < end:
            before[at + span] = at
        offer(at)
        if at:
            offer(before[at])
    return own


def encode_texts(texts: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's ids begin."""
    raw, offsets = text_bytes(pa.array([b" " + t.replace(SPACE.encode(), b" ") if t else b"" for t in texts], pa.binary()))
    if not len(raw):
        return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    opens = raw == 0x20
    opens[1:] &= raw[:-1] != 0x20
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(raw))
    _, first, place = np.unique(hash_spans(raw, starts, ends), return_index=True, return_inverse=True)

    words = [raw[a:b].tobytes() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    points = np.frombuffer("\0".join(w.decode() for w in words).encode("utf-32-le") + bytes(4), "<u4")
    joined = np.frombuffer(b"".join(words), np.uint8)
    inside = np.concatenate([[0], np.cumsum((joined & 0xC0) != 0x80)])
    cuts = np.cumsum([0, *map(len, words)])
    lengths = np.diff(inside[cuts])
    begins = np.cumsum(lengths + 1) - lengths - 1
    edges = find_edges(vocabulary.alphabet[points], vocabulary)
    size = relax(edges, vocabulary.ranks, begins, lengths)

    at = np.flatnonzero(size)
    found = vocabulary.ids[edges[at, size[at] - 1]]
    lone = np.flatnonzero(found < 0)  # characters without a piece, written as their bytes
    count = np.ones(len(at), np.int64)
    count[lone] = 1 + (points[at[lone]] > 0x7F) + (points[at[lone]] > 0x7FF) + (points[at[lone]] > 0xFFFF)
    slot = np.cumsum(count) - count
    out = np.repeat(found, count)
    if len(lone):
        spelled = np.frombuffer(points[at[lone]].tobytes().decode("utf-32-le").encode(), np.uint8)
        out[out < 0] = vocabulary.byte_ids[spelled]
    bounds = np.append(slot, len(out))[np.searchsorted(at, np.append(begins, len(size)))]
    counts = np.diff(bounds)[place]
    taken = np.arange(int(counts.sum())) + np.repeat(bounds[place] - (np.cumsum(counts) - counts), counts)
    return out[taken], np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]


def decode_ids(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of a list of ids, without the space that encoding puts before it."""
    data = b"".join([vocabulary.texts[i] for i in ids])
    return data[data[:1] == b" ":].decode(errors="replace")


def encode_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, n_pieces, piece_ids and restored: whether decoding gives the text back.

    A null text is empty and has no ids.  Texts that hold U+2581 itself come back with a
    space in its place.  Repeated rows each give a row.  ``model_file`` defaults to
    piece_bpe_32k.model in the folder of environment variable TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def encode(batches):
        vocabulary = load_vocabulary(model_file)
        for batch in batches:
            _, offsets = text_bytes(batch["text"])
            for first, last in row_chunks(offsets, BATCH_BYTES):
                texts = batch["text"].slice(first, last - first).cast(pa.binary()).fill_null(b"").to_pylist()
                ids, cuts = encode_texts(texts, vocabulary)
                restored = [decode_ids(ids[a:b].tolist(), vocabulary).encode() == t for t, a, b in zip(texts, cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(np.diff(cuts), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32())), pa.array(restored)],
                    ["doc_id", "n_pieces", "piece_ids", "restored"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_pieces long, piece_ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and text of encoded documents; null ids give a null text."""
    def decode(batches):
        vocabulary = load_vocabulary(model_file)
        for batch in batches:
            texts = [None if ids is None else decode_ids(ids, vocabulary) for ids in batch["piece_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, f"doc_id {kind}, text string")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents, checked by decoding them."""
    return encode_documents(read_table(spark, folder, "documents"))
