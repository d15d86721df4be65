"""Main text of web pages, by what their site repeats.

The pages of one host share a style tree: elements with the same path of tags and classes
are one node.  A node whose texts recur on many of the host's pages carries little
information (its entropy over pages is high), so it is a menu, notice or advert, and its
branch is left out of every page.  Copies of a page under several addresses count as one page, or
their article would look like a menu.  Hosts with few pages lean on the tree of all hosts.
Elements whose tag or class says what they are, such as ``nav`` or ``class="ad"``, always go.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.segments import hash_spans, mix, text_bytes
from tributary.llm.tables import read_table

FEW_PAGES = 20            # a host of so many pages counts as much as all hosts together
SPREAD = 64               # parts that the pages of every host are dealt to
LEAST, LEAST_IN_ARTICLE = 0.6, 0.1  # importance from which a node's text is kept

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|template|noscript|iframe|object|svg|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.S | re.I)
_CLASS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
_SIDE_TAGS = frozenset("aside button dialog fieldset footer form header menu nav".split())
_SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header menu nav navbar navigation newsletter notice popup promo promotion related respond share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_SIDE_PARTS = _SIDE_WORDS | frozenset("bar bottom box container fixed floating global inner left main mobile page right site top wrapper".split())
_READERS = frozenset("comment comments disqus respond".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BODIES = frozenset("article main".split())


def _beside(names: list[str]) -> int:
    """0 unless a whole class name says that an element is beside the point; 2 if it holds readers' comments, else 1."""
    found = 0
    for name in names:
        parts = {p for p in re.split("[_-]+", name) if p}
        if parts <= _SIDE_PARTS and not parts.isdisjoint(_SIDE_WORDS):
            found = max(found, 1 + (not parts.isdisjoint(_READERS)))
    return found


def page_blocks(source: str) -> list[tuple[str, str]]:
    """(style path, text) of each block of a page that no tag or class marks as beside the point.

    A path ends in ``!`` if the block lies in an article or main element.  Classes say nothing about
    these, the body and what holds an article, unless that holds readers' comments.
    """
    found: list[tuple[str, str]] = []
    stack: list[tuple[str, str, int, bool]] = [("", "", 0, False)]  # tag, path, beside the point, in the article
    text: list[str] = []
    muted: list = []  # tag, how often it is open, and depth of the stack, of an inline element beside the point

    def close_block() -> None:
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            _, path, side, inside = stack[-1]
            if words and not side:
                found.append((path + "!" * inside, words))
            text.clear()

    at = 0
    for mark in _MARKUP.finditer(source):
        if mark.start() > at and not muted:
            text.append(source[at:mark.start()])
        at = mark.end()
        tag, closes = (mark[3] or "").lower(), bool(mark[2])
        if tag in ("br", "td", "th", "option"):
            text.append(" ")
        if tag == "button" and closes:
            tag = "div"
        names = "".join(f" {''.join(c)}" for c in _CLASS.findall(mark[4] or "")).lower().split() if not closes else []
        if tag not in _BLOCKS and tag != "button":
            if muted and tag == muted[0]:
                muted[1] += -1 if closes else 1
                if not muted[1]:
                    muted = []
            elif tag and not muted and tag not in _VOID and _beside(names):
                muted = [tag, 1, len(stack)]
            continue
        close_block()
        if closes:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in (tag, "button")), 0)
            if depth:
                del stack[depth:]
                if muted and depth < muted[2]:
                    muted = []
            continue
        while stack[-1][0] == "p" or tag == stack[-1][0] in ("li", "tr", "dd", "dt"):
            stack.pop()
        if tag in _VOID:
            continue
        _, path, side, inside = stack[-1]
        if tag in _BODIES and not inside and side == 1:
            side = 0  # a class of something around the article told of the page's layout
        if tag in _SIDE_TAGS and not (tag == "header" and inside) or muted:
            side = 3
        elif tag not in _BODIES and tag != "body":
            side = max(side, _beside(names))
        style = "".join("." + n for n in sorted({w for n in names for w in re.split("[_-]+", n) if w and not w.isdigit()}))
        stack.append((tag, f"{path}/{tag}{style}", side, inside or tag in _BODIES))
    if at < len(source) and not muted:
        text.append(source[at:])
    close_block()
    return found


def kept_blocks(importance: list[float], inside: bytes) -> list[bool]:
    """Which blocks of a page stay.  In an article a block that recurs stays too, unless one beside it also recurs.

    So a heading that every article of a site has is kept, and a notice of several lines is not.
    """
    weak = [i < (LEAST_IN_ARTICLE if within else LEAST) for i, within in zip(importance, inside)]
    return [not w or within and not any(weak[max(at - 1, 0):at] + weak[at + 1:at + 2])
            for at, (w, within) in enumerate(zip(weak, inside))]


def _hashes(texts: list[str]) -> np.ndarray:
    """64-bit hashes of texts that are not empty."""
    raw, offsets = text_bytes(pa.array(texts, pa.string()))
    return hash_spans(raw, offsets[:-1], offsets[1:]).view(np.int64)


def _parsed(batches):
    """(slice of rows, row of each block, style hash, blocks) of up to 200 pages at a time."""
    for batch in batches:
        for first in range(0, len(batch), 200):
            some = batch.slice(first, 200)
            pages = [page_blocks(p or "") for p in some["html"].to_pylist()]
            blocks = [b for page in pages for b in page]
            rows = np.repeat(np.arange(len(pages)), [len(p) for p in pages])
            yield some, rows, _hashes([p or "/" for p, _ in blocks]), blocks


def style_importance(pages: DataFrame) -> DataFrame:
    """host, style and importance, 1 for a node whose texts never recur to 0 for one that is always the same."""
    def features(batches):
        for some, rows, styles, blocks in _parsed(batches):
            texts = _hashes([t for _, t in blocks])
            table = np.unique(np.stack([rows, styles, texts], axis=1), axis=0) if len(rows) else np.empty((0, 3), np.int64)
            held, first = np.unique(table[:, 0], return_index=True)
            pairs = mix(mix(table[:, 1].view(np.uint64)) + table[:, 2].view(np.uint64))
            content = mix(np.add.reduceat(pairs, first)) if len(held) else pairs
            blocks = pa.StructArray.from_arrays([pa.array(table[:, 1]), pa.array(table[:, 2])], ["style", "text"])
            yield pa.RecordBatch.from_arrays(
                [some["host"].take(pa.array(held)), pa.array(content.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array([*first, len(table)], pa.int32()), blocks)], ["host", "content", "blocks"])

    once = (pages.select("host", "html").mapInArrow(features, "host string, content long, blocks array<struct<style:long,text:long>>")
            .groupBy("host", "content").agg(F.any_value("blocks").alias("blocks")))
    seen = once.select("host", F.inline("blocks")).groupBy("host", "style", "text").agg(F.count("*").alias("pages"))

    def importance(counted: DataFrame, *by: str) -> DataFrame:
        # entropy of a text found on k of n pages is log k / log n; averaged over all its finds
        found = counted.groupBy(*by).agg(F.sum("pages").alias("finds"), F.sum(F.col("pages") * F.log("pages")).alias("spread"))
        return found.select(*by, "finds", F.when(F.col("finds") < 2, 1.0).otherwise(
            1 - F.col("spread") / F.col("finds") / F.log("finds")).alias("own"))

    here = importance(seen, "host", "style")
    everywhere = importance(seen.groupBy("style", "text").agg(F.sum("pages").alias("pages")), "style")
    both = here.join(everywhere.select("style", F.col("own").alias("general")), "style")
    return both.select("host", "style", ((F.col("finds") * F.col("own") + FEW_PAGES * F.col("general"))
                                         / (F.col("finds") + FEW_PAGES)).alias("importance"))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; a null or empty page has an empty text.

    White space within a block becomes one space, and blocks are joined by a blank line.
    Repeated rows each give a row.  A null url belongs to a host of its own.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit("")).alias("host"), "html")
    weak = (style_importance(pages).where(F.col("importance") < LEAST).groupBy("host")
            .agg(F.collect_list(F.struct("style", "importance")).alias("weak")))  # at most the styles of one site

    def pack(batches):
        for some, rows, styles, blocks in _parsed(batches):
            cuts = np.searchsorted(rows, np.arange(len(some) + 1))
            packed = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                inside = bytes(p.endswith("!") for p, _ in blocks[a:b])
                body = int(b - a).to_bytes(4, "little") + styles[a:b].tobytes() + inside + "\n".join(t for _, t in blocks[a:b]).encode()
                packed.append(len(body).to_bytes(8, "little") + pa.compress(body, codec="zstd", asbytes=True))
            yield pa.RecordBatch.from_arrays([some["page_id"], some["url"], some["host"], pa.array(packed, pa.binary())],
                                             ["page_id", "url", "host", "packed"])

    kind = pages.schema["page_id"].dataType.simpleString()
    packed = pages.mapInArrow(pack, f"page_id {kind}, url string, host string, packed binary")

    def prune(batches):
        for batch in batches:
            texts = []
            for page, weak in zip(batch["packed"].to_pylist(), batch["weak"].to_pylist()):
                body = pa.decompress(page[8:], int.from_bytes(page[:8], "little"), codec="zstd", asbytes=True)
                count = int.from_bytes(body[:4], "little")
                styles = np.frombuffer(body[4:4 + 8 * count], np.int64).tolist()
                low = {w["style"]: w["importance"] for w in weak or ()}
                blocks = body[4 + 9 * count:].decode().split("\n")
                stay = kept_blocks([low.get(s, 1) for s in styles], body[4 + 8 * count:4 + 9 * count])
                texts.append("\n\n".join(t for t, held in zip(blocks, stay) if held))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    # a host may hold a third of all pages; its few weak styles go to each part of them
    packed = packed.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)))
    weak = weak.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    found = packed.join(weak, ["host", "part"], "left").select("page_id", "url", "packed", "weak")
    return found.mapInArrow(prune, f"page_id {kind}, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
