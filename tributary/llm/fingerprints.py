"""Document fingerprints that estimate likeness and containment, also of very unequal texts.

A fingerprint keeps every hash of a five-word shingle that lies below a fixed fraction
of the hash range.  The same shingle is kept in every document or in none, so
fingerprints can be merged by union and compared without the texts.  A text of at most
``WHOLE`` shingles keeps them all, so two short texts are compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.tables import read_table

SHINGLE = 5
FRACTION = 1 / 8
WHOLE = 256        # so that at least 32 hashes are expected of any longer text
LIMIT = int(-2**63 + 2**64 * FRACTION)
BLOCKS = 512       # ranges of documents put in order apart, at least
BLOCK_ROWS = 250_000


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column) -> Column:
    """struct(whole, hashes) of a text; words are runs without ASCII white space, null is empty."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def shingles(w: Column) -> Column:
        run = F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE),
                          lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE))))
        few = F.when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(F.array().cast("array<long>"))
        return F.when(F.size(w) >= SHINGLE, run).otherwise(few)

    def chosen(h: Column) -> Column:
        below = F.filter(h, lambda x: x < LIMIT)
        some = _bind(below, lambda b: F.when(F.size(b) > 0, b).otherwise(F.array(F.array_min(h))))
        return F.struct((F.size(h) <= WHOLE).alias("whole"),
                        F.sort_array(F.array_distinct(F.when(F.size(h) <= WHOLE, h).otherwise(some))).alias("hashes"))

    return _bind(_bind(words, shingles), chosen)


def as_text(made: Column) -> Column:
    """The fingerprint as a string: w (all shingles) or s (the fixed fraction), then ten hex digits a hash."""
    digits = F.transform(made["hashes"], lambda h: F.lpad(F.hex(F.shiftrightunsigned(h, 24)), 10, "0"))
    return F.concat(F.when(made["whole"], "w").otherwise("s"), F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1; two empty texts are alike."""
    def common(h: Column) -> Column:
        return F.when(a["whole"] & b["whole"], h).otherwise(F.filter(h, lambda x: x < LIMIT))
    both = F.size(F.array_intersect(common(a["hashes"]), common(b["hashes"])))
    either = F.size(F.array_union(common(a["hashes"]), common(b["hashes"])))
    return F.when(a == b, 1.0).when(either == 0, 0.0).otherwise(both / either)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of a's shingles that also occur in b; null when a has none to compare."""
    def kept(h: Column) -> Column:
        return F.when(a["whole"] & b["whole"], h).otherwise(F.filter(h, lambda x: x < LIMIT))
    return F.size(F.array_intersect(kept(a["hashes"]), kept(b["hashes"]))) / F.nullif(F.size(kept(a["hashes"])), F.lit(0))


def merged(parts: list[Column]) -> Column:
    """The fingerprint of several texts together, from their fingerprints alone."""
    below = [F.filter(p["hashes"], lambda x: x < LIMIT) for p in parts]
    return F.struct(F.lit(False).alias("whole"), F.sort_array(reduce(F.array_union, below)).alias("hashes"))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` of the row after it in descending ``key``; the first follows the last.

    Rows are dealt into ranges of the key, and each range gets a copy of the row that
    opens the one after it, so no task orders more than its range.  Null keys come last, in
    the order of a hash of ``columns``, so any number of them is spread over ranges too;
    rows with equal keys follow each other in the order of ``columns``.
    """
    blocks = max(BLOCKS, rows.count() // BLOCK_ROWS)
    below = F.xxhash64(*columns).cast("double") - float(2**65)  # less than any long
    ranked = rows.withColumn("_at", F.coalesce(F.col(key).cast("double"), below))
    cuts = ranked.approxQuantile("_at", [i / blocks for i in range(1, blocks)], 0.25 / blocks)
    if not cuts:
        return rows.withColumns({f"next_{c}": F.col(c) for c in columns})
    deal = Bucketizer(splits=[-float("inf"), *sorted(set(cuts)), float("inf")], inputCol="_at", outputCol="_block")
    dealt = deal.transform(ranked)
    heads = sorted(((r._block, r.top) for r in dealt.groupBy("_block").agg(F.max("_at").alias("top")).collect()),
                   reverse=True)  # at most ``blocks`` rows
    follows = [(top, heads[i - 1][0]) for i, (_, top) in enumerate(heads)]
    links = F.broadcast(rows.sparkSession.createDataFrame(follows, "_at double, _to double"))
    copies = (dealt.join(links, "_at").withColumn("_block", F.col("_to")).drop("_to")
              .withColumn("_copy", F.lit(True)))
    order = Window.partitionBy("_block").orderBy("_copy", F.desc_nulls_last(key), F.desc("_at"), *columns)
    both = dealt.withColumn("_copy", F.lit(False)).unionByName(copies)
    return (both.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where(~F.col("_copy")).drop("_at", "_block", "_copy"))


def document_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited text that ends like the next document.

    The edit replaces the last third of the characters by the opening of the document
    with the next smaller id.  Needs ``doc_id`` and ``text``; other columns are ignored,
    a null text is empty, repeated rows each give a row, and an empty table gives none.
    A lone document is its own next one.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts, "doc_id", ["text"])  # sketches are made afterwards, so that only texts are shuffled
    pairs = pairs.withColumns({"made": sketch(F.col("text")), "next_made": sketch(F.col("next_text"))})
    tail = F.floor(F.col("n_chars") / 3).cast("int")
    edited = pairs.withColumn("n_chars", F.char_length("text").cast("long")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - tail).cast("int")),
                           F.substring("next_text", F.lit(1), tail)))
    return edited.withColumn("remade", sketch(F.col("edited"))).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("made")).alias("fingerprint"), as_text(F.col("remade")).alias("edited_fingerprint"),
        likeness(F.col("made"), F.col("remade")).alias("near_edited"),
        likeness(F.col("made"), F.col("next_made")).alias("near_next"))


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited text and to the next document."""
    return document_fingerprints(read_table(spark, folder, "documents"))
