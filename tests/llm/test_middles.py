"""Made-up texts are cut where their characters say, and restored exactly."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tributary.llm.middles import MOST_OFF, RankIndex, fill_in_middle, restored_text


def test_texts_are_cut_by_characters_and_restored(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab é漢😀<>PSM") for _ in range(rng.choice([1, 2, 30, 900]))) for _ in range(300)]
    texts += ["a" * 40_000 + "漢" * 40_000 + "é" * 20_000, None, "", "a<S>b", "<P", "x<"]
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)] + [(None, "no id", "own", "own"), (3, texts[3], "own", "own")]
    found = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string, form string"))
    found = found.withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for row in found:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        one, two, keep, order = np.frombuffer(hashlib.sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).digest()[:16], ">u4").tolist()
        a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        assert row.back == text and row.n == len(text)
        if not text or keep % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
            assert (row.form, row.prefix_chars, row.middle_chars, row.output) == ("plain", None, None, text)
        elif order % 100 < 20:
            assert (row.form, row.output) == ("spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            assert (row.form, row.output) == ("psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")


def test_index_is_exact_with_few_segments():
    rng = np.random.default_rng(4)
    places = np.cumsum(np.concatenate([np.ones(50_000, np.int64), np.full(50_000, 3), rng.integers(1, 5, 50_000)]))
    index = RankIndex(places, np.array([0, 70_000]))
    assert (index[np.arange(len(places))] == places).all()
    assert len(index.first) < 500 and np.abs(index.off.astype(int)).max() <= MOST_OFF


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
