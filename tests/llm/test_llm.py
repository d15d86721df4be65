"""Small documents, vectors and pages, all made up for these tests, against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import (
    embeddings, fingerprints, near_copies, packing, pages, pieces, quality, sharding, substrings, toxicity,
)
from tributary.llm.components import connected_components

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, id string, mark int, start string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6))) for _ in range(n))


def some_texts():
    rng = random.Random(5)
    passage, base = words(rng, 40), words(rng, 200)
    texts = [words(rng, rng.choice([1, 3, 30, 120])) for _ in range(40)]
    texts += [f"{words(rng, 20)}\n{passage} {words(rng, 9)}" for _ in range(12)]
    near = base.split(" ")
    for i in range(40):
        texts.append(" ".join([*near[:i * 4], "new", *near[i * 4 + 1:]]))
    return texts + [None, "", " \n\t", base, base.upper(), "x " * 300, "y" * 5000, texts[0], texts[3]]


@pytest.fixture(scope="module")
def documents(spark):
    texts = some_texts()
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "own", 1, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="module")
def odd_documents(documents):
    """Also repeated rows and null ids."""
    return documents.union(documents.limit(5)).union(documents.limit(5).selectExpr("null", "text", *documents.columns[2:]))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.mark.parametrize("bucket", [10_000, 3])  # with 3, common windows are counted singly
def test_repeated_passages(documents, monkeypatch, bucket):
    monkeypatch.setattr(substrings, "BUCKET_RUNS", bucket)
    texts = [(t or "").encode().split() for t in some_texts()]
    first = {}
    for i, w in enumerate(texts):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    for row in substrings.remove_repeats(documents, ["doc_id"]).collect():
        w = texts[row.doc_id]
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < row.doc_id for j in range(k, k + 13)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept_text.encode() == b" ".join(x for j, x in enumerate(w) if j not in gone)


def test_near_copies_equal_brute_force(documents):
    sets = []
    for t in some_texts():
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", (t or "").replace("A", "a").lower()) if x]
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j in range(i):
                if group[i] != group[j] and a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: r for r in near_copies.near_copy_groups(documents).collect()}
    wrong = [i for i in found if found[i].component_id != group[i] and not (some_texts()[i] or "").isupper()]
    assert not wrong and all(found[i].n_shingles == len(s) for i, s in enumerate(sets))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


@pytest.mark.parametrize("large", [near_copies.LARGE, 100])  # with 100, large nodes branch on
def test_near_copies_beside_a_large_group(spark, monkeypatch, large):
    """Documents alike only one member of a large group belong to it."""
    monkeypatch.setattr(near_copies, "LARGE", large)
    rng = random.Random(8)
    base = words(rng, 104).split()
    tails = [words(rng, 14).split() for _ in range(600)]
    texts = [base + t for t in tails] + [base[26:] + t for t in tails[:40]]
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    alike = [[j for j in range(640) if j != i and len(sets[i] & sets[j]) >= 0.75 * len(sets[i] | sets[j])] for i in range(600, 640)]
    assert alike == [[i] for i in range(40)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in near_copies.near_copy_groups(rows).collect()} == {0}


def test_pairs_just_alike_are_found(spark):
    """The trees reach their target recall where copies share three quarters of their shingles."""
    rng = random.Random(10)
    texts = []
    for _ in range(1500):  # 36 shingles, of which 27 are in the copy's union of 36
        text = words(rng, 40).split()
        texts += [" ".join(text), " ".join(text[:31])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_copies.near_copy_groups(rows).where("component_id <> doc_id").count()
    assert found >= 0.997 * 1500


def test_different_texts_with_null_or_equal_ids_stay(spark):
    rng = random.Random(9)
    texts = [words(rng, 30) for _ in range(12)]
    rows = [(None if i < 6 else 7, t) for i, t in enumerate(texts)] + [(None, texts[0]), (9, texts[1]), (7, texts[7])]
    found = near_copies.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in found) == sorted(texts)
    assert {r.text: r.doc_id for r in found}[texts[1]] == 9


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (5, 5)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {99: 99, 100: 99}


def test_fingerprints(documents):
    rows = sorted(fingerprints.document_fingerprints(documents).collect(), key=lambda r: -r.doc_id)
    texts = [t or "" for t in some_texts()][::-1]
    for i, row in enumerate(rows):
        cut = len(texts[i]) // 3
        edited = texts[i][:len(texts[i]) - cut] + texts[(i + 1) % len(texts)][:cut]
        assert row.n_chars == len(texts[i]) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    by_text = {}
    for t, row in zip(texts, rows):
        assert by_text.setdefault(t, row.fingerprint) == row.fingerprint


def test_rows_without_a_key_also_follow_each_other(spark):
    rows = spark.createDataFrame([(i if i % 3 == 0 else None, f"t{i}") for i in range(900)], "doc_id long, text string")
    after = {r.text: r.next_text for r in fingerprints.with_next(rows, "doc_id", ["text"]).collect()}
    order = ["t897"]
    while (step := after[order[-1]]) != "t897":
        order.append(step)
    assert len(order) == 900 and order[:300] == [f"t{i}" for i in range(897, -1, -3)]


def test_estimates_are_near_the_exact_shares(spark):
    """Likeness and containment of short, long and very unequal texts, and of fingerprints merged from parts."""
    rng = random.Random(12)
    pairs = []
    for size in (20, 60, 200, 400, 1500, 6000):
        for share in (0.1, 0.5, 0.9):
            text = words(rng, size)
            pairs.append((text, " ".join([*text.split()[:int(size * share)], words(rng, size // 2)])))
        pairs.append((text, f"{text} {words(rng, 5 * size)}"))
    column = {c: fingerprints.sketch(F.col(c)) for c in "abc"}
    rows = spark.createDataFrame([(a, b, words(rng, 3000)) for a, b in pairs], "a string, b string, c string").select("a", "b", "c", *(
        m.alias(n) for n, m in {"near": fingerprints.likeness(column["a"], column["b"]),
                                "held": fingerprints.containment(column["a"], column["b"]),
                                "in_both": fingerprints.containment(column["a"], fingerprints.merged([column["b"], column["c"]]))}.items()))
    for r in rows.collect():
        a, b = ({tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (r.a.split(), r.b.split()))
        whole = max(len(a), len(b)) <= fingerprints.WHOLE
        most = 1e-9 if whole else 0.25
        assert abs(r.near - len(a & b) / len(a | b)) <= most and abs(r.held - len(a & b) / len(a)) <= (most if whole or len(a) > 256 else 0.5)
        assert len(a) <= 256 or abs(r.in_both - len(a & b) / len(a)) <= 0.25


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 16))
    x[100:220] = x[0] + 0.02 * rng.standard_normal((120, 16))
    x[220:230] = x[1]
    labels = [int(i % 2) if i < 290 else None for i in range(300)]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, labels))]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] + [1.0] * 15, 0), (303, [None] + [1.0] * 15, 0), (304, [], 0)]
    found = {r.vec_id: r for r in embeddings.near_vector_groups(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    link = (unit @ unit.T >= 0.93) & np.array([[a is not None and a == b for a in labels] for b in labels])
    np.fill_diagonal(link, False)
    assert [found[i].n_links for i in range(305)] == [*link.sum(1), 0, 0, 0, 0, 0]
    assert all(found[i].component_id == min([i, *np.flatnonzero(link[i])]) for i in range(305) if i < 300)


def test_rare_pairs_of_near_vectors(spark):
    """Lone pairs among many vectors, too few for a sample to hold them."""
    rng = np.random.default_rng(4)
    x = rng.standard_normal((12_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = x[100:200] - (x[100:200] * x[:100]).sum(1)[:, None] * x[:100]
    x[100:200] = 0.931 * x[:100] + (1 - 0.931 ** 2) ** 0.5 * aside / np.linalg.norm(aside, axis=1)[:, None]
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = embeddings.near_vector_groups(rows).where("n_links > 0").collect()
    assert len(found) >= 2 * 99 and all(r.component_id == r.vec_id % 100 for r in found)


def test_tight_groups_side_by_side(spark):
    """Groups whose members' nearest neighbours are all their own, each barely linked to one other group."""
    rng = np.random.default_rng(6)
    x = rng.standard_normal((6_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    for i in range(20):
        aside = x[-1 - i] - x[-1 - i] @ x[i] * x[i]
        other = 0.94 * x[i] + (1 - 0.94 ** 2) ** 0.5 * aside / np.linalg.norm(aside)
        for first, centre in ((1000 + 100 * i, x[i]), (1050 + 100 * i, other)):
            x[first:first + 50] = centre + 0.0005 * rng.standard_normal((50, 64))
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = embeddings.near_vector_groups(rows).where("n_links > 0").collect()
    assert {r.vec_id: r.component_id for r in found} == {i: i for i in range(20)} | {i: (i - 1000) // 100 for i in range(1000, 3000)}
    assert all(r.n_links == 100 for r in found)


def test_embeddings_without_rows_or_with_other_columns(spark):
    schema = "vec_id long, embedding array<double>, label int, key string, root string, unit int"
    rows = [(1, [1.0, 0.0], 0, "own", None, 1), (2, [2.0, 0.0], 0, "own", None, 1), (3, [1.0], 0, "own", None, 1)]
    found = embeddings.near_vector_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)]
    assert embeddings.near_vector_groups(spark.createDataFrame([], schema)).count() == 0


def test_pages(spark):
    body = ("<nav><a href=/>Home</a></nav><div class='cookie-notice'>We use &amp; like</div><article><h1>A &lt;b&gt; {0}</h1>"
            "<p><b>One<br> two&nbsp;{0}<p>Three</p><div id=comments><p>First!</p></div></article><script>'</p>'</script><footer>f</footer>")
    rows = [(i, f"http://h/{i}", body.format(i)) for i in range(5)] + [(5, None, None), (6, "x", ""), (7, "http://h/", "<p class=\"broken")]
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"A <b> {i}\n\nOne two {i}\n\nThree" for i in range(5)} | {5: "", 6: "", 7: ""}


@pytest.mark.parametrize("page,text", [
    ('<body class="single right-sidebar"><article class="has-sidebar"><p>One</p></article></body>', "One"),
    ('<main class="recipe cookie"><p>One</p><div class="sidebar">Two</div></main>', "One"),
    ('<div class="sidebar"><article><p>One</p></article></div><div class="right-sidebar">Two</div>', "One"),
    ('<article><header><h1>Title</h1></header><p>If <math><mi>x</mi></math> <span class="ad">buy <span>now</span></span>is</p></article>', "Title\n\nIf x is"),
    ('<article><p>One</p><div id="comments"><article class="comment"><p>First!</p></article></div></article>', "One"),
    ('<div id="comments"><article><p>First!</p></article></div><p>One</p>', "One"),
    ('<div><p>One <i class="ad">two</p></div><p>Three <img class="ad">four</p>', "One\n\nThree four"),
])
def test_what_belongs_to_an_article(page, text):
    assert "\n\n".join(t for _, t in pages.page_blocks(page)) == text


def test_headings_of_every_article_stay(spark):
    """Pages of one form, made up here, share headings between texts of their own, and a notice of two lines."""
    page = ("<article><h1>Dish {0}</h1><h2>Ingredients</h2><p>Salt {0}</p><h2>Method</h2><p>Stir {0}</p>"
            "<section><p>Our news</p><p>Sign up today</p></section></article>")
    rows = [(i, f"http://h/{i}", page.format(i)) for i in range(1500)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text.replace(str(r.page_id), "#") for r in found} == {"Dish #\n\nIngredients\n\nSalt #\n\nMethod\n\nStir #"}


def test_copied_pages_keep_their_text(spark):
    """An article under many addresses of its host is no menu, with and without an article element."""
    page = "<{0}><h1>Title {1}</h1><p>Only paragraph {1}</p></{0}>"
    rows = [(i, f"http://{tag}/{i}", page.format(tag, max(i - 190, 0))) for tag in ("article", "section") for i in range(200)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 400
    assert all(r.text == "Title {0}\n\nOnly paragraph {0}".format(max(r.page_id - 190, 0)) for r in found)


def test_pieces_equal_the_library(documents):
    import sentencepiece
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = some_texts()
    for row in pieces.encode_documents(documents, model).collect():
        assert row.piece_ids == library.encode(texts[row.doc_id] or "") and row.restored


def test_pieces_of_words_longer_than_a_stretch(monkeypatch):
    import sentencepiece
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    monkeypatch.setattr(pieces, "STRETCH", 97)
    rng = random.Random(3)
    texts = ["".join(rng.choice("theinrsaé漢") for _ in range(n)) for n in (1, 96, 97, 98, 201, 3000)] + ["a" * 1000]
    ids, cuts = pieces.encode_texts([t.encode() for t in texts], pieces.load_vocabulary(model))
    assert [ids[a:b].tolist() for a, b in zip(cuts, cuts[1:])] == [library.encode(t) for t in texts]


def test_shards_are_even_and_gapless(documents, odd_documents):
    for rows in (documents, odd_documents):
        slots = {}
        for r in sharding.document_shards(rows, 7).collect():
            slots.setdefault(r.shard, []).append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    a, b = ({r.doc_id: r.shard for r in sharding.document_shards(documents, n).collect()} for n in (7, 8))
    assert sum(a[i] != b[i] for i in a) < len(a) / 2  # most rows stay when a shard is added


def test_packing_holds_every_token_once(documents):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in some_texts()]
    rows = sorted(packing.pack_documents(documents).collect(), key=lambda r: (r.sequence_id, r.offset))
    place = 0
    for r in rows:
        assert r.sequence_id * 1024 + r.offset == place and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        place += r.length
    assert place == sum(map(len, ids))


@pytest.mark.parametrize("mixture", [None, {"s0": 0.7, "s1": 0.3}])
def test_many_sources_are_packed_like_few(documents, monkeypatch, mixture):
    """Also the ids of the pieces, and sources that the mixture does not name."""
    few = sorted(packing.pack_documents(documents, mixture=mixture, length=64, with_ids=True).collect())
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length for r in few)
    monkeypatch.setattr(packing, "SOURCES", 2)
    assert sorted(packing.pack_documents(documents, mixture=mixture, length=64, with_ids=True).collect()) == few


def test_special_tokens_in_texts(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext"]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for r in packing.tokenize(rows, packing.ranks_file()).collect():
        assert np.frombuffer(r.ids, f"<u{r.width}").tolist() == [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("mixture", [None, {"a": 0.5, "b": 0.25, "c": 0.25}])
def test_every_window_holds_the_mixture(spark, mixture):
    rng = random.Random(11)
    sizes = {"a": 600, "b": 300, "c": 100}
    rows = [(i, " x" * rng.choice([5, 400, 3000]), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    packed = packing.pack_documents(documents, mixture=mixture).collect()
    held, total = {}, {}
    for r in packed:
        source = rows[r.doc_id][2]
        total[source] = total.get(source, 0) + r.length
        held.setdefault(r.sequence_id, {}).setdefault(source, []).append(r.length)
    shares = mixture or {s: n / sum(total.values()) for s, n in total.items()}
    full = int(min(total[s] / shares[s] for s in shares)) // 1024 - 2  # sequences before the first source ends
    assert full > 100
    assert all(abs(sum(held[i].get(s, [])) - shares[s] * 1024) <= 4 for i in range(full) for s in shares)


def test_quality_and_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.quality_scores(spark, folder).drop("quality").join(labels, "doc_id")
    assert scored.where("int(kept) = quality").count() >= 0.99 * scored.count()  # labels played no part
    texts = spark.read.parquet(f"{folder}/documents.parquet")
    model = toxicity.fit_severity(toxicity.labelled_sample(texts, labels.where("doc_id % 2 = 0")))
    held = toxicity.score_severity(texts, model, ["doc_id"]).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = held.where("int(severity >= 0.5) = toxic").count()
    assert right >= 0.97 * held.count()


@pytest.mark.parametrize("step", [quality.good_documents, near_copies.without_near_copies, substrings.without_repeats])
def test_steps_keep_all_columns_of_odd_and_empty_tables(odd_documents, empty, step):
    found = step(odd_documents)
    assert found.columns == odd_documents.columns and {r.start for r in found.select("start").distinct().collect()} == {"own"}
    assert step(empty).count() == 0


def test_other_operators_take_odd_and_empty_tables(odd_documents, empty):
    for run in (near_copies.near_copy_groups, fingerprints.document_fingerprints, sharding.document_shards,
                pieces.encode_documents):
        assert run(odd_documents).count() == odd_documents.count() and run(empty).count() == 0
    packed = packing.pack_documents(odd_documents).agg({"length": "sum"}).first()[0]
    assert packed == packing.tokenize(odd_documents, packing.ranks_file()).agg({"doc_tokens": "sum"}).first()[0]
    assert packing.pack_documents(empty).count() == 0
