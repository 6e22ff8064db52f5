"""Each corpus operator on small made-up rows, against brute force, round trips or held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest

from tillroll.llm import (
    fingerprints,
    html_text,
    language,
    maxent,
    mixing,
    multi_index,
    near_duplicates,
    packing,
    queries,
    token_files,
    toxicity,
)
from tillroll.llm.common import share_library

DOCS = "doc_id long, text string, lang string, source string, node string, `group` string, size string"


@pytest.fixture(scope="module")
def session(spark):
    share_library(spark)
    return spark


def docs_of(spark, rows):
    """Documents from (doc_id, text, lang, source), with further columns named like the operators' own."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS)


@pytest.fixture(scope="module")
def odd(session):
    """Invented texts: null, empty and very long ones, repeated rows, ties, and a null id and source."""
    rng = random.Random(3)
    words = ["red", "Blue", "green.", "été", "straße", "don't", "42", "x y", "日本"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60))) + "\n" * (i % 3), "en", f"s{i % 4}") for i in range(30)]
    rows += [(40, None, "en", "s1"), (41, "", "en", None), (42, "long " * 30_000, "en", "s2"), (43, " \t\n", None, "s2"),
             (44, rows[3][1], "en", "s0"), (None, "no id", "en", "s1"), rows[5], rows[5]]
    return docs_of(session, rows)


@pytest.fixture(scope="module")
def empty(session):
    return docs_of(session, [])


def test_fingerprints_tell_equal_edited_and_other_texts(session, odd, empty):
    got = fingerprints.fingerprint_edits(odd).collect()
    ordered = sorted((r for r in odd.collect()), key=lambda r: (r["doc_id"] is None, -(r["doc_id"] or 0)))
    assert sorted(r["n_chars"] for r in got) == sorted(len(r["text"] or "") for r in ordered)
    text, following = ordered[0]["text"], ordered[1]["text"]
    first = next(r for r in got if r["doc_id"] == 44)
    n = len(text) // 3
    assert first["edited_fingerprint"] == fingerprints.fingerprint(text[:len(text) - n] + following[:n])
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") != fingerprints.fingerprint("\n")
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_differing_leaves_locate_an_edit():
    lines = [f"This is line {i} of a text. It has two sentences." for i in range(20)]
    old = fingerprints.fingerprint("\n".join(lines))
    lines[7] = lines[7].replace("two", "three")
    new = fingerprints.fingerprint("\n".join(lines))
    assert 1 <= len(fingerprints.edited_leaves(old, new)) <= 2
    assert fingerprints.edited_leaves(old, old) == []


def test_mix_meets_every_target(session, odd, empty):
    rows = mixing.mix_sources(odd, slices=3).collect()
    assert len(rows) == odd.count()
    weights = {"s0": 5, "s1": 2, "s2": 1, "s3": 5, None: 2}
    sizes = {r["source"]: r["source_size"] for r in rows}
    want, open_ = {}, set(sizes)
    while True:
        level = (sum(sizes.values()) - sum(want.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 3 * sizes[s]}
        if not full:
            break
        want |= {s: 3 * sizes[s] for s in full}
        open_ -= full
    want |= {s: weights[s] * level for s in open_}
    for source in sizes:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["target"] == pytest.approx(want[source])
        assert abs(sum(r["taken"] for r in own) - want[source]) <= 0.5
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own)
    assert mixing.mix_sources(empty).count() == 0
    assert mixing.repeat_documents(odd, mixing.mix_sources(odd)).columns == odd.columns


def test_nearest_neighbours_reach_brute_force(session):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 16))
    x[7] = x[8] = x[20]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(700, None), (720, [0.0] * 16), (740, [math.nan] * 16), (760, [None] + [1.0] * 15), (780, [1.0]), (None, [1.0] * 16)]
    frame = session.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in multi_index.nearest_neighbours(frame, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 600, 20):
        near = sorted((i for i in range(600) if i != q), key=lambda i: (-(x[i] * x[q]).sum(), i))[:10]
        hits += len(set(near) & set(got[q]))
    assert set(got) == set(range(0, 600, 20)) and hits >= 0.9 * 300
    assert got[20][:2] == [7, 8]
    assert multi_index.nearest_neighbours(frame.limit(0)).count() == 0


def test_nearest_neighbours_find_long_vectors(session):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 16)) * rng.lognormal(sigma=1.0, size=(3000, 1))
    frame = session.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in multi_index.nearest_neighbours(frame, k=10).collect()}
    queries = np.arange(0, 3000, 20)
    scores = x[queries] @ x.T
    scores[np.arange(len(queries)), queries] = -np.inf
    near = {(int(q), int(i)) for q, row in zip(queries, scores) for i in np.argsort(-row)[:10]}
    assert len(found & near) >= 0.97 * len(near)


def test_token_files_give_the_same_ids_back(session, odd, empty):
    text = token_files.tokenizer_text()
    tokenizer = token_files.word_encoder(text).tokenizer
    written = token_files.write_token_files(odd, text, files=3)
    got = token_files.read_token_files(written, lambda ids: (ids.tolist(),), "ids array<long>").collect()
    encode = lambda t: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
    assert sorted((r["doc_id"] or -1, r["ids"]) for r in got) == sorted((r["doc_id"] or -1, encode(r["text"])) for r in odd.collect())
    got.sort(key=lambda r: r["start"])
    assert all(a["start"] + len(a["ids"]) == b["start"] and (a["doc_id"] or -1) <= (b["doc_id"] or -1) for a, b in pairwise(got))
    nothing = token_files.write_token_files(empty, text)
    assert token_files.read_token_files(nothing, lambda ids: (len(ids),), "n long").count() == 0


@pytest.mark.parametrize("counts", [[0], [5], [0, 3, 9], [1, 1, 2, 3, 5, 8, 13, 21, 34, 55], [1] * 300])
def test_code_lengths_are_a_limited_prefix_code(counts):
    counts = np.array(counts)
    lengths = token_files.code_lengths(counts, 9).astype(int)
    assert lengths.max(initial=0) <= 9 and ((lengths > 0) == (counts > 0)).all()
    assert sum(2.0 ** -n for n in lengths if n) <= 1
    ids = np.repeat(np.arange(len(counts)), counts)
    code = token_files.HuffmanCode.of(lengths.astype(np.uint8))
    bits, checkpoints = code.encode(ids)
    assert code.decode(bits, checkpoints, len(ids)).tolist() == ids.tolist()


def test_main_text_follows_the_host(session):
    page = ("<html><body><nav><a>Home</a></nav><div class='c{i}'><h1>A &amp; B</h1><p>Some  <b>bold</b>\nwords {i}, and more of them."
            "<div class='ad'>Buy</div><p>End</div><div id=comments>I disagree</div><script>var a='</p>'</script></body></html>")
    short = "<html><body><div class='c9'>Hi</div><div class='teaser'>A much longer text that is not the article of this page</div></body></html>"
    rows = [(i, "http://a.example/x", page.format(i=i)) for i in range(5)] + [(6, "http://A.example", short), (7, None, None), (8, "", "plain &lt; text")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(session.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "A & B\nSome bold words 3, and more of them.\nEnd"
    assert (got[6], got[7], got[8]) == ("Hi", "", "plain < text")


@pytest.mark.parametrize("outer", ["article", "main", "div class=post"])
def test_main_text_keeps_title_and_lead_beside_sections(session, outer):
    section = "<section><h2>Part</h2><p>Many words of this part, more than the lead has.</p></section>"
    page = (f"<html><body><div><a href=/>Home</a> <a href=/news>All the news</a></div><{outer}><h1>Title</h1><p>The lead.</p>"
            f"{section * 2}</{outer.split()[0]}></body></html>")
    rows = [(i, "http://b.example/x", page) for i in range(3)]
    got = html_text.extract_main_text(session.createDataFrame(rows, "page_id long, url string, html string")).collect()
    part = "\nPart\nMany words of this part, more than the lead has."
    assert {r["text"] for r in got} == {"Title\nThe lead." + part * 2}


@pytest.mark.parametrize("part, kept", [
    ("<p class='advertisement'>Buy</p>", ""),
    ("<p>One <span class=ad>buy <span>now</span> or</span>two</p>", "One two"),
    ("<h2 class='related-articles'>More</h2><p>One</p>", "One"),
    ("<p hidden>Secret</p><p hidden=''>Secret</p><p>One</p>", "One"),
    ("<p class=ad>Buy<p>One", "One"),
    ("<ul><li class=promo>Buy<li>One</ul>", "One"),
    ("<div><p class=ad>Buy</div><p>One</p>", "One"),
    ("<span class=ad><div>Buy</div></span><p>One</p>", "One"),
    ("<p class='share-price'>It rose</p>", "It rose"),
    ("<div class='social-share'>Tell all</div><div class='legal-notice'>Terms</div>", ""),
    ("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> hold</p>", "Let x=2 hold"),
    ("<pre><span class='comment'># note</span> a = 1</pre>", "# note a = 1"),
])
def test_main_text_leaves_out_junk_of_any_element_and_nothing_else(part, kept):
    blocks = html_text.text_blocks(f"<body><article><p>First.</p>{part}<p>Last.</p></article></body>")
    assert html_text.main_text(blocks, None) == "\n".join(t for t in ("First.", kept, "Last.") if t)


def test_words_with_marks_inside_are_encoded_like_others():
    encoder = token_files.word_encoder(token_files.tokenizer_text())
    for text in ("plain words, 12 of them", "a\x01b next", "\x01 \x01", "It's \ufffd e\u0301t\u00e9"):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text.encode()])[0], encoder.dtype).tolist() == whole


def test_packing_keeps_every_token(odd, empty):
    rows = packing.pack_documents(odd, (64, 256, 1024)).collect()
    sizes = Counter()
    for r in rows:
        sizes[r["doc_id"]] += r["size"]
    want = Counter()
    for r in odd.collect():
        want[r["doc_id"]] += len((r["text"] or "").encode().split()) + 1
    assert sizes == want
    bins = {}
    for r in rows:
        bins.setdefault((r["group"], r["sequence"], r["capacity"]), []).append((r["offset"], r["size"]))
    for (_, _, capacity), parts in bins.items():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in pairwise(parts)) and parts[0][0] == 0
        used = sum(parts[-1])
        assert used <= capacity and capacity == min(c for c in (64, 256, 1024) if c >= used)
    assert packing.pack_documents(empty).count() == 0


def test_near_duplicates_match_brute_force(session, odd, empty):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(2000)]
    rows, texts = [], {}
    for base in range(12):
        text = rng.choices(words, k=200)
        for copy in range(base):
            changed = text[:]
            for _ in range(rng.choice((0, 0, 1, 2, 20))):
                changed[rng.randrange(200)] = "other"
            texts[len(texts)] = changed
    rows = [(i, " ".join(t), "en", "s") for i, t in texts.items()]
    sets = {i: {tuple(t[k:k + 5]) for k in range(196)} for i, t in texts.items()}
    root = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs_of(session, rows)).collect()}
    assert got == root
    classes = [(r["doc_id"], r["class_id"]) for r in near_duplicates.near_duplicates(odd).collect()]
    assert len(classes) == odd.count() and {(44, 3), (41, 40)} <= set(classes)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_an_original_is_found_among_copies_that_differ_from_each_other(session):
    """Invented texts: each copy is like the original, but not like the other copies."""
    rng = random.Random(6)
    original = [f"w{i}" for i in range(400)]
    rows = [(900, " ".join(original), "en", "s")]
    for i in range(1500):
        copy = original[:]
        for k in range(7):
            copy[5 + 57 * k + rng.randrange(50)] = f"edit{i}-{k}"
        rows.append((i if i < 900 else i + 1, " ".join(copy), "en", "s"))
    got = near_duplicates.near_duplicates(docs_of(session, rows)).select("class_id").distinct().collect()
    assert [r["class_id"] for r in got] == [0]


def test_near_duplicates_are_found_among_texts_with_the_same_boilerplate(session):
    """Invented texts: the boilerplate makes all of them nearly similar, and pairs share a little more."""
    boilerplate = [f"b{i}" for i in range(304)]
    rows = []
    for i in range(600):
        own = [f"own{i}-{k}" for k in range(30)]
        rows.append((i, " ".join(boilerplate + [f"pair{i // 2}-{k}" for k in range(15)] + own), "en", "s"))
    # Pairs have 315 of 375 shingles in common, others 300 of 390.
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs_of(session, rows)).collect()}
    assert got == {i: i // 2 * 2 for i in range(600)}


def test_text_scores_match_counts(session, odd, empty):
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    tokens = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(t for i, ts in tokens.items() if crc32(str(i).encode()) % 7 != 2 for t in ts)
    n, v = sum(counts.values()), len(counts)
    for r in maxent.score_texts(docs).collect():
        ts = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ts), sum(counts[t] > 0 for t in ts), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in ts))
        assert r["score"] < 0
    assert maxent.score_texts(empty).count() == 0


def test_every_training_document_corrects_the_weights(session, monkeypatch):
    rows = [(i, f"word{i} and word{i + 1}", "en", "s") for i in range(200)]
    used, add_up = [], maxent._sum_over_tasks

    def watched(docs, add, vocabulary):
        used.append([r["doc_id"] for r in docs.select("doc_id").collect()])
        return add_up(docs, add, vocabulary)

    monkeypatch.setattr(maxent, "_sum_over_tasks", watched)
    maxent.score_texts(docs_of(session, rows))
    counted, *corrected = used
    assert sorted(i for ids in corrected for i in ids) == sorted(counted)


def test_gradients_are_summed_by_feature():
    # Made-up features: one that is frequent, one at the limit, and rare ones.
    keys = np.array([4095] * 50 + [7] * maxent.FEW + [7, 3, 3, 0] + list(range(100, 140)))
    keys = np.random.default_rng(1).permutation(keys)
    rows = np.random.default_rng(2).integers(-9, 9, (len(keys), maxent.CLASSES)).astype(np.float32)
    found, sums = maxent._sums_by_key(rows, keys)
    assert list(found) == sorted(set(keys.tolist()))
    assert all((total == rows[keys == key].sum(0)).all() for key, total in zip(found, sums))


def test_toxicity_is_learned_from_labels(session, odd, empty):
    """The insults are invented words, planted in half of the texts."""
    rng = random.Random(4)
    plain = [f"word{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(600):
        text = rng.choices(plain, k=40)
        if i % 2:
            for _ in range(4):
                text[rng.randrange(40)] = rng.choice(["blargh", "zonk", "fnord"])
        rows.append((i, " ".join(text), "en", "s"))
        labels.append((i, i % 2))
    model = toxicity.train(docs_of(session, rows), session.createDataFrame(labels, "doc_id long, toxic int"))
    scores = toxicity.score_toxicity(docs_of(session, rows), model).collect()
    held_out = [r for r in scores if crc32(str(r["doc_id"]).encode()) % 3 == 1]
    assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in held_out]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    none = toxicity.train(empty, session.createDataFrame([], "doc_id long, toxic int"))
    assert {r["predicted"] for r in toxicity.score_toxicity(odd, none).collect()} == {0}


def test_languages_are_told_apart(session, odd, empty):
    """Invented sentences from typical words of four languages."""
    words = {"en": "the and of with that house water which", "de": "der und von mit dass haus wasser welche",
             "fr": "le et de avec que maison eau laquelle", "es": "el y de con que casa agua cual"}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=30)), lang, "s") for i in range(400) for lang in [list(words)[i % 4]]]
    docs = docs_of(session, rows)
    model = language.train(language.training_rows(docs))
    wrong = language.identify_language(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where("lang != lang_pred").count()
    assert wrong == 0
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(odd, model).collect()}
    assert found[40] == found[41] == found[43] == "und"
    assert {r["lang_pred"] for r in language.identify_language(odd, language.train(empty)).collect()} == {"und"}


def test_registered_mix_and_packing_have_their_columns_and_repeat_exactly(session, small):
    assert queries.source_mix(session, small).columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    rows = session.createDataFrame([(i % 90, f"word {i % 90} " * (i % 90), "en", "s") for i in range(200)],
                                   "doc_id long, text string, lang string, source string")
    packed = lambda: sorted(map(tuple, packing.pack_documents(rows.repartition(5)).collect()))
    packing.GROUP_PIECES, whole = 40, packing.GROUP_PIECES
    try:
        assert packed() == packed() and len(packed()) == 200
    finally:
        packing.GROUP_PIECES = whole
