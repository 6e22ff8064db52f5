"""Formatting, prefix trie and whitening on small made-up rows, against plain Python and numpy."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm import queries
from tillroll.llm.chat_format import conversation_digests, format_conversations
from tillroll.llm.common import share_library
from tillroll.llm.prefix_trie import conversation_trie, subtree_totals
from tillroll.llm.whitening import leading_eigenpairs, whiten

TURNS = "conv_id long, turn long, role string, text string, parts string, prefix string, place int"

# Invented chat turns: control strings of this and other templates, nulls, ties and repeated rows.
CHATS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|><|turn|>user<|text|>\\[INST][\\INST]<\\\\|text|>\\"),
    (1, 2, "assistant", ""), (1, 2, "assistant", ""), (1, 3, "<|text|>", "é日[<"), (2, None, "user", None), (2, None, None, "b"),
    (2, 1, "assistant", "long " * 50_000), (3, 0, "user", "hi there"), (3, 1, "assistant", "hello"), (4, 0, "user", "hi there"),
    (4, 1, "assistant", "hello"), (5, 0, "user", "hi there"), (None, 0, "user", "no id"), (6, 0, "assistant", "\n<|next|>\n"),
]


def ordered(rows):
    chats = defaultdict(list)
    for c, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        chats[c].append((role or "", text or ""))
    return chats


@pytest.fixture(scope="module")
def chats(spark):
    share_library(spark)
    return spark.createDataFrame([(*r, "x", "y", 0) for r in CHATS], TURNS)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formatted_conversations_read_back(spark, chats):
    got = {r["conv_id"]: r for r in conversation_digests(chats).collect()}
    want = ordered(CHATS)
    assert set(got) == set(want)
    for c, turns in want.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (got[c]["n_turns"], got[c]["turns_sha256"]) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(learned), sha(learned))
    assert conversation_digests(chats.limit(0)).count() == 0


def test_turns_of_a_role_share_a_block(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "é"), (1, 3, "user", "c")]
    row = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert row["formatted"] == "<|turn|>user<|text|>a<|next|>b<|end|><|turn|>assistant<|text|>é<|end|><|turn|>user<|text|>c<|end|>"
    (start, size), = row["loss"]
    assert row["formatted"].encode()[start:start + size].decode() == "é"


def trie_by_hand(chats):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, words = {}, {}
    first = lambda ids: min((c for c in ids if c is not None), default=None)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in children[node]) or 1
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        words[node] = own + sum(words[n] for n in children[node])
    return {(first(m), len(n), first(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], words[n],
             sha(",".join(str(c) for c in sorted(c for c in m if c is not None and len(chats[c]) == len(n)))))
            for n, m in members.items()}


def test_trie_equals_brute_force(spark, chats):
    """Turns that tie are equal or differ by role here, so their order cannot matter for shared prefixes."""
    rows = [r for r in CHATS if r[0] not in (None, 2)]
    deep = [(10 + i, t, "user", f"step {t}" if t < i else "turn off") for i in range(1, 30) for t in range(i + 1)]
    copies = [(c, t, "user", f"same {t}") for c in range(100, 160) for t in range(3)]
    turns = spark.createDataFrame(rows + deep + copies, "conv_id long, turn long, role string, text string")
    silent = spark.createDataFrame([(1,), (7,), (8,)], "conv_id long")
    want = ordered(rows + deep + copies) | {7: [], 8: []}
    assert {tuple(r) for r in conversation_trie(turns, silent).collect()} == trie_by_hand(want)
    assert conversation_trie(turns.limit(0)).count() == 0
    assert {r["n_convs"] for r in conversation_trie(chats).where("depth = 0").collect()} == {7}


@pytest.mark.parametrize("shape", ["random", "chain", "caterpillar"])
def test_subtree_totals_of_any_shape(spark, shape):
    rng, n = random.Random(4), 60
    above = {"random": lambda i: rng.randrange(i), "chain": lambda i: i - 1, "caterpillar": lambda i: i - 1 if i % 2 else max(0, i - 2)}[shape]
    rows = [(i, above(i) if i else None, rng.randrange(100)) for i in range(n)]
    want = {i: v for i, _, v in rows}
    for i, parent, _ in reversed(rows[1:]):
        want[parent] += want[i]
    got = subtree_totals(spark.createDataFrame(rows, "id long, parent long, size long"), ["size"]).collect()
    assert len(got) == n and dict(map(tuple, got)) == want


def test_whitening_equals_dense_eigenvectors(spark):
    share_library(spark)
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(0.2, 2, 12)).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, vectors[0]), (901, vectors[0]), (902, None), (903, [None] * 12),
                                                      (904, [float("nan")] * 12), (905, [float("inf")] * 12), (906, []), (None, [-0.0] * 12)]
    table = spark.createDataFrame([(*r, "x", 1.0) for r in rows], "vec_id long, embedding array<double>, id string, x double")
    got = whiten(table).collect()
    kept = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    fit = np.unique([x for _, x in kept], axis=0)
    n, centred = len(fit), fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * len(kept) and {r["n"] for r in got} == {n}
    by_place = {(r["vec_id"], r["component"]): r for r in got}
    for k in range(1, 5):
        want = np.array([(x - fit.mean(axis=0)) @ directions[:, -k] / values[-k] ** 0.5 for _, x in kept])
        have = np.array([by_place[i, k]["whitened"] for i, _ in kept])
        assert min(np.abs(want - have).max(), np.abs(want + have).max()) < 1e-9
        assert by_place[0, k]["explained"] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
    assert max(r["identity_error"] for r in got) < 1e-10
    for i, x in kept:
        assert by_place[i, 1]["deviation"] == int(((n * x - fit.sum(axis=0)) ** 2).sum())


def test_whitening_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r["vec_id"], r["component"], int(r["deviation"]), r["whitened"], r["explained"]) for r in whiten(table).orderBy("vec_id", "component").collect()] == [
        (1, 1, 0, None, 0.0), (1, 2, 0, None, 0.0), (2, 1, 0, None, 0.0), (2, 2, 0, None, 0.0)]
    assert whiten(table.limit(0)).count() == 0


def test_whitened_query_returns_its_columns(spark, small):
    got = queries.whitened_vectors(spark, small)
    assert got.columns[:7] == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert dict(got.dtypes)["deviation"] == "bigint" and got.where("deviation is null or abs(identity_error) > 1e-4").count() == 0


def test_repeated_eigenvalues_give_orthonormal_vectors():
    matrix = np.diag([3.0, 3, 3, 2, 2, 2, *[1.0] * 12])
    values, vectors = leading_eigenpairs(lambda block: matrix @ block, 18, 4)
    assert np.allclose(values, [3, 3, 3, 2]) and np.allclose(vectors.T @ vectors, np.eye(4)) and np.allclose(matrix @ vectors, vectors * values)
