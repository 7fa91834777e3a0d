"""Tree-reduced encoding, ranked term search and whitening, against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from acctlink.llm import byte_pairs, term_search, whitening

#: Made-up parts of texts where joining two halves changes tokens or pieces.
PARTS = ["'", "s", "re", "ll", "a", "b", " ", "  ", "\n", "\t", "1", "٣", "é", "日", "本", "!", "-", "　", "\xa0", "🙂", "👩‍🚀", "word", " the", "\x1c", " '"]
TEXTS = [None, "", " ", "It's  here\n\n", "x" * 700, "日本" * 400, "🙂" * 300, "''" * 300, " \n" * 300, "l'll they'll " * 60, "a b" * 200]
SCHEMA = "doc_id long, text string, row string, doc string, ids int"


@pytest.fixture(scope="module")
def tree():
    return byte_pairs.TokenTree(byte_pairs.rank_text(), leaf=3)


def test_tree_gives_the_ids_of_whole_texts(tree):
    rng = random.Random(3)
    for _ in range(4000):
        some = rng.sample(PARTS, rng.choice([1, 2, 3, len(PARTS)]))
        text = "".join(rng.choices(some, k=rng.randrange(60)))
        ids = tree.encode(text)
        assert ids == tree.encoding.encode_ordinary(text), text
        assert tree.decode(ids).decode() == text


def test_join_is_associative_and_keeps_the_empty_text(tree):
    a, b, c = (tree.encode(x) for x in ("they", "'ll  ", " see"))
    assert tree.join(tree.join(a, b), c) == tree.join(a, tree.join(b, c)) == tree.encode("they'll   see")
    assert tree.join([], a) == tree.join(a, []) == a and tree.join([], []) == []


def test_merging_a_tokens_bytes_gives_the_token(tree):
    """What joining inside a piece rests on. Pieces that are tokens skip the merges, so
    each token is merged here from its parts."""
    rank = {token: k for k, token in tree.bytes_of.items()}
    for token in rank:
        parts = [token[k : k + 1] for k in range(len(token))]
        while len(parts) > 1:
            best, at = min((rank.get(x + y, math.inf), k) for k, (x, y) in enumerate(zip(parts, parts[1:])))
            assert best < math.inf, token
            parts[at : at + 2] = [parts[at] + parts[at + 1]]


def test_segments_of_long_texts_join(spark, tree):
    rows = [(k % 9 if k else None, t, "row", "doc", 5) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = byte_pairs.encoded_documents(docs, byte_pairs.rank_text()).collect()
    want = Counter((r[0], (r[1] or "").encode()) for r in rows)
    assert Counter((r.doc_id, bytes(r.decoded)) for r in got) == want
    keyed = docs.selectExpr("struct(doc_id, text) doc", "text")
    for r in byte_pairs.encode_texts(keyed, byte_pairs.rank_text(), segment=50).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == tree.encoding.encode_ordinary(r.doc.text or "")
    assert byte_pairs.encoded_documents(docs.limit(0), byte_pairs.rank_text()).isEmpty()


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked(docs, items, k):
    """Scores of all documents for all items, term by term."""
    held = [(i, Counter(terms_of(t))) for i, t in docs if terms_of(t)]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    for item in {i for i, _ in items}:
        wanted, scores = Counter(t for _, text in {x for x in items if x[0] == item} for t in terms_of(text)), []
        for i, c in held:
            m = 25 + 75 * c.total() * n_docs // n_terms
            weigh = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in wanted}
            score = sum(n * weigh[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, n in wanted.items() if t in c)
            scores += [(-score, i)] if score > 0 else []
        yield from ((item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k]))


@pytest.mark.parametrize("pairs, item_bytes", [(2_000_000, 4_000_000), (40, 30)])
def test_search_ranks_as_scoring_every_pair(spark, monkeypatch, pairs, item_bytes):
    monkeypatch.setattr(term_search, "PAIRS_HELD", pairs)
    monkeypatch.setattr(term_search, "MAX_ITEM_BYTES", item_bytes)
    rng = random.Random(5)
    words = ["Alpha", "b", "délta", "É", "日本", "x1", "x", "1", "...", "é"]
    texts = [rng.choice([" ", "-", "\x00", "  "]).join(rng.choices(words, k=rng.randrange(30))) for _ in range(150)]
    docs = list(enumerate([*texts, None, "", " ... ", texts[0], texts[0], "b " * 3000]))
    items = [(i, " ".join(rng.choices([*words, "absent"], k=rng.randrange(1, 9)))) for i in range(12)]
    items += [(3, "Alpha alpha"), (3, "Alpha alpha"), (20, None), (21, "?"), (22, "absent")]
    frame = spark.createDataFrame([(i, t, 1, "r") for i, t in docs], "doc_id long, text string, score int, row string").repartition(6)
    got = term_search.search(frame, spark.createDataFrame(items, "item_id long, text string"), 5)
    assert sorted(map(tuple, got.collect())) == sorted(ranked(docs, items, 5))


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert term_search.search(docs.limit(0), items).isEmpty() and term_search.search(docs, items.limit(0)).isEmpty()
    assert [tuple(r)[:3] for r in term_search.search(docs, items).collect()] == [(1, 1, 1)]


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).normal(size=(90, 20)) * np.logspace(0, -7, 20),
    np.diag([5.0, 5, 5, 3, 3, 1, 0, 0]), np.eye(12), np.zeros((4, 4)), np.ones((6, 3)), np.repeat(np.eye(9), 2, axis=1),
])
def test_directions_solve_the_eigenvalue_problem(matrix):
    triangle = np.linalg.qr(matrix, mode="r")
    square = np.vstack((triangle, np.zeros((matrix.shape[1] - len(triangle), matrix.shape[1]))))
    values, directions = whitening.principal_directions(square, 8)
    exact = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert len(values) == min(8, np.linalg.matrix_rank(matrix, 1e-12))
    scale = max(1.0, exact[0])
    assert np.allclose(values, exact[: len(values)], rtol=1e-12, atol=0)
    assert np.abs(matrix.T @ (matrix @ directions) - directions * values).max(initial=0) < 1e-12 * scale
    assert np.abs(directions.T @ directions - np.eye(len(values))).max(initial=0) < 1e-12


def test_whitening_of_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(k, rng.normal(size=12).round(3).tolist(), "n") for k in range(200)]
    rows += [(5, rows[5][1], "n"), (300, None, "n"), (301, [None] + [1.0] * 11, "n"), (302, [math.nan] * 12, "n"), (303, [math.inf] * 12, "n"), (304, [], "n"), (305, [1.0, 2.0], "n")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").repartition(7)
    got = whitening.whiten_all(frame).collect()
    used = [(k, v) for k, v, _ in rows[:201]]
    x = np.array([[math.floor(1024 * np.float32(c).astype(float)) + 100_000 for c in v] for _, v in used])
    n, total = len(x), x.sum(0)
    exact = {k: int(((n * y - total) ** 2).sum()) for (k, _), y in zip(used, x)}
    assert {r.vec_id for r in got} == set(range(200)) and len(got) == 8 * n
    assert all(r.n == n and r.deviation == exact[r.vec_id] for r in got)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - total / n) @ vectors[:, ::-1][:, :8] / values[::-1][:8] ** 0.5
    for r in got:
        assert abs(abs(r.whitened) - abs(white[r.vec_id, r.component - 1])) < 1e-9
        assert abs(r.explained / (values[-r.component] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9
    assert whitening.whiten_all(frame.where("vec_id = 305")).isEmpty() and whitening.whiten_all(frame.limit(0)).isEmpty()


def test_whitening_does_not_depend_on_partitions(spark):
    rng = np.random.default_rng(4)
    rows = [(k, rng.normal(size=5).tolist()) for k in range(300)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    one, many = ({(r.vec_id, r.component): r.whitened for r in whitening.whiten_all(frame.repartition(p)).collect()} for p in (1, 40))
    assert one.keys() == many.keys() and all(abs(one[k] - many[k]) < 1e-9 for k in one)
