"""Repeated strings and passages against a comparison of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from acctlink.llm.passage_dedup import remove_repeated_passages
from acctlink.llm.substring_dedup import multikey_order, remove_repeated_strings

SCHEMA = "doc_id long, text string, row string, start int"


def corpus(seed: int) -> list[tuple]:
    """Made-up texts that share passages, some with small changes."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "bb", "ç", "dd,", "e\t", "ff\n", "G", "日本"]) + rng.choice(["x", "y", "z"])
    passages = [[word() for _ in range(rng.choice([5, 19, 20, 21, 60, 200]))] for _ in range(12)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rng.randrange(6)):
            piece = list(rng.choice(passages))
            if rng.random() < 0.4:
                piece[rng.randrange(len(piece))] = "changed"
            words += piece + [word() for _ in range(rng.randrange(12))]
        rows.append((i, " ".join(words)))
    rows += [(60, None), (61, ""), (62, " \n\t "), (63, "same " * 300), (64, rows[5][1]), (65, rows[5][1])]
    return [(*r, "other", 1) for r in rows]


def brute(texts: dict, split, width: int, earlier: bool) -> dict:
    """Per document: kept tokens and the number removed."""
    seen, first = Counter(), {}
    tokens = {i: split(t or "") for i, t in texts.items()}
    for i in sorted(tokens):
        for k in range(len(tokens[i]) - width + 1):
            w = tuple(tokens[i][k : k + width])
            seen[w] += 1
            first.setdefault(w, (i, k))
    out = {}
    for i, t in tokens.items():
        gone = set()
        for k in range(len(t) - width + 1):
            w = tuple(t[k : k + width])
            if first[w] != (i, k) if earlier else seen[w] > 1:
                gone.update(range(k, k + width))
        out[i] = ([x for k, x in enumerate(t) if k not in gone], len(gone))
    return out


@pytest.mark.parametrize("width", [20, 50])
def test_strings_match_brute_force(spark, width):
    rows = corpus(width)
    got = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA), width).collect()
    want = brute({r[0]: r[1] for r in rows}, lambda t: list(t.encode()), width, False)
    assert len(got) == len(rows)
    for r in got:
        assert (list(r.kept), r.n_removed) == want[r.doc_id], r.doc_id
        assert sum(s.end - s.start for s in r.spans) == r.n_removed
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


@pytest.mark.parametrize("width", [8, 20])
def test_passages_match_brute_force(spark, width):
    rows = corpus(width)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), width).collect()
    want = brute({r[0]: r[1] for r in rows}, lambda t: t.encode().split(), width, True)
    assert len(got) == len(rows)
    for r in got:
        assert (r.kept.encode().split(), r.n_removed) == want[r.doc_id], r.doc_id


def test_null_and_repeated_ids(spark):
    text = " ".join(str(i) for i in range(200))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (3, "short")], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(docs).collect()) == [0, 0, 200, 200]
    assert sorted(r.n_removed for r in remove_repeated_strings(docs).collect()) == [0, len(text), len(text), len(text)]
    assert remove_repeated_passages(docs.limit(0)).count() == remove_repeated_strings(docs.limit(0)).count() == 0


def test_multikey_order():
    rng = np.random.default_rng(1)
    keys = [rng.integers(0, 5, 500), rng.integers(0, 5, 500), rng.integers(0, 5, 500)]
    got = multikey_order(keys)
    assert [tuple(k[i] for k in keys) for i in got] == sorted(zip(*keys, strict=True))
    assert hashlib.sha256(np.sort(got).tobytes()).digest() == hashlib.sha256(np.arange(500).tobytes()).digest()
