"""Corpus operators on small made-up texts, against plain Python versions."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from acctlink.llm import decontamination, line_dedup, mixing, near_copies, token_files, toxicity, vector_search
from acctlink.session import new_scratch_dir

SCHEMA = "doc_id long, text string, source string, row string, last int, doc string"
WORDS = ["alpha", "Beta", "g", "délta", "日本", "e5", "x-y", "zz."]


def documents(n: int = 80) -> list[tuple]:
    """Made-up texts with shared lines, copies and odd rows."""
    rng = random.Random(4)
    lines = [" ".join(rng.choices(WORDS, k=rng.randrange(1, 40))) for _ in range(30)]
    texts = ["\n".join(rng.choice([x, x.upper(), f"  {x}\t", f"{x} {rng.random()}"]) for x in rng.choices(lines, k=rng.randrange(1, 9))) for _ in range(n)]
    texts += [None, "", " \n\n ", "日" * 19, "日" * 20, "日" * 20, "日" * 20, texts[0], texts[0], "word " * 5000, "a  b  c\n\n d<|endoftext|>'s  it's"]
    return [(i, t, rng.choice(["a", "a", "a", "b", "Z", None]), "row", 7, "d") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(5)


def test_common_lines(docs):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\r\x0b\x0c"))

    texts = {r[0]: (r[1] or "").split("\n") for r in documents()}
    holders = defaultdict(set)
    for i, lines in texts.items():
        for line in lines:
            holders[key(line)].add(i)
    for batches in (1, 7):
        got = {r.doc_id: r for r in line_dedup.drop_common_lines(docs, batches=batches).collect()}
        assert got.keys() == texts.keys()
        for i, lines in texts.items():
            kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
            assert (got[i].kept, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_mix_meets_targets(docs):
    rows = mixing.plan_mix(docs).collect()
    again = {r.doc_id: r.copies for r in mixing.plan_mix(docs.repartition(3)).collect()}
    assert {r.doc_id: r.copies for r in rows} == again
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    weights = dict(zip(["Z", "a", "b", None], [5, 2, 1, 5], strict=True))
    want, fixed = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in fixed)
        heavy = sum(w for s, w in weights.items() if s not in fixed)
        want = {s: 3 * sizes[s] if s in fixed else left * w / heavy for s, w in weights.items()}
        over = {s for s in weights if want[s] > 3 * sizes[s] + 1e-6}
        if not over:
            break
        fixed |= over
    largest = max(r["size"] for r in rows)
    for r in rows:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= largest for s in weights)


def test_mix_uses_the_budget(spark):
    texts = [(i, "word " * (100 + i % 7), f"s{i % 20:02}") for i in range(160)] + [(160, None, "silent")]
    rows = mixing.plan_mix(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()
    budget, taken = sum(r["size"] for r in rows), defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
    assert budget - 106 < sum(taken.values()) <= budget
    assert all(abs(taken[r.source] - r.target) < 75 for r in rows)


def test_near_copy_groups(spark, docs):
    texts = {r[0]: (r[1] or "").encode() for r in documents()}

    def plain(text):
        words = text.lower().split()
        parts = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2)
    got = near_copies.group_near_copies(docs, ["doc_id"]).collect()
    assert {r.doc.doc_id: r.print % (1 << 64) for r in got} == prints
    ours = defaultdict(set)
    for r in got:
        ours[r.component].add(r.doc.doc_id)
    assert sorted(map(sorted, ours.values())) == sorted(sorted(i for i in group if group[i] == g) for g in set(group.values()))


def test_near_pairs_match_brute_force():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 6).astype(np.uint64)
    values = np.unique(base[rng.integers(0, 6, 400)] ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 9, 400).astype(np.uint64)))
    group = np.sort(rng.integers(0, 3, len(values)))
    a, b = near_copies.near_pairs(values, group, 2)
    want = {(i, j) for j in range(len(values)) for i in range(j) if group[i] == group[j] and int(values[i] ^ values[j]).bit_count() <= 2}
    assert len(a) == len(want) > 100 and set(zip(a.tolist(), b.tolist(), strict=True)) == want


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 24))
    x = (centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 24)) * 0.7).astype(np.float32)
    x[5] = x[20] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24), (9060, [None] * 24), (None, rows[1][1]), (9080, [1.0])]
    found = vector_search.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), "vec_id % 20 = 0").collect()
    by_query = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query[r.query_id].append(r)
    assert by_query.keys() == set(range(0, 3000, 20))
    exact, hits = x.astype(float), 0
    for q, best in by_query.items():
        scores = (exact * exact[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        hits += len({r.vec_id for r in best} & set(order))
        assert [r["rank"] for r in best] == list(range(1, 21)) and q not in {r.vec_id for r in best}
        assert all(r.score == pytest.approx(scores[r.vec_id], abs=1e-12) for r in best)
    assert hits / (20 * len(by_query)) >= 0.95


def test_few_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [0.5, -1.0])], "vec_id long, embedding array<float>")
    assert [(r["rank"], r.vec_id) for r in vector_search.nearest(few, "vec_id = 0").collect()] == [(1, 1), (2, 2)]
    assert vector_search.nearest(few.limit(0), "vec_id = 0").count() == 0
    wide = spark.createDataFrame([(3, [1.0, 0.0, 0.0]), (4, [2.0, 1.0, 0.0])], few.schema)
    both = vector_search.nearest(few.union(wide), "vec_id in (0, 3)").collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in both) == [(0, 1, 1), (0, 2, 2), (3, 1, 4)]


def test_token_files_round_trip(spark, docs):
    tokenizer = Tokenizer.from_str(token_files.tokenizer_text())
    got = {r.doc_id: r for r in token_files.tokenized(docs, new_scratch_dir(spark, "tokens"), token_files.tokenizer_text()).collect()}
    start = 0
    for i, text, *_ in documents():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_pieces_encode_as_whole_texts():
    """Texts made up of contractions, marks, white space and the names of special tokens."""
    encoder, rng = token_files.Encoder(token_files.tokenizer_text(), "<u2"), random.Random(1)
    parts = ["a", "it's", "'s", "don't'", "ñandú", "\u0120x", "<|endoftext|>", "3a", "x.", "x%%%", "a\nb", "\n", "\t", "", "\u3000x", "x\x1c", "中文。", "🙂'", "_a", "x²,", "\x00"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(2000)]
    whole = encoder.ids(texts)
    for at in range(0, len(texts), 50):
        assert list(encoder.encode(pa.array([t.encode() for t in texts[at : at + 50]]))) == whole[at : at + 50]


def test_benchmark_windows(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(30)] + ["É", "日本"]
    items = [(k, " ".join(rng.choices(words, k=rng.choice([3, 12, 13, 14, 40])))) for k in range(12)] + [(50, None), (51, "..."), (None, "lone")]
    texts = []
    for _ in range(60):
        piece = rng.choice(items[:12])[1].upper().replace(" ", rng.choice([" ", "--", "\n"]))
        texts.append(" ".join([*rng.choices(words, k=rng.randrange(300)), piece[rng.randrange(5) :], "lonely"]))
    texts += [None, "", "!!", items[3][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for name, text in items:
        own = split(text)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[k : k + 13])].add(str("" if name is None else name))
    for limit in (1 << 20, 200):
        monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", limit)
        got = {r.doc.doc_id: r for r in decontamination.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"), ["doc_id"]).collect()}
        for i, text in enumerate(texts):
            own, hit, names = split(text), set(), set()
            for w, whose in windows.items():
                for k in range(len(own) - len(w) + 1):
                    if tuple(own[k : k + len(w)]) == w:
                        hit.update(range(k, k + len(w)))
                        names |= whose
            r = got[i]
            assert (r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) == (len(own), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(own))
            for s in r.spans:
                assert split(text.encode()[s.start : s.end].decode()) == own[s.first : s["last"]]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    plain = [f"word{k}" for k in range(400)]
    # Made-up insults, in inflected forms.
    bad = [f"grub{end}" for end in ("s", "ly", "ing")] + [f"snivel{end}" for end in ("", "er")]
    rows, labels = [], []
    for i in range(1500):
        toxic = rng.random() < 0.15
        words = rng.choices(plain, k=rng.randrange(20, 200)) + (rng.choices(bad, k=6) if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        if rng.random() < 0.5:
            labels.append((i, int(toxic)))
    rows += [(None, "grubs"), (5000, None), (5001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, toxic int")
    got = {r.doc.doc_id: r.score for r in toxicity.score_texts(docs, toxicity.learn(docs, marks), ["doc_id"]).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values()) and got[5000] == got[5001] < 0.7
    held = [(got[i], y) for i, y in labels if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean([(s >= 0.7) == y for s, y in held]) > 0.97


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    marks = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert line_dedup.drop_common_lines(none).count() == mixing.plan_mix(none).count() == 0
    assert near_copies.group_near_copies(none, ["doc_id"]).count() == 0
    assert token_files.tokenized(none, new_scratch_dir(spark, "tokens"), token_files.tokenizer_text()).count() == 0
    assert toxicity.score_texts(none, toxicity.learn(none, marks), ["doc_id"]).count() == 0
    assert decontamination.find_benchmark(docs, items, ["doc_id"]).where("n_hit > 0").count() == 0
