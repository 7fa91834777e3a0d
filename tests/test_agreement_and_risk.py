"""Agreement counts, thresholds, risk and community reports against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from math import log2

import pytest

from acctlink.functions.cleaning import clean_registrations
from acctlink.functions.schema import SCORED_ATTRIBUTES
from acctlink.operators import thresholds
from acctlink.operators.accounts import nickname_series
from acctlink.operators.agreement import compared_counts, fit_weights, missed_links
from acctlink.operators.risk import account_risk
from acctlink.operators.thresholds import compare_thresholds
from acctlink.plans.jobs import community_evidence
from acctlink.sources.tables import Scoring, read_table

SCORING = Scoring()


@pytest.fixture(scope="module")
def compared(spark, data_root):
    """Cleaned rows, and each pair of them as (agreeing attributes, shares a block, ids)."""
    regs = read_table(spark, f"{data_root}/odd", "registrations")
    clean = clean_registrations(regs.where("short_id % 5 = 0"))
    rows = clean.collect()
    clean = spark.createDataFrame(rows, clean.schema)
    known, pairs = SCORING.placeholders, []
    for a, b in combinations(rows, 2):
        if a.account_id == b.account_id:
            continue
        agree = tuple(sorted(c for c in SCORING.weights if a[c] == b[c] and not (c in SCORING.skip_placeholders and a[c] in known)))
        networks = [r.client_ip.rpartition(".")[0] if "." in r.client_ip else r.client_ip for r in (a, b)]
        block = networks[0] == networks[1] and networks[0] not in known
        block = block or any(a[c] == b[c] and a[c] not in known for c in ("device_id", "wifi_mac", "nickname"))
        pairs.append((agree, block, frozenset((a.short_id, b.short_id))))
    return clean, pairs


def score(agree):
    return sum(SCORING.weights[c] for c in agree)


def test_missed_links(compared):
    clean, pairs = compared
    expected = Counter(agree for agree, block, _ in pairs if not block and score(agree) > 3)
    assert expected and {tuple(r) for r in missed_links(clean, SCORING).collect()} == {(",".join(s), score(s), n) for s, n in expected.items()}


@pytest.mark.parametrize("most_rows", [3, 2_000])
def test_compared_counts_in_small_and_large_blocks(compared, most_rows):
    clean, pairs = compared
    expected = Counter(agree for agree, block, _ in pairs if block)
    names = list(SCORED_ATTRIBUTES)
    got = {tuple(sorted(a for i, a in enumerate(names) if r.agreeing >> i & 1)): int(r.n_pairs)
           for r in compared_counts(clean, SCORING, most_rows).collect()}
    assert got == expected


def test_fitted_weights(compared):
    clean, pairs = compared
    counts = Counter(agree for agree, block, _ in pairs if block)
    p, m, u = 0.1, dict.fromkeys(SCORING.weights, 0.9), dict.fromkeys(SCORING.weights, 0.1)
    for _ in range(100):
        r = {}
        for s in counts:
            yes, no = p, 1 - p
            for c in SCORING.weights:
                yes, no = (yes * m[c], no * u[c]) if c in s else (yes * (1 - m[c]), no * (1 - u[c]))
            r[s] = yes / (yes + no)
        total = sum(n * r[s] for s, n in counts.items())
        p = total / counts.total()
        for c in SCORING.weights:
            m[c] = (1 + sum(n * r[s] for s, n in counts.items() if c in s)) / (2 + total)
            u[c] = (1 + sum(n * (1 - r[s]) for s, n in counts.items() if c in s)) / (2 + counts.total() - total)
    got = {r.attribute: r for r in fit_weights(clean, SCORING).collect()}
    assert got.keys() == m.keys()
    for c, r in got.items():
        assert (r.m, r.u, r.weight) == pytest.approx((m[c], u[c], log2(m[c] / u[c])), rel=1e-9)
    assert fit_weights(clean.limit(0), SCORING).isEmpty() and missed_links(clean.limit(0), SCORING).isEmpty()


def test_thresholds(compared):
    clean, pairs = compared
    expected = []
    for t in range(13):
        links = {ids for agree, block, ids in pairs if block and score(agree) > t}
        group = {i: {i} for ids in links for i in ids}
        for ids in links:
            joined = set().union(*(group[i] for i in ids))
            group.update(dict.fromkeys(joined, joined))
        sizes = [len(g) for g in {id(g): g for g in group.values()}.values()]
        expected.append((t, len(links), len(group), len(sizes), max(sizes, default=0)))
    assert sorted(map(tuple, compare_thresholds(clean, SCORING).collect())) == expected
    assert {tuple(r)[1:] for r in compare_thresholds(clean.limit(0), SCORING).collect()} == {(0, 0, 0, 0)}


def test_weak_links_are_counted_but_not_searched(spark, data_root, monkeypatch):
    """In one network of 60 accounts that share only their client version, all 1,770 pairs link."""
    columns = clean_registrations(read_table(spark, f"{data_root}/odd", "registrations")).schema
    own = {"client_ip": "10.9.8.{}", "account_id": "a{}", "short_id": None, "client_version": 7}
    rows = [tuple(i if f.name == "short_id" else 7 if f.name == "client_version" else own[f.name].format(i) if f.name in own
                  else f"{f.name}{i}" if f.dataType.simpleString() == "string" else None for f in columns) for i in range(60)]
    searched = []

    def search(links):
        searched.append(links.count())
        return components(links)

    components = thresholds.connected_components
    monkeypatch.setattr(thresholds, "connected_components", search)
    found = compare_thresholds(spark.createDataFrame(rows, columns), SCORING, [0, 1]).collect()
    assert sorted(map(tuple, found)) == [(0, 1770, 60, 1, 60), (1, 0, 0, 0, 0)]
    assert sum(searched) < 120


def walk_ends(edges, flagged, steps=20):
    ways, ids = defaultdict(Counter), {i for a, b, _ in edges for i in (a, b)}
    for a, b, w in {(a, b, 1.0 if w is None else w) for a, b, w in edges}:
        if 0 < w < float("inf"):
            ways[a][b] += w
            ways[b][a] += w
    starts, score = flagged & ids, Counter()
    at = {i: 1 / len(starts) for i in starts}
    for step in range(steps + 1):
        after = Counter()
        for i, chance in at.items():
            stop = 0.15 if i in ways and step < steps else 1.0
            score[i] += stop * chance
            for j, w in ways[i].items() if stop < 1 else ():
                after[j] += (1 - stop) * chance * w / sum(ways[i].values())
        at = after
    return {i: (i in starts, score[i]) for i in ids}


@pytest.mark.parametrize("hot_rows", [1, 1_000_000])
def test_account_risk(spark, hot_rows):
    edges = [(1, 2, 3.0), (1, 2, 3.0), (2, 1, 1.0), (2, 2, 2.0), (2, 3, None), (4, 5, 0.0), (6, 7, -1.0), (6, 6, float("nan")),
             (8, 9, 1.0), (2, 10, 0.5), (2, 11, 0.5)]
    frame = spark.createDataFrame(edges, "src long, dst long, weight double")
    for flagged in ({1, 5, 6, 99}, {2}, {99}, set()):
        listed = spark.createDataFrame([(i,) for i in [*flagged, *flagged, None]], "account long")
        got = {r.id: (r.flagged, r.score) for r in account_risk(frame, listed, hot_rows=hot_rows).collect()}
        expected = walk_ends(edges, flagged)
        assert got.keys() == expected.keys() and all(got[i][0] == expected[i][0] for i in got)
        assert all(abs(got[i][1] - expected[i][1]) < 1e-12 for i in got)
        assert sum(s for _, s in got.values()) == pytest.approx(1 if flagged & got.keys() else 0)


def test_nickname_series(spark):
    # Made-up nicknames.
    rows = [(" Zoé_01", "a", 5), ("zoé_2\t", "b", None), ("ZOÉ_2", "b", 3), ("zoe_1", "c", 1), ("7", "a", 1), ("8", "b", 1), (None, "d", 1),
            ("x1", "a", 1), ("x2", "a", 1), ("y1", "a", 1), ("y1", "b", 1), ("k 1", "a", None), ("k 01", "b", None), ("n٣", "a", 1), ("n٤", "b", 1), ("", "e", 1)]
    frame = spark.createDataFrame(rows, "nickname string, account_id string, reg_time long")
    assert {tuple(r) for r in nickname_series(frame).collect()} == {("zoé_", 2, 2, 3, 5), ("k ", 2, 2, None, None)}


def test_community_evidence(spark):
    columns = "community long, short_id long, client_ip string, device_id string, wifi_mac string, nickname string, phone_prefix string"
    rows = [(1, 1, "10.0.0.1", "d", "0:0:0:0:0:0", "", "13"), (1, 1, "10.0.0.2", "d", "w", "", "13"), (1, 2, "10.0.0.9", "e", "0:0:0:0:0:0", "", ""),
            (1, 3, "10.0.1.9", "d", "w", "n", ""), (1, 4, "", "", "", "", ""), (2, 5, "10.0.0.1", "d", "w", "n", "13")]
    for hot_rows in (1, 100):
        got = community_evidence(spark.createDataFrame(rows, columns), SCORING, hot_rows).collect()
        assert {tuple(r) for r in got} == {(1, "network", "10.0.0", 2, 0.5), (1, "device", "d", 2, 0.5), (1, "wifi", "w", 2, 0.5)} and len(got) == 3
