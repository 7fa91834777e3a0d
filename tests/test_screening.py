"""Earlier lookalikes and bursts of sign-ups, against plain Python over the same rows."""

from __future__ import annotations

from itertools import groupby

from acctlink.functions.cleaning import clean_registrations
from acctlink.operators.linkage import SCORED_ATTRIBUTES
from acctlink.operators.screening import earlier_matches, registration_bursts
from acctlink.plans.jobs import membership_changes
from acctlink.sources.tables import Scoring

SCORING = Scoring()


def _keys(r):
    values = {"ip_prefix": r.client_ip.rpartition(".")[0] or r.client_ip, "device_id": r.device_id,
              "wifi_mac": r.wifi_mac, "nickname": r.nickname}
    return {(k, v) for k, v in values.items() if v not in SCORING.placeholders}


def _score(a, b):
    return sum(w for c, w in SCORING.weights.items() if a[c] == b[c]
               and not (c in SCORING.skip_placeholders and a[c] in SCORING.placeholders))


def _clean(spark, data_root):
    clean = clean_registrations(spark.read.parquet(f"{data_root}/odd/registrations.parquet"))
    assert {*SCORED_ATTRIBUTES} == {*SCORING.weights}
    return clean, [r for r in clean.collect() if r.reg_time is not None]


def test_earlier_matches(spark, data_root):
    clean, rows = _clean(spark, data_root)
    blocks = {}
    for r in rows:
        for k in _keys(r):
            blocks.setdefault(k, []).append(r)
    best = {}
    for block in blocks.values():
        for a in block:
            for b in block:
                if a.account_id != b.account_id and b.reg_time < a.reg_time and (s := _score(a, b)) > 3:
                    found = (-s, b.short_id, b.account_id.encode(), b.account_id)
                    at = (a.short_id, a.account_id)
                    best[at] = min(best.get(at, found), found)
    expected = {(*at, m[1], m[3], -m[0]) for at, m in best.items()}
    for tile_rows in (2000, 5):
        got = earlier_matches(clean, SCORING, tile_rows).collect()
        assert expected and {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_bursts(spark, data_root):
    clean, rows = _clean(spark, data_root)
    expected = set()
    keyed = sorted((*k, r.reg_time, r.account_id) for r in rows for k in _keys(r))
    for key, block in groupby(keyed, key=lambda x: x[:2]):
        runs = []
        for _, _, time, account in block:
            if not runs or time - runs[-1][1] > 3600:
                runs.append([time, time, set()])
            runs[-1][1] = time
            runs[-1][2].add(account)
        expected |= {(*key, a, b, len(who)) for a, b, who in runs if len(who) > 1}
    got = registration_bursts(clean, SCORING).collect()
    assert expected and {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_burst_edges(spark, data_root):
    clean, _ = _clean(spark, data_root)
    one = clean.where("device_id not in ('', '0:0:0:0:0:0')").limit(1).drop("account_id", "reg_time")
    times = spark.createDataFrame([(-1, "a"), (3599, "b"), (7200, "c"), (7200, "c")], "reg_time long, account_id string")
    got = registration_bursts(one.crossJoin(times), SCORING).where("key_type = 'device_id'").collect()
    assert [tuple(r)[2:] for r in got] == [(-1, 3599, 2)]


def test_changes_per_level(spark):
    levels = spark.createDataFrame([(0, 1, 1), (0, 2, 1), (1, 1, 9), (1, 2, 1)], "level int, id long, community long")
    assert {tuple(r) for r in membership_changes(levels).collect()} == {(0, 2, 2, 1), (1, 1, 1, 9)}
