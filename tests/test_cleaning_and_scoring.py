"""Cleaning rules and pair scoring on small hand-built registrations."""

from __future__ import annotations

from pyspark.sql import functions as F

from acctlink.functions import cleaning
from acctlink.functions.schema import REGISTRATIONS_SCHEMA
from acctlink.operators import linkage
from acctlink.sources.tables import Scoring


def _values(spark, values, rule):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


def test_device_family(spark):
    assert _values(spark, ["10.1.2.3", ".5", "::1", "", "Android-6.0"], cleaning.device_family) == [
        "10", "", "::1", "", "Android-6"]


def test_phone_prefix(spark):
    assert _values(spark, ["13800001234", "12345", "1234", "123", "+86 138****"],
                   cleaning.phone_prefix) == ["1380000", "1", "", "123", "+86 138"]


def test_ip_prefix(spark):
    assert _values(spark, ["10.1.2.3", "10.1", "1.2.", "::1", "::ffff:10.0.0.7", ""],
                   cleaning.ip_prefix) == ["10.1.2", "10", "1.2", "::1", "::ffff:10.0.0", ""]


def test_flag_informative(spark):
    assert _values(spark, ["", "0:0:0:0:0:0", "00:00:00:00:00:00", " ", "unknown"],
                   cleaning.is_informative) == [False, False, True, True, True]


Z = "0:0:0:0:0:0"
# Made-up registrations: (short_id, account_id, client_ip, client_version, phone,
# nickname, wifi_mac, device_id, device_type).
PAIR_ROWS = [
    (1, "a", "10.0.0.1", 1, "13800000001", "ann", "w1", "d1", "android-6.0"),
    (2, "b", "10.0.0.1", 1, "13800000002", "ann", "w1", "d1", "android-6.1"),
    (3, "c", "10.0.0.9", 1, "13800000003", "cat", Z, "", "android-6"),
    (4, "d", "10.0.0.8", 1, "13800000004", "dan", Z, "", "ios-10.3"),
    (5, "e", "10.0.5.1", 1, "13800000005", "eve", "w5", "d5", "android-6.0"),
    (6, "f", "", 6, "1111", "", "w6", "d6", "t6"),
    (7, "g", "", 7, "2222", "", "w6", "d7", "t7"),
    (8, "h", "", 8, "3333", "", Z, "", "t8"),
    (9, "i", "10.0.9.1", 9, "13900000009", "ivy", "w9", "d9", "t9"),
    (10, "i", "10.0.9.1", 9, "13900000009", "ivy", "w9", "d9", "t9"),
    (11, "k", "10.0.11.1", 11, "15100000011", "kim", "w11", "dx", "t11"),
    (12, "l", "10.0.12.1", 12, "15200000012", "lee", "w12", "dx", "t12"),
    (13, "m", "10.0.13.1", 12, "15300000013", "max", "w13", "dx", "t13"),
]


def registrations(spark, rows):
    full = [(s, a, 0, ip, v, ph, n, w, d, t) + (None,) * 12 for s, a, ip, v, ph, n, w, d, t in rows]
    return spark.createDataFrame(full, REGISTRATIONS_SCHEMA)


def test_similarity_graph_cases(spark):
    clean = cleaning.clean_registrations(registrations(spark, PAIR_ROWS))
    got = sorted(tuple(r) for r in linkage.similarity_graph(clean, Scoring()).collect())
    assert got == [(1, 2, 13.0), (1, 3, 4.0), (2, 3, 4.0), (6, 7, 8.0), (12, 13, 4.0)]


def test_tiling_does_not_change_pairs(spark):
    # A made-up hot block: 60 accounts on one Wi-Fi, so small tiles split it.
    rows = [(100 + i, f"x{i % 45}", f"10.9.{i % 3}.{i}", i % 2, f"1500000{i:04d}", f"n{i % 4}",
             "hot-wifi", f"dev{i % 5}", "android-7.0") for i in range(60)]
    rows += [(100, "x0", "10.9.0.0", 0, "15000000000", "n0", "hot-wifi", "dev0", "android-7.0")]
    clean = cleaning.clean_registrations(registrations(spark, rows))
    base = sorted(tuple(r) for r in linkage.score_pairs(clean, Scoring(), tile_rows=10_000).collect())
    for tile in (3, 7, 25):
        got = sorted(tuple(r) for r in linkage.score_pairs(clean, Scoring(), tile_rows=tile).collect())
        assert got == base


def test_candidate_pairs_count_key_types(spark):
    clean = cleaning.clean_registrations(registrations(spark, PAIR_ROWS))
    pairs = {(r.a_short_id, r.b_short_id): r.n_key_types
             for r in linkage.candidate_pairs(clean, Scoring()).collect()}
    assert pairs[(1, 2)] == 4
    assert pairs[(1, 3)] == 1
    assert (9, 10) not in pairs
    assert (6, 8) not in pairs


def test_block_sizes_count_pairs(spark):
    clean = cleaning.clean_registrations(registrations(spark, PAIR_ROWS))
    sizes = {(r.key_type, r.key): (r.n_rows, r.n_accounts, r.n_pairs)
             for r in linkage.block_sizes(clean, Scoring()).collect()}
    assert sizes[("wifi_mac", "w9")] == (2, 1, 0)
    assert sizes[("device_id", "dx")] == (3, 3, 3)
    assert ("wifi_mac", Z) not in sizes


def test_pairing_plan_has_no_cartesian_product_or_python(spark):
    clean = cleaning.clean_registrations(registrations(spark, PAIR_ROWS))
    plan = linkage.similarity_graph(clean, Scoring())._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan
