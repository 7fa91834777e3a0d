"""Edges formed from what strong pairs must agree on, against scoring every pair."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from acctlink.functions.cleaning import clean_registrations
from acctlink.operators import linkage
from acctlink.sources.tables import Scoring, load_scoring, read_table

SETTINGS = [
    {}, {"threshold": 5.0}, {"threshold": 1.5}, {"threshold": 0.0}, {"threshold": 50.0},
    {"weights": {"client_version": 0.5, "phone_prefix": 3.0, "nickname": 4.0, "client_ip": 1.0}},
    {"skip_placeholders": frozenset({"nickname", "phone_prefix"}), "threshold": 2.0},
    {"blocks": {"nickname": "nickname", "ip_prefix": "client_ip"}},
]


@pytest.mark.parametrize("settings", SETTINGS)
def test_strong_pairs_are_those_above_the_threshold(spark, data_root, settings):
    tables = f"{data_root}/odd"
    scoring = replace(load_scoring(spark, tables), **settings)
    clean = clean_registrations(read_table(spark, tables, "registrations"))
    every = linkage.candidate_row_pairs(clean, scoring).where(F.col("score") > scoring.threshold)
    strong = linkage.strong_row_pairs(clean, scoring, tile_rows=20)
    assert every.exceptAll(strong).isEmpty() and strong.exceptAll(every).isEmpty()


def test_rules_are_the_smallest_sets():
    rules = {(r.key_type, r.attributes) for r in linkage.edge_rules(Scoring())}
    assert ("device_id", ("client_version",)) in rules and ("wifi_mac", ("client_version", "device_family")) in rules
    assert not any(kt == "device_id" and len(attributes) != 1 for kt, attributes in rules)
    with pytest.raises(ValueError):
        linkage.edge_rules(Scoring(weights={"nickname": -1.0}))


def test_small_blocks_need_no_copy_for_each_rule(spark, data_root, monkeypatch):
    tables = f"{data_root}/odd"
    clean, scoring = clean_registrations(read_table(spark, tables, "registrations").where("short_id % 5 = 0")), load_scoring(spark, tables)
    expected = linkage.candidate_row_pairs(clean, scoring).where(F.col("score") > scoring.threshold).count()
    monkeypatch.setattr(linkage, "DIRECT_ROWS", 2_000)
    monkeypatch.setattr(linkage, "explode_rule_keys", None)
    assert linkage.strong_row_pairs(clean, scoring).count() == expected > 0


def test_pairs_of_identities_with_several_rows_keep_the_highest_score(spark):
    # Registrations made up for the test: the first two have one identity.
    rows = [(1, "a", "n1", "d1"), (1, "a", "n1", "d2"), (2, "b", "n1", "d2"), (3, "c", "n1", "d3")]
    clean = spark.createDataFrame(rows, "short_id long, account_id string, nickname string, device_id string")
    clean = clean.withColumns({c: F.lit("") for c in ("client_ip", "wifi_mac", "phone_prefix", "device_family")} | {"client_version": F.col("short_id")})
    got = {(r.a_short_id, r.b_short_id): r.score for r in linkage.score_pairs(clean, Scoring()).collect()}
    assert got == {(1, 2): 10, (1, 3): 7, (2, 3): 7}
