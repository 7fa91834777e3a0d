"""Degenerate inputs: no edges at all, self-loops only, zero weights."""

from __future__ import annotations

from acctlink.functions.cleaning import clean_registrations
from acctlink.functions.schema import REGISTRATIONS_SCHEMA
from acctlink.plans import jobs
from acctlink.sources.tables import Scoring


def test_registrations_without_pairs_give_empty_results(spark, tmp_path):
    # Made-up registrations that share nothing.
    rows = [(i, f"a{i}", 0, f"10.{i}.0.1", i, f"1{i:010d}", f"n{i}", f"w{i}", f"d{i}", "t")
            + (None,) * 12 for i in range(5)]
    clean = clean_registrations(spark.createDataFrame(rows, REGISTRATIONS_SCHEMA))
    run = jobs.cluster_registrations(clean, Scoring(), str(tmp_path / "run"))
    assert run.graph.count() == 0
    assert run.rows.count() == 0
    hist = run.louvain.history.collect()
    assert [(h.level, h.n_vertices, h.modularity_clamped) for h in hist] == [(0, 0, 0.0)]
