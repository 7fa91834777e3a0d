"""Reports without a fixed SQL result: approximate quantiles and community summaries."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from acctlink.operators import linkage_sql
from acctlink.plans import jobs
from acctlink.plans import queries as q
from helpers import duck_connection


def test_block_size_quantiles_within_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r.key_type: r for r in q.block_size_quantiles(spark, tables).collect()}
    con = duck_connection(tables)
    sizes = con.execute(linkage_sql.BLOCK_SIZES_SQL).fetchall()
    by_type = {}
    for key_type, _key, n_rows, _acc, _pairs in sizes:
        by_type.setdefault(key_type, []).append(n_rows)
    assert set(got) == set(by_type)
    for key_type, values in by_type.items():
        values.sort()
        n = len(values)
        row = got[key_type]
        assert row.n_blocks == n and row.max_rows == values[-1]
        for p, reported in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = max(0, math.ceil(p * n) - 1)
            ranks = [i for i, v in enumerate(values) if v == reported]
            assert ranks, (key_type, p, reported)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_community_reports_agree(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    clean = q._clean(spark, tables)
    run = jobs.cluster_registrations(clean, q._scoring(spark, tables), str(tmp_path / "run"))
    rows = run.rows
    summary = jobs.community_summary(rows)
    assert summary.agg(F.sum("n_members")).first()[0] == rows.count()
    assert rows.select("community").distinct().count() == summary.count()
    assert run.communities.count() == rows.count()
    clustered = run.louvain.membership.select("id").distinct().count()
    assert clustered == run.graph.select(F.explode(F.array("src", "dst"))).distinct().count()
    hist = run.louvain.history.orderBy("level").collect()
    assert hist[-1].n_communities == run.louvain.membership.select("community").distinct().count()
