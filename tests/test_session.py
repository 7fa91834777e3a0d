"""Jobs of many steps free the disk of each step."""

from __future__ import annotations

from acctlink.operators.components import connected_components
from acctlink.session import CLEANUP_CONF, frees_shuffles


def test_shuffle_files_are_freed_while_jobs_run(spark):
    before, seen = spark.conf.get(CLEANUP_CONF, "false"), []

    @frees_shuffles
    def job(df):
        connected_components(df)
        seen.append(spark.conf.get(CLEANUP_CONF))

    job(spark.createDataFrame([(1, 2)], "a long, b long"))
    assert seen == ["true"]
    assert spark.conf.get(CLEANUP_CONF) == before
