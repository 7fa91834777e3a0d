"""Log and edge-list readers on small hand-built lines."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from acctlink.functions.schema import LINES_SCHEMA
from acctlink.sources import logs

# All log lines in this file are made up for the tests, including the
# deliberately malformed ones.
HEADER = "\t".join(f"h{i}" for i in range(18))


def compact(account, reg_time, ip, version, phone, nick, wifi, device, dtype, short_id, extra=0):
    f = [""] * 17
    f[1], f[2], f[4], f[5], f[6] = account, reg_time, ip, version, phone
    f[10], f[12], f[14], f[16] = nick, wifi, device, dtype
    return "\t".join(f + [""] * extra + [short_id])


def lines_df(spark, lines, name="a.tsv"):
    return spark.createDataFrame([(name, i, l) for i, l in enumerate(lines)], LINES_SCHEMA)


def test_headers_and_blank_lines_are_dropped(spark):
    lines = [HEADER, compact("u1", "5", "1.2.3.4", "7", "13800001234", '"q', "w", "d", "a.b", "1"),
             "", HEADER, " ", HEADER + "\r"]
    kept = [r.line_no for r in logs.read_log_lines(lines_df(spark, lines)).collect()]
    assert sorted(kept) == [1, 4, 5]


def test_compact_parse_cleans_and_keeps_text(spark):
    lines = [HEADER, compact("u1", "+5", "1.2.3.4", "7", "13800001234", '"q', "w", "d", "a.b", "11", extra=2)]
    row = logs.parse_log(lines_df(spark, lines)).collect()[0]
    assert (row.short_id, row.reg_time, row.phone_prefix, row.nickname, row.device_family) == (
        11, 5, "1380000", '"q', "a")


@pytest.mark.parametrize("bad,reason", [
    ("x\ty", "missing_field"),
    (compact("u", "2026-01-01", "", "7", "", "", "", "", "", "1"), "bad_reg_time"),
    (compact("u", "5", "", "", "", "", "", "", "", "1"), "bad_client_version"),
    (compact("u", "5", "", "NULL", "", "", "", "", "", "1"), "bad_client_version"),
    (compact("u", "5", "", "7", "", "", "", "", "", "1\r"), "bad_short_id"),
    (compact("u", "5", "", "7", "", "", "", "", "", "99999999999999999999"), "bad_short_id"),
    ("\t".join(["a"] * 10), "bad_reg_time"),
])
def test_compact_validation_reasons(spark, bad, reason):
    got = logs.validate_log(lines_df(spark, [HEADER, bad])).collect()
    assert [(r.line_no, r.reason) for r in got] == [(1, reason)]


def test_strict_parse_names_the_bad_line(spark):
    lines = [HEADER, compact("u", "5", "", "7", "", "", "", "", "", "1"), "short\tline"]
    with pytest.raises(PySparkException, match=r"a\.tsv:2"):
        logs.parse_log(lines_df(spark, lines)).collect()


def test_ingest_quarantines_instead_of_failing(spark):
    lines = [HEADER, compact("u", "5", "", "7", "", "", "", "", "", "1"), "short\tline"]
    good, bad = logs.ingest_log(lines_df(spark, lines))
    assert [r.line_no for r in good.collect()] == [1]
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(2, "missing_field")]
