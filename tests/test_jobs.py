"""Whole jobs: derived registrations with known levels, logs in both layouts, edge lists
and registrations that arrive after a run."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from acctlink.functions.cleaning import clean_registrations
from acctlink.operators.assignment import assign_new
from acctlink.plans import jobs
from acctlink.sources import logs
from acctlink.sources.tables import Scoring, read_table

# Made-up registrations: eight of every 20 events form a group that shares its attributes.
GROUPS = """
SELECT e AS short_id, concat('u', CASE WHEN e % 200 = 1 THEN e - 1 ELSE e END) AS account_id, 1700000000 + e AS reg_time,
  CASE WHEN ring THEN concat('10.', CAST(floor(c / 256) AS BIGINT), '.', c % 256, '.', (g % 3) * 2 + user_id % 3)
       WHEN e % 97 = 0 THEN '' ELSE concat('172.', CAST(floor(e / 512) AS BIGINT), '.', e % 256, '.', e % 251) END AS client_ip,
  600 + user_id % 4 AS client_version,
  concat(CASE WHEN ring THEN 1380000 + c * 2 + e % 2 ELSE 1500000 + user_id END, lpad(CAST(e % 10000 AS STRING), 4, '0')) AS phone,
  CASE WHEN ring THEN concat('n', g, '_', user_id % 2) WHEN e % 11 = 0 THEN '' ELSE concat('p', e) END AS nickname,
  CASE WHEN ring AND event_type <> 'error' THEN concat('w', g) ELSE '0:0:0:0:0:0' END AS wifi_mac,
  CASE WHEN ring THEN concat('d', e - e % 3) WHEN e % 7 = 0 THEN '' ELSE concat('x', e) END AS device_id,
  concat(event_type, '-6.', e % 3) AS device_type
FROM (SELECT event_id AS e, user_id, event_type, event_id % 20 < 8 AS ring, CAST(floor(event_id / 20) AS BIGINT) AS g,
             CAST(floor(event_id / 60) AS BIGINT) AS c FROM {events}) t
"""


def cleaned(regs):
    """Cleaned registrations whose other attributes are empty."""
    return clean_registrations(regs.withColumns({c: F.lit("") for c in set(logs.FULL_COLUMNS).difference(regs.columns, ["phone_prefix", "device_family"])}))


def test_levels_of_derived_registrations(spark, data_root, tmp_path):
    regs = spark.sql(GROUPS, events=read_table(spark, f"{data_root}/sf0.01", "events"))
    run = jobs.cluster_registrations(cleaned(regs), Scoring(), str(tmp_path))
    levels = [(r.level, r.n_vertices, r.n_edges, r.passes, r.n_communities, round(r.modularity_clamped, 6), round(r.modularity, 6))
              for r in run.louvain.history.orderBy("level").collect()]
    assert levels == [(0, 4004, 12297, 4, 606, 0.836713, 0.836712), (1, 606, 679, 2, 223, 0.976991, 0.977103)]
    moved = [r.moved for r in run.louvain.trace.where("level = 0").orderBy("sweep").collect()]
    assert moved == [1981, 1207, 769, 538, 287, 165, 79, 58]
    saved = spark.read.parquet(f"{tmp_path}/final")
    assert run.rows.inputFiles() == saved.inputFiles()
    members = run.louvain.membership.join(run.profiles, run.profiles["short_id"] == run.louvain.membership["id"])
    assert members.select("community", *run.profiles.columns).exceptAll(saved).isEmpty() and members.count() == saved.count()


def log_line(layout: logs.Layout, width: int, short_id: int, device: str, nick: str) -> str:
    """A made-up log line whose filler fields name their position."""
    fields = [f"f{k}" for k in range(width)]
    values = {"account_id": f"ac{short_id}", "device_id": device, "nickname": nick, "device_type": "ios-9.1", "phone": "13800001234", "client_ip": f"10.0.{short_id}.1", "wifi_mac": f"w{short_id}"}
    for name, at in {**layout.text, **layout.numbers}.items():
        fields[at] = values.get(name, fields[at] if name in layout.text else "77")
    fields[-1] = str(short_id)
    return "\t".join(fields)


@pytest.mark.parametrize("layout, width", [(logs.COMPACT, 18), (logs.FULL, 37)])
def test_logs_are_clustered(spark, tmp_path, layout, width):
    rows = [log_line(layout, width, k, f"d{k // 3}", f"n{k // 3}") for k in range(6)] + [log_line(layout, width, 9, "lone", "lone")]
    text = ["a header", *rows[:3], "short", "", "a header", *rows[3:]]
    lines = spark.createDataFrame([("b.tsv", 0, "a header"), *(("a.tsv", k, t) for k, t in enumerate(text))], "file_name string, line_no long, line string")
    run = jobs.cluster_log(lines, Scoring(), str(tmp_path), layout)
    groups = {}
    for r in run.rows.collect():
        groups.setdefault(r.community, set()).add(r.short_id)
        assert (r.account_id, r.reg_time, r.device_family, r.phone_prefix) == (
            f"ac{r.short_id}", 77, "ios-9", "1380000" if layout is logs.COMPACT else "13800001234")
    assert sorted(map(sorted, groups.values())) == [[0, 1, 2], [3, 4, 5]]
    good, bad = logs.write_ingest(lines, str(tmp_path / "again"), layout)
    assert [(r.file_name, r.line_no, r.line, r.reason) for r in bad.collect()] == [("a.tsv", 4, "short", "missing_field")]
    assert {r.short_id for r in good.collect()} == {0, 1, 2, 3, 4, 5, 9}
    empty, none = logs.write_ingest(lines.limit(0), str(tmp_path / "empty"), layout)
    assert empty.isEmpty() and none.isEmpty()


def test_full_layout_values(spark):
    line = log_line(logs.FULL, 37, 5, "dev", "nick")
    lines = spark.createDataFrame([("a", 0, "h"), ("a", 1, line)], "file_name string, line_no long, line string")
    got = logs.parse_log(lines, logs.FULL).first().asDict()
    at = {"ad_source": 14, "android_id": 15, "mac_address": 16, "password_hash": 22, "phone_country": 24, "phone_province": 25, "phone_city": 26,
          "ip_country": 27, "ip_province": 28, "ip_city": 29, "imei": 30, "ssid": 34}
    assert got == {"short_id": 5, "account_id": "ac5", "reg_time": 77, "client_ip": "10.0.5.1", "client_version": 77, "phone_prefix": "13800001234",
                   "nickname": "nick", "wifi_mac": "w5", "device_id": "dev", "device_family": "ios-9", **{c: f"f{k}" for c, k in at.items()}}


def test_new_registrations_join_by_their_edges(spark):
    def regs(rows):
        """Made-up registrations that differ in all but device and nickname."""
        return cleaned(spark.createDataFrame(
            [(i, f"a{i}", i, f"10.{i}.0.1", i, f"{i:04d}1234", nick, f"w{i}", device, f"t{i}") for i, device, nick in rows],
            "short_id long, account_id string, reg_time long, client_ip string, client_version long, phone string, nickname string, wifi_mac string, device_id string, device_type string"))

    known = regs([(1, "d1", "x"), (2, "d1", "x"), (3, "d2", "y"), (4, "d2", "y"), (5, "d3", "z")])
    membership = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3)], "id long, community long")
    new = regs([(20, "d1", "x"), (21, "none", "none"), (23, "d9", "q"), (24, "d9", "q"), (2, "d1", "x"), (25, "d3", "z")])
    got = {r.short_id: (r.community, r.step, r.weight, r.n_communities) for r in assign_new(new, known, membership, Scoring()).collect()}
    assert got[20] == (1, 1, 10.0, 1) and got[2] == (1, 0, 0.0, 0)
    assert [got[k][0] for k in (21, 23, 24, 25)] == [None] * 4  # alone, or like vertices without a community
    # 30 is as close to both groups; 31 resembles only 30.
    bridge = cleaned(spark.createDataFrame(
        [(30, "b0", 1, "10.1.0.9", 1, "99991234", "x", "w3", "d2", "t9"), (31, "b1", 1, "10.77.0.9", 1, "99991234", "", "w77", "", "t9")],
        "short_id long, account_id string, reg_time long, client_ip string, client_version long, phone string, nickname string, wifi_mac string, device_id string, device_type string"))
    close = Scoring(threshold=1.5)
    joined = {r.short_id: r for r in assign_new(bridge, known, membership, close).collect()}
    assert joined[30].n_communities == 2 and joined[30].community == 3 and joined[30].step == 1
    assert assign_new(new.limit(0), known, membership, close).isEmpty()
