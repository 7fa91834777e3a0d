"""Streaming ingest and incremental similarity graph: batches, restarts, replays."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from acctlink.functions.cleaning import clean_registrations
from acctlink.functions.schema import LINES_SCHEMA, REGISTRATIONS_SCHEMA
from acctlink.operators import linkage
from acctlink.sources import logs
from acctlink.sources.tables import Scoring
from acctlink.streaming import ingest, similarity


def _slices(df, n):
    """Split ``df`` into ``n`` Arrow tables by a hash of each row."""
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    return [sliced.where(F.col("_slice") == i).drop("_slice").toArrow() for i in range(n)]


def _write_files(tables, folder, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, table in enumerate(tables, start):
        pq.write_table(table, f"{folder}/part_{i:02d}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_ingest_survives_restart(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/odd/reg_compact_lines.parquet")
    parts = _slices(lines, 4)
    staged = str(tmp_path / "staged")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    # First run sees two files, then stops; the restart also sees the other two.
    _write_files(parts[:2], staged)
    ingest.start_ingest(spark, staged, out, ck, max_files_per_trigger=1).awaitTermination()
    _write_files(parts[2:], staged, start=2)
    ingest.start_ingest(spark, staged, out, ck, max_files_per_trigger=1).awaitTermination()
    good, bad = logs.ingest_log(lines)
    assert _rows(ingest.registrations(spark, out)) == _rows(good)
    assert _rows(ingest.quarantine(spark, out)) == _rows(bad)


def test_replayed_batch_does_not_duplicate(spark, tmp_path):
    # Made-up lines: a header, one valid line and one malformed line.
    header = "\t".join(f"h{i}" for i in range(18))
    line = "\t".join(["d", "u1", "5", "", "1.2.3.4", "7"] + [""] * 11 + ["42"])
    batch = spark.createDataFrame([("a", 0, header), ("a", 1, line), ("a", 2, "bad")], LINES_SCHEMA)
    out = str(tmp_path / "out")
    ingest.ingest_batch(batch, 0, out)
    ingest.ingest_batch(batch, 0, out)
    assert [r.short_id for r in ingest.registrations(spark, out).collect()] == [42]
    assert [r.reason for r in ingest.quarantine(spark, out).collect()] == ["missing_field"]


def test_incremental_graph_equals_batch_graph(spark, data_root, tmp_path):
    regs = spark.read.parquet(f"{data_root}/odd/registrations.parquet")
    src = str(tmp_path / "regs")
    _write_files(_slices(regs, 3), src)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    scoring = Scoring()
    similarity.start_similarity(spark, src, out, ck, scoring, max_files_per_trigger=1).awaitTermination()
    expected = linkage.similarity_graph(clean_registrations(regs), scoring)
    assert _rows(similarity.graph_so_far(spark, out)) == _rows(expected)


def test_cross_pairs_with_tiles_match_untiled(spark):
    # Made-up rows: one busy Wi-Fi block split between an old and a new batch.
    rows = [(i, f"acc{i % 17}", 0, f"10.1.{i % 4}.{i}", i % 3, f"1390000{i:04d}", f"nick{i % 5}",
             "busy-wifi", f"dev{i % 6}", "android-7.1") + (None,) * 12 for i in range(80)]
    df = spark.createDataFrame(rows, REGISTRATIONS_SCHEMA)
    scoring = Scoring()
    clean = clean_registrations(df)
    old = linkage.pairing_rows(clean.where(F.col("short_id") < 50), scoring).distinct()
    new = linkage.pairing_rows(clean.where(F.col("short_id") >= 50), scoring).distinct()
    key = ["a_short_id", "a_account_id", "b_short_id", "b_account_id", "score"]
    base = _rows(similarity.cross_row_pairs(new, old, scoring, tile_rows=10_000).select(*key))
    tiled = _rows(similarity.cross_row_pairs(new, old, scoring, tile_rows=7).select(*key))
    assert base == tiled and len(base) > 0


def test_streams_read_tables_of_part_files(spark, data_root, tmp_path):
    tables = str(tmp_path / "tables")
    for name in ("registrations", "reg_compact_lines", "attribute_weights", "placeholder_values"):
        table = spark.read.parquet(f"{data_root}/odd/{name}.parquet")
        table.repartition(2).write.parquet(f"{tables}/{name}.parquet")
    lines = spark.read.parquet(f"{tables}/reg_compact_lines.parquet")
    assert _rows(ingest.stream_registration_ingest(spark, tables)) == _rows(logs.ingest_log(lines)[0])
    clean = clean_registrations(spark.read.parquet(f"{tables}/registrations.parquet"))
    assert _rows(similarity.stream_similarity_edges(spark, tables)) == _rows(linkage.similarity_graph(clean, Scoring()))


def test_streams_without_rows(spark, tmp_path):
    out = str(tmp_path / "none")
    assert ingest.registrations(spark, out).count() == ingest.quarantine(spark, out).count() == 0
    assert similarity.graph_so_far(spark, out).count() == 0


def test_empty_first_line_is_the_header(spark, tmp_path):
    # Made-up lines: the first is empty, so the next one is no header but a registration.
    line = "\t".join(["d", "u1", "5", "", "1.2.3.4", "7"] + [""] * 11 + ["42"])
    batch = spark.createDataFrame([("a", 0, ""), ("a", 1, line), ("b", 0, line)], LINES_SCHEMA)
    ingest.ingest_batch(batch, 0, str(tmp_path))
    assert ingest.registrations(spark, str(tmp_path)).count() == 2 == logs.ingest_log(batch)[0].count()
    assert ingest.quarantine(spark, str(tmp_path)).count() == 0


def test_history_without_files(spark, tmp_path):
    # Made-up rows: the first batch holds only placeholder keys and so leaves no history.
    def rows(start, key):
        return spark.createDataFrame([(i, f"acc{i}", 0, "", 1, "", key, "", key, "a-1") + (None,) * 12
                                      for i in range(start, start + 2)], REGISTRATIONS_SCHEMA)
    (tmp_path / "rows" / "epoch=0" / "_temporary").mkdir(parents=True)
    for epoch, batch in enumerate((rows(0, ""), rows(2, "x"), rows(4, "x"))):
        similarity.similarity_batch(batch, epoch, str(tmp_path), Scoring())
    assert {tuple(r)[:2] for r in similarity.graph_so_far(spark, str(tmp_path)).collect()} == {
        (a, b) for a in range(2, 6) for b in range(a + 1, 6)}
