"""Raw text files read into numbered lines, then through the log readers."""

from __future__ import annotations

from acctlink.sources import logs
from acctlink.sources.text import read_text_lines


def test_lines_are_numbered_per_file(spark, tmp_path):
    # Made-up files, with a carriage return and a blank line on purpose.
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "b.txt").write_text("x0\nx1\r\n\nx3\n")
    (folder / "a.txt").write_text("".join(f"line {i}\n" for i in range(5000)))
    rows = read_text_lines(spark, str(folder)).collect()
    got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in rows}
    assert got[("b.txt", 0)] == "x0"
    assert got[("b.txt", 1)] == "x1\r"
    assert got[("b.txt", 2)] == ""
    assert got[("b.txt", 3)] == "x3"
    assert all(got[("a.txt", i)] == f"line {i}" for i in range(5000))
    assert len(got) == 5004


def test_text_log_through_the_parser(spark, tmp_path):
    # A made-up log with a repeated header and a blank line.
    folder = tmp_path / "reg"
    folder.mkdir()
    header = "\t".join(f"h{i}" for i in range(18))
    row = "\t".join(["d", "u1", "5", "", "1.2.3.4", "7", "13800001234"] + [""] * 10 + ["9"])
    (folder / "p0.tsv").write_text(f"{header}\n{row}\n\n{header}\n")
    parsed = logs.parse_log(read_text_lines(spark, str(folder))).collect()
    assert [(r.short_id, r.phone_prefix) for r in parsed] == [(9, "1380000")]
