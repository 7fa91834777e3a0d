"""Drop lines that many documents share, with an index of lines that grows by batches.

The index is a set of sorted runs on levels. A batch first leaves out the lines that
the runs already know to be common, then adds what it has as a new run. When a level
is full, its runs are merged into one on the next level, so that a batch never has
to rewrite the whole index.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlink.llm.tables import stored, text_bytes, with_row
from acctlink.sources.tables import read_table

KEY = ["high", "low"]


def line_keys(text: bytes, least: int) -> Iterator[tuple[int, int] | None]:
    """For each line a 128-bit hash of what it says, or None if that is under
    ``least`` characters: white space at both ends and ASCII case don't count."""
    for line in text.split(b"\n"):
        line = line.strip()
        if len(line) < least or len(line) < 4 * least and len(line.decode("utf-8", "replace")) < least:
            yield None
            continue
        h = xxhash.xxh3_128_intdigest(line.lower())
        yield (h >> 64) - (1 << 63), (h & (1 << 64) - 1) - (1 << 63)


class LineIndex:
    """Lines seen so far: in how many documents, and in which last.

    Batches come with falling document keys, so the first batch that holds a line
    also holds its last document.
    """

    def __init__(self, common: int, full: int = 4):
        self.common, self.full = common, full
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return self.merged(runs) if runs else None

    @staticmethod
    def merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of distinct (high, low, row)."""
        new = lines.groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("row").alias("last"))
        known = self.runs()
        if known is not None:
            new = new.join(known.where(F.col("docs") >= self.common), KEY, "left_anti")
        self.levels[0].append(stored(new.sortWithinPartitions(*KEY), "lines-0"))
        for level, runs in enumerate(self.levels):
            if len(runs) < self.full:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(stored(self.merged(runs).sortWithinPartitions(*KEY), f"lines-{level + 1}"))
            runs.clear()

    def common_lines(self) -> DataFrame | None:
        known = self.runs()
        return known if known is None else known.where(F.col("docs") >= self.common).select(*KEY, "last")


def drop_common_lines(docs: DataFrame, documents: int = 3, least: int = 20, batches: int = 4) -> DataFrame:
    """Keep a line that at least ``documents`` documents hold only in the last of them.

    Lines are compared without white space at their ends and without ASCII case, and
    only from ``least`` characters on. ``docs`` needs doc_id and text; it is taken in
    ``batches`` of similar size. Returns doc_id, ``kept`` (the other lines, joined by
    newlines), n_lines before and n_dropped. A null or empty text is one empty line.
    Of documents that share the largest id, one keeps the line; null ids come last.
    """
    source = with_row(docs, text_bytes())

    def keys(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            out = [(*key, row) for row, text in zip(batch["row"].to_pylist(), batch["text"], strict=True) for key in {*line_keys(text.as_py(), least)} - {None}]
            high, low, row = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (high, low, row)], [*KEY, "row"])

    lines = stored(source.select("row", "text").mapInArrow(keys, "high long, low long, row long"), "lines")
    cuts = lines.approxQuantile("row", [k / batches for k in range(1, batches)], 0.01) if batches > 1 else []
    ends = [None, *sorted(set(cuts), reverse=True), None]
    index = LineIndex(documents)
    for top, bottom in zip(ends[:-1], ends[1:], strict=True):
        part = lines if top is None else lines.where(F.col("row") <= top)
        index.add(part if bottom is None else part.where(F.col("row") > bottom))

    dropped = lines.join(index.common_lines(), KEY).where("row != last")
    by_row = dropped.groupBy("row").agg(F.collect_list(F.struct(*KEY)).alias("gone"))

    def cut(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            kept, total, fewer = [], [], []
            for text, gone in zip(batch["text"], batch["gone"], strict=True):
                data = text.as_py()
                total.append(data.count(b"\n") + 1)
                if gone.is_valid:
                    out = set(zip(gone.values.field("high").to_pylist(), gone.values.field("low").to_pylist(), strict=True))
                    left = [line for line, key in zip(data.split(b"\n"), line_keys(data, least), strict=True) if key not in out]
                    fewer.append(total[-1] - len(left))
                    data = b"\n".join(left)
                else:
                    fewer.append(0)
                kept.append(data)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(fewer, pa.int64())], ["doc_id", "kept", "n_lines", "n_dropped"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return source.join(by_row, "row", "left").select("doc_id", "text", "gone").mapInArrow(cut, f"doc_id {kind}, kept string, n_lines long, n_dropped long")


def common_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines each document loses because others hold them too, with a
    fingerprint of what remains."""
    cleaned = drop_common_lines(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
