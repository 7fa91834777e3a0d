"""Remove long strings that occur anywhere else in the corpus, by suffix sorting.

Sorting all suffixes of a corpus puts equal strings side by side. Most suffixes
cannot take part in a repeat, and counting settles whole copied stretches (see
``repeats``). The suffixes that are left are sorted: sampled splitters deal them
into ranges by their leading tokens, each range sorts its own by multikey
quicksort, and neighbours are compared, also across the ends of ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctlink.llm.repeats import byte_tokens, compare_runs, window_hashes, with_windows
from acctlink.llm.tables import stored, text_bytes, with_row
from acctlink.llm.windows import covered
from acctlink.sources.tables import read_table

#: Suffixes that one range holds in memory, about 32 bytes each.
RANGE_ROWS = 1_000_000


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by their first key, ties by the next, and so on.

    A later key is looked at only among rows that are equal so far.
    """
    order = np.argsort(keys[0], kind="quicksort")
    for depth in range(1, len(keys)):
        so_far = np.ones(len(order), bool)
        for key in keys[:depth]:
            so_far[1:] &= key[order[1:]] == key[order[:-1]]
        so_far[:1] = False
        tied = np.flatnonzero(so_far | np.append(so_far[1:], False))
        group = np.cumsum(~so_far)[tied]
        order[tied] = order[tied][np.lexsort((keys[depth][order[tied]], group))]
    return order


def equal_suffixes(suffixes: DataFrame, ranges: int) -> DataFrame:
    """(row, start) of each suffix whose leading tokens equal another's.

    ``suffixes``: lead, rest, row, start. Equal ones may be dealt to several
    ranges, so that a string with very many copies is not one task's work.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not held or not held.num_rows:
            return
        lead, rest, row, start = (held[k].to_numpy() for k in ("lead", "rest", "row", "start"))
        del held
        order = multikey_order([lead, rest])
        lead, rest, row, start = lead[order], rest[order], row[order], start[order]
        same = (lead[1:] == lead[:-1]) & (rest[1:] == rest[:-1])
        equal = np.append(same, False) | np.append(False, same)
        ends = np.zeros(len(row), bool)
        ends[[0, -1]] = True
        keep = np.flatnonzero(equal | ends)
        at = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (lead[keep], rest[keep], row[keep], start[keep], equal[keep], ends[keep], np.full(len(keep), at), keep)],
            ["lead", "rest", "row", "start", "equal", "at_end", "range", "place"],
        )

    dealt = suffixes.repartitionByRange(ranges, "lead", "rest", "row", "start")
    marked = stored(
        dealt.mapInArrow(compare, "lead long, rest long, row long, start long, equal boolean, at_end boolean, range long, place long"),
        "suffixes",
    )
    order = Window.orderBy("range", "place")  # at most two rows of each range
    key = F.struct("lead", "rest")
    across = marked.where("at_end").withColumn("equal", (key == F.lag(key).over(order)) | (key == F.lead(key).over(order)))
    return marked.where("equal").select("row", "start").union(across.where("equal").select("row", "start")).distinct()


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Drop every byte covered by a ``length``-byte string that starts anywhere else.

    ``docs`` needs doc_id and text; other columns are ignored. Strings are judged
    on the input, overlaps count, and none crosses documents. Returns doc_id,
    ``kept`` (the remaining bytes), n_bytes, n_removed and ``spans``, the removed
    stretches as (start, end). A null text is empty. Rows that share a doc_id
    count as different documents. An empty table gives an empty result.
    """
    documents = with_row(docs, text_bytes())
    found = compare_runs(documents, byte_tokens, length, length // 2)
    contested = stored(found.contested, "contested")
    total = contested.agg(F.sum("n")).first()[0] or 0
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_ROWS))
    single = equal_suffixes(window_hashes(documents, contested, byte_tokens, length), ranges)
    repeated = found.settled.select("row", "start", "n").union(single.select("row", "start", F.lit(1)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, runs in zip(batch["text"], batch["runs"], strict=True):
                data = text.as_py()
                if not runs.is_valid:
                    kept.append(data)
                    removed.append(0)
                    spans.append([])
                    continue
                start, n = (runs.values.field(k).to_numpy(zero_copy_only=False) for k in ("start", "n"))
                gone = covered(len(data), start, start + n + length - 1)
                edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])))).reshape(-1, 2)
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), pa.array([len(k) + r for k, r in zip(kept, removed, strict=True)], pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "kept", "n_bytes", "n_removed", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_windows(documents, repeated).select("doc_id", "text", "runs").mapInArrow(
        cut, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>"
    )


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is text that also stands elsewhere, with a
    fingerprint of what remains."""
    cleaned = remove_repeated_strings(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
