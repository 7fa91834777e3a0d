"""Find every token window that occurs more than once in a corpus.

Two sizes are compared. First each document is cut into runs of windows that
share a short core (see ``windows``); a run whose core occurs once is done.
Equal runs are then settled as wholes, by counting. What is left are cores that
stand in different surroundings, as at the edges of a copied passage; only there
are single windows looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlink.llm.tables import stored
from acctlink.llm.windows import BASES, RollingHash, window_runs

WINDOW_COLUMNS = ["lead", "rest", "row", "start"]
#: Windows that a task gathers before it passes them on.
WINDOWS_HELD = 500_000

Tokens = Callable[[bytes], np.ndarray]

_BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 63, 256).astype(np.uint64) | np.uint64(1)


def byte_tokens(text: bytes) -> np.ndarray:
    """One 64-bit code for each byte."""
    return _BYTE_CODES[np.frombuffer(text, np.uint8)]


def word_tokens(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word; words end at ASCII white space."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class Repeats(NamedTuple):
    """``settled``: runs (row, start, n) of windows that occur elsewhere, with
    ``is_first`` where the run is the earliest of its equals.
    ``contested``: runs whose windows need a look one by one.
    """

    settled: DataFrame
    contested: DataFrame


def compare_runs(docs: DataFrame, tokens: Tokens, width: int, core: int) -> Repeats:
    """Settle what can be told from whole runs; ``docs`` has row and text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in zip(batch["row"].to_pylist(), batch["text"], strict=True):
                start, n, cores, whole = window_runs(tokens(text.as_py()), width, core)
                found.append((np.full(len(start), row, np.int64), start, n, cores, whole))
            if found:
                row, start, n, cores, whole = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (cores.view(np.int64), whole.view(np.int64), row, start, n.astype(np.int32))],
                    ["core", "whole", "row", "start", "n"],
                )

    runs = stored(docs.select("row", "text").mapInArrow(cut, "core long, whole long, row long, start long, n int"), "runs")
    # Stored first, so that Spark sees the size of a hot core in the join and splits it.
    repeated = stored(runs.groupBy("core").count().where("count > 1").select("core"), "repeated")
    candidates = stored(runs.join(repeated, "core", "left_semi"), "candidates")

    kinds = stored(
        candidates.groupBy("core", "whole").agg(
            F.count("*").alias("copies"), F.min(F.struct("row", "start", "n")).alias("first")
        ),
        "kinds",
    )
    varied = stored(kinds.groupBy("core").count().where("count > 1").select("core"), "varied")
    contested = kinds.join(varied, "core", "left_semi").select("first.*")
    several = kinds.where("copies > 1").select("core", "whole", F.col("first.row").alias("first_row"), F.col("first.start").alias("first_start"))
    settled = candidates.join(several, ["core", "whole"]).select(
        "row", "start", "n", F.expr("row = first_row and start = first_start").alias("is_first")
    )
    return Repeats(settled, contested)


def window_hashes(docs: DataFrame, runs: DataFrame, tokens: Tokens, width: int) -> DataFrame:
    """Each window of ``runs`` as (lead, rest, row, start): the hashes of its
    first and second half, which stand for its text in comparisons."""
    half = width // 2

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, held = [], 0
            for row, text, parts in zip(batch["row"].to_pylist(), batch["text"], batch["runs"], strict=True):
                codes = tokens(text.as_py())
                start, n = (parts.values.field(k).to_numpy(zero_copy_only=False) for k in ("start", "n"))
                for at, size in joined_spans(start, n):
                    piece = codes[at : at + size + width - 1]
                    lead = RollingHash(piece, BASES[0]).each(half)[:size]
                    rest = RollingHash(piece, BASES[1]).each(width - half)[half:]
                    found.append((lead.view(np.int64), rest.view(np.int64), np.full(size, row), np.arange(at, at + size)))
                    held += size
                    if held > WINDOWS_HELD:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], WINDOW_COLUMNS)
                        found, held = [], 0
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], WINDOW_COLUMNS)

    by_row = runs.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return docs.select("row", "text").join(by_row, "row").mapInArrow(each, "lead long, rest long, row long, start long")


def joined_spans(start: np.ndarray, n: np.ndarray, most: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Disjoint spans (start, n) in order, neighbours joined up to ``most``."""
    order = np.argsort(start)
    at, size = -1, 0
    for s, k in zip(start[order].tolist(), n[order].tolist(), strict=True):
        if s == at + size and size + k <= most:
            size += k
            continue
        if size:
            yield at, size
        at, size = s, k
    if size:
        yield at, size


def with_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Attach to each document the runs (start, n) of windows found in it."""
    by_row = windows.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return docs.join(by_row, "row", "left")
