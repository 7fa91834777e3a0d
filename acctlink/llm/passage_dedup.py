"""Remove word passages that already occurred earlier in the corpus.

A passage can repeat only if its parts do, so windows of half the length are looked at
first, one in several (see ``windows``). Where those repeat, whole runs are settled by
counting, and what is left is compared window by window in full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlink.llm.repeats import compare_runs, window_hashes, with_windows, word_tokens
from acctlink.llm.tables import stored, text_bytes, with_row
from acctlink.llm.windows import covered
from acctlink.sources.tables import read_table


def later_windows(windows: DataFrame) -> DataFrame:
    """Of equal windows, all but the one with the smallest (row, start)."""
    first = windows.groupBy("lead", "rest").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start")).alias("first"))
    first = first.where("copies > 1").select("lead", "rest", F.col("first.row").alias("first_row"), F.col("first.start").alias("first_start"))
    return windows.join(first, ["lead", "rest"]).where("not (row = first_row and start = first_start)").select("row", "start")


def remove_repeated_passages(docs: DataFrame, words: int = 20) -> DataFrame:
    """Drop each word covered by a ``words``-long window that starts earlier too.

    Earlier means in a smaller doc_id, or before in the same document. ``docs``
    needs doc_id and text; other columns are ignored. Returns doc_id, ``kept``
    (remaining words joined by one space), n_words and n_removed. A null text has
    no words. Rows that share a doc_id count as different documents, in any
    order; null ids come last. An empty table gives an empty result.
    """
    documents = with_row(docs, text_bytes())
    found = compare_runs(documents, word_tokens, words, words // 2)
    contested = stored(found.contested, "contested")
    windows = stored(window_hashes(documents, contested, word_tokens, words), "windows")
    later = found.settled.where("not is_first").select("row", "start", "n")
    later = later.union(later_windows(windows).select("row", "start", F.lit(1)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, runs in zip(batch["text"], batch["runs"], strict=True):
                left = text.as_py().split()
                total.append(len(left))
                if runs.is_valid:
                    start, n = (runs.values.field(k).to_numpy(zero_copy_only=False) for k in ("start", "n"))
                    gone = covered(len(left), start, start + n + words - 1)
                    left = [w for w, out in zip(left, gone.tolist(), strict=True) if not out]
                removed.append(total[-1] - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "kept", "n_words", "n_removed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_windows(documents, later).select("doc_id", "text", "runs").mapInArrow(cut, f"doc_id {kind}, kept string, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, with a
    fingerprint of what remains."""
    cleaned = remove_repeated_passages(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
