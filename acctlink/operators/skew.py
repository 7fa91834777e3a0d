"""Lookup joins that stay balanced when a few keys carry most rows.

A lookup join attaches to every row of a large table the single row of another table
with the same key, as when each edge gets the state of its neighbour. When one key
carries a large share of the large table, a plain join sends all of its rows to one task.
Here the rows of such a hot key are dealt over several parts, and its lookup row is
copied once for each part. The large table is read once, with or without hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys are hot when they carry more than this many rows of the large side.
DEFAULT_HOT_ROWS = 1_000_000
# Only the hottest keys are listed where more than about this many are hot. The rows of
# any other key are then less than this fraction of all rows.
MAX_HOT_KEYS = 100_000


def rows_per_part(n_rows: float, hot_rows: int) -> int:
    """Rows that one part may hold so that at most ``MAX_HOT_KEYS`` keys exceed it."""
    return int(max(hot_rows, n_rows / MAX_HOT_KEYS))


def find_hot_keys(df: DataFrame, key: str, threshold: int = DEFAULT_HOT_ROWS,
                  path: str | None = None) -> DataFrame | None:
    """``(hot_key, parts)`` for the keys of ``df`` with more than ``threshold`` rows, or
    None when there are none. The table is written to ``path`` when given, so later uses
    do not count again.

    The count is a combining aggregate, so finding hot keys is itself balanced.
    """
    counts = df.groupBy(F.col(key).alias("hot_key")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > threshold)
    if path is not None:
        counts.write.mode("overwrite").parquet(path)
        counts = df.sparkSession.read.parquet(path)
    found = counts.agg(F.count(F.lit(1)).alias("keys"), F.sum("n").alias("n")).first()
    return hot_parts(counts, "hot_key", "n", rows_per_part(found["n"], threshold)) if found["keys"] else None


def hot_parts(counts: DataFrame, key: str, n: str, rows: int) -> DataFrame:
    """``(hot_key, parts)`` for the keys that ``counts`` gives more than ``rows`` rows."""
    return counts.where(F.col(n) > rows).select(
        F.col(key).alias("hot_key"), F.ceil(F.col(n) / rows).cast("int").alias("parts"))


def _with_parts(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    keys = hot.select(F.col("hot_key").alias(key), F.col("parts").alias("part"))
    return df.join(F.broadcast(keys), key, "left").withColumn("part", F.coalesce("part", F.lit(1)))


def dealt(rows: DataFrame, key: str, hot: DataFrame | None) -> DataFrame:
    """``rows`` with a ``part``: always 0 but for hot keys, whose rows get different ones."""
    if hot is None:
        return rows.withColumn("part", F.lit(0))
    spread = F.pmod(F.xxhash64(*rows.columns), F.col("part")).cast("int")
    return _with_parts(rows, key, hot).withColumn("part", spread)


def copied(lookup: DataFrame, key: str, hot: DataFrame | None) -> DataFrame:
    """``lookup`` with a ``part``: each row once for every part of its key."""
    if hot is None:
        return lookup.withColumn("part", F.lit(0))
    return _with_parts(lookup, key, hot).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("part") - 1)))


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, hot: DataFrame | None,
                how: str = "inner") -> DataFrame:
    """``rows.join(lookup, key, how)`` with few ``lookup`` rows for each ``key``, mostly one;
    rows of ``hot`` keys are spread over tasks."""
    if hot is None:
        return rows.join(lookup, key, how)
    return dealt(rows, key, hot).join(copied(lookup, key, hot), [key, "part"], how).drop("part")
