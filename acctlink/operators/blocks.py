"""Block statistics for skew planning, computed without pairing any rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctlink.operators.linkage import block_sizes, blocking_keys
from acctlink.sources.tables import Scoring


def hot_blocks(clean: DataFrame, scoring: Scoring, k: int = 100) -> DataFrame:
    """The ``k`` blocks that yield the most candidate pairs.

    Ranked by ``n_pairs`` descending, ties by key type then key. The sort is a
    distributed top-k (each partition keeps its best ``k``), so only ``k`` rows
    per partition reach the final merge; ranks are numbered over those ``k``.
    """
    top = (block_sizes(clean, scoring)
           .orderBy(F.col("n_pairs").desc(), "key_type", "key")
           .limit(k))
    order = Window.orderBy(F.col("n_pairs").desc(), "key_type", "key")
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "key_type", "key", "n_rows", "n_pairs")


def block_size_quantiles(clean: DataFrame, scoring: Scoring, accuracy: int = 10_000) -> DataFrame:
    """Per key type: block count, largest block and approximate size quantiles.

    Quantiles come from ``percentile_approx`` (a mergeable sketch with rank
    error ``1/accuracy``); counts and maxima are exact.
    """
    sizes = (blocking_keys(clean, scoring)
             .groupBy("key_type", "key").agg(F.count(F.lit(1)).alias("n_rows")))
    q = F.percentile_approx("n_rows", [0.5, 0.9, 0.99], accuracy)
    return (sizes.groupBy("key_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_blocks"), q.alias("q"),
                 F.max("n_rows").cast("bigint").alias("max_rows"))
            .select("key_type", "n_blocks",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99"),
                    "max_rows"))
