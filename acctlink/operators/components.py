"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from acctlink.operators.skew import DEFAULT_HOT_ROWS, hot_parts, lookup_join, rows_per_part
from acctlink.session import frees_shuffles, new_scratch_dir, remove_own_folder


@frees_shuffles
def connected_components(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Smallest vertex reachable from each vertex.

    ``edges`` has two columns of one ordered type, in any direction; self-loops and
    repeats are allowed, rows with a null are ignored. Returns ``vertex`` and
    ``component`` for every vertex that has an edge.

    Edges are rewired to point at ever smaller neighbours, first from the larger side
    and then among the smaller side, until each component is a star around its
    smallest vertex. The edges of a vertex with more than ``hot_rows`` of them are spread
    over tasks.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    links = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    folder = new_scratch_dir(spark, "components")
    loops = links.select(F.col("u").alias("vertex")).union(links.select("v")).distinct()

    def saved(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        counter = Observation()
        df.observe(counter, F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}"), counter.get["n"]

    def with_least(rows: DataFrame, least: DataFrame, n_rows: int) -> DataFrame:
        """``rows`` with ``m`` of their ``u``; only more than ``hot_rows`` rows can hold a hot vertex."""
        most = rows_per_part(n_rows, hot_rows)
        return lookup_join(rows, least.drop("n"), "u", hot_parts(least, "u", "n", most) if n_rows > most else None)

    vertices, _ = saved(loops, "vertices")
    current, n_rows = saved(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "0")
    turn = 0
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        count = F.count(F.lit(1)).alias("n")
        least = both.groupBy("u").agg(F.min("v").alias("m"), count).select("u", F.least("u", "m").alias("m"), "n")
        outer = with_least(both, least, 2 * n_rows).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        outer, n_rows = saved(outer, f"{turn}-outer")
        least = outer.groupBy("u").agg(F.min("v").alias("m"), count)
        inner = with_least(outer, least, n_rows).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after, n_rows = saved(inner.union(least.select("u", F.col("m").alias("v"))).distinct(), str(turn + 1))
        remove_own_folder(spark, f"{folder}/{turn}")
        remove_own_folder(spark, f"{folder}/{turn}-outer")
        turn, current = turn + 1, after
        # A star: no vertex points at one that itself points on, and each points once.
        chained = after.join(after.select(F.col("v").alias("u")).distinct(), "u", "left_semi").isEmpty()
        if chained and after.groupBy("u").count().where("count > 1").isEmpty():
            break
    found = vertices.join(current, vertices["vertex"] == current["u"], "left")
    return found.select("vertex", F.coalesce("v", "vertex").alias("component"))
