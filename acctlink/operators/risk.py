"""Spread suspicion from confirmed accounts over the links between accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlink.operators.graph import distinct_edges, find_hubs, incidences
from acctlink.operators.skew import DEFAULT_HOT_ROWS, lookup_join
from acctlink.session import new_scratch_dir, remove_own_folder
from acctlink.sources.edgelists import weight_fault


def account_risk(edges: DataFrame, flagged: DataFrame, stop: float = 0.15, steps: int = 20,
                 hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``(id, flagged, score)`` for every vertex of ``edges(src, dst, weight)``.

    ``flagged`` lists the ids of confirmed accounts. A random walk starts at any of them
    that has an edge row, ends at each vertex with probability ``stop`` and otherwise follows
    an edge in proportion to its weight, a self-loop counting twice. It ends after ``steps``
    steps at the latest, or where no edge has weight. The score is the probability that it
    ends at the vertex, so all scores sum to 1, or to 0 if nothing is flagged.

    Exact repeats of an edge count once, a null weight is 1.0, and negative and non-finite
    weights lead nowhere. Every step is saved, so a lost executor repeats one step at most.
    The links of a vertex with more than ``hot_rows`` of them are spread over tasks.
    """
    spark = edges.sparkSession
    folder = new_scratch_dir(spark, "account_risk")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = saved(distinct_edges(edges), "edges")
    sure = flagged.select(F.col(flagged.columns[0]).cast("bigint").alias("id")).where("id is not null").distinct()
    open_ends = incidences(links.where(weight_fault(F.col("weight")).isNull() & (F.col("weight") > 0)))
    ways = saved(open_ends.groupBy("id", "nbr").agg(F.sum("weight").alias("weight")), "ways")
    degrees = ways.groupBy("id").agg(F.sum("weight").alias("degree"))
    ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    vertices = saved(ids.join(degrees, "id", "left").join(sure.withColumn("flagged", F.lit(True)), "id", "left")
                     .select("id", "degree", F.coalesce("flagged", F.lit(False)).alias("flagged")), "vertices")
    hubs = find_hubs(ways.select(F.col("id").alias("src"), F.col("id").alias("dst")), 2 * hot_rows)

    n = vertices.where("flagged").count()
    # ``go`` is the probability of being at the vertex, over its degree.
    here = F.col("chance") / F.col("degree")
    now = saved(vertices.where("flagged").select("id", "degree", F.lit(1.0 / max(n, 1)).alias("chance")), "walk/step=0")
    for step in range(1, steps + 1 if n else 1):
        leaving = now.where("degree is not null").select("id", (here * (1 - stop)).alias("go"))
        came = lookup_join(ways, leaving, "id", hubs).groupBy("nbr").agg(F.sum(F.col("go") * F.col("weight")).alias("chance"))
        now = saved(came.join(vertices, came["nbr"] == vertices["id"]).select("id", "degree", "chance"), f"walk/step={step}")
    walk = spark.read.schema("id bigint, degree double, chance double, step int").parquet(f"{folder}/walk")
    ends = F.when(F.col("degree").isNull() | (F.col("step") == steps), F.col("chance")).otherwise(F.col("chance") * stop)
    scores = walk.groupBy("id").agg(F.sum(ends).alias("score"))
    result = saved(vertices.join(scores, "id", "left").select("id", "flagged", F.coalesce("score", F.lit(0.0)).alias("score")), "scores")
    for name in ("edges", "ways", "vertices", "walk"):
        remove_own_folder(spark, f"{folder}/{name}")
    return result
