"""Attach registrations that arrive after a clustering run to its communities.

Only pairs with a new registration are formed and scored; the known ones are neither
paired again nor moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlink.functions.schema import SCORED_ATTRIBUTES
from acctlink.operators import linkage
from acctlink.session import new_scratch_dir
from acctlink.sources.tables import Scoring


def cross_keyed_pairs(kn: DataFrame, ko: DataFrame, cols: list[str], first: Column, scoring: Scoring,
                      tile_rows: int = linkage.DEFAULT_TILE_ROWS) -> DataFrame:
    """Pairs of one new row and one old row with the same ``key_type`` and ``key``,
    accounts differing.

    Both tables hold pairing rows (``linkage.pairing_rows``, columns ``cols``) once for each
    of their keys. A pair with several in common is formed once, for the key type that
    ``first`` gives. Columns as ``linkage.candidate_row_pairs``: ``a_*`` is the smaller identity.
    """
    touched = kn.select("key_type", "key").distinct()
    sizes = (ko.join(touched, ["key_type", "key"], "left_semi")
             .groupBy("key_type", "key").agg(F.count(F.lit(1)).alias("n")))
    hot = (sizes.where(F.col("n") > tile_rows)
           .select("key_type", "key",
                   F.ceil(F.col("n") / F.lit(tile_rows)).cast("int").alias("tiles")))
    found = hot.agg(F.count(F.lit(1)).alias("blocks"), F.sum("tiles").alias("tiles")).first()
    if found["blocks"]:
        side = F.broadcast(hot.where(F.col("tiles") > found["tiles"] // linkage.MAX_TILED_BLOCKS))
        ko = ko.join(side, ["key_type", "key"], "left")
        kn = kn.join(side, ["key_type", "key"], "left")
    else:
        ko = ko.withColumn("tiles", F.lit(None).cast("int"))
        kn = kn.withColumn("tiles", F.lit(None).cast("int"))
    content = F.xxhash64("short_id", "account_id", *SCORED_ATTRIBUTES)
    old = ko.select(*[F.col(c).alias("b_" + c) for c in cols],
                    F.col("key_type").alias("b_key_type"), F.col("key").alias("b_key"),
                    F.when(F.col("tiles").isNotNull(), F.pmod(content, F.col("tiles")))
                    .otherwise(F.lit(0)).cast("int").alias("b_bucket"))
    new = kn.select(*[F.col(c).alias("a_" + c) for c in cols],
                    F.col("key_type").alias("a_key_type"), F.col("key").alias("a_key"),
                    F.explode(F.sequence(F.lit(0), F.coalesce(F.col("tiles"), F.lit(1)) - 1))
                    .alias("a_bucket"))
    cond = [F.col("a_key_type") == F.col("b_key_type"), F.col("a_key") == F.col("b_key"),
            F.col("a_bucket") == F.col("b_bucket"),
            F.col("a_account_id") != F.col("b_account_id")]
    joined = new.join(old, cond, "inner").where(first == F.col("a_key_type"))
    return linkage.ordered_pairs(joined, cols, scoring)


def new_links(new: DataFrame, known: DataFrame, scoring: Scoring) -> DataFrame:
    """``(id, nbr, weight)``: similarity edges from the vertices of ``new`` registrations
    to other vertices, new or ``known``. Edges between two new ones are given both ways."""
    rows, old = (linkage.pairing_rows(x, scoring).distinct() for x in (new, known))
    keyed, old_keyed = (linkage.explode_rule_keys(x, scoring) for x in (rows, old))
    first = linkage.first_rule_met(scoring)
    pairs = cross_keyed_pairs(keyed, old_keyed, rows.columns, first, scoring).unionByName(
        linkage.strong_row_pairs(new, scoring)).where(F.col("score") > scoring.threshold)
    ends = [F.struct(F.col(f"{x}_short_id").alias("id"), F.col(f"{y}_short_id").alias("nbr"), F.col("score").alias("weight"))
            for x, y in ("ab", "ba")]
    links = pairs.select(F.inline(F.array(*ends))).join(new.select(F.col("short_id").alias("id")).distinct(), "id", "left_semi")
    return links.where("id <> nbr").groupBy("id", "nbr").agg(F.max("weight").alias("weight"))


def assign_new(new: DataFrame, known: DataFrame, membership: DataFrame, scoring: Scoring) -> DataFrame:
    """The community of each ``new`` registration, without clustering again.

    ``new`` and ``known`` hold cleaned registrations, ``membership`` (id, community) the
    communities of a run over the known ones. A new vertex joins the community into which
    its similarity edges weigh most, ties to the largest community id. One that resembles
    only other new vertices follows them, step by step, once they have joined.

    One row for each short_id and account_id: ``community`` (null if nothing leads to
    one), ``step`` (0: the vertex was clustered before, 1: joined by edges to known vertices,
    2 and up: through new ones), ``weight`` of its edges into the community, and
    ``n_communities`` that they reach: above 1, the registration connects separate groups.
    """
    spark, folder = new.sparkSession, new_scratch_dir(new.sparkSession, "assignment")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    people = new.select("short_id", "account_id").distinct()
    vertices = people.select(F.col("short_id").alias("id")).distinct()
    placed = saved(vertices.join(membership, "id").select(
        "id", "community", F.lit(0).alias("step"), F.lit(0.0).alias("weight"), F.lit(0).cast("long").alias("n_communities")), "0")
    links = saved(new_links(new, known, scoring).join(placed, "id", "left_anti"), "links")
    last, step = membership.select("id", "community"), 0
    while True:
        step += 1
        ends = last.select(F.col("id").alias("nbr"), "community")
        into = (links.join(placed, "id", "left_anti").join(ends, "nbr")
                .groupBy("id", "community").agg(F.sum("weight").alias("weight")))
        best = into.groupBy("id").agg(F.max(F.struct("weight", "community")).alias("b"), F.count(F.lit(1)).alias("n_communities"))
        joined = saved(best.select("id", "b.community", F.lit(step).alias("step"), "b.weight", "n_communities"), str(step))
        if joined.isEmpty():
            break
        placed, last = placed.unionByName(joined), joined.select("id", "community")
    return people.join(placed.withColumnRenamed("id", "short_id"), "short_id", "left").select(
        "short_id", "account_id", "community", "step", "weight", "n_communities")
