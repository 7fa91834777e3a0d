"""How account groups grow and merge as the similarity threshold falls.

Low thresholds link most accounts of a network with each other, so their links are counted
and not listed. Groups need fewer links. Pairs above the scoring threshold are formed; of
the weaker ones it is enough to join all accounts that agree on the same values with one of
them. Groups are found from the highest threshold down, and each search starts from the
groups of the one before, so every link is looked at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctlink.functions.schema import SCORED_ATTRIBUTES
from acctlink.operators.agreement import count_compared, set_scores
from acctlink.operators.components import connected_components
from acctlink.operators.linkage import (DEFAULT_TILE_ROWS, EdgeRule, edge_rules, explode_rule_keys, flagged_pairs,
                                        pairing_rows, strong_row_pairs)
from acctlink.operators.skew import DEFAULT_HOT_ROWS, hot_parts, lookup_join
from acctlink.session import frees_shuffles, new_scratch_dir
from acctlink.sources.tables import Scoring


def _below(thresholds: Sequence[int], score: Column) -> Column:
    """The highest threshold that a score exceeds, null if none."""
    levels = F.array(*[F.lit(t) for t in thresholds]).cast("array<int>")
    return F.array_max(F.filter(levels, lambda t: t < score))


def _count_links(clean: DataFrame, scoring: Scoring, thresholds: Sequence[int], tile_rows: int) -> dict[int, int]:
    """Links per threshold that is the highest below their score.

    A pair of members with one registration each is final as it is met. Only links of
    members with several are grouped to find their highest score.
    """
    rows = pairing_rows(clean, scoring).repartition("short_id").distinct()
    rows = rows.withColumn("several", F.count(F.lit(1)).over(Window.partitionBy("short_id")) > 1)
    single = rows.where("not several").drop("short_id", "several").withColumn("copies", F.lit(1))
    counted = count_compared(single, pairing_rows(clean, scoring), scoring, tile_rows).select(
        set_scores(scoring)[F.col("agreeing")].alias("score"), "n_pairs")
    ends = [F.least("a_short_id", "b_short_id").alias("src"), F.greatest("a_short_id", "b_short_id").alias("dst")]
    grouped = (flagged_pairs(rows, "several", pairing_rows(clean, scoring), scoring, tile_rows)
               .groupBy(*ends).agg(F.max("score").alias("score")).select("score", F.lit(1).alias("n_pairs")))
    found = (counted.unionByName(grouped).groupBy(_below(thresholds, F.col("score")).alias("level"))
             .agg(F.sum("n_pairs").cast("bigint").alias("n")))
    # Spark would apply a filter on the level to every pair before it is counted.
    return {r["level"]: r["n"] for r in found.collect() if r["level"] is not None}


def _rule_score(rule: EdgeRule, scoring: Scoring) -> float:
    """The least score of two rows that meet a rule."""
    agreed = {*rule.attributes, *([] if rule.key_type == "ip_prefix" else [scoring.blocks[rule.key_type]])}
    return sum(scoring.weights.get(a, 0.0) for a in SCORED_ATTRIBUTES if a in agreed)


def _weak_links(clean: DataFrame, scoring: Scoring, thresholds: Sequence[int], path: str) -> DataFrame:
    """``(src, dst, score)`` that join the same members as all pairs up to the scoring
    threshold: everyone who meets a rule with someone is linked to the smallest of them."""
    rules = {r: _rule_score(r, scoring) for t in thresholds if t < scoring.threshold
             for r in edge_rules(replace(scoring, threshold=t))}
    rules = [(r, score) for r, score in rules.items() if score <= scoring.threshold]
    rows = pairing_rows(clean, scoring).distinct()
    keyed = explode_rule_keys(rows, scoring, rules=[r for r, _ in rules]).select(
        F.struct("key_type", "key").alias("key"), "short_id", "account_id")
    groups = keyed.groupBy("key").agg(F.min("short_id").alias("dst"), F.count(F.lit(1)).alias("n"),
                                      F.min("account_id").alias("first"), F.max("account_id").alias("last"))
    groups.where("first < last").select("key", "dst", "n").write.parquet(path)  # One account has no link to itself.
    groups = clean.sparkSession.read.parquet(path)
    met = lookup_join(keyed.drop("account_id"), groups.drop("n"), "key", hot_parts(groups, "key", "n", DEFAULT_HOT_ROWS))
    scores = F.array(*[F.lit(float(score)) for _, score in rules]).cast("array<double>")
    return met.select(F.col("short_id").alias("src"), "dst", scores[F.col("key.key_type")].alias("score"))


@frees_shuffles
def compare_thresholds(clean: DataFrame, scoring: Scoring, thresholds: Sequence[int] = range(13),
                       tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """Per threshold, the links above it and the groups of accounts that they join:
    ``(threshold, n_links, n_members, n_groups, largest_group)``.

    A link between two members counts once, with its highest score; a member linked only to
    itself is a group of one. A threshold that nothing exceeds has a row of zeros.
    """
    spark, thresholds = clean.sparkSession, sorted(set(thresholds))
    folder = new_scratch_dir(spark, "threshold_links")
    strong = strong_row_pairs(clean, scoring, tile_rows).select(
        F.col("a_short_id").alias("src"), F.col("b_short_id").alias("dst"), "score")
    links = strong.unionByName(_weak_links(clean, scoring, thresholds, f"{folder}/weak"))
    (links.groupBy("src", "dst").agg(_below(thresholds, F.max("score")).alias("level"))
     .where("level is not null").write.partitionBy("level").parquet(f"{folder}/links"))
    links = spark.read.schema("src bigint, dst bigint, level int").parquet(f"{folder}/links")
    n_links, rows = _count_links(clean, scoring, thresholds, tile_rows), []
    total, sizes = 0, (0, 0, 0)
    groups = spark.createDataFrame([], "id bigint, community bigint")
    for t in reversed(thresholds):
        if t in n_links:
            total += n_links[t]
            groups = _merge_groups(groups, links.where(F.col("level") == t).select("src", "dst"), f"{folder}/groups_{t}")
            each = groups.groupBy("community").agg(F.count(F.lit(1)).alias("n"))
            sizes = tuple(each.agg(F.sum("n"), F.count(F.lit(1)), F.max("n")).first())
        rows.append((t, total, *sizes))
    return spark.createDataFrame(rows, "threshold int, n_links bigint, n_members bigint, n_groups bigint, largest_group bigint")


def _merge_groups(groups: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """``(id, community)`` after more links, which may name new members."""
    members = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    groups = groups.join(members, "id", "full").select("id", F.coalesce("community", "id").alias("community"))
    groups.write.parquet(f"{path}-before")
    groups = groups.sparkSession.read.schema(groups.schema).parquet(f"{path}-before")
    for end in ("src", "dst"):
        links = links.join(groups.select(F.col("id").alias(end), F.col("community").alias(f"{end}_group")), end)
    merged = connected_components(links.where("src_group <> dst_group").select("src_group", "dst_group").distinct())
    after = groups.join(merged.withColumnRenamed("vertex", "community"), "community", "left").select(
        "id", F.coalesce("component", "community").alias("community"))
    after.write.parquet(path)
    return groups.sparkSession.read.schema(after.schema).parquet(path)
