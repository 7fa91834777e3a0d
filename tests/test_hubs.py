"""Edges of a vertex that carries a large share of them all."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from acctlink.operators import graph, skew

EDGES = "src long, dst long, weight double"


@pytest.fixture(scope="module")
def edges(spark, tmp_path_factory):
    """A made-up graph in which vertex 0 touches every other vertex."""
    rng = random.Random(8)
    rows = [(0, v, 1.0) for v in range(1, 60)] + [(rng.randrange(60), rng.randrange(60), float(rng.randrange(1, 4))) for _ in range(120)]
    path = str(tmp_path_factory.mktemp("graph") / "edges")
    spark.createDataFrame(rows, EDGES).write.parquet(path)
    return spark.read.parquet(path)


def test_hub_rows_are_dealt_over_parts(spark, edges):
    hot = graph.find_hubs(edges, 10)
    parts = skew.dealt(graph.incidences(edges), "nbr", hot).where("nbr = 0").groupBy("part").count().collect()
    assert len(parts) > 3 and max(r["count"] for r in parts) < 40


def test_many_hot_keys_do_not_turn_the_split_off(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    rows = spark.range(200).select(F.when(F.col("id") < 100, 0).otherwise(F.col("id") % 20).alias("k"))
    hot = skew.find_hot_keys(rows, "k", 2).collect()
    assert [r.hot_key for r in hot] == [0] and hot[0].parts > 1


def test_aggregates_do_not_depend_on_the_split(edges):
    labels = graph.closed_neighbourhood_labels(edges.where("src <> 0"))
    labels = labels.withColumn("community", F.when(F.col("id") < 40, 0).otherwise(F.col("community")))
    hot, degrees = graph.find_hubs(edges, 5), graph.weighted_degree(edges)
    for name in ("label_edges", "neighbor_community_weights", "community_internal_weights", "community_edges"):
        plain, split = (getattr(graph, name)(edges, labels, h) for h in (None, hot))
        assert sorted(plain.collect()) == sorted(split.collect()), name
    assert sorted(graph.community_totals(degrees, labels, 3).collect()) == sorted(graph.community_totals(degrees, labels).collect())
    upper = labels.select("id", F.lit(7).alias("community"))
    members = skew.find_hot_keys(labels, "community", 3)
    assert sorted(graph.compose_membership(labels, upper, members).collect()) == sorted(graph.compose_membership(labels, upper).collect())
