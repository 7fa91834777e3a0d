"""Aggregates over a weighted, undirected multigraph held as an edge table.

A graph is an ``edges(src, dst, weight)`` table; direction carries no
meaning, parallel edges stay separate and a self-loop counts twice towards
its vertex. A partition of the graph is a ``labels(id, community)`` table.
Every function here is a join or a combining aggregate, so work and shuffle
volume grow linearly with the edge count and hot vertices are pre-aggregated
map-side before any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlink.operators.skew import DEFAULT_HOT_ROWS, find_hot_keys, hot_parts, lookup_join

def typed_edges(weighted_edges: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` with a null weight read as 1.0."""
    return weighted_edges.select(
        F.col("src").cast("bigint").alias("src"),
        F.col("dst").cast("bigint").alias("dst"),
        F.coalesce(F.col("weight").cast("double"), F.lit(1.0)).alias("weight"),
    )


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Remove exact repeats; reversed and differently weighted edges remain."""
    return typed_edges(edges).distinct()


def merge_edge_sets(*edge_sets: DataFrame) -> DataFrame:
    """Union edge sets into one edge per ``(src, dst)``, keeping the largest
    weight rather than adding weights. Direction counts."""
    union = None
    for e in edge_sets:
        e = typed_edges(e)
        union = e if union is None else union.unionByName(e)
    return union.groupBy("src", "dst").agg(F.max("weight").alias("weight"))


def incidences(edges: DataFrame) -> DataFrame:
    """``(id, nbr, weight)`` once per edge end; a self-loop gives two rows."""
    return edges.select(
        F.inline(F.array(
            F.struct(F.col("src").alias("id"), F.col("dst").alias("nbr"), F.col("weight")),
            F.struct(F.col("dst").alias("id"), F.col("src").alias("nbr"), F.col("weight")),
        ))
    )


def vertices_from_edges(edges: DataFrame) -> DataFrame:
    """Distinct endpoint ids, each with its decimal text as stand-in account id."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return ids.select("id", F.col("id").cast("string").alias("account_id"))


def weighted_degree(edges: DataFrame) -> DataFrame:
    """``(id, node_weight)``: sum of incident weights, a self-loop counted twice."""
    return incidences(edges).groupBy("id").agg(F.sum("weight").alias("node_weight"))


def find_hubs(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS, path: str | None = None) -> DataFrame | None:
    """Vertices with more than ``hot_rows`` edge ends, for the joins of this module."""
    return find_hot_keys(edges.select(F.explode(F.array("src", "dst")).alias("id")), "id", hot_rows, path)


def graph_size(edges: DataFrame) -> DataFrame:
    """One row: number of distinct vertices and number of edges.

    Each edge is read as its two ends; the distinct count is planned as a
    grouping on the id followed by a count, so no single task sees all ids.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.agg(F.count_distinct("id").cast("bigint").alias("n_vertices"),
                    (F.count(F.lit(1)) / 2).cast("bigint").alias("n_edges"))


def total_weight(edges: DataFrame) -> DataFrame:
    """One row with ``m``, the sum of all degrees (twice the total edge weight)."""
    return edges.agg(F.coalesce(2.0 * F.sum("weight"), F.lit(0.0)).alias("m"))


def singleton_communities(edges: DataFrame) -> DataFrame:
    """Initial state: every vertex alone in its own community."""
    deg = weighted_degree(edges)
    return deg.select(
        "id", F.col("id").alias("community"), F.col("node_weight").alias("sigma_tot"),
        F.lit(0.0).alias("internal_weight"), "node_weight",
    )


def closed_neighbourhood_labels(edges: DataFrame) -> DataFrame:
    """A simple deterministic partition: each vertex labelled with the smallest
    id among itself and its neighbours. Used to exercise the graph aggregates
    under a labelling that is not the trivial one."""
    inc = incidences(edges)
    return (inc.select("id", "nbr").unionByName(inc.select("id", F.col("id").alias("nbr")))
            .groupBy("id").agg(F.min("nbr").alias("community")))


def label_edges(edges: DataFrame, labels: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Attach the community of both ends to every edge. The edges of ``hot`` vertices
    (``find_hubs``) are spread over tasks."""
    s = labels.select(F.col("id").alias("src"), F.col("community").alias("src_community"))
    d = labels.select(F.col("id").alias("dst"), F.col("community").alias("dst_community"))
    return lookup_join(lookup_join(edges, s, "src", hot), d, "dst", hot).select(
        "src", "dst", "weight", "src_community", "dst_community")


def neighbor_community_weights(edges: DataFrame, labels: DataFrame,
                               hot: DataFrame | None = None) -> DataFrame:
    """``(id, candidate, link_weight)``: each vertex's edge weight into each
    community among its neighbours; a self-loop adds twice its weight. The edges of
    ``hot`` vertices (``find_hubs``) are spread over tasks."""
    lab = labels.select(F.col("id").alias("nbr"), F.col("community").alias("candidate"))
    return (lookup_join(incidences(edges), lab, "nbr", hot)
            .groupBy("id", "candidate").agg(F.sum("weight").alias("link_weight")))


def community_totals(degrees: DataFrame, labels: DataFrame,
                     hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Attach to each vertex the total degree of its community as ``sigma_tot``.

    The members of a community of more than ``hot_rows`` are spread over tasks.
    """
    lab = labels.join(degrees, "id")
    totals = lab.groupBy("community").agg(F.sum("node_weight").alias("sigma_tot"), F.count(F.lit(1)).alias("n"))
    hot = hot_parts(totals, "community", "n", hot_rows)
    return lookup_join(lab, totals.drop("n"), "community", hot).select("id", "community", "sigma_tot")


def community_internal_weights(edges: DataFrame, labels: DataFrame,
                               hot: DataFrame | None = None) -> DataFrame:
    """Per community in use: twice the weight of edges with both ends inside."""
    le = label_edges(edges, labels, hot)
    inside = (le.where(F.col("src_community") == F.col("dst_community"))
              .groupBy(F.col("src_community").alias("community"))
              .agg((2 * F.sum("weight")).alias("w")))
    used = labels.select("community").distinct()
    return (used.join(inside, "community", "left")
            .select("community", F.coalesce("w", F.lit(0)).alias("internal_weight")))


def community_edges(edges: DataFrame, labels: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """One edge per pair of different communities, weights summed; smaller
    community id as ``src``. Edges inside a community give no row."""
    le = label_edges(edges, labels, hot).where(F.col("src_community") != F.col("dst_community"))
    return (le.select(F.least("src_community", "dst_community").alias("src"),
                      F.greatest("src_community", "dst_community").alias("dst"), "weight")
            .groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def compose_membership(membership: DataFrame, labels: DataFrame,
                       hot: DataFrame | None = None) -> DataFrame:
    """Carry each original vertex through one relabelling: its community at
    the upper level is the label of its current community. Vertices whose
    community has no label at the upper level drop out. The members of ``hot``
    communities (``skew.find_hot_keys``) are spread over tasks."""
    up = labels.select(F.col("id").alias("community"), F.col("community").alias("upper"))
    return lookup_join(membership, up, "community", hot).select("id", F.col("upper").alias("community"))


def community_members(membership: DataFrame, profiles: DataFrame, key: str = "id") -> DataFrame:
    """Gather each community's member profiles, sorted, into one row.

    One row holds a whole community, so use it for reports on communities of
    bounded size; the flat ``membership`` joined to profiles is the scalable
    form of the same result.
    """
    cols = [c for c in profiles.columns]
    joined = membership.join(profiles, membership["id"] == profiles[key]).select(
        "community", F.struct(*[profiles[c] for c in cols]).alias("member"))
    return (joined.groupBy("community")
            .agg(F.sort_array(F.collect_list("member")).alias("members")))
