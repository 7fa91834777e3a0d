"""Whole clustering jobs: registrations or edge lists in, communities out.

Each job writes under an output folder ``out``: the similarity graph (for
registration jobs), every Louvain level, the per-level history and sweep
trace, and the final communities. Tables are written and read back between
stages, so a job's plan never reaches further back than the last written
table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctlink.functions.cleaning import DEFAULT_PLACEHOLDERS, account_profiles, ip_prefix
from acctlink.operators.assignment import assign_new
from acctlink.operators.graph import distinct_edges, vertices_from_edges
from acctlink.operators.linkage import DEFAULT_TILE_ROWS, similarity_graph
from acctlink.operators.louvain import LouvainParams, LouvainResult, louvain
from acctlink.operators.skew import DEFAULT_HOT_ROWS, hot_parts, lookup_join
from acctlink.session import frees_shuffles
from acctlink.sources.edgelists import usable_edges
from acctlink.sources.sinks import write_communities
from acctlink.sources.progress import Progress
from acctlink.sources.tables import Scoring


@dataclass
class ClusterRun:
    """Handles to everything a clustering job wrote."""

    out: str
    graph: DataFrame
    louvain: LouvainResult
    profiles: DataFrame
    communities: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Flat result, as saved: every clustered registration with its community."""
        return self.communities


@frees_shuffles
def build_graph(clean: DataFrame, scoring: Scoring, out: str,
                tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """Build the similarity graph once and keep it as a table under ``out``."""
    path = f"{out}/similarity_graph"
    similarity_graph(clean, scoring, tile_rows).write.mode("overwrite").parquet(path)
    return clean.sparkSession.read.parquet(path)


@frees_shuffles
def cluster_registrations(clean: DataFrame, scoring: Scoring, out: str,
                          params: LouvainParams = LouvainParams(),
                          tile_rows: int = DEFAULT_TILE_ROWS,
                          resume: bool = False) -> ClusterRun:
    """Cluster cleaned registrations into groups of related accounts.

    Builds the similarity graph, runs the multi-level search, and writes the
    final communities with their members' profiles. With ``resume=True`` a
    stopped run continues from its last complete level under ``out``.
    """
    spark = clean.sparkSession
    path = f"{out}/similarity_graph"
    progress = Progress(clean, scoring, out, "graph", resume)
    if progress.is_done("graph"):
        graph = spark.read.parquet(path)
    else:
        graph = build_graph(clean, scoring, out, tile_rows)
        progress.done("graph")
    result = louvain(graph, out, params, resume=resume)
    profiles = account_profiles(clean)
    final = write_communities(result.membership, profiles, out)
    return ClusterRun(out=out, graph=graph, louvain=result, profiles=profiles, communities=final)


def cluster_log(lines: DataFrame, scoring: Scoring, out: str, layout=None,
                params: LouvainParams = LouvainParams(),
                tile_rows: int = DEFAULT_TILE_ROWS) -> ClusterRun:
    """The entry-point job over a registration log given as a lines table
    (``sources.text.read_text_lines`` makes one from raw text files).

    Valid and malformed lines are saved apart under ``out/ingest``; the
    registrations are then clustered.
    """
    from acctlink.sources import logs

    layout = logs.COMPACT if layout is None else layout
    regs, _ = logs.write_ingest(lines, f"{out}/ingest", layout)
    return cluster_registrations(logs.as_registrations(regs), scoring, out, params, tile_rows)


@frees_shuffles
def cluster_edges(edges: DataFrame, out: str, params: LouvainParams = LouvainParams(),
                  resume: bool = False) -> tuple[LouvainResult, DataFrame]:
    """Cluster a weighted multigraph (exact repeats removed first).

    Edges with a negative or non-finite weight are left out; a graph whose
    remaining weights are all zero is an error.

    Returns the Louvain result and the flat ``(community, id, account_id)``
    rows, each vertex's id standing in for its profile.
    """
    spark = edges.sparkSession
    path = f"{out}/input_edges"
    distinct_edges(usable_edges(edges)).write.mode("overwrite").parquet(path)
    graph = spark.read.parquet(path)
    result = louvain(graph, out, params, resume=resume)
    profiles = vertices_from_edges(graph)
    rows = result.membership.join(profiles, "id").select("community", "id", "account_id")
    return result, rows


def assign_registrations(clean: DataFrame, since: int, scoring: Scoring, out: str,
                         params: LouvainParams = LouvainParams()) -> DataFrame:
    """Cluster the registrations before ``since`` (epoch seconds, or without a time) and
    attach the later ones to their communities; see ``assignment.assign_new``."""
    later = F.coalesce(F.col("reg_time") >= since, F.lit(False))
    before = clean.where(~later)
    run = cluster_registrations(before, scoring, out, params)
    return assign_new(clean.where(later), before, run.louvain.membership, scoring)


def membership_changes(levels: DataFrame) -> DataFrame:
    """Vertices whose community differs from the level before, per level; at the
    first level, from the vertex's own id. ``levels`` holds ``(level, id, community)``."""
    before = F.lag("community").over(Window.partitionBy("id").orderBy("level"))
    return (levels.select("level", "id", F.coalesce(before, "id").alias("previous_community"), "community")
            .where("community != previous_community"))


def community_summary(rows: DataFrame) -> DataFrame:
    """One row per community for reviewing suspected bulk registrations:
    member rows, distinct accounts, devices, networks (/24 prefixes), Wi-Fi
    MACs and nicknames, and the first and last registration time. Placeholder
    values, which say that nothing was reported, do not count."""
    def told(column: str):
        return F.when(~F.col(column).isin(*DEFAULT_PLACEHOLDERS), F.col(column))

    return (rows.groupBy("community")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_members"),
                 F.count_distinct("account_id").cast("bigint").alias("n_accounts"),
                 F.count_distinct(told("device_id")).cast("bigint").alias("n_devices"),
                 F.count_distinct(F.when(F.col("client_ip") != "", ip_prefix("client_ip"))).cast("bigint").alias("n_networks"),
                 F.count_distinct(told("wifi_mac")).cast("bigint").alias("n_wifi"),
                 F.count_distinct(told("nickname")).cast("bigint").alias("n_nicknames"),
                 F.min("reg_time").alias("first_reg_time"),
                 F.max("reg_time").alias("last_reg_time")))


#: What reviewers see of a member, each with the profile column it is taken from.
EVIDENCE = {"network": "client_ip", "device": "device_id", "wifi": "wifi_mac", "nickname": "nickname",
            "phone_prefix": "phone_prefix"}


def community_evidence(rows: DataFrame, scoring: Scoring, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """The values that members of a community have in common:
    ``(community, attribute, value, n_members, share)``.

    A value counts if two or more members (``short_id``) have it and it is no placeholder;
    ``share`` is their part of all members. A member with several registrations has each
    of their values. The evidence of a community with more than ``hot_rows`` members is
    spread over tasks.
    """
    told = F.array(*[F.struct(F.lit(name).alias("attribute"), (ip_prefix(c) if name == "network" else F.col(c)).alias("value"))
                     for name, c in EVIDENCE.items()])
    values = rows.select("community", "short_id", F.inline(told)).where(~F.col("value").isin(list(scoring.placeholders)))
    common = (values.distinct().groupBy("community", "attribute", "value")
              .agg(F.count(F.lit(1)).alias("n_members")).where("n_members > 1"))
    sizes = rows.select("community", "short_id").distinct().groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    found = lookup_join(common, sizes, "community", hot_parts(sizes, "community", "size", hot_rows))
    return found.select("community", "attribute", "value", "n_members", (F.col("n_members") / F.col("size")).alias("share"))


def review_queue(rows: DataFrame) -> DataFrame:
    """Communities in the order in which to review them: the largest first, then
    those whose accounts share the fewest devices, networks and nicknames."""
    order = [F.desc("n_members"), "n_devices", "n_networks", "n_nicknames", "community"]
    return community_summary(rows).orderBy(*order)
