"""Named queries over a folder of input tables.

Every function takes ``(spark, tables_dir)``, reads the Parquet tables it
needs from that folder and returns a DataFrame. Jobs that write output put it
in a new folder under the session's checkpoint root
(``spark.checkpoint.dir``), which on a cluster is shared storage.

Input tables: ``registrations`` (typed registration records),
``reg_compact_lines`` and ``reg_full_lines`` (raw logs as
``file_name, line_no, line``), ``edge_lines`` (raw edge list lines),
``edge_csv_lines`` (the same with commas or semicolons), ``weighted_edges`` and
``imported_edges`` (typed edges), ``attribute_weights`` and
``placeholder_values`` (scoring settings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlink.functions import cleaning
from acctlink.operators import accounts, agreement, blocks, components, graph, linkage, screening, thresholds
from acctlink.operators.skew import find_hot_keys
from acctlink.operators.weights import weight_units
from acctlink.plans import jobs
from acctlink.session import new_scratch_dir
from acctlink.sources import logs, sinks
from acctlink.sources.tables import load_scoring, read_table


# ---------------------------------------------------------------- inputs

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_registrations(read_table(spark, tables_dir, "registrations"))


def _scoring(spark: SparkSession, tables_dir: str):
    return load_scoring(spark, tables_dir)


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustering input graph: distinct typed edges, null weight as 1.0."""
    return graph.distinct_edges(read_table(spark, tables_dir, "weighted_edges"))


def _neighbourhood_state(edges: DataFrame) -> DataFrame:
    """State under the smallest-id-in-closed-neighbourhood labelling."""
    labels = graph.closed_neighbourhood_labels(edges)
    deg = graph.weighted_degree(edges)
    totals = graph.community_totals(deg, labels)
    return totals.join(deg, "id").select(
        "id", "community", "sigma_tot", F.lit(0.0).alias("internal_weight"), "node_weight",
        F.lit(False).alias("changed"))


# ---------------------------------------------------------------- cleaning

def device_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct device type with its family (text before the first dot)."""
    regs = read_table(spark, tables_dir, "registrations")
    return cleaning.distinct_value_map(
        regs, "device_type", lambda c: cleaning.device_family(c).alias("device_family"))


def phone_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct phone value with its prefix (last four characters cut)."""
    regs = read_table(spark, tables_dir, "registrations")
    return cleaning.distinct_value_map(
        regs, "phone", lambda c: cleaning.phone_prefix(c).alias("phone_prefix"))


def ip_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct client address with its network block key."""
    regs = read_table(spark, tables_dir, "registrations")
    return cleaning.distinct_value_map(
        regs, "client_ip", lambda c: cleaning.ip_prefix(c).alias("ip_prefix"))


def flag_informative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct device id and Wi-Fi MAC, flagged informative unless it is
    a placeholder."""
    regs = read_table(spark, tables_dir, "registrations")
    scoring = _scoring(spark, tables_dir)
    vals = regs.select(F.inline(F.array(
        F.struct(F.lit("device_id").alias("attribute"),
                 F.coalesce("device_id", F.lit("")).alias("value")),
        F.struct(F.lit("wifi_mac").alias("attribute"),
                 F.coalesce("wifi_mac", F.lit("")).alias("value")),
    ))).distinct()
    return vals.select("attribute", "value",
                       cleaning.is_informative("value", scoring.placeholders).alias("informative"))


def clean_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations cleaned for linkage, one row per input row."""
    return _clean(spark, tables_dir)


def account_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex id and the nine cleaned profile attributes of every registration."""
    return cleaning.account_profiles(_clean(spark, tables_dir))


def shared_short_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex ids that carry more than one account."""
    return accounts.shared_short_ids(_clean(spark, tables_dir))


def reregistered_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts registered under more than one vertex id."""
    return accounts.reregistered_accounts(_clean(spark, tables_dir))


def nickname_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered nicknames, such as name_01 and name_02, that several accounts use."""
    return accounts.nickname_series(read_table(spark, tables_dir, "registrations"))


# ---------------------------------------------------------------- linkage

def blocking_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registration's informative block keys."""
    return linkage.blocking_keys(_clean(spark, tables_dir), _scoring(spark, tables_dir))


def candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of registrations sharing a block, with the key types shared."""
    return linkage.candidate_pairs(_clean(spark, tables_dir), _scoring(spark, tables_dir))


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate pair with its similarity score, before any threshold."""
    return linkage.score_pairs(_clean(spark, tables_dir), _scoring(spark, tables_dir))


def threshold_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pairs scoring above the threshold, as account-level edges."""
    return linkage.threshold_edges(_clean(spark, tables_dir), _scoring(spark, tables_dir))


def similarity_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted account similarity graph."""
    return linkage.similarity_graph(_clean(spark, tables_dir), _scoring(spark, tables_dir))


def similarity_graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices, edges and total weight of the similarity graph."""
    g = similarity_graph(spark, tables_dir)
    ends = g.select(F.explode(F.array("src", "dst")).alias("id"), "weight")
    return ends.agg(F.count_distinct("id").cast("bigint").alias("n_vertices"),
                    (F.count(F.lit(1)) / 2).cast("bigint").alias("n_edges"),
                    F.coalesce(F.sum("weight"), F.lit(0.0)).alias("m"))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of candidate pairs per similarity score."""
    return linkage.score_distribution(score_pairs(spark, tables_dir))


def block_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, accounts and candidate pairs of every block."""
    return linkage.block_sizes(_clean(spark, tables_dir), _scoring(spark, tables_dir))


def hot_blocks_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 blocks yielding the most candidate pairs."""
    return blocks.hot_blocks(_clean(spark, tables_dir), _scoring(spark, tables_dir), 100)


def block_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate block-size distribution per key type."""
    return blocks.block_size_quantiles(_clean(spark, tables_dir), _scoring(spark, tables_dir))


def screen_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registration with the earlier one of another account it resembles most."""
    return screening.earlier_matches(_clean(spark, tables_dir), _scoring(spark, tables_dir))


def registration_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Several accounts registered in quick succession with one shared key."""
    return screening.registration_bursts(_clean(spark, tables_dir), _scoring(spark, tables_dir))


def missed_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs similar enough for a link that share no block, per set of agreeing attributes."""
    return agreement.missed_links(_clean(spark, tables_dir), _scoring(spark, tables_dir))


def fit_attribute_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the compared attributes, learned from the registrations."""
    return agreement.fit_weights(_clean(spark, tables_dir), _scoring(spark, tables_dir))


def compare_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and account groups at each similarity threshold from 0 to 12."""
    return thresholds.compare_thresholds(_clean(spark, tables_dir), _scoring(spark, tables_dir))


# ---------------------------------------------------------------- graph aggregates

def vertices_from_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vertex ids of the edge list with their stand-in account ids."""
    return graph.vertices_from_edges(read_table(spark, tables_dir, "weighted_edges"))


def graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex and edge count of the clustering input graph."""
    return graph.graph_size(_edges(spark, tables_dir))


def weighted_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted degree of every vertex."""
    return graph.weighted_degree(_edges(spark, tables_dir))


def total_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total weight M of the graph."""
    return graph.total_weight(_edges(spark, tables_dir))


def singleton_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial clustering state, every vertex alone."""
    return graph.singleton_communities(_edges(spark, tables_dir))


def label_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges with the community of both ends under the neighbourhood labelling."""
    e = _edges(spark, tables_dir)
    return graph.label_edges(e, graph.closed_neighbourhood_labels(e), graph.find_hubs(e))


def neighbor_community_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vertex's edge weight into each neighbouring community."""
    e = _edges(spark, tables_dir)
    return graph.neighbor_community_weights(e, graph.closed_neighbourhood_labels(e), graph.find_hubs(e))


def community_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total degree of each vertex's community."""
    e = _edges(spark, tables_dir)
    return graph.community_totals(graph.weighted_degree(e), graph.closed_neighbourhood_labels(e))


def community_internal_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twice the weight of the edges inside each community."""
    e = _edges(spark, tables_dir)
    return graph.community_internal_weights(e, graph.closed_neighbourhood_labels(e), graph.find_hubs(e))


def community_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summed edge per pair of communities."""
    e = _edges(spark, tables_dir)
    return graph.community_edges(e, graph.closed_neighbourhood_labels(e), graph.find_hubs(e))


def compose_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original vertices carried through two levels of relabelling."""
    e = _edges(spark, tables_dir)
    labels = graph.closed_neighbourhood_labels(e)
    upper_edges = graph.community_edges(e, labels)
    in_use = labels.select(F.col("community").alias("id")).distinct()
    upper = (in_use.join(graph.closed_neighbourhood_labels(upper_edges), "id", "left")
             .select("id", F.coalesce("community", "id").alias("community")))
    return graph.compose_membership(labels, upper, find_hot_keys(labels, "community"))


def community_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each community's members with their stand-in profiles, in one row."""
    e = _edges(spark, tables_dir)
    return graph.community_members(graph.closed_neighbourhood_labels(e),
                                   graph.vertices_from_edges(e))


def merge_edge_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge per (src, dst), keeping the largest weight."""
    return graph.merge_edge_sets(read_table(spark, tables_dir, "weighted_edges"))


def distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge list without exact repeats."""
    return _edges(spark, tables_dir)


def write_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save level 0 under the neighbourhood labelling and read its vertices back."""
    e = _edges(spark, tables_dir)
    out = new_scratch_dir(spark, "write_levels")
    state = _neighbourhood_state(e)
    sinks.write_level(state, e, out, 0)
    return spark.read.parquet(f"{out}/level_0_vertices").select(
        "id", "community", "sigma_tot", "internal_weight", "node_weight")


# ---------------------------------------------------------------- clustering jobs

def _cluster(spark: SparkSession, tables_dir: str, label: str, **kw) -> jobs.ClusterRun:
    out = new_scratch_dir(spark, label)
    return jobs.cluster_registrations(_clean(spark, tables_dir), _scoring(spark, tables_dir),
                                      out, **kw)


def cluster_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job on typed registrations; returns the written final communities
    (one row per member with its community and profile, grouped by community)."""
    return _cluster(spark, tables_dir, "cluster_registrations").communities


def community_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clustered registration with its final community and profile."""
    return _cluster(spark, tables_dir, "community_profiles").communities


def community_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One review row per final community."""
    return jobs.community_summary(_cluster(spark, tables_dir, "community_summary").communities)


def community_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final communities in the order in which to review them."""
    return jobs.review_queue(_cluster(spark, tables_dir, "community_review_queue").communities)


def community_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The networks, devices, Wi-Fi, nicknames and phone prefixes that members of each
    final community share."""
    rows = _cluster(spark, tables_dir, "community_evidence").communities
    return jobs.community_evidence(rows, _scoring(spark, tables_dir))


def linked_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that similarity links join, directly or through others."""
    # The search reads the links several times, so they are saved.
    graph = jobs.build_graph(_clean(spark, tables_dir), _scoring(spark, tables_dir), new_scratch_dir(spark, "account_links"))
    found = components.connected_components(graph.select("src", "dst"))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("n_members"))
    return found.join(sizes, "component").select(
        F.col("vertex").alias("short_id"), F.col("component").alias("group_id"), "n_members")


def louvain_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final community of every vertex with a similarity edge."""
    return _cluster(spark, tables_dir, "louvain_membership").louvain.membership


def louvain_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per level: passes, sizes and both modularity values."""
    return _cluster(spark, tables_dir, "louvain_history").louvain.history


def louvain_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership of every vertex at every level."""
    return _cluster(spark, tables_dir, "louvain_levels").louvain.levels


def sweep_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level and sweep, the direction and number of vertices moved."""
    return _cluster(spark, tables_dir, "sweep_trace").louvain.trace


def write_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job and read back the last history table it wrote."""
    return _cluster(spark, tables_dir, "write_history").louvain.history.select(
        "level", "modularity_clamped")


def write_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job and read back the saved final communities."""
    return _cluster(spark, tables_dir, "write_communities").communities


def assign_new_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations of the last month, attached to the communities of all before it."""
    clean = _clean(spark, tables_dir)
    month = clean.agg(F.unix_timestamp(F.date_trunc("month", F.timestamp_seconds(F.max("reg_time"))))).first()[0]
    return jobs.assign_registrations(clean, month or 0, _scoring(spark, tables_dir),
                                     new_scratch_dir(spark, "assign_new_registrations"))


# ---------------------------------------------------------------- logs

def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact log lines without headers and blank lines."""
    return logs.read_log_lines(read_table(spark, tables_dir, "reg_compact_lines"))


def parse_compact_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict parse of the compact log; fails on a malformed line."""
    return logs.parse_log(read_table(spark, tables_dir, "reg_compact_lines"), logs.COMPACT)


def parse_full_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict parse of the full log; fails on a malformed line."""
    return logs.parse_log(read_table(spark, tables_dir, "reg_full_lines"), logs.FULL)


def validate_compact_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed compact log lines with the first failing check."""
    return logs.validate_log(read_table(spark, tables_dir, "reg_compact_lines"), logs.COMPACT)


def validate_full_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed full log lines with the first failing check."""
    return logs.validate_log(read_table(spark, tables_dir, "reg_full_lines"), logs.FULL)


def ingest_registration_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the compact log, quarantining malformed lines; returns the
    registrations table as written."""
    out = new_scratch_dir(spark, "ingest")
    return logs.write_ingest(read_table(spark, tables_dir, "reg_compact_lines"), out, logs.COMPACT)[0]


def _cluster_log(spark: SparkSession, tables_dir: str, table: str, layout, label: str):
    out = new_scratch_dir(spark, label)
    return jobs.cluster_log(read_table(spark, tables_dir, table), _scoring(spark, tables_dir),
                            out, layout)


def cluster_registration_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry-point job over the compact log: ingest with quarantine, build the
    graph, cluster, write all outputs; returns the flat communities."""
    return _cluster_log(spark, tables_dir, "reg_compact_lines", logs.COMPACT,
                        "cluster_registration_log").communities


def cluster_full_registration_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same job over the full log layout."""
    return _cluster_log(spark, tables_dir, "reg_full_lines", logs.FULL,
                        "cluster_full_registration_log").communities


# ---------------------------------------------------------------- edge lists


def cluster_weighted_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the typed edge list; each vertex's final community and id."""
    out = new_scratch_dir(spark, "cluster_weighted_edges")
    _, rows = jobs.cluster_edges(read_table(spark, tables_dir, "weighted_edges"), out)
    return rows


def level_membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of the typed edge list whose community changed, per level."""
    out = new_scratch_dir(spark, "level_membership_changes")
    found, _ = jobs.cluster_edges(read_table(spark, tables_dir, "weighted_edges"), out)
    return jobs.membership_changes(found.levels)
