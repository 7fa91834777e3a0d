"""Writers for clustering output.

Layout under an output folder ``out``:

- ``level_N_vertices``: vertex states of level N, grouped by community;
- ``level_N_edges``: the (uncontracted) edges of level N;
- ``qvalues_N``: level and clamped modularity of levels 0..N, one file,
  rewritten after every level (with passes, sizes and standard modularity);
- ``final``: each final community with the profiles of its member accounts,
  one row per member, grouped by community.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlink.operators.skew import find_hot_keys, lookup_join


def write_level(state: DataFrame, edges: DataFrame | None, out: str, level: int) -> None:
    """Save a level's vertex states grouped by community, and its edges
    (skipped when ``edges`` is None because they are already in place).

    Range partitioning on ``(community, id)`` keeps each community's rows
    contiguous across the output files while still splitting a very large
    community over several tasks.
    """
    (state.repartitionByRange("community", "id")
     .sortWithinPartitions("community", "id")
     .write.mode("overwrite").parquet(f"{out}/level_{level}_vertices"))
    if edges is not None:
        edges.write.mode("overwrite").parquet(f"{out}/level_{level}_edges")


def write_history(history: DataFrame, out: str, level: int) -> None:
    """Save the per-level history as one file; it holds one row per level."""
    history.coalesce(1).write.mode("overwrite").parquet(f"{out}/qvalues_{level}")


def community_rows(membership: DataFrame, profiles: DataFrame) -> DataFrame:
    """Flat final result: one row per clustered registration with its community.

    ``membership(id, community)`` is joined to ``profiles`` on ``short_id``;
    registrations of vertices without an edge have no community and drop out.
    A vertex id carried by very many rows takes the broadcast path of
    ``skew.lookup_join``.
    """
    m = membership.select(F.col("id").alias("short_id"), "community")
    hot = find_hot_keys(profiles, "short_id")
    return lookup_join(profiles, m, "short_id", hot).select("community", *profiles.columns)


def write_communities(membership: DataFrame, profiles: DataFrame, out: str) -> DataFrame:
    """Save each final community with its members' profiles to ``final``.

    One row per member, range-partitioned on ``(community, short_id)`` and
    sorted, so each community's members are contiguous in the files while a
    very large community still spreads over several tasks and no row has to
    hold a whole community. Returns the saved table read back.
    """
    flat = community_rows(membership, profiles)
    (flat.repartitionByRange("community", "short_id")
     .sortWithinPartitions("community", "short_id")
     .write.mode("overwrite").parquet(f"{out}/final"))
    return flat.sparkSession.read.parquet(f"{out}/final")
