"""Find groups of related accounts in registration data with Spark.

The library reads registration logs or typed registration tables, pairs
registrations that share a network block, device, Wi-Fi access point or
nickname, scores every pair on seven attributes and keeps the strong pairs as
a weighted similarity graph. Multi-level Louvain community detection then
groups the accounts; communities, every level and the per-level modularity are
returned as DataFrames and can be written out.

Every step is a function from DataFrames to DataFrames. Sub-packages:

- ``functions``: column-level cleaning rules (device family, phone prefix,
  network prefix, placeholder flags).
- ``sources``: log, edge-list and table readers, validators and sinks.
- ``operators``: blocking, pairing and scoring; graph aggregates; the Louvain
  local-moving and contraction steps.
- ``plans``: whole jobs and the named queries built from the operators.
- ``streaming``: incremental ingest and incremental similarity edges.
"""

__version__ = "0.1.0"
