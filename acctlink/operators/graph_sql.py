"""SQL statements of the graph-aggregate queries, for checking them.

Each constant is a complete DuckDB query over the ``weighted_edges`` table.
The graph is the distinct ``(src, dst, weight)`` rows with a null weight read
as 1.0; ``lab`` is the labelling that puts each vertex in the community named
by the smallest id among itself and its neighbours.
"""

_BASE = """
WITH e AS (
  SELECT DISTINCT src, dst, coalesce(weight, 1.0) AS weight FROM weighted_edges
),
inc AS (
  SELECT src AS id, dst AS nbr, weight FROM e
  UNION ALL SELECT dst AS id, src AS nbr, weight FROM e
),
deg AS (SELECT id, sum(weight) AS k FROM inc GROUP BY id),
lab AS (SELECT id, least(id, min(nbr)) AS community FROM inc GROUP BY id),
tot AS (
  SELECT lab.community, sum(deg.k) AS s FROM lab JOIN deg USING (id) GROUP BY lab.community
),
mm AS (SELECT sum(k) AS m FROM deg)
"""

VERTICES_FROM_EDGES_SQL = """
SELECT DISTINCT id, CAST(id AS VARCHAR) AS account_id
FROM (SELECT src AS id FROM weighted_edges UNION ALL SELECT dst FROM weighted_edges)
"""

GRAPH_SIZE_SQL = _BASE + """
SELECT (SELECT count(*) FROM deg) AS n_vertices, (SELECT count(*) FROM e) AS n_edges
"""

WEIGHTED_DEGREE_SQL = _BASE + "SELECT id, k AS node_weight FROM deg"

TOTAL_WEIGHT_SQL = _BASE + "SELECT CAST(coalesce(m, 0) AS DOUBLE) AS m FROM mm"

SINGLETON_COMMUNITIES_SQL = _BASE + """
SELECT id, id AS community, k AS sigma_tot, 0.0::DOUBLE AS internal_weight, k AS node_weight FROM deg
"""

LABEL_EDGES_SQL = _BASE + """
SELECT e.src, e.dst, e.weight, a.community AS src_community, b.community AS dst_community
FROM e JOIN lab a ON a.id = e.src JOIN lab b ON b.id = e.dst
"""

NEIGHBOR_COMMUNITY_WEIGHTS_SQL = _BASE + """
SELECT inc.id, lab.community AS candidate, sum(inc.weight) AS link_weight
FROM inc JOIN lab ON lab.id = inc.nbr GROUP BY inc.id, lab.community
"""

COMMUNITY_TOTALS_SQL = _BASE + """
SELECT lab.id, lab.community, tot.s AS sigma_tot FROM lab JOIN tot USING (community)
"""

MODULARITY_SQL = _BASE + """
, own AS (
  SELECT inc.id, sum(CASE WHEN ln.community = li.community THEN inc.weight ELSE 0 END) AS w_own
  FROM inc JOIN lab ln ON ln.id = inc.nbr JOIN lab li ON li.id = inc.id GROUP BY inc.id
),
q AS (
  SELECT own.w_own / mm.m - tot.s * deg.k / (mm.m * mm.m) AS q
  FROM own JOIN deg USING (id) JOIN lab USING (id) JOIN tot USING (community), mm
)
SELECT sum(q) AS modularity, sum(greatest(q, 0)) AS modularity_clamped FROM q
"""

COMMUNITY_INTERNAL_WEIGHTS_SQL = _BASE + """
, inside AS (
  SELECT a.community, 2 * sum(e.weight) AS w
  FROM e JOIN lab a ON a.id = e.src JOIN lab b ON b.id = e.dst
  WHERE a.community = b.community GROUP BY a.community
)
SELECT u.community, coalesce(inside.w, 0.0) AS internal_weight
FROM (SELECT DISTINCT community FROM lab) u LEFT JOIN inside USING (community)
"""

COMMUNITY_EDGES_SQL = _BASE + """
SELECT least(a.community, b.community) AS src, greatest(a.community, b.community) AS dst,
       sum(e.weight) AS weight
FROM e JOIN lab a ON a.id = e.src JOIN lab b ON b.id = e.dst
WHERE a.community <> b.community GROUP BY 1, 2
"""

CONTRACT_GRAPH_SQL = _BASE + """
, le AS (
  SELECT e.weight, a.community AS ca, b.community AS cb
  FROM e JOIN lab a ON a.id = e.src JOIN lab b ON b.id = e.dst
),
u AS (SELECT DISTINCT community AS id FROM lab),
inside AS (SELECT ca AS id, 2 * sum(weight) AS w FROM le WHERE ca = cb GROUP BY ca),
cut AS (
  SELECT id, sum(weight) AS w FROM (
    SELECT ca AS id, weight FROM le WHERE ca <> cb
    UNION ALL SELECT cb AS id, weight FROM le WHERE ca <> cb
  ) GROUP BY id
)
SELECT u.id, coalesce(inside.w, 0.0) AS internal_weight, coalesce(cut.w, 0.0) AS node_weight,
       coalesce(inside.w, 0.0) + coalesce(cut.w, 0.0) AS sigma_tot
FROM u LEFT JOIN inside USING (id) LEFT JOIN cut USING (id)
"""

COMPOSE_MEMBERSHIP_SQL = _BASE + """
, ce AS (
  SELECT DISTINCT a.community AS x, b.community AS y
  FROM e JOIN lab a ON a.id = e.src JOIN lab b ON b.id = e.dst WHERE a.community <> b.community
),
cinc AS (SELECT x AS c, y AS n FROM ce UNION ALL SELECT y, x FROM ce),
lab2 AS (
  SELECT u.c, least(u.c, coalesce(min(cinc.n), u.c)) AS up
  FROM (SELECT DISTINCT community AS c FROM lab) u LEFT JOIN cinc USING (c) GROUP BY u.c
)
SELECT lab.id, lab2.up AS community FROM lab JOIN lab2 ON lab2.c = lab.community
"""

COMMUNITY_MEMBERS_SQL = _BASE + """
SELECT community,
       list(struct_pack(id := id, account_id := CAST(id AS VARCHAR)) ORDER BY id) AS members
FROM lab GROUP BY community
"""

MERGE_EDGE_SETS_SQL = """
SELECT src, dst, max(coalesce(weight, 1.0)) AS weight FROM weighted_edges GROUP BY src, dst
"""

DISTINCT_EDGES_SQL = _BASE + "SELECT src, dst, weight FROM e"

_GAINS = _BASE + """
, w AS (SELECT id, nbr, sum(weight) AS w FROM inc GROUP BY id, nbr),
g AS (
  SELECT w.id, w.nbr AS candidate,
         CASE WHEN w.nbr = w.id THEN 0.0 ELSE w.w - di.k * dj.k / mm.m END AS gain,
         CASE WHEN w.nbr = w.id THEN 0.0 ELSE w.w * mm.m - di.k * dj.k END AS scaled
  FROM w JOIN deg di ON di.id = w.id JOIN deg dj ON dj.id = w.nbr, mm
),
best AS (
  SELECT id, candidate, gain FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY scaled DESC, candidate DESC) AS rn
    FROM g WHERE scaled > 0
  ) WHERE rn = 1
)
"""

MOVE_GAINS_SQL = _GAINS + "SELECT id, candidate, gain FROM g"

BEST_COMMUNITY_SQL = _GAINS + "SELECT id, candidate, gain FROM best"

MOVE_SWEEP_SQL = _GAINS + """
SELECT deg.id,
       CASE WHEN best.candidate < deg.id THEN best.candidate ELSE deg.id END AS community,
       coalesce(best.candidate < deg.id, false) AS changed
FROM deg LEFT JOIN best USING (id)
"""

WRITE_LEVELS_SQL = _BASE + """
SELECT lab.id, lab.community, tot.s AS sigma_tot, 0.0::DOUBLE AS internal_weight,
       deg.k AS node_weight
FROM lab JOIN tot USING (community) JOIN deg USING (id)
"""
