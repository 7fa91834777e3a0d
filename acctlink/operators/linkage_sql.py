"""Brute-force SQL statements of the linkage queries, for checking them.

Each constant is a complete DuckDB query over tables registered under their
own names (``registrations``, ``attribute_weights``, ``placeholder_values``).
They pair rows with a plain self-join on the block key, without tiles or
de-duplication tricks, so they are an independent statement of the result.
"""

# Cleaned rows with their four block keys.
_CLEAN = r"""
WITH r AS (
  SELECT short_id,
         coalesce(account_id, '') AS account_id,
         client_version,
         coalesce(client_ip, '') AS client_ip,
         CASE WHEN length(coalesce(phone, '')) >= 4
              THEN substr(coalesce(phone, ''), 1, length(coalesce(phone, '')) - 4)
              ELSE coalesce(phone, '') END AS phone_prefix,
         coalesce(nickname, '') AS nickname,
         coalesce(wifi_mac, '') AS wifi_mac,
         coalesce(device_id, '') AS device_id,
         split_part(coalesce(device_type, ''), '.', 1) AS device_family
  FROM registrations
),
k AS (
  SELECT *, regexp_replace(client_ip, '\.[^.]*$', '') AS ip_prefix FROM r
),
blk AS (
  SELECT * FROM (
    SELECT 'ip_prefix' AS key_type, ip_prefix AS key, * FROM k
    UNION ALL SELECT 'device_id', device_id, * FROM k
    UNION ALL SELECT 'wifi_mac', wifi_mac, * FROM k
    UNION ALL SELECT 'nickname', nickname, * FROM k
  ) WHERE key NOT IN (SELECT value FROM placeholder_values)
),
w AS (
  SELECT attribute, weight, placeholder_scores FROM attribute_weights
),
rowpairs AS (
  SELECT x.short_id AS a_short_id, x.account_id AS a_account_id,
         y.short_id AS b_short_id, y.account_id AS b_account_id,
         count(DISTINCT x.key_type) AS n_key_types,
         CAST(
           (CASE WHEN x.client_version = y.client_version THEN (SELECT weight FROM w WHERE attribute = 'client_version') ELSE 0 END)
         + (CASE WHEN x.device_family = y.device_family THEN (SELECT weight FROM w WHERE attribute = 'device_family') ELSE 0 END)
         + (CASE WHEN x.client_ip = y.client_ip THEN (SELECT weight FROM w WHERE attribute = 'client_ip') ELSE 0 END)
         + (CASE WHEN x.device_id = y.device_id
                  AND x.device_id NOT IN (SELECT value FROM placeholder_values)
                 THEN (SELECT weight FROM w WHERE attribute = 'device_id') ELSE 0 END)
         + (CASE WHEN x.wifi_mac = y.wifi_mac
                  AND x.wifi_mac NOT IN (SELECT value FROM placeholder_values)
                 THEN (SELECT weight FROM w WHERE attribute = 'wifi_mac') ELSE 0 END)
         + (CASE WHEN x.phone_prefix = y.phone_prefix THEN (SELECT weight FROM w WHERE attribute = 'phone_prefix') ELSE 0 END)
         + (CASE WHEN x.nickname = y.nickname THEN (SELECT weight FROM w WHERE attribute = 'nickname') ELSE 0 END)
         AS INTEGER) AS score
  FROM blk x JOIN blk y
    ON x.key_type = y.key_type AND x.key = y.key
   AND x.account_id <> y.account_id
   AND (x.short_id < y.short_id OR (x.short_id = y.short_id AND x.account_id < y.account_id))
  GROUP BY x.short_id, x.account_id, x.client_version, x.client_ip, x.phone_prefix, x.nickname,
           x.wifi_mac, x.device_id, x.device_family,
           y.short_id, y.account_id, y.client_version, y.client_ip, y.phone_prefix, y.nickname,
           y.wifi_mac, y.device_id, y.device_family
)
"""

SCORE_PAIRS_SQL = _CLEAN + """
SELECT a_short_id, a_account_id, b_short_id, b_account_id, max(score) AS score
FROM rowpairs GROUP BY ALL
"""

CANDIDATE_PAIRS_SQL = _CLEAN + """
SELECT a_short_id, a_account_id, b_short_id, b_account_id,
       CAST(max(n_key_types) AS INTEGER) AS n_key_types
FROM rowpairs GROUP BY ALL
"""

THRESHOLD_EDGES_SQL = _CLEAN + """
SELECT a_short_id AS src, a_account_id AS src_account_id,
       b_short_id AS dst, b_account_id AS dst_account_id,
       CAST(max(score) AS DOUBLE) AS weight
FROM rowpairs WHERE score > 3 GROUP BY ALL
"""

SCORE_DISTRIBUTION_SQL = _CLEAN + """
SELECT score, count(*) AS n_pairs FROM (
  SELECT a_short_id, a_account_id, b_short_id, b_account_id, max(score) AS score
  FROM rowpairs GROUP BY ALL
) GROUP BY score
"""

SIMILARITY_GRAPH_SQL = _CLEAN + """
SELECT a_short_id AS src, b_short_id AS dst, CAST(max(score) AS DOUBLE) AS weight
FROM rowpairs WHERE score > 3 GROUP BY ALL
"""

SIMILARITY_GRAPH_STATS_SQL = _CLEAN + """
, g AS (
  SELECT a_short_id AS src, b_short_id AS dst, CAST(max(score) AS DOUBLE) AS weight
  FROM rowpairs WHERE score > 3 GROUP BY ALL
)
SELECT (SELECT count(*) FROM (SELECT src AS v FROM g UNION SELECT dst FROM g)) AS n_vertices,
       (SELECT count(*) FROM g) AS n_edges,
       (SELECT coalesce(2 * sum(weight), 0.0) FROM g) AS m
"""

BLOCKING_KEYS_SQL = _CLEAN + """
SELECT short_id, account_id, key_type, key FROM blk
"""

BLOCK_SIZES_SQL = _CLEAN + """
, per_acc AS (
  SELECT key_type, key, account_id, count(*) AS m FROM blk GROUP BY ALL
)
SELECT key_type, key, CAST(sum(m) AS BIGINT) AS n_rows, count(*) AS n_accounts,
       CAST(sum(m) * (sum(m) - 1) / 2 - sum(m * (m - 1) / 2) AS BIGINT) AS n_pairs
FROM per_acc GROUP BY key_type, key
"""

HOT_BLOCKS_TOP_K_SQL = _CLEAN + """
, per_acc AS (
  SELECT key_type, key, account_id, count(*) AS m FROM blk GROUP BY ALL
), sizes AS (
  SELECT key_type, key, CAST(sum(m) AS BIGINT) AS n_rows,
         CAST(sum(m) * (sum(m) - 1) / 2 - sum(m * (m - 1) / 2) AS BIGINT) AS n_pairs
  FROM per_acc GROUP BY key_type, key
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_pairs DESC, key_type, key) AS INTEGER) AS rank,
         key_type, key, n_rows, n_pairs
  FROM sizes
) WHERE rank <= 100
"""

# Every pair of rows of different accounts without a common block. Outside of blocks, equal
# devices and equal Wi-Fi are placeholders, which add nothing.
MISSED_LINKS_SQL = r"""
WITH r AS (
  SELECT row_number() OVER () AS n, coalesce(account_id, '') AS account_id, client_version,
         coalesce(client_ip, '') AS client_ip, coalesce(phone, '') AS phone, coalesce(nickname, '') AS nickname,
         split_part(coalesce(device_type, ''), '.', 1) AS device_family, wifi_mac, device_id
  FROM registrations
), k AS (
  SELECT n, account_id, client_version, client_ip, nickname, device_family,
         CASE WHEN length(phone) >= 4 THEN substr(phone, 1, length(phone) - 4) ELSE phone END AS phone,
         CASE WHEN regexp_replace(client_ip, '\.[^.]*$', '') NOT IN (SELECT value FROM placeholder_values)
              THEN regexp_replace(client_ip, '\.[^.]*$', '') END AS b1,
         CASE WHEN device_id NOT IN (SELECT value FROM placeholder_values) THEN device_id END AS b2,
         CASE WHEN wifi_mac NOT IN (SELECT value FROM placeholder_values) THEN wifi_mac END AS b3,
         CASE WHEN nickname NOT IN (SELECT value FROM placeholder_values) THEN nickname END AS b4
  FROM r
), counted AS (
  SELECT x.client_ip = y.client_ip AS ip, x.client_version = y.client_version AS version, x.device_family = y.device_family AS family,
         x.nickname = y.nickname AS nick, x.phone = y.phone AS phone, count(*) AS n_pairs
  FROM k x JOIN k y ON x.n < y.n
  WHERE x.account_id <> y.account_id AND (x.b1 = y.b1) IS NOT TRUE AND (x.b2 = y.b2) IS NOT TRUE
    AND (x.b3 = y.b3) IS NOT TRUE AND (x.b4 = y.b4) IS NOT TRUE
  GROUP BY ALL
), named AS (
  SELECT concat_ws(',', CASE WHEN ip THEN 'client_ip' END, CASE WHEN version THEN 'client_version' END,
                   CASE WHEN family THEN 'device_family' END, CASE WHEN nick THEN 'nickname' END,
                   CASE WHEN phone THEN 'phone_prefix' END) AS attributes, n_pairs
  FROM counted
)
SELECT attributes, sum(weight) AS score, n_pairs
FROM named JOIN attribute_weights ON list_contains(string_split(attributes, ','), attribute)
GROUP BY attributes, n_pairs HAVING sum(weight) > 3
"""
