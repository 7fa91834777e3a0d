"""SQL statements of the log and edge-list readers, for checking them.

Each constant is a complete DuckDB query over the lines tables
(``reg_compact_lines``, ``reg_full_lines``, ``edge_lines``), each with
columns ``file_name, line_no, line``. DuckDB lists are 1-based, so field
position ``p`` of a log line is ``f[p + 1]``.
"""


def _log_lines(table: str) -> str:
    return f"""
WITH hdr AS (SELECT line AS h FROM {table} ORDER BY file_name, line_no LIMIT 1),
kept AS (
  SELECT file_name, line_no, line FROM {table}
  WHERE line <> '' AND line <> (SELECT h FROM hdr)
),
split AS (SELECT *, string_split(line, chr(9)) AS f FROM kept)
"""


def _num(x: str) -> str:
    return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"


READ_LOG_LINES_SQL = _log_lines("reg_compact_lines") + "SELECT file_name, line_no, line FROM kept"

_COMPACT_REASON = f"""
CASE WHEN len(f) < 3 THEN 'missing_field'
     WHEN NOT {_num('f[3]')} THEN 'bad_reg_time'
     WHEN len(f) < 6 THEN 'missing_field'
     WHEN NOT {_num('f[6]')} THEN 'bad_client_version'
     WHEN len(f) < 17 THEN 'missing_field'
     WHEN NOT {_num('f[-1]')} THEN 'bad_short_id' END
"""

_FULL_REASON = f"""
CASE WHEN len(f) < 2 THEN 'missing_field'
     WHEN NOT {_num('f[2]')} THEN 'bad_client_version'
     WHEN len(f) < 5 THEN 'missing_field'
     WHEN NOT {_num('f[5]')} THEN 'bad_reg_time'
     WHEN len(f) < 36 THEN 'missing_field'
     WHEN NOT {_num('f[-1]')} THEN 'bad_short_id' END
"""

VALIDATE_COMPACT_LOG_SQL = _log_lines("reg_compact_lines") + f"""
SELECT file_name, line_no, reason FROM (SELECT *, {_COMPACT_REASON} AS reason FROM split)
WHERE reason IS NOT NULL
"""

VALIDATE_FULL_LOG_SQL = _log_lines("reg_full_lines") + f"""
SELECT file_name, line_no, reason FROM (SELECT *, {_FULL_REASON} AS reason FROM split)
WHERE reason IS NOT NULL
"""

INGEST_REGISTRATION_LOG_SQL = _log_lines("reg_compact_lines") + f"""
SELECT file_name, line_no,
       CAST(f[-1] AS BIGINT) AS short_id, f[2] AS account_id, CAST(f[3] AS BIGINT) AS reg_time,
       f[5] AS client_ip, CAST(f[6] AS BIGINT) AS client_version,
       CASE WHEN length(f[7]) >= 4 THEN substr(f[7], 1, length(f[7]) - 4) ELSE f[7] END
         AS phone_prefix,
       f[11] AS nickname, f[13] AS wifi_mac, f[15] AS device_id,
       split_part(f[17], '.', 1) AS device_family
FROM (SELECT *, {_COMPACT_REASON} AS reason FROM split) WHERE reason IS NULL
"""

_EDGE_TOKENS = r"""
WITH t AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE list_transform(string_split(regexp_replace(line, '\t+$', ''), chr(9)),
                                  lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
         END AS tok
  FROM edge_lines
),
c AS (
  SELECT *,
    CASE WHEN len(tok) NOT IN (2, 3) THEN 'token_count'
         WHEN NOT (regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL)
           OR NOT (regexp_full_match(tok[2], '[+-]?[0-9]+') AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL)
           THEN 'bad_id'
         WHEN len(tok) = 3 AND NOT coalesce(
                regexp_full_match(tok[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(tok[3] AS DOUBLE)) AND TRY_CAST(tok[3] AS DOUBLE) >= 0, false)
           THEN 'bad_weight'
    END AS reason
  FROM t
)
"""

VALIDATE_EDGE_LIST_SQL = _EDGE_TOKENS + """
SELECT file_name, line_no, reason FROM c WHERE reason IS NOT NULL
"""

EDGE_LIST_GRAPH_SQL = _EDGE_TOKENS + """
SELECT DISTINCT CAST(tok[1] AS BIGINT) AS src, CAST(tok[2] AS BIGINT) AS dst,
       CASE WHEN len(tok) = 3 THEN CAST(tok[3] AS DOUBLE) ELSE 1.0 END AS weight
FROM c WHERE reason IS NULL
"""
