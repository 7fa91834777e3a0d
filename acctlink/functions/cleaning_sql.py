"""SQL statements of the cleaning queries, for checking them.

Each constant is a complete DuckDB query over the ``registrations`` and
``placeholder_values`` tables. DuckDB's ``length`` and ``substr`` count
Unicode code points, as the Spark rules do.
"""

DEVICE_FAMILY_SQL = """
SELECT device_type, split_part(device_type, '.', 1) AS device_family
FROM (SELECT DISTINCT coalesce(device_type, '') AS device_type FROM registrations)
"""

PHONE_PREFIX_SQL = """
SELECT phone,
       CASE WHEN length(phone) >= 4 THEN substr(phone, 1, length(phone) - 4) ELSE phone END
         AS phone_prefix
FROM (SELECT DISTINCT coalesce(phone, '') AS phone FROM registrations)
"""

IP_PREFIX_SQL = r"""
SELECT client_ip, regexp_replace(client_ip, '\.[^.]*$', '') AS ip_prefix
FROM (SELECT DISTINCT coalesce(client_ip, '') AS client_ip FROM registrations)
"""

FLAG_INFORMATIVE_SQL = """
SELECT attribute, value, value NOT IN (SELECT value FROM placeholder_values) AS informative
FROM (
  SELECT DISTINCT 'device_id' AS attribute, coalesce(device_id, '') AS value FROM registrations
  UNION SELECT DISTINCT 'wifi_mac', coalesce(wifi_mac, '') FROM registrations
)
"""

_CLEAN_COLUMNS = """
  short_id, coalesce(account_id, '') AS account_id, CAST(reg_time AS BIGINT) AS reg_time,
  coalesce(client_ip, '') AS client_ip, client_version,
  CASE WHEN length(coalesce(phone, '')) >= 4
       THEN substr(coalesce(phone, ''), 1, length(coalesce(phone, '')) - 4)
       ELSE coalesce(phone, '') END AS phone_prefix,
  coalesce(nickname, '') AS nickname, coalesce(wifi_mac, '') AS wifi_mac,
  coalesce(device_id, '') AS device_id,
  split_part(coalesce(device_type, ''), '.', 1) AS device_family
"""

CLEAN_REGISTRATIONS_SQL = f"""
SELECT {_CLEAN_COLUMNS},
  coalesce(ad_source, '') AS ad_source, coalesce(android_id, '') AS android_id,
  coalesce(mac_address, '') AS mac_address, coalesce(password_hash, '') AS password_hash,
  coalesce(phone_country, '') AS phone_country, coalesce(phone_province, '') AS phone_province,
  coalesce(phone_city, '') AS phone_city, coalesce(ip_country, '') AS ip_country,
  coalesce(ip_province, '') AS ip_province, coalesce(ip_city, '') AS ip_city,
  coalesce(imei, '') AS imei, coalesce(ssid, '') AS ssid
FROM registrations
"""

ACCOUNT_PROFILES_SQL = f"""
SELECT short_id, account_id, client_version, client_ip, reg_time, phone_prefix, nickname,
       device_id, device_family, wifi_mac
FROM (SELECT {_CLEAN_COLUMNS} FROM registrations)
"""
