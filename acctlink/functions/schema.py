"""Column names and schemas shared by readers and operators."""

from __future__ import annotations

from pyspark.sql import types as T

# String columns of a typed registration record, in table order.
STRING_COLUMNS = (
    "account_id", "client_ip", "phone", "nickname", "wifi_mac", "device_id",
    "device_type", "ad_source", "android_id", "mac_address", "password_hash",
    "phone_country", "phone_province", "phone_city", "ip_country",
    "ip_province", "ip_city", "imei", "ssid",
)

# The seven attributes compared when two registrations are scored.
SCORED_ATTRIBUTES = (
    "client_version", "device_family", "client_ip", "device_id", "wifi_mac",
    "phone_prefix", "nickname",
)

EDGE_SCHEMA = T.StructType([
    T.StructField("src", T.LongType(), False),
    T.StructField("dst", T.LongType(), False),
    T.StructField("weight", T.DoubleType(), False),
])

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# Typed registration records as stored in Parquet.
REGISTRATIONS_SCHEMA = T.StructType(
    [T.StructField("short_id", T.LongType()),
     T.StructField("account_id", T.StringType()),
     T.StructField("reg_time", T.LongType()),
     T.StructField("client_ip", T.StringType()),
     T.StructField("client_version", T.LongType()),
     T.StructField("phone", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in (
        "nickname", "wifi_mac", "device_id", "device_type", "ad_source", "android_id",
        "mac_address", "password_hash", "phone_country", "phone_province", "phone_city",
        "ip_country", "ip_province", "ip_city", "imei", "ssid")]
)
