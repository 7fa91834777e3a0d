"""Cleaning rules for registration attributes, as native column expressions.

All rules compare and cut text exactly: case, spaces and Unicode form are
kept, and lengths count Unicode code points. Every function returns a Spark
``Column`` so that the rules stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlink.functions.schema import STRING_COLUMNS

# Values that carry no information about the registering device: an empty
# value and the all-zero Wi-Fi MAC reported when no Wi-Fi is connected.
DEFAULT_PLACEHOLDERS = ("", "0:0:0:0:0:0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def device_family(c: Column | str) -> Column:
    """Text before the first dot, or the whole value without one."""
    return F.substring_index(_col(c), ".", 1)


def phone_prefix(c: Column | str) -> Column:
    """Drop the last four characters when there are at least four."""
    c = _col(c)
    n = F.length(c)
    return F.when(n >= 4, F.left(c, n - 4)).otherwise(c)


def ip_prefix(c: Column | str) -> Column:
    """Text before the last dot (the /24 of an IPv4 address); whole if none."""
    return F.regexp_replace(_col(c), r"\.[^.]*\z", "")


def is_informative(c: Column | str, placeholders: Iterable[str] = DEFAULT_PLACEHOLDERS) -> Column:
    """True when the value is not one of the placeholders (exact match)."""
    return ~_col(c).isin(list(placeholders))


def clean_registrations(regs: DataFrame) -> DataFrame:
    """Typed registrations ready for linkage.

    Null strings become ``""`` (``reg_time`` stays null), ``device_type``
    becomes ``device_family`` and ``phone`` becomes ``phone_prefix``; all other
    columns are copied unchanged. One row per input row.
    """
    s = {c: F.coalesce(F.col(c), F.lit("")) for c in STRING_COLUMNS if c in regs.columns}
    return regs.select(
        F.col("short_id").cast("bigint").alias("short_id"),
        s["account_id"].alias("account_id"),
        F.col("reg_time").cast("bigint").alias("reg_time"),
        s["client_ip"].alias("client_ip"),
        F.col("client_version").cast("bigint").alias("client_version"),
        phone_prefix(s["phone"]).alias("phone_prefix"),
        s["nickname"].alias("nickname"),
        s["wifi_mac"].alias("wifi_mac"),
        s["device_id"].alias("device_id"),
        device_family(s["device_type"]).alias("device_family"),
        *[s[c].alias(c) for c in (
            "ad_source", "android_id", "mac_address", "password_hash",
            "phone_country", "phone_province", "phone_city",
            "ip_country", "ip_province", "ip_city", "imei", "ssid",
        )],
    )


PROFILE_COLUMNS = (
    "short_id", "account_id", "client_version", "client_ip", "reg_time",
    "phone_prefix", "nickname", "device_id", "device_family", "wifi_mac",
)


def account_profiles(clean: DataFrame) -> DataFrame:
    """The vertex id and the nine reported attributes of each cleaned row."""
    return clean.select(*PROFILE_COLUMNS)


def distinct_value_map(regs: DataFrame, column: str, rule) -> DataFrame:
    """One row per distinct value of a string column (null read as ``""``)
    with the cleaned form given by ``rule``."""
    v = F.coalesce(F.col(column), F.lit("")).alias(column)
    return regs.select(v).distinct().select(column, rule(F.col(column)))
