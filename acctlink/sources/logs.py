"""Registration logs: tab-separated text without quoting, one header line.

Logs arrive as a lines table ``(file_name, line_no, line)``. The header is the
first line of the first file (by file name, then line number); every line
equal to it, and every empty line, is skipped. Other lines are split on tab
with empty fields kept. Two layouts exist:

- compact: ``1 account_id, 2 reg_time, 4 client_ip, 5 client_version,
  6 phone, 10 nickname, 12 wifi_mac, 14 device_id, 16 device_type`` and the
  last field ``short_id``; phone and device type are cleaned on parse;
- full (37 fields): the positions in ``FULL``; the phone field already
  holds the prefix and only the device type is cleaned.

A number is an optional sign and ASCII digits within the 64-bit range; a line
is malformed when it is too short or a numeric field is not a number.
Malformed lines either fail a strict parse (naming the file and line), or are
reported with the first failing check, or are set aside in a quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlink.functions.cleaning import device_family, phone_prefix

_NUMBER = r"^[+-]?[0-9]+\z"


@dataclass(frozen=True)
class Layout:
    """Field positions of one log layout.

    ``checks`` are the validation steps in order: ``(min_fields, position,
    reason)``; a line with fewer than ``min_fields`` fields fails with
    ``missing_field``, else the field at ``position`` (``-1`` for the last)
    must be a number or the line fails with ``reason``.
    ``text`` maps output columns to positions; ``numbers`` likewise for the
    long columns.
    """

    name: str
    checks: tuple
    text: dict
    numbers: dict
    clean_phone: bool
    min_fields: int


# Compact layout positions (zero-based); short_id is the last field.
COMPACT = Layout(
    name="compact",
    checks=((3, 2, "bad_reg_time"), (6, 5, "bad_client_version"), (17, -1, "bad_short_id")),
    text={"account_id": 1, "client_ip": 4, "phone": 6, "nickname": 10, "wifi_mac": 12,
          "device_id": 14, "device_type": 16},
    numbers={"reg_time": 2, "client_version": 5, "short_id": -1},
    clean_phone=True,
    min_fields=17,
)

# Full layout positions (zero-based, 37 fields); short_id is the last field.
FULL = Layout(
    name="full",
    checks=((2, 1, "bad_client_version"), (5, 4, "bad_reg_time"), (36, -1, "bad_short_id")),
    text={"account_id": 0, "client_ip": 2, "phone": 5, "nickname": 8, "ad_source": 14,
          "android_id": 15, "mac_address": 16, "device_id": 20, "device_type": 21,
          "password_hash": 22, "phone_country": 24, "phone_province": 25, "phone_city": 26,
          "ip_country": 27, "ip_province": 28, "ip_city": 29, "imei": 30, "ssid": 34,
          "wifi_mac": 35},
    numbers={"client_version": 1, "reg_time": 4, "short_id": -1},
    clean_phone=False,
    min_fields=36,
)

COMPACT_COLUMNS = ("short_id", "account_id", "reg_time", "client_ip", "client_version",
                   "phone_prefix", "nickname", "wifi_mac", "device_id", "device_family")
FULL_COLUMNS = COMPACT_COLUMNS + (
    "ad_source", "android_id", "mac_address", "password_hash", "phone_country",
    "phone_province", "phone_city", "ip_country", "ip_province", "ip_city", "imei", "ssid")


def header_line(lines: DataFrame) -> str | None:
    """The first line of the first file.

    Its place is found from file names and line numbers alone; only that line's text is
    then read, which a Parquet source looks up by its row-group statistics.
    """
    place = lines.agg(F.min(F.struct("file_name", "line_no")).alias("p")).first()["p"]
    if place is None:
        return None
    there = F.col("file_name").eqNullSafe(F.lit(place["file_name"])) & F.col("line_no").eqNullSafe(F.lit(place["line_no"]))
    return lines.where(there).agg(F.min("line")).first()[0]


def read_log_lines(lines: DataFrame) -> DataFrame:
    """Drop every line equal to the header and every empty line."""
    header = header_line(lines)
    keep = F.col("line") != F.lit("")
    if header is not None:
        keep = keep & (F.col("line") != F.lit(header))
    return lines.where(keep).select("file_name", "line_no", "line")


def _field(pos: int) -> Column:
    arr = F.col("fields")
    return F.element_at(arr, -1) if pos == -1 else F.get(arr, pos)


def is_number(c: Column) -> Column:
    """An optional sign and ASCII digits that fit in a signed 64-bit integer."""
    return c.rlike(_NUMBER) & c.try_cast("bigint").isNotNull()


def _split(lines: DataFrame) -> DataFrame:
    return read_log_lines(lines).withColumn("fields", F.split(F.col("line"), "\t", -1))


def line_reason(layout: Layout) -> Column:
    """First failing check of a split line (column ``fields``), or null."""
    n = F.size("fields")
    reason = F.lit(None).cast("string")
    for min_fields, pos, why in reversed(layout.checks):
        reason = (F.when(n < min_fields, F.lit("missing_field"))
                  .when(~is_number(_field(pos)), F.lit(why))
                  .otherwise(reason))
    return reason


def typed_columns(layout: Layout) -> list[Column]:
    """Typed, cleaned registration columns of a split line (column ``fields``)."""
    cols = {}
    for name, pos in layout.numbers.items():
        cols[name] = _field(pos).try_cast("bigint")  # checked before; null on malformed lines
    for name, pos in layout.text.items():
        cols[name] = _field(pos)
    cols["phone_prefix"] = phone_prefix(cols.pop("phone")) if layout.clean_phone else cols.pop("phone")
    cols["device_family"] = device_family(cols.pop("device_type"))
    order = COMPACT_COLUMNS if layout is COMPACT else FULL_COLUMNS
    return [cols[c].alias(c) for c in order]


def classify_lines(lines: DataFrame, layout: Layout = COMPACT) -> DataFrame:
    """Non-header lines with ``reason`` (null for a valid line)."""
    return _split(lines).withColumn("reason", line_reason(layout))


def validate_log(lines: DataFrame, layout: Layout = COMPACT) -> DataFrame:
    """One row per malformed line with the first reason it cannot be parsed."""
    return (classify_lines(lines, layout).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason"))


def parse_log(lines: DataFrame, layout: Layout = COMPACT) -> DataFrame:
    """Strict parse: typed registrations, and the job fails on a malformed line.

    The check is a filter that raises on the first malformed line a task
    meets, so it runs in the same pass as the parse and cannot be pruned.
    """
    c = classify_lines(lines, layout)
    msg = F.concat(F.lit(f"malformed {layout.name} log line "), F.col("file_name"), F.lit(":"),
                   F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")"))
    checked = c.where(F.when(F.col("reason").isNull(), F.lit(True))
                      .otherwise(F.raise_error(msg).cast("boolean")))
    return checked.select(*typed_columns(layout))


def ingest_log(lines: DataFrame, layout: Layout = COMPACT) -> tuple[DataFrame, DataFrame]:
    """Split a log into ``(registrations, quarantine)`` without failing.

    Registrations carry ``file_name`` and ``line_no``; the quarantine holds
    each malformed line with its reason.
    """
    c = classify_lines(lines, layout)
    good = c.where(F.col("reason").isNull()).select("file_name", "line_no", *typed_columns(layout))
    bad = c.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return good, bad


def write_ingest(lines: DataFrame, out: str, layout: Layout = COMPACT) -> tuple[DataFrame, DataFrame]:
    """``ingest_log``, parsed once and saved under ``out/lines``: valid rows in the folder
    ``valid=true``, malformed lines in ``valid=false``. Returns both tables read back."""
    valid = F.col("reason").isNull()
    parsed = classify_lines(lines, layout).select(
        "file_name", "line_no", *typed_columns(layout), F.when(~valid, F.col("line")).alias("line"), "reason",
        valid.alias("valid"))
    parsed.write.mode("overwrite").partitionBy("valid").parquet(f"{out}/lines")
    saved = lines.sparkSession.read.schema(parsed.schema).parquet(f"{out}/lines")
    return (saved.where("valid").drop("line", "reason", "valid"),
            saved.where("not valid").select("file_name", "line_no", "line", "reason"))


def as_registrations(parsed: DataFrame) -> DataFrame:
    """Parsed log rows in the shape of cleaned registrations (missing
    columns empty), ready for linkage."""
    out = []
    for c in FULL_COLUMNS:
        if c in parsed.columns:
            out.append(F.col(c))
        else:
            out.append(F.lit("").alias(c))
    return parsed.select(*out)
