"""Readers for the Parquet tables a job works on, and the scoring settings."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from acctlink.functions.cleaning import DEFAULT_PLACEHOLDERS
from acctlink.session import is_folder, path_exists

# Settings tables are small by design (one row per attribute or value); a
# larger one is a sign of a wrong path, so it is refused before collecting.
MAX_SETTINGS_ROWS = 10_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file pattern from which to stream ``<tables_dir>/<name>.parquet``,
    which may be one file or a folder of part files."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return (path, None) if is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def read_written(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The Parquet table at ``path``, without rows as long as nothing was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _collect_small(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_SETTINGS_ROWS + 1).collect()
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"{what} has more than {MAX_SETTINGS_ROWS} rows")
    return rows


@dataclass(frozen=True)
class Scoring:
    """How two registrations are compared.

    ``weights`` maps each scored attribute to the weight added when the two
    values are equal. Attributes in ``skip_placeholders`` add nothing when the
    equal value is a placeholder. ``blocks`` maps each blocking key type to
    the attribute it is derived from; ``ip_prefix`` takes the network prefix
    of ``client_ip``, the others take the attribute as written. A pair becomes
    an edge when its score is above ``threshold``.
    """

    weights: dict = field(default_factory=lambda: {
        "client_version": 1.0, "device_family": 1.0, "client_ip": 2.0,
        "device_id": 3.0, "wifi_mac": 2.0, "phone_prefix": 2.0, "nickname": 2.0,
    })
    skip_placeholders: frozenset = frozenset({"device_id", "wifi_mac"})
    blocks: dict = field(default_factory=lambda: {
        "ip_prefix": "client_ip", "device_id": "device_id",
        "wifi_mac": "wifi_mac", "nickname": "nickname",
    })
    placeholders: tuple = DEFAULT_PLACEHOLDERS
    threshold: float = 3.0


# Blocking key types in the order used to pick the one block that emits a
# pair shared by several blocks.
BLOCK_ORDER = ("ip_prefix", "device_id", "wifi_mac", "nickname")


def load_scoring(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> Scoring:
    """Build ``Scoring`` from the ``attribute_weights`` and ``placeholder_values`` tables."""
    aw = _collect_small(read_table(spark, tables_dir, "attribute_weights"), "attribute_weights")
    pv = _collect_small(read_table(spark, tables_dir, "placeholder_values"), "placeholder_values")
    weights = {r["attribute"]: float(r["weight"]) for r in aw}
    skip = frozenset(r["attribute"] for r in aw if not r["placeholder_scores"])
    blocks = {r["block_key"]: r["attribute"] for r in aw if r["block_key"] is not None}
    unknown = set(blocks) - set(BLOCK_ORDER)
    if unknown:
        raise ValueError(f"unknown block key types: {sorted(unknown)}")
    placeholders = tuple(sorted({r["value"] for r in pv}))
    return Scoring(weights=weights, skip_placeholders=skip, blocks=blocks,
                   placeholders=placeholders, threshold=threshold)
