"""Helpers to compare Spark results with DuckDB statements and expected rows."""

from __future__ import annotations

import math

import duckdb

TABLES = (
    "registrations", "reg_compact_lines", "reg_full_lines", "edge_lines", "weighted_edges",
    "attribute_weights", "placeholder_values",
)


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each input table registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list:
    """Rows as sorted tuples with doubles rounded to six places."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, duck_rel, columns=None):
    """Spark and DuckDB results have the same columns and the same rows."""
    got_cols = spark_df.columns
    want_cols = [d[0] for d in duck_rel.description]
    assert got_cols == (columns or want_cols), (got_cols, want_cols)
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(duck_rel.fetchall())
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=repr)[:5]
        missing = sorted(ws - gs, key=repr)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")
