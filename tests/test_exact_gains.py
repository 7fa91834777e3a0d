"""Gains of fractional, tiny and huge weights, and resuming in a used folder."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from acctlink.operators.weights import Products
from acctlink.plans import queries

EDGES = "src long, dst long, weight double"


def test_long_products_are_compared_in_whole_numbers(spark):
    most, rng = 2**53 - 1, random.Random(4)
    rows = [tuple(rng.randrange(most) for _ in "abcd") for _ in range(50)]
    rows += [(most, most, most, most - 1), (most, most - 2, most - 1, most - 1), (most, 7, 7, most), (0, 0, most, most)]
    exact = Products(float(most))
    assert exact.kind == "longs"
    table = spark.createDataFrame([tuple(map(float, r)) for r in rows], "a double, b double, c double, d double")
    found = table.select("*", exact.difference(*map(F.col, "abcd")).alias("x")).select(
        "*", exact.positive(F.col("x")).alias("positive"), exact.rounded(F.col("x")).alias("rounded")).orderBy("x").collect()
    values = [int(r.a) * int(r.b) - int(r.c) * int(r.d) for r in found]
    assert values == sorted(a * b - c * d for a, b, c, d in rows)
    assert [(r.positive, r.rounded) for r in found] == [(v > 0, float(v)) for v in values]
