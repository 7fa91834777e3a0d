"""Laws of the graph aggregates and of the community search on real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from acctlink.operators import graph
from acctlink.sources.tables import read_table


@pytest.fixture(scope="module")
def edges(spark, data_root):
    return graph.distinct_edges(read_table(spark, f"{data_root}/odd", "weighted_edges"))


def test_degrees_sum_to_twice_the_edge_weight(edges):
    total = edges.agg(F.sum("weight")).first()[0]
    degrees = graph.weighted_degree(edges).agg(F.sum("node_weight")).first()[0]
    assert degrees == pytest.approx(2 * total)
