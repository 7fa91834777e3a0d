"""Connected components and checks of typed edge weights."""

from __future__ import annotations

import random

import pytest

from acctlink.operators import components
from acctlink.operators.components import connected_components
from acctlink.plans import queries


@pytest.mark.parametrize("hot_rows", [1_000_000, 3])
def test_components_match_a_search(spark, hot_rows):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    edges += [(300, 300), (400, None), edges[0], *[(500, v) for v in range(501, 540)]]
    label = {v: v for e in edges if None not in e for v in e}
    for _ in label:
        for a, b in edges:
            if b is not None:
                label[a] = label[b] = min(label[a], label[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), hot_rows).collect()
    assert {r.vertex: r.component for r in got} == label and len(got) == len(label)


def test_account_groups_search_saved_links(spark, data_root, monkeypatch):
    read = []
    search = components.connected_components
    monkeypatch.setattr(components, "connected_components", lambda edges: read.extend(edges.inputFiles()) or search(edges))
    queries.linked_account_groups(spark, f"{data_root}/sf0.001")
    assert read and not any("registrations" in file for file in read)
