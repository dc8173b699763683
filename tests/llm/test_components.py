"""Connected components: equal to a search by hand, whether tasks hold all edges or only a share."""

import random

import pytest

from quillstat.llm import components


def smallest_reached(edges):
    found = {n: n for edge in edges for n in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(found[a], found[b])
            if found[a] != low or found[b] != low:
                found[a] = found[b] = low
                changed = True
    return {node: low for node, low in found.items() if node != low}


@pytest.mark.parametrize("task_edges", [1 << 18, 40])
def test_components_equal_a_search_by_hand(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "_TASK_EDGES", task_edges)
    rng = random.Random(3)
    edges = [(rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(110)] + [(i, i + 1) for i in range(1000, 1060)] + [(5, 5)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == smallest_reached(edges)
    assert len(found) == len({r["node"] for r in found})


def test_few_edges_take_few_jobs(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    spark.sparkContext.setJobGroup("few-edges", "components of a path")
    try:
        assert components.connected_components(edges).count() == 300
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-edges")) <= 10
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
