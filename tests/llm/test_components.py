"""Connected components of made-up graphs, against a walk from node to node."""

import random

import pytest

from ripple.llm.components import connected_components


def reached(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        queue = [start]
        while queue:
            node = queue.pop()
            if node not in found:
                found[node] = start
                queue += near[node]
    return found


def scattered(seed):
    draw = random.Random(seed)
    return [(draw.randrange(-300, 300), draw.randrange(-300, 300)) for _ in range(250)]


# Two falling paths that meet at their largest node.
VALLEYS = [(x, x - 2) for x in range(2, 600)] + [(599, 598)]
GRAPHS = {
    "scattered": [e for e in scattered(1) if e[0] != e[1]], "valleys": VALLEYS,
    "path": [(x, x + 1) for x in range(700)], "hub": [(10_000, x) for x in range(900)] * 2,
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_equal_those_of_a_walk(spark, name):
    edges = spark.createDataFrame(GRAPHS[name] + [(5, 5), (None, 3)], "a long, b long").repartition(40)
    found = connected_components(edges).collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.component for row in found} == reached(GRAPHS[name])


def test_a_round_takes_few_stages(spark):
    edges = spark.createDataFrame(GRAPHS["hub"], "a long, b long").repartition(4)
    context = spark.sparkContext
    context.setJobGroup("components of a hub", "")
    try:
        connected_components(edges)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    jobs = map(status.getJobInfo, status.getJobIdsForGroup("components of a hub"))
    assert 0 < len({stage for job in jobs for stage in job.stageIds}) < 25
