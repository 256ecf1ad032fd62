"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm.packed import in_parts
from ripple.llm.tables import Versions


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``a``, ``b``; longs).

    Edges lead from the larger node to the smaller one.  Each task joins those it reads into
    trees and links every node to the root of its tree.  Where tasks found several roots for
    a node, these are linked in the next round.  Each round also follows the links for one
    more step, so that long paths shrink to half, until every component is one star.  A task
    sends few edges per node, so none receives all neighbours of a node that has very many.
    Returns ``node`` and ``component`` for every node that has an edge to another node.
    """
    versions = Versions("edges")
    now = versions.save(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        now = versions.save(_linked_to_roots(now))
        if now.where("more").isEmpty():
            break
        now = versions.save(_followed(now))
    while True:
        now = versions.save(_followed(now))
        if now.where("moved").isEmpty():
            stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some edges (two columns) in order, and the smallest node reachable from each."""
    nodes, ends = np.unique(edges, return_inverse=True)
    one, two = ends.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while len(one):
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root[root] != root).any():
            root = root[root]
        one, two = root[one], root[two]
        apart = one != two
        one, two = one[apart], two[apart]
    return nodes, nodes[root]


def _linked_to_roots(edges: DataFrame) -> DataFrame:
    """Link each node to its smallest root; ``more`` marks the links between a node's roots."""
    def link(edges):
        node, root = roots(edges)
        below = node != root
        yield pa.RecordBatch.from_arrays([pa.array(node[below]), pa.array(root[below])], names=["a", "b"])

    def join(batches):
        yield from in_parts((np.stack([batch.column("a").to_numpy(), batch.column("b").to_numpy()], axis=1)
                             for batch in batches), link)

    found = edges.select("a", "b").mapInArrow(join, "a long, b long").groupBy("a").agg(
        F.min("b").alias("least"), F.collect_set("b").alias("all"))
    # The smallest root stands for the node's own link.
    return found.select("a", "least", F.explode("all").alias("root")).select(
        F.when(F.col("root") == F.col("least"), F.col("a")).otherwise(F.col("root")).alias("a"),
        F.col("least").alias("b"), (F.col("root") != F.col("least")).alias("more"))


def _followed(links: DataFrame) -> DataFrame:
    """Replace the end of each link by the node that this end is linked to, if any."""
    further = links.where("not more").select(F.col("a").alias("node"), F.col("b").alias("next"))
    return links.join(further, F.col("b") == F.col("node"), "left").select(
        "a", F.coalesce("next", "b").alias("b"), "more", F.col("next").isNotNull().alias("moved"))
