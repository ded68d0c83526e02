"""Connected components of a distributed edge list.

Two steps alternate until nothing changes. The large step moves every node's
larger neighbours to its smallest neighbour, the small step moves its smaller
neighbours and itself there. The number of edges never grows, and every
component becomes a star around its smallest node in a few passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Edges ``(a, b)``, ``a > b``, after one step of either kind."""
    seen = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_ways:
        seen = seen.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    smallest = seen.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    met = seen.join(smallest, "node")
    if both_ways:
        moved = met.filter(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("root").alias("b"))
    else:
        moved = met.select(F.col("other").alias("a"), F.col("root").alias("b")).unionByName(
            smallest.select(F.col("node").alias("a"), F.col("root").alias("b"))
        )
    return moved.filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (two columns of longs).

    ``component`` is the smallest node that links reach. Loops and repeated
    edges are allowed, edges with a null are ignored, and nodes without an
    edge to another node are not returned.
    """
    x, y = (F.col(c) for c in edges.columns[:2])
    now = written(
        edges.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
        .filter(x.isNotNull() & y.isNotNull() & (F.col("a") != F.col("b"))).distinct(),
        name,
    )
    before = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b") % 1000003)).first()
        if state == before or state[0] == 0:
            break
        before = state
        now = written(_to_smallest(_to_smallest(now, True), False), name)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
