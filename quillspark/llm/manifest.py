"""A Merkle manifest of a dataset, with a proof for every row.

Each row's columns are hashed into a leaf. The leaves of one tree (a source, say)
stand in order, and every ``FANOUT`` consecutive nodes are hashed into their
parent until one node is left, the tree's top. The tops are hashed in the same
way into the root, one digest for the whole dataset.

A parent's children are spread over ``FANOUT`` slot columns by conditional
aggregates. All slots concatenated and hashed give the parent; all slots but one
are the siblings that the child in that slot needs to prove its place. Whoever
holds the root can check a single row with them, without the other rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .storage import numbered, written

FANOUT = 16
# Within a partition, monotonically_increasing_id counts in the low bits.
COUNT_BITS = 33
SLOTS = [f"slot{n}" for n in range(FANOUT)]
PATH = "array<struct<left: string, right: string>>"


def field(column: Column) -> Column:
    """A value with its length in bytes before it, ``-`` for null, so that no two rows read the same."""
    text = column.cast("string")
    return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text), F.lit(":"), text))


def row_digest(*columns: Column) -> Column:
    """Hexadecimal SHA-256 of the columns' values and of which are null."""
    return F.sha2(F.concat(*map(field, columns)), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf leads to when hashed with the siblings on its path."""
    return F.aggregate(path, digest, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests on a path in one string, from the leaf's level upwards, each level from left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")


def positions(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with the place ``pos`` of each within its tree, from 0, and the tree's ``size``.

    Rows are sorted in ranges, and a range counts on from those before it, so a
    tree of any size is spread over many tasks.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = written(
        rows.repartitionByRange(ranges, tree, *order).sortWithinPartitions(tree, *order)
        .withColumn("_at", F.monotonically_increasing_id()), "manifest-order"
    ).withColumn("_range", F.shiftright("_at", COUNT_BITS))
    counts = ordered.groupBy(tree, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_count"))
    whole = W.partitionBy(tree)
    starts = counts.select(tree, "_range", (F.sum("_count").over(whole.orderBy("_range")) - F.col("_count") - F.col("_first")).alias("_shift"),
                           F.sum("_count").over(whole).alias("size"))
    return ordered.join(starts, [tree, "_range"]).withColumn("pos", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")


def _parents(nodes: DataFrame, carried: list[str]) -> DataFrame:
    child = F.struct("hash", *carried)
    slots = [F.max(F.when(F.pmod("pos", F.lit(FANOUT)) == n, child)).alias(slot) for n, slot in enumerate(SLOTS)]
    return nodes.filter("size > 1").groupBy("tree", F.floor(F.col("pos") / FANOUT).alias("pos"), F.ceil(F.col("size") / FANOUT).alias("size")).agg(
        *slots).withColumn("hash", F.sha2(F.concat_ws("", *(F.col(slot)["hash"] for slot in SLOTS)), 256))


def _climb(leaves: DataFrame, carried: list[str]) -> list[DataFrame]:
    """The nodes of every level, from the leaves up to where each tree has one node."""
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while size > 1:
        levels.append(written(_parents(levels[-1], carried if len(levels) == 1 else []), "manifest-level"))
        size = -(-size // FANOUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [nodes.filter("size = 1").select("tree", "hash") for nodes in levels])


def _children(parents: DataFrame, carried: list[str]) -> DataFrame:
    """One row for each filled slot, its path one level longer than the parent's."""
    spread = parents.select("tree", F.col("pos").alias("above"), "path", F.array(*(F.col(slot)["hash"] for slot in SLOTS)).alias("hashes"),
                            F.posexplode(F.array(*SLOTS)).alias("slot", "child")).filter("child IS NOT NULL")
    left, right = (F.array_join(part, "") for part in (F.slice("hashes", 1, F.col("slot")), F.slice("hashes", F.col("slot") + 2, FANOUT)))
    return spread.select("tree", (F.col("above") * FANOUT + F.col("slot")).alias("pos"), *(F.col("child")[c].alias(c) for c in carried),
                         F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), "path").alias("path"))


def _descend(levels: list[DataFrame], tops: DataFrame, carried: list[str]) -> DataFrame:
    """Every leaf with its path; ``tops`` has ``(tree, path)`` for what lies above the trees."""
    below = None
    for depth in range(len(levels) - 1, -1, -1):
        kept = ["hash", *carried] if depth == 0 else []
        alone = levels[depth].filter("size = 1").join(tops, "tree").select("tree", "pos", *kept, "path")
        if below is None:
            below = alone
        else:
            below = alone.unionByName(_children(levels[depth + 1].join(below, ["tree", "pos"]), kept))
    return below


def prove(rows: DataFrame, tree: str, order: str, digest: str, carried: list[str] | None = None) -> DataFrame:
    """``(order, leaf, subroot, root, path, *carried)`` for every row.

    ``digest`` is the column with each row's hash. The rows of each value of
    ``tree`` form one tree in the order of ``order``, then of their hashes; nulls
    come first in both, and a null ``tree`` is a tree like any other. Equal rows
    are leaves of their own. Columns that are not named are ignored, whatever
    they are called. An empty table gives an empty result.
    """
    carried = carried or []
    named = rows.select(field(F.col(tree)).alias("tree"), F.col(tree).alias("_tree"), F.col(order).alias("_order"), F.col(digest).alias("hash"),
                        F.struct(F.lit(0).alias("_"), *carried).alias("_carried"))
    # The row number tells equal rows apart, so that many of them fill several ranges.
    leaves = positions(numbered(named, "manifest-leaves"), "tree", ["_order", "hash", "_row"])
    levels = _climb(leaves, ["_order", "_carried"])
    subroots = written(_tops(levels).join(leaves.filter("pos = 0").select("tree", "_tree"), "tree"), "manifest-subroots")
    upper = _climb(positions(subroots.select(F.lit("").alias("tree"), "_tree", "hash", F.col("tree").alias("_name")), "tree", ["_tree"]), ["_name"])
    root = _tops(upper).first()
    above = _descend(upper, rows.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(PATH).alias("path")), ["_name"])
    tops = written(above.select(F.col("_name").alias("tree"), F.col("hash").alias("subroot"), "path"), "manifest-tops")
    return _descend(levels, tops.select("tree", "path"), ["_order", "_carried"]).join(tops.select("tree", "subroot"), "tree").select(
        F.col("_order").alias(order), F.col("hash").alias("leaf"), "subroot", F.lit(root.hash if root else None).cast("string").alias("root"), "path",
        *(F.col("_carried")[c].alias(c) for c in carried))
