"""Fixity audit of web archives by hash trees.

Records are hashed together with their place. Ordered ranges of offsets are
hashed into nodes, and ranges of ranges above them, up to one root per archive.
Two copies of an archive are compared from the roots down: only ranges whose
hashes differ are opened, until the damaged records are found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .storage import written

RANGE_BYTES = 1 << 16
FANOUT = 16


def warc_records(pages: DataFrame, pages_per_archive: int = 1000) -> DataFrame:
    """``(archive, offset, length, page_id, record)``: pages as WARC resource records.

    Archives hold ``pages_per_archive`` consecutive page ids, in order. A null
    address or page is written as empty. Rows that repeat an id follow each other.
    """
    body, url = F.coalesce("html", F.lit("")), F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", "")
    record = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), url, F.lit("\r\nWARC-Record-ID: <urn:page:"),
                      F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "),
                      F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    made = pages.select(F.floor(F.coalesce("page_id", F.lit(-1)) / pages_per_archive).alias("archive"), "page_id", record.alias("record"))
    order = W.partitionBy("archive").orderBy("page_id", F.xxhash64("record"))
    length = F.octet_length("record").cast("long")
    return made.select("archive", (F.sum(length).over(order.rowsBetween(W.unboundedPreceding, 0)) - length).alias("offset"),
                       length.alias("length"), "page_id", "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """``(archive, offset, length, page_id, digest)``: the leaves of the trees."""
    return records.select("archive", "offset", "length", "page_id", F.sha2(F.col("record").cast("binary"), 256).alias("digest"))


def hash_tree(leaves: DataFrame) -> list[DataFrame]:
    """The tree's levels from the leaves to the roots, each ``(archive, place, digest)``.

    A node of the first level covers the records that start within 64 KiB, each
    level above sixteen nodes of the one below. The last level has one node per
    archive, at place 0.
    """
    level = leaves.select("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("place"),
                          F.struct("offset", "length", "digest").alias("part"))
    levels, highest = [leaves], leaves.agg(F.max("offset")).first()[0] or 0
    width = RANGE_BYTES
    while True:
        parts = F.transform(F.sort_array(F.collect_list("part")), lambda p: F.to_json(p))
        nodes = written(level.groupBy("archive", "place").agg(F.sha2(F.array_join(parts, ""), 256).alias("digest")), "hash-tree")
        levels.append(nodes)
        if width > highest:
            return levels
        width *= FANOUT
        level = nodes.select("archive", F.floor(F.col("place") / FANOUT).alias("place"), F.struct(F.col("place").alias("offset"), "digest").alias("part"))


def _differing(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    return one.select(*keys, "digest").join(other.select(*keys, F.col("digest").alias("digest_2")), keys, "full").filter(
        ~F.col("digest").eqNullSafe(F.col("digest_2")))


def audit(first: list[DataFrame], second: list[DataFrame]) -> DataFrame:
    """``(archive, offset, page_id, state)`` of every record that differs.

    ``state`` is ``changed``, ``missing`` (only in the first copy) or ``extra``
    (only in the second). Copies that agree give no row. Trees of different
    height are compared from the lower one's roots.
    """
    open_nodes = None
    top = min(len(first), len(second)) - 1
    for height in range(top, 0, -1):
        one, two = first[height], second[height]
        if open_nodes is not None:
            inside = open_nodes.select("archive", F.col("place").alias("above"))
            one, two = (t.join(inside, (t.archive == inside["archive"]) & (F.floor(t.place / FANOUT) == inside.above), "left_semi") for t in (one, two))
        open_nodes = written(_differing(one, two, ["archive", "place"]).select("archive", "place"), "differing-ranges")
    leaves = []
    for side in (first[0], second[0]):
        spot = F.floor(side["offset"] / RANGE_BYTES)
        leaves.append(side.join(open_nodes, (side["archive"] == open_nodes.archive) & (spot == open_nodes.place), "left_semi").select(
            "archive", "offset", F.col("page_id"), F.concat_ws(":", "length", "digest").alias("digest")))
    one, two = leaves[0], leaves[1].select("archive", "offset", F.col("page_id").alias("page_id_2"), F.col("digest").alias("digest_2"))
    state = F.when(F.col("digest_2").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("changed")
    return one.join(two, ["archive", "offset"], "full").filter(~F.col("digest").eqNullSafe(F.col("digest_2"))).select(
        "archive", "offset", F.coalesce("page_id", "page_id_2").alias("page_id"), state.alias("state"))
