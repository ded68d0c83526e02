"""Repair of the article stores after concurrent runs and interrupted moves."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_job, work_dir
from .archive import ArchiveStores
from .store_reports import both_article_stores


def surplus_rows(articles: DataFrame, historic: DataFrame) -> DataFrame:
    """``(source, id)`` of the rows to remove so that every URL is stored once.

    A historic row stays before a live one, since a move writes history first.
    Within a store the row stored first stays: without ``seen_on`` (older than
    that column), then the earliest, then the smallest id. Texts are not read.
    """
    keys = both_article_stores(articles.select("id", "url", "seen_on"), historic.select("id", "url", "seen_on")).select(
        "url", F.struct((F.col("source") == "live").alias("live"), "seen_on", "id").alias("row"), "source", "id")
    first = keys.groupBy("url").agg(F.min("row").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return keys.join(first, "url").filter(F.col("row") != F.col("first")).select("source", "id")


@dataclass
class RepairRun:
    """The repaired stores and the rows they lost."""

    stores: ArchiveStores
    removed: DataFrame

    def counts(self) -> DataFrame:
        """One row: how many rows the live and the historic store lost."""
        return self.removed.agg(*[F.count_if(F.col("source") == s).alias(f"{s}_removed") for s in ("live", "historic")])


def run_repair(stores: ArchiveStores) -> RepairRun:
    """Publish both stores without their surplus rows.

    The row that stays is in the old and the new version of its store, so readers
    find every URL at any moment, also when the run stops between the two.
    """
    live, historic = stores.live.read(), stores.historic.read()
    removed = surplus_rows(live, historic).checkpoint()
    for table, rows, source in ((stores.historic, historic, "historic"), (stores.live, live, "live")):
        table.write(rows.join(removed.filter(F.col("source") == source), "id", "left_anti"), cluster_by=("id",))
    return RepairRun(stores, removed)


@table_job
def repair_article_stores(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Repair stores seeded from ``tables_dir``; all rows of both, with ``source``."""
    stores = ArchiveStores(spark, store_root or work_dir(spark, "repair"), seeds=tables_dir)
    run_repair(stores)
    both = both_article_stores(stores.live.read(), stores.historic.read())
    return both.select("source", *[c for c in both.columns if c != "source"])
