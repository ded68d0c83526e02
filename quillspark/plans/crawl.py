"""Crawl graph reports: link depth from the start list, unreachable captures.

The link graph comes from the latest capture of every page that holds a listing
or profile, parsed once: a ready listing links to its completed author links, a
ready profile to the completed links of its titled cards. Depths are then a
breadth-first search written as joins: each round joins the frontier with the
edge table and anti-joins the URLs already reached, until a round adds
nothing. The number of rounds is the depth of the graph (three on this site:
listing, profile, story), not the number of URLs. Each round's frontier and
the reached set are checkpointed to the shared checkpoint folder, so lineage
stays short and a lost executor recomputes one round, not the whole search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.links import SITE_ORIGIN, complete_link, is_author_link
from ..layout import DEFAULT_LAYOUT, Layout
from ..operators import captures as cap
from ..operators import extract
from ..session import table_job
from ..sources.tables import load, read_start_list


def link_edges(captures: DataFrame, layout: Layout = DEFAULT_LAYOUT, origin: str = SITE_ORIGIN) -> DataFrame:
    """Distinct ``(src, dst)`` links of the latest ready listing and profile pages.

    What a page holds decides its kind, not its URL: every page with a marker
    class is read once for both. Bodies without one never leave the scan.
    """
    markers = F.col("html").contains(layout.listing_ready[1]) | F.col("html").contains(layout.profile_ready[1])
    pages = cap.latest_pages(captures.filter(markers), cap.latest_capture_keys(captures))
    authors = F.when(F.col("listing.ready"), F.transform("listing.cards", lambda c: F.struct(c["href"].alias("href"), F.lit(True).alias("only_authors"))))
    titled = F.filter("profile.cards", lambda c: c["has_title"])
    articles = F.when(F.col("profile.ready"), F.transform(titled, lambda c: F.struct(c["href"].alias("href"), F.lit(False).alias("only_authors"))))
    links = F.flatten(F.array_compact(F.array(authors, articles)))
    found = extract.parse_every_kind(pages, layout).select(F.col("url").alias("src"), F.inline(links)).filter("href IS NOT NULL")
    resolved = found.select("src", complete_link(origin, "href").alias("dst"), "only_authors")
    return resolved.filter(~F.col("only_authors") | is_author_link("dst")).select("src", "dst").distinct()


def crawl_depth_from(start_urls: DataFrame, edges: DataFrame, captures: DataFrame,
                     max_rounds: int | None = None) -> DataFrame:
    """Smallest link distance of every URL reachable from ``start_urls``.

    ``max_rounds`` bounds the search for graphs whose depth is unknown;
    ``None`` runs to the fixed point.
    """
    edges = edges.checkpoint()
    reached = start_urls.select("url").distinct().withColumn("depth", F.lit(0)).checkpoint()
    frontier = reached
    depth = 0
    while max_rounds is None or depth < max_rounds:
        step = (
            frontier.select(F.col("url").alias("src"))
            .join(edges, "src")
            .select(F.col("dst").alias("url"))
            .distinct()
            .join(reached.select("url"), "url", "left_anti")
            .withColumn("depth", F.lit(depth + 1))
            .checkpoint()
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
        depth += 1
    captured = captures.select("url").distinct().withColumn("captured", F.lit(True))
    return reached.join(captured, "url", "left").select(
        "url",
        F.col("depth").cast("int").alias("depth"),
        F.coalesce(F.col("captured"), F.lit(False)).alias("captured"),
    )


@table_job
def crawl_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    captures = load(spark, tables_dir, "captures")
    start = read_start_list(load(spark, tables_dir, "start_pages"))
    return crawl_depth_from(start, link_edges(captures), captures)


def crawl_frontier_summary_from(depths: DataFrame) -> DataFrame:
    return depths.groupBy("depth").agg(
        F.count(F.lit(1)).alias("urls"),
        F.count_if("captured").alias("captured"),
        F.count_if(~F.col("captured")).alias("missing"),
    )


@table_job
def crawl_frontier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl_frontier_summary_from(crawl_depth(spark, tables_dir))


def unreachable_captures_from(captures: DataFrame, depths: DataFrame) -> DataFrame:
    """Captured URLs that no crawl from the start list reaches."""
    per_url = cap.delivery_counts(captures).groupBy("url").agg(
        F.count(F.lit(1)).alias("pages"), F.max("fetched_at").alias("last_fetched_at")
    )
    return per_url.join(depths.select("url"), "url", "left_anti")


@table_job
def unreachable_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    captures = load(spark, tables_dir, "captures")
    return unreachable_captures_from(captures, crawl_depth(spark, tables_dir))
