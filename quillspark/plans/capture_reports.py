"""Monitoring reports over the capture table, each as ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import clean_text
from ..layout import DEFAULT_LAYOUT, Layout
from ..operators import captures as cap
from ..operators import extract
from ..operators.ordered import previous_in_order
from ..session import table_job, work_dir
from ..sources.stores import VersionedTable
from ..sources.tables import load
from .extraction import stories_from

# Reproducible default clock for the freshness report: the day after the
# example captures end.
DEFAULT_RECRAWL_AS_OF = "2020-01-04 00:00:00"
# log2 of the HLL sketch size: about 0.8% relative standard error, and exact
# counts for small days (the sketch keeps a plain list while it is small).
HLL_LG_K = 14


def _captures(spark, tables_dir):
    return load(spark, tables_dir, "captures")


@table_job
def latest_capture_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.latest_capture_per_url(_captures(spark, tables_dir)).select(
        "url", "page_id", "fetched_at", "has_html", "captures"
    )


def write_validated(spark: SparkSession, captures: DataFrame, root: str) -> tuple[VersionedTable, VersionedTable]:
    """Validate ``captures`` and publish the clean and quarantine tables under ``root``.

    Returns ``(clean, quarantine)`` as versioned tables; the clean table holds
    one row per usable page_id and is what later jobs should read.
    """
    clean, quarantine = cap.validate_captures(captures)
    clean_table = VersionedTable(spark, f"{root}/clean_captures", schemas.CAPTURES)
    quarantine_table = VersionedTable(spark, f"{root}/quarantine", schemas.QUARANTINE)
    quarantine_table.write(quarantine, cluster_by=("reason", "page_id"))
    clean_table.write(clean, cluster_by=("page_id",))
    return clean_table, quarantine_table


@table_job
def validate_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the capture table; the quarantine it wrote: failing page_ids and why."""
    _, quarantine = write_validated(spark, _captures(spark, tables_dir), work_dir(spark, "validate"))
    return quarantine.read()


@table_job
def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.duplicate_deliveries(_captures(spark, tables_dir))


@table_job
def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.late_deliveries(_captures(spark, tables_dir))


@table_job
def recrawl_due_urls(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_RECRAWL_AS_OF,
                     max_age_days: dict | None = None) -> DataFrame:
    return cap.recrawl_due_urls(_captures(spark, tables_dir), as_of, max_age_days)


@table_job
def approx_distinct_urls_per_day(spark: SparkSession, tables_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct URLs per UTC fetch day, from mergeable HLL sketches."""
    rows = _captures(spark, tables_dir).filter(F.col("fetched_at").isNotNull())
    return rows.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_k)).cast("double").alias("distinct_urls")
    )


@table_job
def approx_story_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th/90th/99th percentiles of raw story body length.

    ``percentile_approx`` with accuracy 10,000 keeps the rank error under
    0.01% of the row count, well inside a 1% tolerance.
    """
    stories = stories_from(_captures(spark, tables_dir))
    q = F.percentile_approx("n_chars", [0.5, 0.9, 0.99], accuracy)
    return stories.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


@table_job
def approx_top_recaptured_urls(spark: SparkSession, tables_dir: str, top: int = 20,
                               min_share: float = 0.001) -> DataFrame:
    """The most-captured URLs (distinct page_ids), at least ``min_share`` of all.

    Counts come from a two-stage aggregate (page_id copies collapsed first,
    then per URL with a map-side combine), so they are exact, which meets any
    error bound. The total is a scalar subquery and the top list a bounded
    ``TakeOrderedAndProject``.
    """
    per_page = cap.delivery_counts(_captures(spark, tables_dir)).select("url", "page_id")
    per_url = per_page.groupBy("url").agg(F.count(F.lit(1)).cast("double").alias("captures"))
    total = per_url.agg(F.sum("captures")).scalar()
    return (
        per_url.filter(F.col("captures") >= total * F.lit(min_share))
        .orderBy(F.col("captures").desc(), F.col("url"))
        .limit(top)
        .select("url", "captures")
    )


def every_story_text(captures: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Cleaned body text of every distinct story capture that holds a body."""
    pages = cap.one_row_per_page(
        captures.filter(F.col("url").contains("/article/") & F.col("html").contains(layout.story_body[1]))
    )
    return extract.parse_stories(pages, layout).filter("ready").select(
        "page_id", "url", "fetched_at", clean_text("text").alias("text")
    )


def story_text_changes_from(stories: DataFrame) -> DataFrame:
    """Captures whose cleaned story text differs from the URL's previous capture.

    Captures of a URL are ordered by fetch time (NULL first), then page_id;
    the previous capture is found per URL and day, so a URL captured very
    often is not sorted in one task. Texts are compared by their SHA-256, kept
    with the length right after the parse: no text is shuffled or parsed twice.
    """
    texts = stories.select(
        "url", "page_id", "fetched_at", F.sha2("text", 256).alias("digest"), F.length("text").alias("chars")
    ).checkpoint()
    prev = previous_in_order(texts, "url", "fetched_at", "page_id", ["digest", "chars"])
    return prev.filter(
        F.col("previous_page_id").isNotNull() & (F.col("digest") != F.col("previous_digest"))
    ).select(
        "url",
        "page_id",
        "previous_page_id",
        F.col("previous_chars").alias("chars_before"),
        F.col("chars").alias("chars_after"),
    )


@table_job
def story_text_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return story_text_changes_from(every_story_text(_captures(spark, tables_dir)))
