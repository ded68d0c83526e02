"""Jobs over the capture table: latest capture, validation, deliveries.

Captures are huge (mostly ``html``) and skewed: a few pages, such as the main
leaders listing, are polled constantly. The jobs here therefore

* aggregate on narrow columns only and fetch ``html`` afterwards with a
  semi-join on ``page_id``, so page bodies never pass through a sort by URL;
* de-duplicate ``(url, page_id)`` before aggregating per URL, so a hot URL is
  spread over all tasks by the first shuffle and arrives at the second one
  pre-aggregated (one row per URL per map task);
* never use an unpartitioned window: the ordered scan over all page ids in
  ``late_deliveries`` runs per page-id bucket with a carried prefix maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.links import SITE_ORIGIN, page_kind


def has_html(c="html"):
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col != "")


def _latest_key():
    # Greatest fetched_at wins, NULL lowest; ties go to the greatest page_id.
    return F.struct(F.col("fetched_at"), F.col("page_id"), F.col("has_html"), F.col("html_present"))


def deliveries(captures: DataFrame) -> DataFrame:
    """One narrow row per distinct page_id with its delivery count.

    Columns: page_id, url, fetched_at, has_html (html neither NULL nor
    empty), html_present (html not NULL) and deliveries. Repeated deliveries
    of a page_id are identical rows, so grouping on all narrow columns is
    exact and runs as a hash aggregate with a map-side combine.
    """
    return (
        captures.select(
            "page_id",
            "url",
            "fetched_at",
            has_html().alias("has_html"),
            F.col("html").isNotNull().alias("html_present"),
        )
        .groupBy("page_id", "url", "fetched_at", "has_html", "html_present")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


def delivery_counts(captures: DataFrame) -> DataFrame:
    """One row per distinct page_id with its delivery count, without reading page bodies."""
    return captures.groupBy("page_id", "url", "fetched_at").agg(F.count(F.lit(1)).alias("deliveries"))


def latest_capture_per_url(captures: DataFrame) -> DataFrame:
    """One row per URL: the capture all later jobs parse.

    Columns: url, page_id, fetched_at, has_html, html_present and captures
    (distinct page_ids of the URL).
    """
    per_page = deliveries(captures)
    best = per_page.groupBy("url").agg(
        F.max(_latest_key()).alias("best"), F.count(F.lit(1)).alias("captures")
    )
    return best.select(
        "url",
        F.col("best.page_id").alias("page_id"),
        F.col("best.fetched_at").alias("fetched_at"),
        F.col("best.has_html").alias("has_html"),
        F.col("best.html_present").alias("html_present"),
        "captures",
    )


def latest_capture_keys(captures: DataFrame) -> DataFrame:
    """``(url, page_id, fetched_at, copies)`` of each URL's latest capture.

    Reads only the narrow columns, never ``html``: the page bodies are the
    bulk of the table, so jobs that pick captures before parsing them use
    this and learn about each body from the fetched rows themselves.
    ``copies`` is how many identical rows delivered the winning page_id.
    """
    per_page = captures.groupBy("url", "page_id", "fetched_at").agg(F.count(F.lit(1)).alias("copies"))
    best = per_page.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "copies")).alias("best"))
    return best.select(
        "url",
        F.col("best.page_id").alias("page_id"),
        F.col("best.fetched_at").alias("fetched_at"),
        F.col("best.copies").alias("copies"),
    )


def repeated_page_ids(captures: DataFrame) -> DataFrame:
    """page_ids delivered more than once, from the narrow ``page_id`` column only."""
    counts = captures.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") > 1).select("page_id")


def one_row_per_page(captures: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per page_id; repeated deliveries are identical rows.

    Rows whose page_id was delivered once pass as they are (an anti-join on
    the repeated ids, broadcast by adaptive execution when they are few);
    only the repeated ones are de-duplicated, so most page bodies are never
    shuffled.
    """
    if repeated is None:
        repeated = repeated_page_ids(captures)
    once = captures.join(repeated, "page_id", "left_anti")
    copies = captures.join(repeated, "page_id", "left_semi").dropDuplicates(["page_id"])
    return once.unionByName(copies)


def collapse_copies(pages: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per page_id, given each row's count of identical ``copies``.

    Pages delivered once pass as they are; only the few delivered more than
    once are de-duplicated, so page bodies (and what is parsed from them) are
    never shuffled just to drop repeated deliveries.
    """
    once = pages.filter(F.col(copies) == 1)
    repeated = pages.filter(F.col(copies) > 1).dropDuplicates(["page_id"])
    return once.unionByName(repeated).drop(copies)


def latest_pages(captures: DataFrame, latest: DataFrame | None = None, urls: DataFrame | None = None,
                 url_filter=None) -> DataFrame:
    """Full rows (with ``html``) of the latest capture of each URL, once each.

    ``latest`` is the result of ``latest_capture_keys`` (computed when not
    given); ``urls`` optionally restricts the result to a one-column ``url``
    DataFrame and ``url_filter`` (a Column predicate on ``url``) restricts it
    by URL pattern on both sides of the join, so the scan of the page bodies
    is filtered as well. The body is fetched by a join on ``page_id``: the
    winning ids are small and, when they fit, adaptive execution broadcasts
    them, so the bodies are read in place. Repeated deliveries of a winner
    are collapsed with ``collapse_copies``.

    Captures laid out by a ``kind`` column (see ``plans.capture_layout``) are
    read only from the folders, at most four, of the kinds that winners have.
    """
    if url_filter is not None:
        captures = captures.filter(url_filter)
    if latest is None:
        latest = latest_capture_keys(captures)
    elif url_filter is not None:
        latest = latest.filter(url_filter)
    winners = latest.select("url", "page_id", "copies")
    if urls is not None:
        winners = winners.join(urls.select("url").distinct(), "url", "left_semi")
    if "kind" in captures.columns:
        kinds = winners.select(page_kind("url").alias("kind")).distinct().collect()
        captures = captures.filter(F.col("kind").isin([r.kind for r in kinds])).drop("kind")
    return collapse_copies(captures.join(winners.select("page_id", "copies"), "page_id"))


# Quarantine reasons, in the order they are checked.
REASONS = ("null_html", "empty_html", "null_fetched_at", "foreign_url")


def _reason(origin: str):
    return (
        F.when(F.col("html").isNull(), F.lit("null_html"))
        .when(F.col("html").rlike(r"^\s*\z"), F.lit("empty_html"))
        .when(F.col("fetched_at").isNull(), F.lit("null_fetched_at"))
        .when(~F.col("url").startswith(origin.rstrip("/") + "/"), F.lit("foreign_url"))
    )


def classify_captures(captures: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    """Adds ``reason`` (NULL for a usable capture) to every captures row."""
    return captures.withColumn("reason", _reason(origin))


def validate_captures(captures: DataFrame, origin: str = SITE_ORIGIN):
    """Split captures into (clean, quarantine).

    ``clean`` holds one row per usable page_id with the capture columns;
    ``quarantine`` one row per failing page_id with ``url, reason,
    deliveries``. Repeated deliveries of a page_id are identical rows, so
    only the page_ids delivered more than once, found from the narrow
    ``page_id`` column alone, are de-duplicated; every other usable row goes
    to ``clean`` as it was read. When the repeated ids are few, adaptive
    execution broadcasts them and the page bodies are never shuffled.
    """
    flagged = classify_captures(captures, origin)
    quarantine = (
        flagged.filter(F.col("reason").isNotNull())
        .groupBy("page_id", "url", "reason")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    good = flagged.filter(F.col("reason").isNull()).drop("reason")
    return one_row_per_page(good, repeated_page_ids(captures)), quarantine


def duplicate_deliveries(captures: DataFrame) -> DataFrame:
    """page_ids delivered more than once, with their url and delivery count."""
    return (
        delivery_counts(captures)
        .filter(F.col("deliveries") > 1)
        .select("page_id", "url", "deliveries")
    )


def late_deliveries(captures: DataFrame, min_lag_seconds: int = 86400, buckets: int | None = None) -> DataFrame:
    """Captures fetched long before pages delivered ahead of them.

    For each distinct page_id with a fetch time, ``prior_max`` is the
    greatest fetched_at among smaller page_ids; rows whose lag behind it
    exceeds ``min_lag_seconds`` are returned with ``lag_seconds``.

    The running maximum over the page-id order is computed per fixed-width
    page-id bucket (a window partitioned by bucket) plus the maximum of all
    earlier buckets, taken from a per-bucket aggregate that is tiny (one row
    per bucket). No step puts all rows in one task.
    """
    spark = captures.sparkSession
    pages = (
        delivery_counts(captures)
        .filter(F.col("fetched_at").isNotNull())
        .select("page_id", "url", "fetched_at")
    )
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) * 4)
    bounds = pages.agg(F.min("page_id").alias("lo"), F.max("page_id").alias("hi")).first()
    if bounds.lo is None:
        return pages.select(
            "page_id", "url", "fetched_at", F.lit(None).cast("bigint").alias("lag_seconds")
        ).filter(F.lit(False))
    width = max(1, -(-(bounds.hi - bounds.lo + 1) // buckets))
    bucketed = pages.withColumn("bucket", F.floor((F.col("page_id") - F.lit(bounds.lo)) / F.lit(width)))
    ts = F.col("fetched_at").cast("double")
    per_bucket = bucketed.groupBy("bucket").agg(F.max(ts).alias("bucket_max"))
    carried = per_bucket.withColumn(
        "carried",
        F.max("bucket_max").over(
            Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("bucket", "carried")
    within = Window.partitionBy("bucket").orderBy("page_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scored = bucketed.withColumn("inner_max", F.max(ts).over(within)).join(
        F.broadcast(carried), "bucket", "left"
    )
    prior = F.greatest(F.col("inner_max"), F.col("carried"))
    lag = F.floor(prior - ts).cast("bigint")
    return (
        scored.withColumn("lag_seconds", lag)
        .filter(F.col("lag_seconds").isNotNull() & ((prior - ts) > F.lit(float(min_lag_seconds))))
        .select("page_id", "url", "fetched_at", "lag_seconds")
    )


DEFAULT_MAX_AGE_DAYS = {"listing": 1, "profile": 7, "story": 365}


def recrawl_due_urls(captures: DataFrame, as_of, max_age_days: dict | None = None) -> DataFrame:
    """URLs whose latest usable capture is older than its kind's limit.

    ``last`` is the newest fetched_at among a URL's captures with non-empty
    html (NULL if none); URLs with no usable capture are always due.
    """
    limits = dict(DEFAULT_MAX_AGE_DAYS)
    limits.update(max_age_days or {})
    as_of_ts = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)
    per_url = (
        captures.select("url", "fetched_at", has_html().alias("usable"))
        .withColumn("kind", page_kind("url"))
        .filter(F.col("kind") != "other")
        .groupBy("url", "kind")
        .agg(F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("last"))
    )
    limit = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(v))])[F.col("kind")]
    age_seconds = as_of_ts.cast("double") - F.col("last").cast("double")
    return per_url.filter(
        F.col("last").isNull() | (age_seconds > limit * F.lit(86400.0))
    ).select(
        "url",
        "kind",
        "last",
        F.floor(age_seconds / 86400.0).cast("int").alias("age_days"),
    )
