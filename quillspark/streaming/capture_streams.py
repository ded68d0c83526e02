"""Structured Streaming jobs over arriving captures.

Captures arrive as Parquet files in a folder. Each job here is a streaming
query with a checkpoint, so it can stop after any micro-batch and resume
without loss or repeats:

* append-style outputs (de-duplicated captures, clean captures, story texts,
  listing cards, follower readings) go to a file sink, which commits each
  batch exactly once;
* running aggregates (quarantine counts, latest capture per URL, daily
  counts) run in update mode and are upserted by ``foreachBatch`` into a
  ``VersionedTable``; an upsert writes each key's new total, so replaying a
  batch after a crash writes the same values again.

De-duplication of repeated deliveries keeps only the page_id in its state
(never the page body) and has no time bound, as a repeat can arrive at any
time. At large scale the state should live in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.links import SITE_ORIGIN, complete_link, page_kind
from ..functions.text import clean_text
from ..layout import DEFAULT_LAYOUT, Layout
from ..operators import captures as cap
from ..operators import extract
from ..operators.ordered import previous_in_order
from ..session import table_job, work_dir
from ..sources.stores import VersionedTable

LISTING_PREFIX = SITE_ORIGIN + "/leaders/"


def capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Captures arriving as Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(schemas.CAPTURES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def captures_glob(tables_dir: str) -> str:
    """The capture files of a table folder, as a stream source path."""
    return f"{tables_dir.rstrip('/')}/captures*.parquet"


# -- transformations (streaming or batch DataFrames) -------------------------------


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Each page_id once, however late a repeat arrives.

    Copies are identical, so jobs filter first: only ids they need enter the state.
    """
    return stream.dropDuplicates(["page_id"])


def story_texts(stream: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Cleaned body text of every story capture holding a body, recaptures included."""
    pages = first_deliveries(stream.filter(
        F.col("url").contains("/article/") & F.col("html").contains(layout.story_body[1])
    ))
    return extract.parse_stories(pages, layout).filter("ready").select(
        "page_id", "url", "fetched_at", clean_text("text").alias("text")
    )


def listing_cards(stream: DataFrame, layout: Layout = DEFAULT_LAYOUT, prefix: str = LISTING_PREFIX,
                  origin: str = SITE_ORIGIN) -> DataFrame:
    """Author cards of every ready listing capture, each poll separately."""
    pages = first_deliveries(stream.filter(
        F.col("url").startswith(prefix) & F.col("html").contains(layout.listing_container[1])
    ))
    parsed = extract.parse_listings(pages, layout).filter("ready")
    return parsed.select("page_id", F.col("url").alias("listing_url"), F.explode("cards").alias("c")).select(
        "page_id",
        "listing_url",
        "c.pos",
        "c.name",
        "c.href",
        F.when(F.col("c.href").isNotNull(), complete_link(origin, "c.href")).alias("url"),
    )


def follower_readings(stream: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``(url, page_id, fetched_at, followers)`` of every ready profile capture."""
    pages = first_deliveries(stream.filter(
        F.col("url").contains("/author/")
        & F.col("fetched_at").isNotNull()
        & F.col("html").contains(layout.profile_ready[1])
    ))
    parsed = extract.parse_profiles(pages, layout).filter("ready")
    return parsed.select("url", "page_id", "fetched_at", "followers")


def follower_changes(readings: DataFrame) -> DataFrame:
    """Captures whose follower text differs from the same profile's previous one.

    Readings are ordered per URL by fetch time, then page_id, so a late
    delivery takes its place by when it was fetched. NULL differs from a value;
    NULL after NULL is no change.
    """
    prev = previous_in_order(
        readings.select("url", "page_id", "fetched_at", F.col("followers").alias("current")),
        "url", "fetched_at", "page_id", ["current"],
    ).withColumnRenamed("previous_current", "previous")
    return prev.filter(
        F.col("previous_page_id").isNotNull() & ~F.col("previous").eqNullSafe(F.col("current"))
    ).select("url", "page_id", "fetched_at", "previous", "current")


def quarantine_counts(stream: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    """Running delivery counts of failing page_ids (every delivery counted)."""
    flagged = cap.classify_captures(stream, origin).filter(F.col("reason").isNotNull())
    return flagged.groupBy("page_id", "url", "reason").agg(F.count(F.lit(1)).alias("deliveries"))


def clean_captures(stream: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    """Passing captures, each page_id once."""
    flagged = cap.classify_captures(first_deliveries(stream), origin)
    return flagged.filter(F.col("reason").isNull()).drop("reason")


def latest_per_url(stream: DataFrame) -> DataFrame:
    """Running latest capture and distinct capture count per URL."""
    narrow = first_deliveries(
        stream.select("page_id", "url", "fetched_at", cap.has_html().alias("has_html"))
    )
    return narrow.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "has_html")).alias("best"),
        F.count(F.lit(1)).alias("captures"),
    )


def unpack_latest(df: DataFrame) -> DataFrame:
    return df.select(
        "url",
        F.col("best.page_id").alias("page_id"),
        F.col("best.fetched_at").alias("fetched_at"),
        F.col("best.has_html").alias("has_html"),
        "captures",
    )


def _day_kind(df: DataFrame) -> DataFrame:
    return df.select(
        "page_id", "url", F.to_date("fetched_at").alias("day"), page_kind("url").alias("kind")
    )


def daily_pages(stream: DataFrame) -> DataFrame:
    """Running distinct page_ids per fetch day and page kind."""
    return _day_kind(first_deliveries(stream.select("page_id", "url", "fetched_at"))).groupBy(
        "day", "kind"
    ).agg(F.count(F.lit(1)).alias("pages"))


def daily_urls(stream: DataFrame) -> DataFrame:
    """Running distinct URLs per fetch day and page kind."""
    keyed = _day_kind(stream.select("page_id", "url", "fetched_at")).select("day", "kind", "url")
    return keyed.dropDuplicates(["day", "kind", "url"]).groupBy("day", "kind").agg(
        F.count(F.lit(1)).alias("urls")
    )


# -- sinks and runners ----------------------------------------------------------------


def _null_safe_on(left: DataFrame, right: DataFrame, keys):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(table: VersionedTable, updates: DataFrame, keys) -> None:
    """Replace the rows of ``keys`` present in ``updates``; add the new ones."""
    updates = updates.select([f.name for f in table.schema.fields])
    current = table.read()
    kept = current.join(updates.select(*keys), _null_safe_on(current, updates, keys), "left_anti")
    table.write(kept.unionByName(updates), cluster_by=tuple(keys))


def run_to_file(df: DataFrame, path: str, checkpoint: str, trigger_once: bool = True):
    """Run an append-mode stream into a Parquet file sink until the input is drained."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    query.awaitTermination()
    return query


def run_upserts(df: DataFrame, table: VersionedTable, keys, checkpoint: str):
    """Run an update-mode aggregate, upserting each batch into ``table``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(table, batch, keys)

    query = (
        df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# -- schemas of the upserted tables ----------------------------------------------------

QUARANTINE = schemas.QUARANTINE
LATEST = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField(
            "best",
            T.StructType(
                [
                    T.StructField("fetched_at", T.TimestampType()),
                    T.StructField("page_id", T.LongType()),
                    T.StructField("has_html", T.BooleanType()),
                ]
            ),
        ),
        T.StructField("captures", T.LongType()),
    ]
)
DAILY_PAGES = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("kind", T.StringType()), T.StructField("pages", T.LongType())]
)
DAILY_URLS = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("kind", T.StringType()), T.StructField("urls", T.LongType())]
)


# -- whole jobs over a capture source ----------------------------------------------------


class CaptureStreamJobs:
    """The capture stream jobs, sharing one working folder and one source.

    Every job keeps its checkpoint under ``root``; calling a job again with the
    same root resumes from where it stopped.
    """

    def __init__(self, spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                 layout: Layout = DEFAULT_LAYOUT):
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.max_files = max_files_per_trigger
        self.layout = layout

    def stream(self) -> DataFrame:
        return capture_stream(self.spark, self.source, self.max_files)

    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _file_job(self, name: str, df: DataFrame) -> DataFrame:
        run_to_file(df, self._dir(f"{name}/data"), self._dir(f"{name}/_checkpoint"))
        return self.spark.read.schema(df.schema).parquet(self._dir(f"{name}/data"))

    def dedup_deliveries(self) -> DataFrame:
        return self._file_job("deliveries", first_deliveries(self.stream()))

    def story_text(self) -> DataFrame:
        return self._file_job("story_text", story_texts(self.stream(), self.layout))

    def listing_cards(self) -> DataFrame:
        return self._file_job("listing_cards", listing_cards(self.stream(), self.layout))

    def follower_changes(self) -> DataFrame:
        readings = self._file_job("follower_readings", follower_readings(self.stream(), self.layout))
        return follower_changes(readings)

    def validate(self):
        """(clean, quarantine): clean captures once each, quarantine with counts."""
        clean = self._file_job("clean_captures", clean_captures(self.stream()))
        table = VersionedTable(self.spark, self._dir("quarantine/table"), QUARANTINE)
        run_upserts(quarantine_counts(self.stream()), table, ["page_id"], self._dir("quarantine/_checkpoint"))
        return clean, table.read()

    def latest_per_url(self) -> DataFrame:
        table = VersionedTable(self.spark, self._dir("latest/table"), LATEST)
        run_upserts(latest_per_url(self.stream()), table, ["url"], self._dir("latest/_checkpoint"))
        return unpack_latest(table.read())

    def daily_counts(self) -> DataFrame:
        pages = VersionedTable(self.spark, self._dir("daily_pages/table"), DAILY_PAGES)
        urls = VersionedTable(self.spark, self._dir("daily_urls/table"), DAILY_URLS)
        run_upserts(daily_pages(self.stream()), pages, ["day", "kind"], self._dir("daily_pages/_checkpoint"))
        run_upserts(daily_urls(self.stream()), urls, ["day", "kind"], self._dir("daily_urls/_checkpoint"))
        p, u = pages.read().alias("p"), urls.read().alias("u")
        joined = p.join(u, p["day"].eqNullSafe(u["day"]) & (p["kind"] == u["kind"]), "full")
        return joined.select(
            F.coalesce(p["day"], u["day"]).alias("day"),
            F.coalesce(p["kind"], u["kind"]).alias("kind"),
            F.coalesce(p["pages"], F.lit(0)).alias("pages"),
            F.coalesce(u["urls"], F.lit(0)).alias("urls"),
        )


def _jobs(spark: SparkSession, tables_dir: str, name: str) -> CaptureStreamJobs:
    return CaptureStreamJobs(spark, captures_glob(tables_dir), work_dir(spark, name))


@table_job
def stream_dedup_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _jobs(spark, tables_dir, "stream-dedup").dedup_deliveries()


@table_job
def stream_story_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _jobs(spark, tables_dir, "stream-story").story_text()


@table_job
def stream_listing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _jobs(spark, tables_dir, "stream-listing").listing_cards()


@table_job
def stream_follower_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _jobs(spark, tables_dir, "stream-followers").follower_changes()


@table_job
def stream_validate_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, quarantine = _jobs(spark, tables_dir, "stream-validate").validate()
    return quarantine


@table_job
def stream_latest_capture_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _jobs(spark, tables_dir, "stream-latest").latest_per_url()


@table_job
def stream_daily_capture_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _jobs(spark, tables_dir, "stream-daily").daily_counts()
