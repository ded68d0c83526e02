"""The ingest as a stream that remembers by URL, so that a batch costs what arrives.

A story can arrive before or after the profile that links to it, and a later
listing or profile can take a link back. Nothing is looked up in earlier
arrivals for that: a streaming aggregate keeps, for each URL, its latest capture,
the profiles that showed it and whether it is stored. Rows that join the aggregate
add to this or only ask, and get back what is known about their URLs, no others::

    captures -> parsed pages                   (each page parsed once)
    pages, authors on their cards              -> authors touched by the arrival
    articles on these authors' latest cards,
    stories that arrived                       -> stories not stored yet
    all profiles that showed these stories,
    listings of the start list                 -> cards as they are now -> new rows

Links are only added to what is known. Whether one still holds is judged on the
latest cards of the pages at its other end, so a link taken back needs no event.

What is known holds links and labels but no page bodies: the texts of new
articles and the fields of new authors are read from the files that hold them,
and no other file is opened again.

All queries go on from their checkpoints after a stop. Adding the same rows to the
aggregate again changes nothing, and what a batch adds to a store is published
once, so a stopped stream stores what an uninterrupted one does. Stored authors
and articles are added as known with the first batch; they are never changed.

``deliver`` writes a share of an existing capture table as the next arrival, to
backfill or rehearse the stream from a table.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.dates import label_or_capture_day
from ..functions.ids import url_id
from ..functions.links import SITE_ORIGIN, complete_link, is_author_link
from ..functions.text import clean_text
from ..layout import DEFAULT_LAYOUT, Layout
from ..operators import extract
from ..plans.ingest import profile_records
from ..plans.ingest_queries import IngestStores
from ..session import table_job, work_dir
from ..sources.stores import VersionedTable
from ..sources.tables import load, read_start_list
from .capture_streams import capture_stream

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()


def fields(**types) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


CARD = fields(pos=I, url=S, label=S, date_label=S)
# A capture. Its first fields order the captures of one URL: the latest is the greatest.
PAGE = fields(
    fetched=L, page_id=L, file=S, html_present=B, story_ready=B, authors=T.ArrayType(CARD), articles=T.ArrayType(CARD))
# What a row adds to what is known about ``url``; a row of NULLs only asks.
FACT = fields(url=S, page=PAGE, shown_by=S, author_stored=B, article_stored=B)
STORY_SOURCES = fields(url=S, arrival=I, story_page_id=L)


class StopAfterBatches(Exception):
    """Raised inside a batch to end a run early, as an outage would."""


def deliver(captures: DataFrame, folder: str, arrival: int, arrivals: int) -> None:
    """Write the rows of share ``arrival`` (from 1) of ``arrivals``, dealt by page_id, into ``folder``."""
    share = captures.filter(F.pmod("page_id", F.lit(arrivals)) == arrival - 1)
    share.write.parquet(f"{folder}/arrival-{arrival:05d}")


def version(page) -> tuple:
    """Orders captures of one URL: by time, then id; one without a time comes first."""
    return tuple((value is not None, value or 0) for value in (page[0], page[1]))


def facts(rows: DataFrame, **columns) -> DataFrame:
    """``rows`` in the form of FACT, from the given columns; the others are NULL."""
    return rows.select(*(F.lit(columns.get(f.name)).cast(f.dataType).alias(f.name) for f in FACT.fields))


def without_replaced(captures: DataFrame) -> DataFrame:
    """``captures`` without those that a later one of the same URL replaces in the same Arrow batch.

    The ingest uses only the latest capture of a URL. A page that is polled all the time
    so reaches the parse, and the task that keeps its state, as a few rows.
    """

    def run(batches):
        for batch in batches:
            times = batch.column("fetched_at").cast(pa.int64()).to_pylist()
            order = list(map(version, zip(times, batch.column("page_id").to_pylist())))
            latest: dict = {}
            for row, url in enumerate(batch.column("url").to_pylist()):
                if url not in latest or order[row] > order[latest[url]]:
                    latest[url] = row
            yield batch.take(pa.array(latest.values(), pa.int64()))

    extract.ship_helpers()
    return captures.filter("url IS NOT NULL").mapInArrow(run, captures.schema)


class KeyedIngest:
    """Ingest captures as they arrive in ``source`` (a folder or glob) into ``stores`` below ``root``.

    ``seeds`` is a table folder with the authors and articles stored before. The start
    list is read again in each batch, but only pages that arrive later follow a change of it.
    """

    def __init__(self, spark: SparkSession, source: str, root: str, start_pages: DataFrame, seeds: str | None = None,
                 layout: Layout = DEFAULT_LAYOUT, origin: str = SITE_ORIGIN):
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.start_pages = start_pages
        self.layout = layout
        self.origin = origin.rstrip("/")
        self.stores = IngestStores(spark, f"{self.root}/stores", seeds=seeds)
        self.story_sources = VersionedTable(spark, f"{self.root}/story_sources", STORY_SOURCES)
        self.seeds = IngestStores(spark, f"{self.root}/none", seeds=seeds)

    def _parse(self) -> None:
        """Parse what has arrived; a page delivered before is not parsed again."""
        arrived = without_replaced(capture_stream(self.spark, self.source))
        fresh = arrived.dropDuplicates(["url", "fetched_at", "page_id"])
        query = (
            extract.parse_every_kind(fresh, self.layout).writeStream.format("parquet")
            .option("path", f"{self.root}/pages").option("checkpointLocation", f"{self.root}/_parse")
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()

    def pages(self) -> DataFrame:
        """The stream of parsed pages, each as ``(url, page)`` with its cards but no texts."""
        card = lambda c, label, date: F.struct(
            c["pos"].alias("pos"), complete_link(self.origin, c["href"]).alias("url"), label.alias("label"), date.alias("date_label"))
        authors = F.filter(F.transform("listing.cards", lambda c: card(c, c["name"], F.lit(None).cast("string"))),
                           lambda c: is_author_link(c["url"]))
        articles = F.transform(F.filter("profile.cards", lambda c: c["has_title"] & c["href"].isNotNull()),
                               lambda c: card(c, c["title"], c["date_label"]))
        page = F.struct(
            F.unix_micros("fetched_at"), "page_id", "_metadata.file_path", "html_present", "story.ready",
            F.when(F.col("listing.ready"), authors), F.when(is_author_link("url") & F.col("profile.ready"), articles))
        parsed = self.spark.readStream.schema(extract.EVERY_KIND).parquet(f"{self.root}/pages")
        return parsed.select("url", page.cast(PAGE).alias("page"))

    def known(self) -> DataFrame:
        """The streaming aggregate of all that was added, by URL."""
        return self.spark.readStream.schema(FACT).parquet(f"{self.root}/facts").groupBy("url").agg(
            F.max("page").alias("page"), F.collect_set("shown_by").alias("shown_by"),
            F.max("author_stored").alias("author_stored"), F.max("article_stored").alias("article_stored"))

    def _ask(self, *added: DataFrame) -> DataFrame:
        """Add rows of FACT to what is known; returns what is known now about each of their URLs."""
        reduce(DataFrame.unionByName, added).write.mode("append").parquet(f"{self.root}/facts")
        answers = []

        def answer(batch: DataFrame, _: int) -> None:
            answers.append(f"{self.root}/known/{uuid.uuid4().hex}")
            batch.write.parquet(answers[-1])

        known = self.known()
        known.writeStream.outputMode("update").foreachBatch(answer).option(
            "checkpointLocation", f"{self.root}/_known").trigger(availableNow=True).start().awaitTermination()
        # After a stop, a batch that was begun is repeated first. The last one holds the rows added here.
        return self.spark.read.schema(known.schema).parquet(answers[-1])

    def _stored_before(self, arrival: int) -> list[DataFrame]:
        """What the batch before ``arrival`` stored, or for the first one what was there at the start."""
        if arrival == 1:
            authors = self.seeds.authors.read()
            articles = self.seeds.articles.read().select("url").unionByName(self.seeds.historic.read().select("url"))
        else:
            authors, articles = (
                table.read_part(table.part_named(f"arrival-{arrival - 1}")) for table in (self.stores.authors, self.stores.articles))
        return [facts(authors, url=F.col("url"), author_stored=True), facts(articles, url=F.col("url"), article_stored=True)]

    def changes(self, pages: DataFrame, arrival: int) -> tuple[DataFrame, DataFrame]:
        """The authors and the articles to store after ``pages`` arrived, each with the page to read."""
        touched = self._ask(
            facts(pages, url=F.col("url"), page=F.col("page")),
            facts(pages.select(F.explode("page.authors.url").alias("url")), url=F.col("url")),
            *self._stored_before(arrival))
        waits = F.col("page.story_ready") & F.col("article_stored").isNull() & (F.size("shown_by") > 0)
        shown = touched.select(F.col("url").alias("author_url"), F.explode("page.articles.url").alias("url"))
        stories = self._ask(
            facts(shown, url=F.col("url"), shown_by=F.col("author_url")), facts(touched.filter(waits), url=F.col("url"))
        ).filter(waits)
        start = read_start_list(self.start_pages).select("url").distinct()
        now = self._ask(
            facts(stories.select(F.explode("shown_by").alias("url")), url=F.col("url")), facts(start, url=F.col("url")))

        # The first card wins: by listing, place of the author there, place on the profile.
        listed = now.join(start, "url", "left_semi").select(F.col("url").alias("listing_url"), F.explode("page.authors").alias("card"))
        listed = listed.groupBy(F.col("card.url").alias("url")).agg(
            F.min(F.struct("listing_url", F.col("card.pos").alias("author_pos"), F.col("card.label").alias("name"))).alias("first"))
        authors = touched.filter(F.col("page.html_present") & F.col("author_stored").isNull()).join(listed, "url").select(
            "url", "first.name", "page.page_id", "page.file")
        cards = now.join(listed, "url").select(
            "first.listing_url", "first.author_pos", F.col("url").alias("author_url"), F.col("page.fetched").alias("seen"),
            F.explode("page.articles").alias("card"))
        offered = cards.groupBy(F.col("card.url").alias("url")).agg(
            F.min(F.struct("listing_url", "author_pos", "card.pos", "card.label", "card.date_label", "author_url", "seen")).alias("first"))
        articles = stories.join(offered, "url").select(
            "url", "first.label", "first.date_label", "first.author_url", "first.seen", "page.page_id", "page.file")
        return authors, articles

    def _pages_of(self, found: DataFrame) -> DataFrame:
        """The parsed pages that ``found`` names, read from their files alone."""
        files = [r.file for r in found.select("file").distinct().collect()]  # at most the number of files
        if not files:
            return self.spark.createDataFrame([], extract.EVERY_KIND)
        return self.spark.read.schema(extract.EVERY_KIND).parquet(*files).join(found.select("url", "page_id"), ["url", "page_id"], "left_semi")

    def _store(self, pages: DataFrame, arrival: int) -> None:
        once = f"arrival-{arrival}"
        if self.stores.articles.part_named(once):  # written last, so a repeated batch has nothing left to do
            return
        authors, articles = (found.checkpoint() for found in self.changes(pages, arrival))
        profiles = self._pages_of(authors).select("url", "page_id", "fetched_at", "html_present", "profile.*")
        new_authors = authors.select("url", "name").join(profile_records(profiles), "url").withColumn(
            "user_id", url_id("url"))
        self.stores.authors.append(new_authors.select(*schemas.AUTHOR_COLUMNS), once=once)
        self.story_sources.append(
            articles.select("url", F.lit(arrival).alias("arrival"), F.col("page_id").alias("story_page_id")), once=once)
        texts = self._pages_of(articles).select("url", clean_text("story.text").alias("text"))
        seen_on = F.to_date(F.timestamp_micros("seen"))
        new_articles = articles.join(texts, "url").select(
            url_id("url").alias("id"), "url", F.col("label").alias("title"),
            label_or_capture_day(clean_text("date_label"), seen_on).alias("update_date"), "author_url", "text", seen_on.alias("seen_on"))
        self.stores.articles.append(new_articles, once=once)

    def _ingest(self, stop_after_batches: int | None) -> bool:
        done = {"n": 0}

        def each(batch: DataFrame, batch_id: int) -> None:
            self._store(batch, batch_id + 1)
            done["n"] += 1
            if done["n"] == stop_after_batches:
                raise StopAfterBatches(f"stopped after {done['n']} batches")

        query = self.pages().writeStream.foreachBatch(each).option(
            "checkpointLocation", f"{self.root}/_ingest").trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if done["n"] != stop_after_batches:
                raise
            return False
        return True

    def run(self, stop_after_batches: int | None = None) -> bool:
        """Process what has arrived; True when the input was drained.

        ``stop_after_batches`` ends the run (without committing) after that many
        batches, so the next ``run`` replays and continues from the checkpoint.
        """
        self._parse()
        return self._ingest(stop_after_batches)

    def stored_articles(self) -> DataFrame:
        """Articles this stream stored, each with its arrival and the page its text came from."""
        return self.stores.articles.added().join(self.story_sources.read(), "url")


@table_job
def parse_once_per_stream(spark: SparkSession, tables_dir: str, arrivals: int = 4) -> DataFrame:
    """Articles stored while the capture table arrives in ``arrivals`` shares, each page parsed once."""
    root = work_dir(spark, "stream-parse-once")
    captures = load(spark, tables_dir, "captures")
    job = KeyedIngest(spark, f"{root}/arrivals/*/*.parquet", root, load(spark, tables_dir, "start_pages"), seeds=tables_dir)
    for arrival in range(1, arrivals + 1):
        deliver(captures, f"{root}/arrivals", arrival, arrivals)
        job.run()
    return job.stored_articles().select(*schemas.ARTICLE_COLUMNS, "arrival", "story_page_id")


@table_job
def stream_restart_equivalence(spark: SparkSession, tables_dir: str, arrivals: int = 4,
                               stop_at: int = 2) -> DataFrame:
    """Compare an uninterrupted streaming ingest with one stopped and resumed.

    The capture table arrives in ``arrivals`` shares. One stream processes each as
    it comes; the other is stopped in the batch of share ``stop_at``, before that
    is committed, and restarted from its checkpoint. Returns, per store, the rows
    each stream stored and whether the two stores hold the same rows.
    """
    root = work_dir(spark, "stream-restart")
    captures, start = load(spark, tables_dir, "captures"), load(spark, tables_dir, "start_pages")
    whole, resumed = (
        KeyedIngest(spark, f"{root}/arrivals/*/*.parquet", f"{root}/{name}", start, seeds=tables_dir)
        for name in ("whole", "resumed")
    )

    def run_resumed(arrival: int) -> None:
        if arrival == stop_at:
            resumed.run(stop_after_batches=1)
        resumed.run()

    with ThreadPoolExecutor(2) as streams:  # small batches leave most cores idle, so the streams share them
        for arrival in range(1, arrivals + 1):
            deliver(captures, f"{root}/arrivals", arrival, arrivals)
            for stream in [streams.submit(whole.run), streams.submit(run_resumed, arrival)]:
                stream.result()
    out = None
    for name, a, b in (
        ("authors", whole.stores.authors.read(), resumed.stores.authors.read()),
        ("articles", whole.stores.articles.read(), resumed.stores.articles.read()),
    ):
        sides = a.withColumn("n", F.lit(1)).unionByName(b.withColumn("n", F.lit(-1)))
        per_row = sides.groupBy(*a.columns).agg(
            F.count_if(F.col("n") > 0).alias("u"), F.count_if(F.col("n") < 0).alias("r")
        )
        one = per_row.agg(
            F.lit(name).alias("store"),
            F.sum("u").alias("uninterrupted"),
            F.sum("r").alias("restarted"),
            F.every(F.col("u") == F.col("r")).alias("same_rows"),
        )
        out = one if out is None else out.unionByName(one)
    return out
