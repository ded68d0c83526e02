"""The ingest as a stream of arriving captures.

A story can arrive before or after the profile that links to it, so one
micro-batch cannot be ingested on its own. Each page is therefore parsed once,
when it arrives, and what the parse read is stored; the insert-only ingest then
runs over everything parsed so far, against the current stores. No page body is
read again: later batches read the narrow columns of earlier ones, and texts and
cards only of the arrivals that hold pages a run needs.

Every write is named after its batch and published once. A batch replayed after
a stop finds what it already wrote and computes only the rest, so a stream
stopped at any point stores what an uninterrupted one does.

This ingest also keeps the pending URLs and the rejects of all captures so far, for
which it reads narrow columns of every parsed page again. ``keyed_ingest`` stores
the same authors and articles at a cost that follows the arrivals alone.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..layout import DEFAULT_LAYOUT, Layout
from ..operators import extract
from ..operators.records import row_counts
from ..plans.ingest import IngestPlan
from ..plans.ingest_queries import IngestStores, store_run
from ..session import table_job, work_dir
from ..sources.stores import VersionedTable
from ..sources.tables import load
from .capture_streams import capture_stream, captures_glob

ARRIVAL = T.StructField("arrival", T.IntegerType())
PARSED_PAGES = T.StructType([*extract.EVERY_KIND.fields, ARRIVAL])


def batch_name(arrival: int) -> str:
    return f"arrival-{arrival}"


class ParsedPagesPlan(IngestPlan):
    """An ingest over pages that were parsed when they arrived."""

    def __init__(self, start_pages: DataFrame, pages: VersionedTable, **stores):
        super().__init__(start_pages, pages.read(), materialize=True, **stores)
        self.pages = pages

    @cached_property
    def latest(self) -> DataFrame:
        best = F.max(F.struct("fetched_at", "page_id", "arrival")).alias("best")
        return self.captures.groupBy("url").agg(best).select("url", "best.*").checkpoint()

    def _parsed(self, kind: str, urls: DataFrame) -> DataFrame:
        wanted = self.latest.join(urls.distinct(), "url", "left_semi").select("page_id", "arrival").checkpoint()
        # At most one number for each batch so far.
        arrivals = [r.arrival for r in wanted.select("arrival").distinct().collect()]
        parts = [self.pages.part_named(batch_name(n)) for n in arrivals]
        keys = [f.name for f in extract.PAGE_KEY_FIELDS]
        rows = self.pages.read_part(*parts).join(wanted.select("page_id"), "page_id", "left_semi")
        return rows.select(*keys, f"{kind}.*").checkpoint()


class StreamingIngest:
    """Ingest captures as they arrive in ``source`` (a folder or glob).

    ``stores`` receive the new rows; with ``fixed_stores`` the stores are only
    read, and each batch just refreshes the pending table (pending URLs drop
    out as soon as a usable capture arrives).
    """

    def __init__(self, spark: SparkSession, source: str, root: str, start_pages: DataFrame,
                 seeds: str | None = None, max_files_per_trigger: int | None = None,
                 fixed_stores: bool = False, layout: Layout = DEFAULT_LAYOUT):
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.start_pages = start_pages
        self.max_files = max_files_per_trigger
        self.fixed_stores = fixed_stores
        self.layout = layout
        self.stores = IngestStores(spark, f"{self.root}/stores", seeds=seeds)
        self.pages = VersionedTable(spark, f"{self.root}/pages", PARSED_PAGES)

    def _parse(self, batch: DataFrame, arrival: int) -> None:
        """Parse the pages of a batch that never arrived before, and store what was read.

        Repeated deliveries are dropped before the parse, so a batch's own page
        bodies are shuffled once, by page_id.
        """
        if self.pages.part_named(batch_name(arrival)):
            return
        fresh = batch.dropDuplicates(["page_id"]).join(self.pages.read().select("page_id"), "page_id", "left_anti")
        parsed = extract.parse_every_kind(fresh, self.layout).withColumn("arrival", F.lit(arrival))
        self.pages.append(parsed, cluster_by=(), once=batch_name(arrival))

    def _process(self, batch: DataFrame, arrival: int) -> None:
        self._parse(batch, arrival)
        plan = ParsedPagesPlan(
            self.start_pages,
            self.pages,
            authors=self.stores.authors.read(),
            articles=self.stores.articles.read(),
            historic=self.stores.historic.read(),
        )
        once = batch_name(arrival)
        if self.fixed_stores:
            self.stores.pending.write(plan.pending, cluster_by=("kind", "url"), once=once)
            return
        store_run(plan, self.stores, once=once)

    def run(self) -> None:
        """Process what has arrived."""
        query = (
            capture_stream(self.spark, self.source, self.max_files)
            .writeStream.foreachBatch(lambda batch, batch_id: self._process(batch, batch_id + 1))
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def added(self) -> DataFrame:
        """One row: rows this stream added to each store, pending and rejects."""
        return row_counts(
            [
                ("new_authors", self.stores.authors.added()),
                ("new_articles", self.stores.articles.added()),
                ("pending", self.stores.pending.read()),
                ("rejects", self.stores.rejects.read()),
            ]
        )


@table_job
def stream_ingest_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the capture table through the ingest; rows added per store."""
    job = StreamingIngest(
        spark, captures_glob(tables_dir), work_dir(spark, "stream-ingest"),
        load(spark, tables_dir, "start_pages"), seeds=tables_dir,
    )
    job.run()
    return job.added()


@table_job
def stream_pending_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending URLs after the whole capture stream, with the stores held fixed."""
    job = StreamingIngest(
        spark, captures_glob(tables_dir), work_dir(spark, "stream-pending"),
        load(spark, tables_dir, "start_pages"), seeds=tables_dir, fixed_stores=True,
    )
    job.run()
    return job.stores.pending.read()
