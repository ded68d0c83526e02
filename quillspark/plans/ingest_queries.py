"""Ingest reports and the ingest job, each as ``(spark, tables_dir)``.

Read-only reports build an ``IngestPlan`` over the tables in ``tables_dir``
(``start_pages``, ``captures`` and the stores an earlier crawl left) and
return one of its pieces. The job queries (new authors, new articles,
pending URLs, merged stores, ``batch_ingest_job``) run the whole ingest once
into a store folder seeded from those tables and return what it wrote.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.records import row_counts
from ..session import table_job, work_dir
from ..sources.stores import VersionedTable
from ..sources.tables import load, read_start_list, table_path
from .ingest import IngestPlan


def plan_for(spark: SparkSession, tables_dir: str, with_stores: bool = True,
             materialize: bool = False) -> IngestPlan:
    start = load(spark, tables_dir, "start_pages")
    captures = load(spark, tables_dir, "captures")
    if not with_stores:
        return IngestPlan(start, captures, materialize=materialize)
    return IngestPlan(
        start,
        captures,
        authors=load(spark, tables_dir, "authors"),
        articles=load(spark, tables_dir, "articles"),
        historic=load(spark, tables_dir, "historic_articles"),
        materialize=materialize,
    )


@table_job
def read_start_list_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First CSV field of every non-empty start-list line, as written."""
    return read_start_list(load(spark, tables_dir, "start_pages"))


@table_job
def unseen_listed_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors on the start-list listing pages that the author store lacks."""
    return plan_for(spark, tables_dir).unseen_listed.select("url", "name", "listing_url", "pos")


@table_job
def listed_authors_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed author with the fields of its latest profile (or NULLs)."""
    return plan_for(spark, tables_dir, with_stores=False, materialize=True).listed_enriched


def author_article_pairs_from(plan: IngestPlan) -> DataFrame:
    """Each listed author (first card) joined with the titled cards on its profile."""
    listed = plan.listed.select(
        F.col("url").alias("author_url"), "listing_url", F.col("pos").alias("author_pos")
    )
    return plan.titled.join(listed, "author_url").select(
        "author_url",
        "listing_url",
        "author_pos",
        F.col("pos").alias("card_pos"),
        "url",
        "title",
        "update_date",
    )


@table_job
def author_article_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_article_pairs_from(plan_for(spark, tables_dir, with_stores=False, materialize=True))


@table_job
def first_listing_per_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning (first) listed author of every article URL, and its card count."""
    return plan_for(spark, tables_dir, with_stores=False, materialize=True).first_cards.select(
        "url", "author_url", "listing_url", "author_pos", "card_pos", "n_cards"
    )


@table_job
def co_listed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles shown by two or more listed authors, with the author that wins."""
    pairs = author_article_pairs_from(plan_for(spark, tables_dir, with_stores=False, materialize=True))
    per_url = pairs.groupBy("url").agg(
        F.array_sort(F.collect_set("author_url")).alias("authors"),
        F.min(F.struct("listing_url", "author_pos", "card_pos", "author_url")).alias("first"),
    )
    return per_url.filter(F.size("authors") >= 2).select(
        "url", "authors", F.col("first.author_url").alias("winner")
    )


@table_job
def author_listing_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listed author, the start-list listing pages that show it."""
    cards = plan_for(spark, tables_dir, with_stores=False).author_cards
    return cards.groupBy("url").agg(
        F.array_sort(F.collect_set("listing_url")).alias("listings"),
        F.count(F.lit(1)).alias("cards"),
    )


@table_job
def unseen_article_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article URLs on listed profiles that neither store holds, and whether a story exists."""
    plan = plan_for(spark, tables_dir, materialize=True)
    stories = plan.parsed_stories.select("url", F.col("ready").alias("has_story"))
    return plan.wanted.select("url").join(stories, "url", "left").select(
        "url", F.coalesce(F.col("has_story"), F.lit(False)).alias("has_story")
    )


@table_job
def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages and cards the ingest could not read; each parse pass runs once."""
    return plan_for(spark, tables_dir, materialize=True).rejects


@table_job
def ingest_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_for(spark, tables_dir, materialize=True).run_counts()


# -- the job ------------------------------------------------------------------------


class IngestStores:
    """The stores one ingest writes, under a root folder.

    ``authors`` and ``articles`` are insert-only: each run appends one part
    (published atomically, old rows never rewritten). ``historic`` is only
    read; ``pending`` and ``rejects`` are replaced as a whole by each run.
    With ``seeds``, the stores start from the tables in that folder.
    """

    def __init__(self, spark: SparkSession, root: str, seeds: str | None = None):
        def seed(name):
            return table_path(seeds, name) if seeds else None

        self.root = root.rstrip("/")
        self.authors = VersionedTable(spark, f"{self.root}/authors", schemas.AUTHORS, seed("authors"), key="url")
        self.articles = VersionedTable(spark, f"{self.root}/articles", schemas.ARTICLES, seed("articles"), key="url")
        self.historic = VersionedTable(
            spark, f"{self.root}/historic_articles", schemas.ARTICLES, seed("historic_articles")
        )
        self.pending = VersionedTable(spark, f"{self.root}/pending", schemas.PENDING)
        self.rejects = VersionedTable(spark, f"{self.root}/rejects", schemas.REJECTS)


@dataclass
class IngestRun:
    """What one ingest run wrote: the stores and the parts it appended."""

    stores: IngestStores
    new_authors_part: str
    new_articles_part: str

    def new_authors(self) -> DataFrame:
        return self.stores.authors.read_part(self.new_authors_part)

    def new_articles(self) -> DataFrame:
        return self.stores.articles.read_part(self.new_articles_part)

    def counts(self) -> DataFrame:
        """One row: new authors, new articles, pending URLs and rejects."""
        counted = [
            ("new_authors", self.new_authors()),
            ("new_articles", self.new_articles()),
            ("pending", self.stores.pending.read()),
            ("rejects", self.stores.rejects.read()),
        ]
        return row_counts(counted)


def run_ingest(spark: SparkSession, start_pages: DataFrame, captures: DataFrame, stores: IngestStores,
               **plan_args) -> IngestRun:
    """Run one ingest against ``stores``.

    The plan reads the stores' current versions, whose part folders never
    change, so the writes below cannot alter what it computes. Each parse
    pass is checkpointed once, since the four outputs share them. Authors and
    articles are appended (insert-only); pending and rejects are replaced.
    """
    for replaced in (stores.pending, stores.rejects):
        replaced.read()  # what a run at the same time writes later stays
    plan = IngestPlan(
        start_pages,
        captures,
        authors=stores.authors.read(),
        articles=stores.articles.read(),
        historic=stores.historic.read(),
        materialize=True,
        **plan_args,
    )
    return store_run(plan, stores)


def store_run(plan: IngestPlan, stores: IngestStores, once: str | None = None) -> IngestRun:
    """Write the four outputs of ``plan``; with ``once``, a replay writes only what is missing.

    The insert-only stores come last: what a replay still has to compute then
    does not depend on rows the first attempt added.
    """
    stores.pending.write(plan.pending, cluster_by=("kind", "url"), once=once)
    stores.rejects.write(plan.rejects, cluster_by=("stage", "url"), once=once)
    authors_part = stores.authors.append(plan.new_authors, once=once)
    return IngestRun(stores, authors_part, stores.articles.append(plan.new_articles, once=once))


def ingest_authors(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                   refresh: bool = False) -> tuple[IngestStores, str]:
    """The author side of an ingest alone: no story page is read.

    Appends the new authors or, with ``refresh``, also brings stored ones up to
    date by writing the author store's next version. Pending and rejects hold
    listings and profiles only. Returns the stores and the author part written.
    """
    stores = IngestStores(spark, store_root or work_dir(spark, "ingest-authors"), seeds=tables_dir)
    stored = stores.authors.read()
    plan = IngestPlan(
        load(spark, tables_dir, "start_pages"), load(spark, tables_dir, "captures"), authors=stored, materialize=True,
        refresh=refresh,
    )
    stores.pending.write(plan.pending_authors, cluster_by=("kind", "url"))
    stores.rejects.write(plan.rejected_authors, cluster_by=("stage", "url"))
    if refresh:
        return stores, stores.authors.write(refreshed_authors(stored, plan))
    return stores, stores.authors.append(plan.new_authors)


def refreshed_authors(stored: DataFrame, plan: IngestPlan) -> DataFrame:
    """``stored`` with each field that the author's latest profile shows, plus the new authors.

    A field that could not be read keeps its stored value, an empty one counts as
    read, and ``url`` and ``user_id`` never change.
    """
    fields = [c for c in schemas.AUTHOR_COLUMNS if c not in ("url", "user_id")]
    fresh = plan.listed_enriched.select("url", *[F.col(c).alias(f"fresh_{c}") for c in fields])
    updated = stored.join(fresh, "url", "left").withColumns(
        {c: F.coalesce(f"fresh_{c}", c) for c in fields}
    )
    return updated.select(*schemas.AUTHOR_COLUMNS).unionByName(plan.new_authors)


def ingest_tables(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> IngestRun:
    """Run the whole ingest once over the tables of ``tables_dir``.

    The stores in ``tables_dir`` seed a store folder (a new one under the
    shared checkpoint folder unless ``store_root`` is given), which receives
    the new authors, new articles, pending URLs and rejects.
    """
    root = store_root or work_dir(spark, "ingest")
    stores = IngestStores(spark, root, seeds=tables_dir)
    start = load(spark, tables_dir, "start_pages")
    captures = load(spark, tables_dir, "captures")
    return run_ingest(spark, start, captures, stores)


@table_job
def batch_ingest_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Run the whole ingest once; one row of counts of what it wrote."""
    return ingest_tables(spark, tables_dir, store_root).counts()


@table_job
def concurrent_ingest_runs(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Two ingest runs at once, each over half of the start list; the articles both added to the live store."""
    root = store_root or work_dir(spark, "concurrent-ingest")
    start, captures = load(spark, tables_dir, "start_pages"), load(spark, tables_dir, "captures")

    def run(half: int) -> IngestRun:
        stores = IngestStores(spark, root, seeds=tables_dir)
        return run_ingest(spark, start.filter(F.pmod("line_id", F.lit(2)) == half), captures, stores)

    with ThreadPoolExecutor(2) as runs:
        list(runs.map(run, range(2)))
    return IngestStores(spark, root, seeds=tables_dir).articles.added()


@table_job
def ingest_new_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the author side of the ingest; the rows it appended to the author store."""
    stores, part = ingest_authors(spark, tables_dir)
    return stores.authors.read_part(part)


@table_job
def ingest_new_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest; the article rows it appended to the live store."""
    return ingest_tables(spark, tables_dir).new_articles()


@table_job
def ingest_pending_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest; the pending table it wrote (URLs to fetch next)."""
    return ingest_tables(spark, tables_dir).stores.pending.read()


@table_job
def merge_authors_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the author side of the ingest; the author store's new version: stored rows plus new authors."""
    return ingest_authors(spark, tables_dir)[0].authors.read()


@table_job
def refresh_authors_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The author store after adding new authors and refreshing stored ones from their latest profile."""
    return ingest_authors(spark, tables_dir, refresh=True)[0].authors.read()


@table_job
def merge_articles_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest; the live store's new version: stored rows plus new articles."""
    return ingest_tables(spark, tables_dir).stores.articles.read()
