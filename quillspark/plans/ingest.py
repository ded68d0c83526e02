"""The ingest job as one Spark plan.

From the start list and the captured pages, the job finds the authors shown
on the listing pages, reads their latest profiles and article cards, picks
one author per article (the first card wins), and reads the story text of
every article not stored yet. It is insert-only: stored authors and articles
are never refreshed, and a second run over the same input adds nothing.

Plan (``⋉`` is a left-semi join on URL)::

    latest   = latest capture per url (narrow aggregate, see operators.captures)
    listings = latest pages ⋉ start urls          -> parse -> cards
    listed   = author cards, links completed, '/author/' only, first per url
    profiles = latest pages ⋉ listed urls          -> parse (header + cards)
    titled   = titled cards with a link, completed, date labels normalized
    first    = first card per article url by (listing, author pos, card pos)
    wanted   = first ▷ live store ▷ historic store (anti-joins)
    stories  = latest pages ⋉ wanted urls          -> parse -> cleaned text
    new authors  = listed ▷ stored authors, with profile fields
    new articles = wanted with a story body
    pending  = wanted pages with no usable capture
    rejects  = pages and cards that could not be read

Only three parse passes run, each over the pages of one kind that the plan
actually needs; every other step is a native join, aggregate or expression.
The anti-joins against the stores come *before* the story parse, so known
stories are never parsed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import label_or_capture_day
from ..functions.ids import url_id
from ..functions.links import SITE_ORIGIN, complete_link, is_author_link
from ..functions.text import clean_text
from ..layout import DEFAULT_LAYOUT, Layout
from ..operators import captures as cap
from ..operators import extract
from ..operators.dedup import first_per_key, new_records
from ..operators.records import (
    drop_untitled_cards,
    enrich_by_url,
    join_author_articles,
    row_counts,
    split_rejects,
)
from ..schemas import ARTICLE_COLUMNS, AUTHOR_COLUMNS
from ..sources.tables import read_start_list


def split_profile_labels(profiles: DataFrame) -> DataFrame:
    """Add ``since`` and ``firm_name`` from the raw profile label texts.

    * firm_name: the second ``:``-separated part of the cleaned company text,
      trimmed; ``''`` without a colon; for a missing company element ``''``
      in the expanded layout and NULL in the compact one.
    * since: expanded keeps the whole cleaned text (label included); compact
      keeps the trimmed text after the last colon, or all of it.
    """
    company = clean_text("company_text")
    firm = F.when(
        F.col("company_text").isNull(),
        F.when(F.col("expanded"), F.lit("")),
    ).otherwise(F.btrim(F.split_part(company, F.lit(":"), F.lit(2)), F.lit(" ")))
    since = clean_text("since_text")
    compact_since = F.btrim(F.substring_index(since, ":", -1), F.lit(" "))
    return profiles.withColumns(
        {
            "firm_name": firm,
            "since": F.when(F.col("expanded"), since).otherwise(compact_since),
        }
    )


def profile_records(parsed: DataFrame) -> DataFrame:
    """Parsed profiles with their fields in store form.

    Fields after the first missing item stay NULL: a company field that
    was never reached gives NULL, not the expanded layout's ``''``.
    """
    reached_company = F.col("ready") & F.when(
        F.col("expanded"), F.col("bio_text").isNotNull()
    ).otherwise(F.col("since_text").isNotNull())
    return split_profile_labels(parsed).select(
        "url",
        "page_id",
        "ready",
        "error",
        "followers",
        "picture",
        "since",
        clean_text("bio_text").alias("description"),
        F.when(reached_company, F.col("firm_name")).alias("firm_name"),
    )


class IngestPlan:
    """Lazily built DataFrames of one ingest run over fixed inputs.

    All queries about an ingest (new rows, pending, rejects, counts) share
    these pieces, so building them once keeps their plans consistent.
    """

    def __init__(self, start_pages: DataFrame, captures: DataFrame, authors: DataFrame | None = None,
                 articles: DataFrame | None = None, historic: DataFrame | None = None,
                 layout: Layout = DEFAULT_LAYOUT, origin: str = SITE_ORIGIN, materialize: bool = False,
                 refresh: bool = False):
        """``refresh`` tells that the run reads stored authors again too, so that
        they count as pending or rejected like new ones. ``materialize`` checkpoints each parse pass once (to the shared
        checkpoint folder) so that plans deriving several outputs from it, such
        as the run counts or the batch job, do not parse the pages again."""
        self.materialize = materialize
        self.refresh = refresh
        self.start_pages = start_pages
        self.captures = captures
        self.authors_store = authors
        self.articles_store = articles
        self.historic_store = historic
        self.layout = layout
        self.origin = origin.rstrip("/")

    # -- captures -----------------------------------------------------------

    @cached_property
    def latest(self) -> DataFrame:
        """(url, page_id, fetched_at, copies) of each URL's latest capture; no body read.

        Every parse pass and the pending URLs use it, so with ``materialize``
        it is computed once (one narrow row per URL) and checkpointed.
        """
        latest = cap.latest_capture_keys(self.captures)
        return latest.checkpoint() if self.materialize else latest

    def _parsed(self, kind: str, urls: DataFrame) -> DataFrame:
        """Parse the latest page of each of ``urls`` as ``kind`` (repeated deliveries once)."""
        pages = cap.latest_pages(
            self.captures, self.latest, urls, url_filter=is_author_link("url") if kind == "profile" else None
        )
        parsed = extract.PARSERS[kind](pages, self.layout)
        return parsed.checkpoint() if self.materialize else parsed

    # -- listings -----------------------------------------------------------

    @cached_property
    def start_urls(self) -> DataFrame:
        return read_start_list(self.start_pages)

    @cached_property
    def parsed_listings(self) -> DataFrame:
        return self._parsed("listing", self.start_urls.select("url"))

    @cached_property
    def listing_cards(self) -> DataFrame:
        """Every author card of the latest ready listing pages of start URLs."""
        return self.parsed_listings.filter("ready").select(
            F.col("url").alias("listing_url"), F.explode("cards").alias("c")
        ).select("listing_url", "c.pos", "c.name", "c.href")

    @cached_property
    def listing_links(self) -> DataFrame:
        """Cards with completed links (NULL link for a card without href)."""
        return self.listing_cards.withColumn("url", complete_link(self.origin, "href"))

    @cached_property
    def author_cards(self) -> DataFrame:
        """Every card whose completed link is an author profile."""
        return self.listing_links.filter(is_author_link("url"))

    @cached_property
    def listed(self) -> DataFrame:
        """One row per listed author url: its first card by (listing, pos), and
        how many listing cards show the author."""
        return first_per_key(self.author_cards, "url", ["listing_url", "pos"], keep_count="n_listed").select(
            "url", "name", "listing_url", "pos", "n_listed"
        )

    # -- profiles -----------------------------------------------------------

    @cached_property
    def parsed_profiles(self) -> DataFrame:
        return self._parsed("profile", self.listed.select("url"))

    @cached_property
    def profile_cards(self) -> DataFrame:
        """Card elements of the latest ready profiles of listed authors."""
        return self.parsed_profiles.filter("ready").select(
            F.col("url").alias("author_url"),
            "fetched_at",
            F.explode("cards").alias("c"),
        ).select(
            "author_url", "c.pos", "c.has_title", "c.title", "c.href", "c.date_label", "fetched_at"
        )

    @cached_property
    def titled(self) -> DataFrame:
        """Titled cards with a link: completed url, normalized update_date."""
        seen_on = F.to_date(F.col("fetched_at"))
        return (
            drop_untitled_cards(self.profile_cards).filter(F.col("href").isNotNull())
            .withColumn("url", complete_link(self.origin, "href"))
            .withColumn("seen_on", seen_on)
            .withColumn("update_date", label_or_capture_day(clean_text("date_label"), seen_on))
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Titled profile cards, each with its author's first listing card."""
        authors = self.listed.select("url", "listing_url", F.col("pos").alias("author_pos"), "n_listed")
        return join_author_articles(authors, self.titled.withColumnRenamed("pos", "card_pos"))

    @cached_property
    def first_cards(self) -> DataFrame:
        """Per article url the winning card, plus how many cards show it, counted
        once for every listing card of their authors."""
        return first_per_key(
            self.pairs, "url", ["listing_url", "author_pos", "card_pos"], keep_count="n_cards", weight="n_listed"
        ).drop("n_listed")

    # -- stores ---------------------------------------------------------------

    @cached_property
    def known_article_urls(self) -> DataFrame:
        parts = [df.select("url") for df in (self.articles_store, self.historic_store) if df is not None]
        if not parts:
            return self.first_cards.sparkSession.createDataFrame([], "url string")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def wanted(self) -> DataFrame:
        """Winning cards whose article url is in neither store."""
        return new_records(self.first_cards, self.known_article_urls, "url")

    @cached_property
    def parsed_stories(self) -> DataFrame:
        return self._parsed("story", self.wanted.select("url"))

    @cached_property
    def new_articles(self) -> DataFrame:
        stories = self.parsed_stories.filter("ready").select("url", clean_text("text").alias("text"))
        return self.wanted.join(stories, "url").withColumn("id", url_id("url")).select(*ARTICLE_COLUMNS)

    # -- authors --------------------------------------------------------------

    @cached_property
    def profile_records(self) -> DataFrame:
        """Profile fields of every parsed profile, in store form."""
        return profile_records(self.parsed_profiles)

    @cached_property
    def listed_enriched(self) -> DataFrame:
        """All listed authors left-joined with their latest profile's fields.

        Authors with no capture keep NULL profile fields and has_capture false.
        """
        captured = self.latest.select("url", F.lit(True).alias("has_capture"))
        joined = enrich_by_url(self.listed.join(captured, "url", "left"), self.profile_records)
        return joined.select(
            "url",
            "name",
            F.coalesce(F.col("has_capture"), F.lit(False)).alias("has_capture"),
            "followers",
            "picture",
            url_id("url").alias("user_id"),
            "since",
            "description",
            "firm_name",
        )

    @cached_property
    def unseen_listed(self) -> DataFrame:
        """Listed authors whose url is not in the author store."""
        if self.authors_store is None:
            return self.listed
        return new_records(self.listed, self.authors_store.select("url"), "url")

    @property
    def read_authors(self) -> DataFrame:
        """Listed authors whose profiles this run reads."""
        return self.listed if self.refresh else self.unseen_listed

    @cached_property
    def new_authors(self) -> DataFrame:
        """Unseen listed authors whose latest capture has html, with profile fields.

        A profile that is not ready gives name and url only; a profile that
        fails part-way keeps the fields read before the failure.
        """
        present = self.parsed_profiles.filter("html_present").select("url")
        rows = enrich_by_url(self.unseen_listed.join(present, "url", "left_semi"), self.profile_records)
        return rows.select(
            "url",
            "name",
            "followers",
            "picture",
            url_id("url").alias("user_id"),
            "since",
            "description",
            "firm_name",
        ).select(*AUTHOR_COLUMNS)

    # -- pending and rejects ----------------------------------------------------

    @cached_property
    def pending_authors(self) -> DataFrame:
        """Listings and profiles wanted by this run with no usable capture: (url, kind).

        listing: start URLs no capture has; profile: listed authors this run reads
        with no capture or a NULL-html latest capture. Exact string comparison.
        """
        listing = (
            self.start_urls.select("url").distinct()
            .join(self.latest.select("url"), "url", "left_anti")
            .withColumn("kind", F.lit("listing"))
        )
        return listing.unionByName(self._missing(self.read_authors, self.parsed_profiles, "profile"))

    @staticmethod
    def _missing(urls: DataFrame, parsed: DataFrame, kind: str) -> DataFrame:
        # A URL with no capture has no parsed row; one whose latest
        # capture has a NULL body has html_present false.
        present = parsed.filter("html_present").select("url")
        return urls.select("url").distinct().join(present, "url", "left_anti").select(
            "url", F.lit(kind).alias("kind")
        )

    @cached_property
    def pending(self) -> DataFrame:
        """All URLs wanted by this run with no usable capture, stories included."""
        return self.pending_authors.unionByName(self._missing(self.wanted, self.parsed_stories, "story"))

    @cached_property
    def rejected_authors(self) -> DataFrame:
        """Author pages and cards that could not be read: (url, stage, pos, error).

        * listing pages whose latest capture is not ready, and listing cards
          without a link;
        * partial authors (among those this run reads, with html) and why they are partial.
        """
        lit_pos = F.lit(None).cast("int")
        listing_pages = self.parsed_listings.filter(~F.col("ready")).select(
            "url", F.lit("listing").alias("stage"), lit_pos.alias("pos"),
            F.lit("not ready").alias("error"),
        )
        listing_cards = self.listing_cards.filter(F.col("href").isNull()).select(
            F.col("listing_url").alias("url"), F.lit("listing_card").alias("stage"),
            "pos", F.lit("missing link").alias("error"),
        )
        present = self.parsed_profiles.filter("html_present").select("url")
        _, partial = split_rejects(
            self.read_authors.select("url").join(present, "url", "left_semi").join(self.profile_records, "url"),
            "profile",
        )
        return listing_pages.unionByName(listing_cards).unionByName(partial)

    @cached_property
    def rejects(self) -> DataFrame:
        """All rejects: those of the authors, titled article cards without a link, and
        wanted stories whose latest capture has html but no story body."""
        lit_pos = F.lit(None).cast("int")
        cards = self.profile_cards.filter(F.col("has_title") & F.col("href").isNull()).select(
            F.col("author_url").alias("url"), F.lit("article_card").alias("stage"), "pos",
            F.lit("missing link").alias("error"),
        )
        stories = self.parsed_stories.filter(F.col("html_present") & ~F.col("ready")).select(
            "url", F.lit("story").alias("stage"), lit_pos.alias("pos"),
            F.lit("no story body").alias("error"),
        )
        return self.rejected_authors.unionByName(cards).unionByName(stories)

    def run_counts(self) -> DataFrame:
        """One-row summary of the run (cards, links, new rows, pending).

        Each count is an aggregate of its own piece of the plan; the nine
        one-row results are stacked and pivoted into one row.
        """
        pending = self.pending
        counted = [
            ("listing_cards", self.listing_cards),
            ("author_links", self.author_cards),
            ("new_authors", self.new_authors),
            ("pending_profiles", pending.filter(F.col("kind") == "profile")),
            ("article_cards", self.profile_cards),
            ("titled_cards", self.profile_cards.filter("has_title")),
            ("distinct_article_urls", self.titled.select("url").distinct()),
            ("pending_stories", pending.filter(F.col("kind") == "story")),
            ("new_articles", self.new_articles),
        ]
        return row_counts(counted)


def ingest(start_pages: DataFrame, captures: DataFrame, authors: DataFrame | None = None,
           articles: DataFrame | None = None, historic: DataFrame | None = None,
           layout: Layout = DEFAULT_LAYOUT, origin: str = SITE_ORIGIN) -> dict[str, DataFrame]:
    """The ingest over DataFrames: ``new_authors``, ``new_articles``, ``pending``, ``rejects``.

    Nothing is written; ``plans.ingest_queries.run_ingest`` stores the
    results. Stores left as ``None`` count as empty.
    """
    plan = IngestPlan(start_pages, captures, authors, articles, historic, layout=layout, origin=origin)
    return {
        "new_authors": plan.new_authors,
        "new_articles": plan.new_articles,
        "pending": plan.pending,
        "rejects": plan.rejects,
    }
