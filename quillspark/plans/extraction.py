"""Extraction reports over the latest capture of each page.

Each function takes ``(spark, tables_dir)``, reads the capture table from
that folder and returns a DataFrame; the ``*_from`` variants take
DataFrames. The page kinds are found by URL, and only pages of that kind are
scanned and parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import is_valid_label, label_or_capture_day
from ..functions.links import SITE_ORIGIN, complete_link, is_author_link, origin_of, page_kind
from ..functions.text import clean_text, trim_white_space
from ..layout import DEFAULT_LAYOUT, Layout
from ..operators import captures as cap
from ..operators import extract
from ..operators.records import drop_untitled_cards
from ..session import table_job
from ..sources.tables import load
from .ingest import split_profile_labels

LISTING_PREFIX = SITE_ORIGIN + "/leaders/"


def latest_of_kind(captures: DataFrame, url_filter) -> DataFrame:
    return cap.latest_pages(captures, url_filter=url_filter)


# -- listings -------------------------------------------------------------------


def listing_cards_from(captures: DataFrame, layout: Layout = DEFAULT_LAYOUT,
                       prefix: str = LISTING_PREFIX) -> DataFrame:
    """Author cards of the latest capture of every listing page, in order."""
    return extract.extract_authors(latest_of_kind(captures, F.col("url").startswith(prefix)), layout)


@table_job
def extract_listing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_cards_from(load(spark, tables_dir, "captures"))


def resolve_listing_links_from(cards: DataFrame) -> DataFrame:
    """Completed links of listing cards against the listing's own origin."""
    return (
        cards.filter(F.col("href").isNotNull())
        .withColumn("url", complete_link(origin_of("listing_url"), "href"))
        .withColumn("is_author", is_author_link("url"))
        .select("listing_url", "pos", "href", "url", "is_author")
    )


@table_job
def resolve_listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_listing_links_from(extract_listing_cards(spark, tables_dir))


# -- profiles ---------------------------------------------------------------------


def profiles_from(captures: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Parsed latest profile pages (html not NULL), one row per url."""
    pages = latest_of_kind(captures, F.col("url").contains("/author/")).filter(
        F.col("html").isNotNull()
    )
    return extract.parse_profiles(pages, layout)


PROFILE_COLUMNS = [
    "url", "page_id", "ready", "expanded", "followers", "picture", "has_cards",
    "since_text", "bio_text", "company_text",
]


@table_job
def extract_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles_from(load(spark, tables_dir, "captures")).select(*PROFILE_COLUMNS)


def article_cards_from(captures: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Card rows of the latest ready profile pages, in document order."""
    parsed = profiles_from(captures, layout).filter("ready")
    return parsed.select(
        F.col("url").alias("author_url"), "fetched_at", F.explode("cards").alias("c")
    ).select(
        "author_url", "c.pos", "c.has_title", "c.title", "c.href", "c.date_label", "fetched_at"
    )


@table_job
def extract_article_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_cards_from(load(spark, tables_dir, "captures"))


def titled_cards_from(cards: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    """Titled cards with a link: completed url and normalized update_date."""
    seen_on = F.to_date("fetched_at")
    return drop_untitled_cards(cards).filter(F.col("href").isNotNull()).select(
        "author_url",
        "pos",
        "title",
        complete_link(origin, "href").alias("url"),
        label_or_capture_day(clean_text("date_label"), seen_on).alias("update_date"),
    )


@table_job
def titled_article_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titled_cards_from(extract_article_cards(spark, tables_dir))


@table_job
def split_profile_labels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """since and firm_name of every latest profile, by its layout's rules."""
    return split_profile_labels(extract_profiles(spark, tables_dir)).select(
        "url", "expanded", "since", "firm_name"
    )


def date_label_forms_from(cards: DataFrame) -> DataFrame:
    """How titled cards write their date: valid, today, yesterday, missing, other."""
    label = clean_text("date_label")
    form = (
        F.when(is_valid_label(label), F.lit("valid"))
        .when(F.lower(label) == "today", F.lit("today"))
        .when(F.lower(label) == "yesterday", F.lit("yesterday"))
        .when(label.isNull(), F.lit("missing"))
        .otherwise(F.lit("other"))
    )
    return cards.filter("has_title").groupBy(form.alias("form")).agg(F.count(F.lit(1)).alias("cards"))


@table_job
def date_label_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_label_forms_from(extract_article_cards(spark, tables_dir))


# Follower display text: digits with optional thousands separators, or a
# decimal number with a K (thousand) or M (million) suffix.
PLAIN_COUNT = r"^[0-9]{1,3}(,[0-9]{3})*$|^[0-9]+$"
SUFFIXED_COUNT = r"^([0-9]+(?:\.[0-9]+)?|\.[0-9]+)([KkMm])$"


def follower_count(text) -> "F.Column":
    t = trim_white_space(F.col(text) if isinstance(text, str) else text)
    plain = F.replace(t, F.lit(","), F.lit("")).try_cast("decimal(38,0)")
    number = F.regexp_extract(t, SUFFIXED_COUNT, 1).try_cast("decimal(38,6)")
    scale = F.when(F.lower(F.regexp_extract(t, SUFFIXED_COUNT, 2)) == "k", F.lit(1000)).otherwise(
        F.lit(1000000)
    )
    return (
        F.when(t.rlike(PLAIN_COUNT), plain)
        .when(t.rlike(SUFFIXED_COUNT), F.round(number * scale, 0))
        .try_cast("bigint")
    )


def follower_counts_from(profiles: DataFrame) -> DataFrame:
    return profiles.filter(F.col("followers").isNotNull()).select(
        "url", "followers", follower_count("followers").alias("count")
    )


@table_job
def follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follower_counts_from(extract_profiles(spark, tables_dir))


def profile_layout_mix_from(profiles: DataFrame) -> DataFrame:
    layout = (
        F.when(~F.col("ready"), F.lit("not_ready"))
        .when(F.col("expanded"), F.lit("expanded"))
        .otherwise(F.lit("compact"))
    )
    partial = (
        F.col("followers").isNull()
        | F.col("picture").isNull()
        | F.col("since_text").isNull()
        | F.col("bio_text").isNull()
        | ~F.coalesce(F.col("has_cards"), F.lit(False))
    )
    return profiles.groupBy(layout.alias("layout")).agg(
        F.count(F.lit(1)).alias("profiles"), F.count_if(partial).alias("partial")
    )


@table_job
def profile_layout_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_layout_mix_from(extract_profiles(spark, tables_dir))


# -- stories ------------------------------------------------------------------------


def stories_from(captures: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Raw body text of the latest capture of every story page with a body."""
    pages = latest_of_kind(captures, F.col("url").contains("/article/"))
    return extract.parse_stories(pages, layout).filter("ready").select(
        "url", "page_id", "text", F.length("text").alias("n_chars")
    )


@table_job
def extract_story_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stories_from(load(spark, tables_dir, "captures"))


# -- readiness ------------------------------------------------------------------------


def ready_captures_from(captures: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Whether each distinct capture is a fully loaded page of its kind."""
    kind = page_kind("url")
    marker = (
        F.when(kind == "listing", F.lit(layout.ready_class("listing")))
        .when(kind == "profile", F.lit(layout.ready_class("profile")))
        .when(kind == "story", F.lit(layout.ready_class("story")))
    )
    pages = captures.select("page_id", "url", "html", marker.alias("marker"))
    marked = extract.mark_ready(pages)
    return marked.select("page_id", "url", page_kind("url").alias("kind"), "ready").distinct()


@table_job
def ready_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ready_captures_from(load(spark, tables_dir, "captures"))
