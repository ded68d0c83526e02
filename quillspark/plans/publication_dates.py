"""Full publication dates of articles, from every time a profile showed them.

Cards carry labels without a year, so one sighting of an old article can't date
it. Over all captures of all profiles, the best label counts: one with a year, then
one whose weekday settles the year, then ``Today`` or ``Yesterday``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import full_label_date, relative_label_date, weekday_label_date
from ..functions.links import SITE_ORIGIN, complete_link
from ..functions.text import clean_text
from ..layout import DEFAULT_LAYOUT, Layout
from ..operators import captures as cap
from ..operators import extract
from ..operators.records import drop_untitled_cards
from ..session import table_job
from ..sources.tables import load


def profile_sightings(captures: DataFrame, layout: Layout = DEFAULT_LAYOUT, origin: str = SITE_ORIGIN) -> DataFrame:
    """``(url, label, seen_on)`` for every titled card with a link on any dated profile capture.

    Repeated deliveries of a page count once; its body is parsed where it is read.
    """
    profiles = captures.filter(F.col("url").contains("/author/") & F.col("fetched_at").isNotNull())
    parsed = extract.parse_profiles(cap.one_row_per_page(profiles), layout).filter("ready")
    cards = parsed.select("fetched_at", F.explode("cards").alias("card")).select("fetched_at", "card.*")
    return drop_untitled_cards(cards).filter("href IS NOT NULL").select(
        complete_link(origin, "href").alias("url"), clean_text("date_label").alias("label"), F.to_date("fetched_at").alias("seen_on"))


def publication_dates(sightings: DataFrame) -> DataFrame:
    """``(url, published_on, form, sightings)``, one row per article.

    ``form`` tells which kind of label gave the date: ``full``, ``weekday`` or
    ``relative``; of several, the latest date counts, but the earliest of the
    relative ones. Both are NULL for an article without a usable label.
    """
    per_url = sightings.groupBy("url").agg(
        F.max(full_label_date("label")).alias("full"),
        F.max(weekday_label_date("label", "seen_on")).alias("weekday"),
        F.min(relative_label_date("label", "seen_on")).alias("relative"),
        F.count("*").alias("sightings"))
    form = F.coalesce(*(F.when(F.col(name).isNotNull(), F.lit(name)) for name in ("full", "weekday", "relative")))
    return per_url.select("url", F.coalesce("full", "weekday", "relative").alias("published_on"), form.alias("form"), "sightings")


@table_job
def article_publication_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When every article that a profile ever showed was published."""
    return publication_dates(profile_sightings(load(spark, tables_dir, "captures").unionByName(load(spark, tables_dir, "profile_visits"))))
