"""How much the site's own pages lead readers to each author and article.

A reader starts at a random listing, follows links at random, and starts anew
from time to time and wherever a page has no links. A page's score is its share of
all page views in the long run.

Since every fresh start is alike, the shares are proportional to the views of a
single journey, ``views = start + follow * (views passed on by links)``. This is solved
for authors alone: articles only link back to their authors, so a step from
authors to articles and back is one step. What an author gets back from their own
articles is known in advance and divided out, which leaves only the articles
of several authors to iterate over; a few rounds settle all digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..functions.links import SITE_ORIGIN, complete_link, is_author_link
from ..layout import DEFAULT_LAYOUT, Layout
from ..operators import captures as cap
from ..operators import extract
from ..session import table_job
from ..sources.tables import load
from .extraction import LISTING_PREFIX, article_cards_from, titled_cards_from


def listing_exposure(captures: DataFrame, layout: Layout = DEFAULT_LAYOUT, prefix: str = LISTING_PREFIX,
                     origin: str = SITE_ORIGIN) -> DataFrame:
    """``(listing_url, author_url, weight)``: on how many captures of a listing an author is shown."""
    pages = cap.one_row_per_page(captures.filter(F.col("url").startswith(prefix)))
    cards = extract.parse_listings(pages, layout).filter("ready").select(
        F.col("url").alias("listing_url"), "page_id", F.explode("cards.href").alias("href"))
    shown = cards.filter("href IS NOT NULL").select("listing_url", "page_id", complete_link(origin, "href").alias("author_url"))
    return shown.filter(is_author_link("author_url")).distinct().groupBy("listing_url", "author_url").agg(F.count("*").alias("weight"))


def rank_pages(exposure: DataFrame, cards: DataFrame, follow: float = 0.85, precision: float = 1e-12) -> DataFrame:
    """``(url, kind, score)`` for every author and article in the links.

    ``exposure`` has the weighted links from listings to authors, ``cards`` the links
    ``(author_url, url)`` between authors and articles, each followed both ways.
    Pages that no journey reaches score 0. Rounds end when all scores together move by
    less than ``precision``; no round moves more than the last.
    """
    of_author, of_article, of_listing = (W.partitionBy(c) for c in ("author_url", "url", "listing_url"))
    links = cards.select("author_url", "url").distinct().select(
        "author_url", "url", (F.lit(follow) / F.count("*").over(of_author)).alias("to_article"),
        (F.lit(follow) / F.count("*").over(of_article)).alias("to_author")).checkpoint()
    listings = exposure.select("listing_url").distinct().count()
    first = exposure.withColumn("share", F.col("weight") / F.sum("weight").over(of_listing)).groupBy("author_url").agg(
        (F.sum("share") * F.lit(follow / max(listings, 1))).alias("start"))
    own = links.groupBy("author_url").agg(F.sum(F.col("to_article") * F.col("to_author")).alias("own"))
    authors = first.join(own, "author_url", "full").fillna(0.0).withColumn("views", F.col("start") / (1 - F.col("own"))).checkpoint()

    def article_views(authors: DataFrame) -> DataFrame:
        return links.join(authors.select("author_url", "views"), "author_url").groupBy("url").agg(
            F.sum(F.col("views") * F.col("to_article")).alias("views"))

    moved = 1.0
    while moved > precision:
        back = links.join(article_views(authors), "url").groupBy("author_url").agg(F.sum(F.col("views") * F.col("to_author")).alias("back"))
        others = F.coalesce("back", F.lit(0.0)) - F.col("own") * F.col("views")
        authors = authors.join(back, "author_url", "left").select(
            "author_url", "start", "own", F.col("views").alias("before"), ((F.col("start") + others) / (1 - F.col("own"))).alias("views")).checkpoint()
        moved = authors.agg(F.sum(F.abs(F.col("views") - F.col("before")))).first()[0] or 0.0
    pages = authors.select(F.col("author_url").alias("url"), "views").unionByName(article_views(authors)).groupBy("url").agg(F.sum("views").alias("views"))
    pages = pages.checkpoint()
    # The listings themselves get one view a journey.
    total = 1 + (pages.agg(F.sum("views")).first()[0] or 0.0)
    return pages.select("url", F.when(is_author_link("url"), "author").otherwise("article").alias("kind"), (F.col("views") / total).alias("score"))


@table_job
def rank_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors and articles by how the site's listings and profiles lead to them."""
    captures = load(spark, tables_dir, "captures")
    return rank_pages(listing_exposure(captures), titled_cards_from(article_cards_from(captures)))
