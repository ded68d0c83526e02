"""Record-level steps shared by the ingest plan and the reports.

Each is a DataFrame-to-DataFrame step over whole tables: dropping cards
without a title, splitting failed rows into a reject table, the two joins
the ingest computes (profile fields onto authors, authors onto their cards),
and the one-row counts that jobs report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_untitled_cards(cards: DataFrame) -> DataFrame:
    """Keep article cards that have a title element (an empty title is kept)."""
    return cards.filter(F.col("has_title"))


def split_rejects(df: DataFrame, stage: str, error: str = "error", pos: str | None = None):
    """Split rows into ``(good, rejects)`` on whether ``error`` is NULL.

    ``rejects`` has the reject table's columns ``url, stage, pos, error``;
    ``good`` keeps every column of the rows that did not fail.
    """
    failed = F.col(error).isNotNull()
    position = F.col(pos).cast("int") if pos else F.lit(None).cast("int")
    rejects = df.filter(failed).select(
        "url", F.lit(stage).alias("stage"), position.alias("pos"), F.col(error).alias("error")
    )
    return df.filter(~failed), rejects


def enrich_by_url(records: DataFrame, extracted: DataFrame) -> DataFrame:
    """Add the fields read from pages to records with the same ``url``.

    A left join: records without a page keep NULL fields.
    """
    return records.join(extracted, "url", "left")


def join_author_articles(authors: DataFrame, cards: DataFrame) -> DataFrame:
    """Pair each author (``url``) with the cards on its profile (``author_url``).

    Cards of authors that are not in ``authors`` drop out.
    """
    return cards.join(authors.withColumnRenamed("url", "author_url"), "author_url")


def row_counts(counted) -> DataFrame:
    """One row with one bigint column per ``(name, DataFrame)``: its row count.

    Each count is a global aggregate (one partial count per task); the one-row
    results are stacked and pivoted into a single row.
    """
    stacked = None
    for name, df in counted:
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("metric"), "n")
        stacked = one if stacked is None else stacked.unionByName(one)
    names = [n for n, _ in counted]
    return stacked.groupBy().pivot("metric", names).agg(F.first("n")).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names]
    )
