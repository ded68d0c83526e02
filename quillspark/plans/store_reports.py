"""Reports over the author, live article and historic article stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_day, published_on
from ..functions.ids import url_id
from ..functions.text import clean_text
from ..schemas import ARTICLE_COLUMNS, AUTHOR_COLUMNS
from ..session import table_job
from ..sources.tables import load
from .archive import DEFAULT_AS_OF


def both_article_stores(articles: DataFrame, historic: DataFrame) -> DataFrame:
    """Live and historic rows together, tagged with ``source``."""
    return articles.withColumn("source", F.lit("live")).unionByName(
        historic.withColumn("source", F.lit("historic"))
    )


def _both(spark, tables_dir):
    return both_article_stores(load(spark, tables_dir, "articles"), load(spark, tables_dir, "historic_articles"))


@table_job
def derive_article_dates_query(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """month_day and inferred published_on of every stored article."""
    return _both(spark, tables_dir).select(
        "source",
        "id",
        "update_date",
        month_day("update_date").alias("month_day"),
        published_on("update_date", "seen_on", as_of).alias("published_on"),
    )


@table_job
def articles_by_publication_month(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Articles and distinct URLs per inferred publication month and store."""
    rows = _both(spark, tables_dir).select(
        "source", "url", F.trunc(published_on("update_date", "seen_on", as_of), "month").alias("month")
    )
    return rows.groupBy("month", "source").agg(
        F.count(F.lit(1)).alias("articles"), F.count_distinct("url").alias("distinct_urls")
    )


@table_job
def articles_per_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live and historic row counts and distinct URLs per author_url."""
    rows = _both(spark, tables_dir)
    return rows.groupBy("author_url").agg(
        F.count_if(F.col("source") == "live").alias("live"),
        F.count_if(F.col("source") == "historic").alias("historic"),
        F.count_distinct("url").alias("distinct_urls"),
    )


@table_job
def assign_article_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored article with its stored id and the replayable id of its URL."""
    return _both(spark, tables_dir).select(
        "source", F.col("id").alias("stored_id"), "url", url_id("url").alias("url_id")
    )


def known_article_urls_from(articles: DataFrame, historic: DataFrame) -> DataFrame:
    rows = both_article_stores(articles.select("url"), historic.select("url"))
    return rows.groupBy("url").agg(
        F.max(F.col("source") == "live").alias("in_live"),
        F.max(F.col("source") == "historic").alias("in_historic"),
        F.count(F.lit(1)).alias("copies"),
    )


@table_job
def known_article_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URLs of both article stores, the set an ingest must never add again."""
    return known_article_urls_from(load(spark, tables_dir, "articles"), load(spark, tables_dir, "historic_articles"))


def _same(cols, left: str, right: str):
    cond = None
    for c in cols:
        eq = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = eq if cond is None else cond & eq
    return cond


@table_job
def live_historic_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids present in both stores, left behind by an interrupted move."""
    live = load(spark, tables_dir, "articles").alias("l")
    hist = load(spark, tables_dir, "historic_articles").alias("h")
    return live.join(hist, F.col("l.id") == F.col("h.id")).select(
        F.col("l.id").alias("id"),
        F.col("l.url").alias("url_live"),
        F.col("h.url").alias("url_historic"),
        _same(ARTICLE_COLUMNS, "l", "h").alias("same_row"),
    )


def _duplicates(df: DataFrame, table: str, ignore: str) -> DataFrame:
    rest = [c for c in df.columns if c not in ("url", ignore)]
    packed = F.struct(*rest)
    grouped = df.groupBy("url").agg(
        F.count(F.lit(1)).alias("copies"), F.min(packed).alias("lo"), F.max(packed).alias("hi")
    )
    return grouped.filter(F.col("copies") > 1).select(
        F.lit(table).alias("table_name"),
        "url",
        "copies",
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("differ"),
    )


@table_job
def store_duplicate_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logical keys stored more than once in the author and live article stores."""
    authors = _duplicates(load(spark, tables_dir, "authors").select(*AUTHOR_COLUMNS), "authors", "user_id")
    articles = _duplicates(load(spark, tables_dir, "articles").select(*ARTICLE_COLUMNS), "articles", "id")
    return authors.unionByName(articles)


@table_job
def orphan_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles whose author_url is not in the author store."""
    authors = load(spark, tables_dir, "authors").select(F.col("url").alias("author_url")).distinct()
    return (
        _both(spark, tables_dir)
        .join(authors, "author_url", "left_anti")
        .select("source", "id", "url", "author_url")
    )


@table_job
def clean_author_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author names, biographies and firms in the stores' cleaned form."""
    return load(spark, tables_dir, "authors").select(
        "user_id",
        clean_text("name").alias("name"),
        clean_text("description").alias("description"),
        clean_text("firm_name").alias("firm_name"),
    )
