"""Terms that set each author's stored articles apart from other authors'."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import table_job
from ..sources.tables import load

TERM = "[A-Za-z]{3,}"


def topic_terms_from(articles: DataFrame, terms_per_author: int = 10) -> DataFrame:
    """The highest ``uses * ln(N / authors)`` of each author's terms, ranked.

    A term is a run of at least three ASCII letters in any case. Copies of a text
    count once per author. ``N`` is the number of authors.
    """
    n_authors = articles.select(F.count_distinct("author_url")).first()[0]
    texts = articles.select("author_url", "text").distinct()
    uses = texts.select("author_url", F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term")).groupBy(
        "author_url", F.lower("term").alias("term")).agg(F.count("*").alias("uses"))
    spread = uses.groupBy("term").agg(F.count("*").alias("authors"))
    scored = uses.join(spread, "term").withColumn("score", F.col("uses") * F.log(F.lit(float(n_authors)) / F.col("authors")))
    order = Window.partitionBy("author_url").orderBy(F.desc("score"), "term")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= terms_per_author).select(
        "author_url", "rank", "term", "uses", "authors", "score")


@table_job
def author_topic_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most telling terms of every author over both article stores."""
    return topic_terms_from(load(spark, tables_dir, "articles").unionByName(load(spark, tables_dir, "historic_articles")))
