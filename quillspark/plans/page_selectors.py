"""Where pages show the values already stored, to repair the extraction.

After the site changed its layout, the elements that hold a field can be found by
what they show: for many pages, an earlier run stored the field's value. Paths that
show it on most pages that have them are the new selectors.

A parse reduces each page to digests of what its elements show. They are joined
with digests of the stored values, so neither bodies nor stored texts move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text, value_digest
from ..layout import DEFAULT_LAYOUT, Layout
from ..operators import captures as cap
from ..operators import extract
from ..session import table_job
from ..sources.tables import load

AUTHOR_FIELDS = ["followers", "picture", "since", "description", "firm_name"]


def stored_values(store: DataFrame, fields: list[str]) -> DataFrame:
    """``(url, field, is_picture, digest)`` for every different value that ``store`` holds."""
    values = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields))).alias("v")
    return store.select("url", values).filter(F.col("v.value").isNotNull() & (clean_text("v.value") != "")).select(
        "url", "v.field", (F.col("v.field") == "picture").alias("is_picture"), value_digest("v.value").alias("digest")).distinct()


def learn_selectors(captures: DataFrame, stored: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``(field, path, hits, pages)`` for each path that shows a stored value somewhere.

    ``hits`` counts the URLs whose latest capture shows a stored value of the field
    there, ``pages`` all URLs with that path for which the field is stored.
    """
    latest = cap.latest_pages(captures, urls=stored.select("url")).filter("html IS NOT NULL")
    shown = extract.parse_page_values(latest, layout).select("url", F.inline("shown")).checkpoint()
    hits = shown.join(stored, ["url", "is_picture", "digest"]).select("url", "field", "path").distinct().groupBy("field", "path").agg(
        F.count("*").alias("hits"))
    pages = shown.select("url", "path").distinct().join(stored.select("url", "field").distinct(), "url").groupBy("field", "path").agg(
        F.count("*").alias("pages"))
    return hits.join(pages, ["field", "path"]).select("field", "path", "hits", "pages")


@table_job
def learn_page_selectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which elements of authors' and articles' pages hold the values in the stores."""
    texts = [stored_values(load(spark, tables_dir, name), ["text"]) for name in ("articles", "historic_articles")]
    stored = reduce(DataFrame.unionByName, [stored_values(load(spark, tables_dir, "authors"), AUTHOR_FIELDS), *texts]).distinct()
    return learn_selectors(load(spark, tables_dir, "captures"), stored)
