"""Plan checks: no Cartesian products, and Python only in the HTML parse passes."""

import contextlib
import io
import re

import pytest

from table_folders import data_dir
from quillspark.operators import extract
from quillspark.plans import capture_reports, extraction, ingest_queries, store_reports

REPORTS = {
    "latest_capture_per_url": capture_reports.latest_capture_per_url,
    "extract_story_text": extraction.extract_story_text,
    "titled_article_cards": extraction.titled_article_cards,
    "unseen_listed_authors": ingest_queries.unseen_listed_authors,
    "first_listing_per_article": ingest_queries.first_listing_per_article,
    "co_listed_articles": ingest_queries.co_listed_articles,
    "ingest_rejects": ingest_queries.ingest_rejects,
    "derive_article_dates": store_reports.derive_article_dates_query,
    "articles_per_author": store_reports.articles_per_author,
}

PYTHON_NODES = re.compile(r"\b(BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|FlatMapCoGroupsInPandas|PythonUDF)\b")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_has_no_cartesian_product_and_no_row_python(spark, name):
    plan = plan_text(REPORTS[name](spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert not PYTHON_NODES.search(plan)


def test_parse_passes_read_only_needed_columns(spark):
    plan = plan_text(extraction.extract_story_text(spark, data_dir("sf0.01")))
    assert "MapInArrow" in plan
    # The narrow side that picks the latest capture never reads the bodies.
    narrow = [line for line in plan.splitlines() if "ReadSchema: struct<page_id:bigint,url:string,fetched_at:timestamp>" in line]
    assert narrow


@pytest.mark.parametrize("report", [capture_reports.duplicate_deliveries, capture_reports.late_deliveries,
                                    capture_reports.approx_top_recaptured_urls])
def test_delivery_reports_do_not_read_page_bodies(spark, report):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan_text(report(spark, data_dir("sf0.01"))))
    assert schemas and not any("html" in s for s in schemas)


def test_page_bodies_are_parsed_where_they_are_read(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/captures.parquet")
    plan = plan_text(extract.parse_stories(pages)).split("== Physical Plan ==")[1]
    assert "MapInArrow" in plan and "Exchange" not in plan
