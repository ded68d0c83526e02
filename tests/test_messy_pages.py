"""The story parse on the shared table of messy web pages, with another layout."""

import html
import re

from pyspark.sql import functions as F

from table_folders import data_dir
from quillspark.layout import Layout
from quillspark.operators.extract import parse_stories

FIRST_AD = re.compile(r'<div class="ad">([^<]*)</div>')


def test_story_parse_reads_ad_blocks_of_messy_pages(spark):
    pages = spark.read.parquet(data_dir("sf0.01") + "/pages.parquet").select(
        "page_id", "url", "html", F.lit(None).cast("timestamp").alias("fetched_at")
    )
    layout = Layout(story_ready=(None, "ad"), story_body=("div", "ad"))
    got = {r.page_id: (r.ready, r.text) for r in parse_stories(pages, layout).collect()}
    rows = pages.select("page_id", "html").collect()
    assert set(got) == {r.page_id for r in rows}
    checked = 0
    for r in rows:
        body = r.html or ""
        first = body.find('class="ad"')
        m = FIRST_AD.search(body)
        # Only pages whose first ad block is plain text can be checked by a regex.
        if m and first == m.start() + len("<div "):
            assert got[r.page_id] == (True, html.unescape(m.group(1)))
            checked += 1
        if 'class="ad"' not in body:
            assert got[r.page_id][0] is False
    assert checked >= len(rows) // 2
