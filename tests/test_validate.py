"""Capture validation writes a clean table (one row per page_id) and a quarantine."""

import datetime as dt

from quillspark import schemas
from quillspark.plans.capture_reports import write_validated

SITE = "https://news.example.com"
T = dt.datetime(2019, 3, 1, 12, 0)


def test_validation_writes_clean_and_quarantine(spark, tmp_path):
    # Made-up captures: repeated deliveries, bad bodies, a missing time and a foreign host.
    rows = [
        (1, f"{SITE}/article/1", "<div class='sa-art'>a</div>", T),
        (1, f"{SITE}/article/1", "<div class='sa-art'>a</div>", T),
        (2, f"{SITE}/article/2", "<p>b</p>", T),
        (3, f"{SITE}/article/3", None, T),
        (3, f"{SITE}/article/3", None, T),
        (4, f"{SITE}/article/4", "  \n ", T),
        (5, f"{SITE}/article/5", "<p>c</p>", None),
        (6, "https://other.example.org/x", "<p>d</p>", T),
        (7, f"{SITE}/leaders/", "<p>e</p>", T),
        (7, f"{SITE}/leaders/", "<p>e</p>", T),
        (7, f"{SITE}/leaders/", "<p>e</p>", T),
    ]
    captures = spark.createDataFrame(rows, schemas.CAPTURES)
    clean, quarantine = write_validated(spark, captures, str(tmp_path / "validated"))
    got_clean = sorted((r.page_id, r.url, r.html) for r in clean.read().collect())
    assert got_clean == [
        (1, f"{SITE}/article/1", "<div class='sa-art'>a</div>"),
        (2, f"{SITE}/article/2", "<p>b</p>"),
        (7, f"{SITE}/leaders/", "<p>e</p>"),
    ]
    got_quarantine = sorted(tuple(r) for r in quarantine.read().collect())
    assert got_quarantine == [
        (3, f"{SITE}/article/3", "null_html", 2),
        (4, f"{SITE}/article/4", "empty_html", 1),
        (5, f"{SITE}/article/5", "null_fetched_at", 1),
        (6, "https://other.example.org/x", "foreign_url", 1),
    ]
