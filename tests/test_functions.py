"""Golden cases for the native cleaning, link, label and date expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quillspark.functions.dates import is_valid_label, label_or_capture_day, month_day, published_on
from quillspark.functions.ids import url_id
from quillspark.functions.links import complete_link, is_author_link, origin_of
from quillspark.functions.text import clean_text
from quillspark.plans.archive import stale_calendar, stale_month_day
from quillspark.plans.extraction import follower_count
from quillspark.plans.ingest import split_profile_labels


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


TEXT_CASES = [
    ("  café\xa0au\tlait\n", "caf au lait"),
    ("It’s", "It s"),
    ("x😀y", "x y"),
    ("日本語", ""),
    ("a\x1cb\x1fc\x0bd", "a b c d"),
    ("a\x00b\x7fc", "a\x00b\x7fc"),
    ("", ""),
    (None, None),
]


def test_clean_text_golden(spark):
    got = one_col(spark, [c for c, _ in TEXT_CASES], clean_text)
    assert got == [want for _, want in TEXT_CASES]


def test_clean_text_idempotent_and_ascii(spark):
    samples = [c for c, _ in TEXT_CASES if c is not None] + ["  a  b  ", " x　y"]
    once = one_col(spark, samples, clean_text)
    twice = one_col(spark, once, clean_text)
    assert once == twice
    assert all(all(ord(ch) < 128 for ch in s) for s in once)


def test_origin_drops_credentials_port_and_case(spark):
    got = one_col(spark, ["HTTPS://u:p@Ex.COM:8080/a", "https://news.example.com/leaders/", "no-host"], origin_of)
    assert got == ["https://ex.com", "https://news.example.com", None]


LINK_CASES = [
    ("/author/ada/", "/author/ada", True),
    ("author/ada", "/author/ada", True),
    ("/author/", "/author", False),
    ("/Author/ada", "/Author/ada", False),
    ("", "/", False),
    ("//cdn.example.com/x", "/cdn.example.com/x", False),
    ("../a?x=1#top", "/../a?x=1#top", False),
    ("https://other.example.org/author/z", "/https://other.example.org/author/z", True),
]


def test_complete_link_golden(spark):
    origin = "https://news.example.com"
    urls = one_col(spark, [h for h, _, _ in LINK_CASES], lambda c: complete_link(origin, c))
    assert urls == [origin + tail for _, tail, _ in LINK_CASES]
    authors = one_col(spark, urls, is_author_link)
    assert authors == [a for _, _, a in LINK_CASES]


def test_profile_labels_golden(spark):
    rows = [
        ("Company: Acme", False), ("Company: Acme: Europe", False), ("Acme", False),
        ("Company:", False), ("Member since: 2012", False), (None, False), (None, True),
    ]
    df = spark.createDataFrame(
        [(t, t, e) for t, e in rows], "company_text string, since_text string, expanded boolean"
    )
    got = [(r.firm_name, r.since) for r in split_profile_labels(df).collect()]
    assert got == [
        ("Acme", "Acme"),
        ("Acme", "Europe"),
        ("", "Acme"),
        ("", ""),
        ("2012", "2012"),
        (None, None),
        ("", None),
    ]


DATE_CASES = [
    ("Thu, Dec. 20", "Thu, Dec. 20", 1220, dt.date(2018, 12, 20)),
    ("mon, dec. 5", "mon, dec. 5", 1205, dt.date(2018, 12, 5)),
    ("Sat, Feb. 29", "Sat, Feb. 29", 229, dt.date(2016, 2, 29)),
    ("Fri, Jan. 16", "Fri, Jan. 16", 116, dt.date(2019, 1, 16)),
    ("Today", "Tue, Jan. 15", None, None),
    ("Tue, May 5", "Tue, Jan. 15", None, None),
    ("Mon, Sept. 3", "Tue, Jan. 15", None, None),
    ("Mon, Feb. 30", "Tue, Jan. 15", None, None),
    ("Mon, Feb. 0", "Tue, Jan. 15", None, None),
    ("Dec. 20, 2018", "Tue, Jan. 15", None, None),
    ("Thu, Dec. 20, 3:05 PM", "Tue, Jan. 15", None, None),
    ("Thu, Dec. 20\n", "Tue, Jan. 15", None, None),
    (None, "Tue, Jan. 15", None, None),
]


def test_date_labels_golden(spark):
    df = spark.createDataFrame(
        [(label, dt.date(2019, 1, 15)) for label, *_ in DATE_CASES], "label string, seen_on date"
    )
    got = df.select(
        label_or_capture_day("label", "seen_on").alias("u"),
        month_day("label").alias("m"),
        published_on("label", "seen_on").alias("p"),
        is_valid_label("label").alias("v"),
    ).collect()
    assert [(r.u, r.m, r.p) for r in got] == [(u, m, p) for _, u, m, p in DATE_CASES]
    assert [r.v for r in got] == [m is not None for _, _, m, _ in DATE_CASES]


def test_published_on_new_year_and_missing_seen_on(spark):
    df = spark.createDataFrame(
        [("Mon, Dec. 31", dt.date(2018, 12, 31)), ("Tue, Jan. 1", dt.date(2018, 12, 31)),
         ("Tue, Jan. 1", None), ("Thu, Feb. 29", dt.date(2100, 6, 1))],
        "label string, seen_on date",
    )
    got = [r[0] for r in df.select(published_on("label", "seen_on", "2019-07-01")).collect()]
    assert got == [dt.date(2018, 12, 31), dt.date(2019, 1, 1), dt.date(2019, 1, 1), dt.date(2096, 2, 29)]


RETENTION_CASES = [
    # as_of, published, month_day moves, calendar moves
    ("2019-07-01", dt.date(2019, 5, 27), True, True),
    ("2019-07-01", dt.date(2019, 6, 1), False, False),
    ("2019-07-01", dt.date(2018, 12, 20), False, True),
    ("2019-01-15", dt.date(2019, 1, 10), True, False),
    ("2019-01-31", dt.date(2018, 12, 20), False, True),
    ("2020-07-01", dt.date(2020, 2, 29), True, True),
    ("2020-03-30", dt.date(2020, 2, 10), True, True),
]


@pytest.mark.parametrize("as_of,published,md,cal", RETENTION_CASES)
def test_retention_golden(spark, as_of, published, md, cal):
    label = published.strftime("%a, %b. %d")
    # The capture day is the publication day, as for a card read on its first day.
    df = spark.createDataFrame([(label, published)], "update_date string, seen_on date")
    row = df.select(stale_month_day(as_of, 30).alias("md"), stale_calendar(as_of, 30).alias("cal")).first()
    assert (row.md, row.cal) == (md, cal)


def test_url_id_is_sha256_hex(spark):
    import hashlib

    urls = ["https://news.example.com/article/1", "ü"]
    got = one_col(spark, urls, url_id)
    assert got == [hashlib.sha256(u.encode()).hexdigest() for u in urls]


@pytest.mark.parametrize("label, seen_on, expected", [
    ("Tue, Jul. 2", None, "2018-07-02"),  # not after the day of the run
    ("Mon, Jul. 1", None, "2019-07-01"),
    ("Tue, Jul. 2", "2019-07-01", "2019-07-02"),  # one day of time-zone slack after a capture
    ("Tue,\tJul. 2", "2019-07-01", "2019-07-02"),
])
def test_publication_date_without_capture_day(spark, label, seen_on, expected):
    row = spark.createDataFrame([(label, seen_on)], "label string, seen string").select(
        published_on("label", F.col("seen").cast("date"), "2019-07-01").cast("string")).first()
    assert row[0] == expected


def test_white_space_of_any_kind(spark):
    spaces = [" ", "\t", "\n", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", "\u2028", "\u3000"]
    assert one_col(spark, [f"Thu,{s}Dec.{s}{s}20" for s in spaces], is_valid_label) == [True] * len(spaces)
    assert one_col(spark, [f"{s}{s}1,204{s}" for s in spaces], follower_count) == [1204] * len(spaces)
    assert one_col(spark, ["1 204", "\n", None, " 12.3K\n"], follower_count) == [None, None, None, 12300]
