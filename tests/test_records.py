"""Record steps: untitled cards, reject split, enrichment and pairing joins, ready pages."""

import datetime as dt

from pyspark.sql import functions as F

from quillspark import schemas
from quillspark.operators.extract import extract_authors, filter_ready_pages
from quillspark.operators.records import drop_untitled_cards, enrich_by_url, join_author_articles, split_rejects
from quillspark.plans.archive import archive

SITE = "https://news.example.com"
T = dt.datetime(2019, 5, 1, 8, 0)


def test_drop_untitled_cards_keeps_empty_titles(spark):
    cards = spark.createDataFrame([(1, True, ""), (2, False, None), (3, True, "x")], "pos int, has_title boolean, title string")
    assert sorted(r.pos for r in drop_untitled_cards(cards).collect()) == [1, 3]


def test_split_rejects(spark):
    df = spark.createDataFrame([("a", None, 1), ("b", "no picture", 2)], "url string, error string, pos int")
    good, rejects = split_rejects(df, "profile", pos="pos")
    assert [r.url for r in good.collect()] == ["a"]
    assert [tuple(r) for r in rejects.collect()] == [("b", "profile", 2, "no picture")]


def test_enrich_keeps_unmatched_and_pairing_drops_unlisted(spark):
    records = spark.createDataFrame([("u1", "A"), ("u2", "B")], "url string, name string")
    extracted = spark.createDataFrame([("u1", "10")], "url string, followers string")
    got = sorted(tuple(r) for r in enrich_by_url(records, extracted).select("url", "followers").collect())
    assert got == [("u1", "10"), ("u2", None)]
    cards = spark.createDataFrame([("u1", "a1"), ("u9", "a9")], "author_url string, url string")
    pairs = join_author_articles(records, cards)
    assert [(r.author_url, r.url, r.name) for r in pairs.collect()] == [("u1", "a1", "A")]


def test_ready_pages_and_author_cards(spark):
    listing = (
        '<div class="portfolio-main"><div class="author-single-follow-wrapper">'
        '<a class="followers-name" href="/author/ada/">Ada</a></div></div>'
    )
    pages = spark.createDataFrame(
        [
            (1, f"{SITE}/leaders/a", listing, T),
            (1, f"{SITE}/leaders/a", listing, T),
            (2, f"{SITE}/leaders/b", '<div class="portfolio-main-old">x</div>', T),
            (3, f"{SITE}/leaders/c", None, T),
        ],
        schemas.CAPTURES,
    )
    ready = filter_ready_pages(pages, "portfolio-main")
    assert sorted(r.page_id for r in ready.collect()) == [1, 1]
    cards = extract_authors(pages)
    assert [tuple(r) for r in cards.collect()] == [(f"{SITE}/leaders/a", 1, "Ada", "/author/ada/")]


def test_archive_function_conserves_rows(spark):
    live = spark.createDataFrame(
        [
            ("i1", f"{SITE}/article/1", "t", "Thu, Dec. 20", "a", "x", dt.date(2018, 12, 20)),
            ("i2", f"{SITE}/article/2", "t", "Mon, Jun. 24", "a", "x", dt.date(2019, 6, 24)),
            ("i3", f"{SITE}/article/3", "t", None, "a", "x", None),
        ],
        schemas.ARTICLES,
    )
    historic = spark.createDataFrame([], schemas.ARTICLES)
    out = archive(live, historic, 30, "2019-07-01")
    assert sorted(r.id for r in out["next_live"].collect()) == ["i2", "i3"]
    assert [r.id for r in out["next_historic"].collect()] == ["i1"]
    assert out["count"].select(F.col("moved")).first()[0] == 1
