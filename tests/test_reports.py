"""Expected rows of the crawl, profile and capture reports on one made-up crawl."""

import pytest

from made_up_site import SITE, listing, profile, save, story
from quillspark.plans import capture_reports, crawl, extraction, ingest_queries
from quillspark.streaming import capture_streams


@pytest.fixture(scope="module")
def crawled(spark, tmp_path_factory):
    ada = (("One", "/article/1", "Thu, Dec. 20"), ("Two", "/article/2", "Today"))
    carl = (("Two", "article/2", "yesterday"), ("Three", "/article/3", "Dec. 20, 2018"))
    return save(
        spark,
        tmp_path_factory.mktemp("crawl"),
        start=["/leaders/a", "/leaders/b", "/leaders/gone"],
        captures=[
            (1, "/leaders/a", listing(("Ada", "/author/ada/"), ("Reader", "/user/1")), 2),
            (2, "/leaders/b", listing(("Ada L.", "author/ada"), ("Carl", "/author/carl"), ("Dan", "/author/dan")), 2),
            (3, "/author/ada", profile(*ada, followers="1,204"), 3),
            (4, "/author/ada", profile(*ada, followers="12.3K"), 4),
            (4, "/author/ada", profile(*ada, followers="12.3K"), 4),  # delivered twice
            (5, "/author/carl", profile(*carl, followers=None), 4),
            (6, "/article/1", story("first"), 5),
            (7, "/article/1", story("first "), 6),  # white space only
            (9, "/article/1", story("first, corrected"), 8),
            (8, "/article/1", story("first"), 7),
            (10, "/article/2", "<p>maintenance</p>", 5),
            (11, "/author/eve", "<p>maintenance</p>", 5),
            (12, "/article/8", story("nobody links here"), None),
        ],
        historic=[("h", f"{SITE}/article/1", "One", "Thu, Dec. 20", f"{SITE}/author/ada", "first", None)],
    )


def rows(df):
    """Rows as a sorted list of tuples, URLs without the site."""
    def short(value):
        if isinstance(value, list):
            return tuple(short(v) for v in value)
        return value.removeprefix(SITE) if isinstance(value, str) else value

    return sorted((tuple(short(v) for v in row) for row in df.collect()), key=repr)


def test_crawl_reports(spark, crawled):
    assert rows(crawl.crawl_depth(spark, crawled)) == [
        ("/article/1", 2, True), ("/article/2", 2, True), ("/article/3", 2, False),
        ("/author/ada", 1, True), ("/author/carl", 1, True), ("/author/dan", 1, False),
        ("/leaders/a", 0, True), ("/leaders/b", 0, True), ("/leaders/gone", 0, False),
    ]
    assert rows(crawl.crawl_frontier_summary(spark, crawled)) == [(0, 3, 2, 1), (1, 3, 2, 1), (2, 3, 2, 1)]
    assert [r[:2] for r in rows(crawl.unreachable_captures(spark, crawled))] == [("/article/8", 1), ("/author/eve", 1)]


def test_profile_reports(spark, crawled):
    assert rows(extraction.follower_counts(spark, crawled)) == [("/author/ada", "12.3K", 12300)]
    assert rows(extraction.profile_layout_mix(spark, crawled)) == [("compact", 2, 1), ("not_ready", 1, 1)]
    assert rows(extraction.date_label_forms(spark, crawled)) == [
        ("other", 1), ("today", 1), ("valid", 1), ("yesterday", 1)
    ]


def test_listed_author_reports(spark, crawled):
    assert rows(ingest_queries.author_listing_membership(spark, crawled)) == [
        ("/author/ada", ("/leaders/a", "/leaders/b"), 2),
        ("/author/carl", ("/leaders/b",), 1),
        ("/author/dan", ("/leaders/b",), 1),
    ]
    enriched = ingest_queries.listed_authors_enriched(spark, crawled)
    assert rows(enriched.select("url", "name", "has_capture", "followers", "firm_name")) == [
        ("/author/ada", "Ada", True, "12.3K", "Acme"),
        ("/author/carl", "Carl", True, None, None),
        ("/author/dan", "Dan", False, None, None),
    ]
    pairs = ingest_queries.author_article_pairs(spark, crawled)
    assert rows(pairs.select("author_url", "listing_url", "author_pos", "card_pos", "url", "update_date")) == [
        ("/author/ada", "/leaders/a", 1, 1, "/article/1", "Thu, Dec. 20"),
        ("/author/ada", "/leaders/a", 1, 2, "/article/2", "Fri, Jan. 04"),
        ("/author/carl", "/leaders/b", 2, 1, "/article/2", "Fri, Jan. 04"),
        ("/author/carl", "/leaders/b", 2, 2, "/article/3", "Fri, Jan. 04"),
    ]
    assert rows(ingest_queries.co_listed_articles(spark, crawled)) == [
        ("/article/2", ("/author/ada", "/author/carl"), "/author/ada")
    ]


def test_ingest_reports(spark, crawled):
    assert rows(ingest_queries.unseen_article_urls(spark, crawled)) == [("/article/2", False), ("/article/3", False)]
    assert rows(ingest_queries.ingest_rejects(spark, crawled)) == [
        ("/article/2", "story", None, "no story body"),
        ("/author/carl", "profile", None, "missing followers"),
    ]


def test_capture_reports(spark, crawled):
    assert rows(capture_reports.story_text_changes(spark, crawled)) == [("/article/1", 9, 8, 5, 16)]
    days = {str(day)[-2:]: urls for day, urls in rows(capture_reports.approx_distinct_urls_per_day(spark, crawled))}
    assert days == {"02": 2, "03": 1, "04": 2, "05": 3, "06": 1, "07": 1, "08": 1}
    assert rows(capture_reports.approx_story_length_quantiles(spark, crawled)) == [(2, 16.0, 17.0, 17.0)]
    top = capture_reports.approx_top_recaptured_urls(spark, crawled, top=2)
    assert rows(top) == [("/article/1", 4.0), ("/author/ada", 2.0)]


def test_stream_reports(spark, crawled):
    cards = capture_streams.stream_listing_cards(spark, crawled)
    assert rows(cards.select("page_id", "pos", "name", "url")) == [
        (1, 1, "Ada", "/author/ada"), (1, 2, "Reader", "/user/1"),
        (2, 1, "Ada L.", "/author/ada"), (2, 2, "Carl", "/author/carl"), (2, 3, "Dan", "/author/dan"),
    ]
    changes = capture_streams.stream_follower_changes(spark, crawled)
    assert rows(changes.select("url", "page_id", "previous", "current")) == [("/author/ada", 4, "1,204", "12.3K")]
