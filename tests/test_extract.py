"""Golden pages through the extraction jobs, including broken markup."""

import datetime as dt

from quillspark.operators import extract
from quillspark.operators.html_dom import parse_html
from quillspark.schemas import CAPTURES

LISTING = """
<div class="portfolio-main">
  <div class="author-single-follow-wrapper"><a class="followers-name" href="/author/ada/">Ada</a></div>
  <div class="author-single-follow-wrapper"><a class="followers-name" href="/user/7">Reader</a></div>
  <div class="author-single-follow-wrapper"><span>no link</span></div>
</div>
"""

HEADER = """
<a class="followers"><i>1,204</i></a>
<div class="about-author-image"><img src="/img/ada.png"></div>
"""
COMPACT_BIO = """
<p class="profile-bio-truncate">Writes on  bonds.</p>
<div class="about-member-since">Member since: 2012</div>
<div class="about-company">Company: Acme</div>
"""
EXPANDED_BIO = """
<p class="profile-bio-truncate">Writes on <a href="#">more</a></p>
<div class="contributor-since">Contributor since: 2012</div>
<div class="author-bio">Writes on bonds and rates.</div>
"""
CARDS = """
<div class="latest-articles-content">
  <div class="author-single-article">
    <div class="author-article-title"><a href="/article/1">Rates</a></div>
    <div class="author-article-info"><span>Thu, Dec. 20</span><span>3 comments</span></div>
  </div>
  <div class="author-single-article">promotion</div>
  <div class="author-single-article">
    <div class="author-article-title"><a href="article/2?source=profile"></a></div>
  </div>
</div>
"""
STORY = (
    '<div class="sa-article">no</div>\n'
    '<div class="sa-art wide"><div>Up &amp; down.</div><!-- ad --><script>x="</p>"</script><p>Café talk</div>'
)


def test_listing_cards():
    ready, cards = extract.read_listing(LISTING)
    assert ready
    assert cards == [
        {"pos": 1, "name": "Ada", "href": "/author/ada/"},
        {"pos": 2, "name": "Reader", "href": "/user/7"},
        {"pos": 3, "name": None, "href": None},
    ]


def test_listing_marker_only_in_script_or_comment_is_not_ready():
    page = '<script>var c="portfolio-main";</script><!-- <div class="portfolio-main"> -->'
    assert extract.read_listing(page) == (False, None)
    assert not extract.page_is_ready(page, "portfolio-main")


def test_compact_profile():
    p = extract.read_profile(HEADER + COMPACT_BIO + CARDS)
    assert (p["ready"], p["expanded"], p["error"]) == (True, False, None)
    assert (p["followers"], p["picture"], p["has_cards"]) == ("1,204", "/img/ada.png", True)
    assert (p["bio_text"], p["since_text"], p["company_text"]) == (
        "Writes on  bonds.", "Member since: 2012", "Company: Acme"
    )
    assert [(c["pos"], c["has_title"], c["title"], c["href"], c["date_label"]) for c in p["cards"]] == [
        (1, True, "Rates", "/article/1", "Thu, Dec. 20"),
        (2, False, None, None, None),
        (3, True, "", "article/2?source=profile", None),
    ]


def test_expanded_profile_without_company():
    p = extract.read_profile(HEADER + EXPANDED_BIO + CARDS)
    assert (p["expanded"], p["since_text"], p["bio_text"], p["company_text"], p["error"]) == (
        True, "Contributor since: 2012", "Writes on bonds and rates.", None, None
    )


def test_failures_keep_what_was_read_before():
    no_followers = extract.read_profile(HEADER.replace('class="followers"', 'class="x"') + COMPACT_BIO + CARDS)
    assert no_followers["error"] == "missing followers"
    assert no_followers["followers"] is None and no_followers["picture"] is None
    assert no_followers["has_cards"] is False
    assert len(no_followers["cards"]) == 3

    no_cards = extract.read_profile(HEADER + COMPACT_BIO + '<div class="author-article-title"></div>')
    assert (no_cards["followers"], no_cards["has_cards"], no_cards["error"]) == (
        "1,204", False, "missing card container"
    )
    assert no_cards["bio_text"] is None

    no_company = extract.read_profile(HEADER + COMPACT_BIO.replace("about-company", "x") + CARDS)
    assert (no_company["since_text"], no_company["company_text"], no_company["error"]) == (
        "Member since: 2012", None, "missing company"
    )

    not_ready = extract.read_profile(HEADER + COMPACT_BIO)
    assert (not_ready["ready"], not_ready["followers"], not_ready["cards"]) == (False, None, None)


def test_story_text():
    assert extract.read_story(STORY) == (True, "Up & down.Café talk")
    assert extract.read_story('<div class="sa-article">x</div>') == (False, None)
    assert extract.read_story('<div class="sa-art"><p>runs to the end') == (True, "runs to the end")


def test_lenient_tree_rules():
    root = parse_html('<div class="a"><b>x<p>y</div>z</b><i>cut <div cla')
    assert root.text() == "xyzcut "
    div = root.find("div", "a")
    assert div.text() == "xy"
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    assert parse_html(deep).text() == "deep"


def test_parse_jobs_on_spark(spark):
    when = dt.datetime(2019, 1, 15, 10, 0)
    rows = [
        (1, "https://news.example.com/leaders/x", LISTING, when),
        (2, "https://news.example.com/author/ada", HEADER + COMPACT_BIO + CARDS, when),
        (3, "https://news.example.com/article/1", STORY, when),
        (4, "https://news.example.com/article/2", None, when),
    ]
    pages = spark.createDataFrame(rows, CAPTURES)
    listings = extract.parse_listings(pages.filter("page_id = 1")).first()
    assert listings.ready and [c.href for c in listings.cards] == ["/author/ada/", "/user/7", None]
    profile = extract.parse_profiles(pages.filter("page_id = 2")).first()
    assert (profile.followers, profile.company_text, len(profile.cards)) == ("1,204", "Company: Acme", 3)
    stories = {r.page_id: (r.ready, r.text) for r in extract.parse_stories(pages.filter("page_id >= 3")).collect()}
    assert stories == {3: (True, "Up & down.Café talk"), 4: (False, None)}
