"""The ingest plan and job on a tiny made-up site."""

import datetime as dt
import hashlib
import tempfile

import pytest

from quillspark import schemas
from quillspark.plans.ingest import IngestPlan, ingest
from quillspark.plans.ingest_queries import IngestStores, concurrent_ingest_runs, run_ingest
from quillspark.sources.tables import load

SITE = "https://news.example.com"
T1 = dt.datetime(2019, 1, 15, 10, 0)
T0 = dt.datetime(2019, 1, 1, 10, 0)


def listing(*cards):
    body = "".join(
        f'<div class="author-single-follow-wrapper"><a class="followers-name" href="{h}">{n}</a></div>'
        for n, h in cards
    )
    return f'<div class="portfolio-main">{body}</div>'


def profile(cards, expanded=False):
    bio = (
        '<p class="profile-bio-truncate">Bio <a href="#">more</a></p>'
        '<div class="contributor-since">Contributor since: 2012</div><div class="author-bio">Long bio</div>'
        if expanded
        else '<p class="profile-bio-truncate">Short bio</p><div class="about-member-since">Member since: 2010</div>'
        '<div class="about-company">Company: Acme</div>'
    )
    items = "".join(
        f'<div class="author-single-article"><div class="author-article-title"><a href="{h}">{t}</a></div>'
        f'<div class="author-article-info"><span>{d}</span></div></div>'
        for t, h, d in cards
    )
    return (
        '<a class="followers"><i>10</i></a><div class="about-author-image"><img src="/i.png"></div>'
        + bio
        + f'<div class="latest-articles-content">{items}</div>'
    )


def story(text):
    return f'<div class="sa-art">{text}</div>'


@pytest.fixture()
def site(spark):
    # Made-up crawl: two listings, three profiles, stories, a stale maintenance
    # page and a repeated delivery.
    start = spark.createDataFrame(
        [(0, "url,frequency"), (1, f'"{SITE}/leaders/a",weekly'), (2, ""), (3, f"{SITE}/leaders/b"),
         (4, f"{SITE}/leaders/missing")],
        schemas.START_PAGES,
    )
    caps = [
        (1, f"{SITE}/leaders/a", listing(("Ada", "/author/ada/"), ("Reader", "/user/1"), ("Carl", "author/carl")), T1),
        (2, f"{SITE}/leaders/b", listing(("Carl again", "/author/carl"), ("Dan", "/author/dan/")), T1),
        (3, f"{SITE}/leaders/b", "<html>maintenance</html>", T0),
        (4, f"{SITE}/author/ada", profile([("One", "/article/1", "Thu, Dec. 20"), ("Two", "/article/2", "Today")]), T1),
        (5, f"{SITE}/author/carl", profile([("Two again", "/article/2", "Mon, Jan. 14"), ("Three", "/article/3", "x")], True), T1),
        (6, f"{SITE}/article/1", story("first"), T1),
        (7, f"{SITE}/article/2", story("Café  two"), T1),
        (7, f"{SITE}/article/2", story("Café  two"), T1),
    ]
    captures = spark.createDataFrame(caps, schemas.CAPTURES)
    authors = spark.createDataFrame(
        [(f"{SITE}/author/carl", "Carl", "5", "/c.png", "u-1", "2010", "bio", "")], schemas.AUTHORS
    )
    articles = spark.createDataFrame(
        [("a-9", f"{SITE}/article/9", "Nine", "Tue, Jan. 1", f"{SITE}/author/carl", "nine", dt.date(2019, 1, 1))],
        schemas.ARTICLES,
    )
    historic = spark.createDataFrame(
        [("a-1", f"{SITE}/article/1", "One", "Thu, Dec. 20", f"{SITE}/author/ada", "first", dt.date(2018, 12, 20))],
        schemas.ARTICLES,
    )
    return start, captures, authors, articles, historic


def sha(u):
    return hashlib.sha256(u.encode()).hexdigest()


def test_ingest_plan(site):
    start, captures, authors, articles, historic = site
    plan = IngestPlan(start, captures, authors, articles, historic)

    assert sorted((r.url, r.listing_url, r.pos) for r in plan.listed.collect()) == [
        (f"{SITE}/author/ada", f"{SITE}/leaders/a", 1),
        (f"{SITE}/author/carl", f"{SITE}/leaders/a", 3),
        (f"{SITE}/author/dan", f"{SITE}/leaders/b", 2),
    ]
    new_authors = plan.new_authors.collect()
    assert [(r.url, r.name, r.user_id, r.since, r.firm_name, r.description) for r in new_authors] == [
        (f"{SITE}/author/ada", "Ada", sha(f"{SITE}/author/ada"), "2010", "Acme", "Short bio")
    ]
    first = {r.url: (r.author_url, r.n_cards) for r in plan.first_cards.collect()}
    # Carl is listed twice, so his cards count twice; Ada's card wins article 2.
    assert first[f"{SITE}/article/2"] == (f"{SITE}/author/ada", 3)
    new_articles = plan.new_articles.collect()
    assert [(r.url, r.author_url, r.text, r.update_date, r.id) for r in new_articles] == [
        (f"{SITE}/article/2", f"{SITE}/author/ada", "Caf two", "Tue, Jan. 15", sha(f"{SITE}/article/2"))
    ]
    pending = sorted((r.kind, r.url) for r in plan.pending.collect())
    assert pending == [
        ("listing", f"{SITE}/leaders/missing"),
        ("listing", "url"),
        ("profile", f"{SITE}/author/dan"),
        ("story", f"{SITE}/article/3"),
    ]
    counts = plan.run_counts().first().asDict()
    assert counts == {
        "listing_cards": 5, "author_links": 4, "new_authors": 1, "pending_profiles": 1,
        "article_cards": 4, "titled_cards": 4, "distinct_article_urls": 3,
        "pending_stories": 1, "new_articles": 1,
    }


def test_ingest_job_rerun_adds_nothing(spark, site, tmp_path_factory):
    start, captures, authors, articles, historic = site
    seeds = str(tmp_path_factory.mktemp("seeds"))
    for name, df in (("authors", authors), ("articles", articles), ("historic_articles", historic)):
        df.write.parquet(f"{seeds}/{name}.parquet")
    root = tempfile.mkdtemp(prefix="ingest-store-", dir=str(tmp_path_factory.getbasetemp()))
    stores = IngestStores(spark, root, seeds=seeds)
    first = run_ingest(spark, start, captures, stores).counts().first()
    assert (first.new_authors, first.new_articles) == (1, 1)
    second = run_ingest(spark, start, captures, IngestStores(spark, root, seeds=seeds)).counts().first()
    assert (second.new_authors, second.new_articles) == (0, 0)
    stored = IngestStores(spark, root, seeds=seeds)
    assert stored.articles.read().count() == 2
    assert stored.authors.read().count() == 2
    assert {r.kind for r in stored.pending.read().collect()} == {"listing", "profile", "story"}


def test_ingest_function_matches_plan(site):
    start, captures, authors, articles, historic = site
    out = ingest(start, captures, authors, articles, historic)
    assert sorted(out) == ["new_articles", "new_authors", "pending", "rejects"]
    assert [r.url for r in out["new_authors"].collect()] == [f"{SITE}/author/ada"]
    assert [r.url for r in out["new_articles"].collect()] == [f"{SITE}/article/2"]


def test_no_url_is_both_pending_and_rejected(spark, site):
    start, captures, authors, articles, historic = site
    # The story of article 3 and Dan's profile were fetched, but no body was saved.
    without_body = spark.createDataFrame(
        [(20, f"{SITE}/article/3", None, T1), (21, f"{SITE}/author/dan", None, T1)], schemas.CAPTURES)
    plan = IngestPlan(start, captures.unionByName(without_body), authors, articles, historic)
    assert {(r.kind, r.url) for r in plan.pending.collect()} >= {("story", f"{SITE}/article/3"), ("profile", f"{SITE}/author/dan")}
    assert plan.rejects.join(plan.pending, "url").count() == 0


def test_a_refresh_also_reports_stored_authors(spark, site):
    start, captures, authors, _, _ = site
    lost = captures.filter(f"url != '{SITE}/author/carl'")
    pending = {refresh: {r.url for r in IngestPlan(start, lost, authors, refresh=refresh).pending_authors.collect()} for refresh in (False, True)}
    assert pending[True] - pending[False] == {f"{SITE}/author/carl"}
    broken = lost.unionByName(spark.createDataFrame([(30, f"{SITE}/author/carl", "<p>maintenance</p>", T1)], schemas.CAPTURES))
    rejects = {refresh: {r.url for r in IngestPlan(start, broken, authors, refresh=refresh).rejected_authors.collect()} for refresh in (False, True)}
    assert rejects[True] - rejects[False] == {f"{SITE}/author/carl"}


def test_two_runs_at_once_lose_and_repeat_nothing(spark, sf0001, tmp_path):
    root = str(tmp_path / "stores")
    before = IngestStores(spark, root, seeds=sf0001).articles.read()
    old = {r.id for r in before.collect()}
    added = concurrent_ingest_runs(spark, sf0001, store_root=root).collect()
    urls = [r.url for r in added]
    captures, start = (load(spark, sf0001, name) for name in ("captures", "start_pages"))
    found = set()
    for half in range(2):
        seeds = IngestStores(spark, str(tmp_path / "unused"), seeds=sf0001)
        plan = IngestPlan(start.filter(f"line_id % 2 = {half}"), captures, articles=before, historic=seeds.historic.read())
        found |= {tuple(r) for r in plan.new_articles.collect()}
    assert sorted(urls) == sorted({row[1] for row in found}) and urls
    assert {tuple(r) for r in added} <= found
    stores = IngestStores(spark, root, seeds=sf0001)
    assert {r.id for r in stores.articles.read().collect()} >= old
    authors = [r.url for r in stores.authors.added().collect()]
    assert authors and len(authors) == len(set(authors))
    third = run_ingest(spark, start, captures, stores).counts().first()
    assert (third.new_authors, third.new_articles) == (0, 0)
