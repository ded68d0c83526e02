"""Small pages of a made-up news site, for tests that need captures of their own."""

import datetime as dt

from quillspark import schemas

SITE = "https://news.example.com"


def listing(*cards):
    """A listing page with author cards ``(name, href)``."""
    body = "".join(
        f'<div class="author-single-follow-wrapper"><a class="followers-name" href="{href}">{name}</a></div>'
        for name, href in cards
    )
    return f'<div class="portfolio-main">{body}</div>'


def profile(*cards, followers="10", firm="Company: Acme"):
    """A profile page in the compact layout with article cards ``(title, href, date label)``."""
    items = "".join(
        f'<div class="author-single-article"><div class="author-article-title"><a href="{href}">{title}</a></div>'
        f'<div class="author-article-info"><span>{label}</span></div></div>'
        for title, href, label in cards
    )
    count = "" if followers is None else f'<a class="followers"><i>{followers}</i></a>'
    return (
        f'{count}<div class="about-author-image"><img src="/i.png"></div><p class="profile-bio-truncate">Bio</p>'
        f'<div class="about-member-since">Member since: 2010</div><div class="about-company">{firm}</div>'
        f'<div class="latest-articles-content">{items}</div>'
    )


def story(text):
    return f'<div class="sa-art">{text}</div>'


def save(spark, folder, captures, start=(), authors=(), articles=(), historic=()):
    """Write a table folder from ``captures`` rows ``(page_id, path, html, day of January 2019 or None)``."""
    rows = [
        (page_id, SITE + path, html, None if day is None else dt.datetime(2019, 1, day, 12))
        for page_id, path, html, day in captures
    ]
    lines = list(enumerate(SITE + path for path in start))
    tables = {
        "captures": (rows, schemas.CAPTURES),
        "start_pages": (lines, schemas.START_PAGES),
        "authors": (list(authors), schemas.AUTHORS),
        "articles": (list(articles), schemas.ARTICLES),
        "historic_articles": (list(historic), schemas.ARTICLES),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
