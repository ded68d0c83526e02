"""Link completion and page kinds, as native expressions.

Links on listing and profile pages are completed the way the stores expect
them, which is deliberately *not* RFC 3986 resolution, because the completed
link is the deduplication key: the result is ``scheme://host/`` of the base
(both lower-cased, credentials and port dropped) followed by the href with all
leading and trailing ``/`` removed. Query strings, fragments and ``..`` are
kept and an absolute href is appended like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SITE_ORIGIN = "https://news.example.com"

# Scheme and host of an absolute URL; credentials and port are skipped.
ORIGIN_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#:]+)"

# Substring that marks a completed link as an author profile (case-sensitive).
AUTHOR_NEEDLE = "/author/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def origin_of(url) -> Column:
    """Lower-cased ``scheme://host`` of ``url``; NULL when it has no host."""
    u = _col(url)
    scheme = F.regexp_extract(u, ORIGIN_PATTERN, 1)
    host = F.regexp_extract(u, ORIGIN_PATTERN, 2)
    return F.when(host != "", F.concat(F.lower(scheme), F.lit("://"), F.lower(host)))


def complete_link(origin, href) -> Column:
    """``origin + '/' + href`` with the href's outer slashes removed.

    ``origin`` is a literal origin string or a Column such as ``origin_of(...)``.
    """
    o = F.lit(origin) if isinstance(origin, str) else origin
    return F.concat(o, F.lit("/"), F.btrim(_col(href), F.lit("/")))


def resolve_links(df: DataFrame, base, href, out: str = "url") -> DataFrame:
    """Add ``out``: ``href`` completed against the origin of column ``base``."""
    return df.withColumn(out, complete_link(origin_of(base), href))


def is_author_link(url) -> Column:
    return _col(url).contains(AUTHOR_NEEDLE)


def filter_author_links(df: DataFrame, column: str = "url") -> DataFrame:
    """Keep rows whose completed link contains ``/author/``."""
    return df.filter(is_author_link(column))


def page_kind(url) -> Column:
    """Page kind from the URL path: listing, profile, story or other."""
    u = _col(url)
    return (
        F.when(u.contains("/leaders/"), F.lit("listing"))
        .when(u.contains("/author/"), F.lit("profile"))
        .when(u.contains("/article/"), F.lit("story"))
        .otherwise(F.lit("other"))
    )
