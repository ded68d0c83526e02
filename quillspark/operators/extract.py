"""Page tables to record tables: the HTML extraction jobs.

Each job is one ``mapInArrow`` pass over a DataFrame of captured pages
(``url, page_id, fetched_at, html``). Inside a task, every page is parsed once
with the lenient tree builder of ``html_dom`` and the fields of its page kind
are read with the selectors of a ``Layout``. Small columns, and
``html_present`` (body not NULL), pass through as Arrow arrays untouched, so
later steps never need the body again; ``html`` never leaves the task. Everything after the
parse (exploding cards, cleaning text, completing links, dates, joins) runs as
native Spark expressions on the output.

The parse is the one step Spark's built-in functions cannot do: its ``xpath``
functions need well-formed XML, which captured pages are not.

Before parsing, a page whose text does not even contain the marker class name
is answered without building a tree, which skips most of the Python work on
404 and maintenance pages.
"""

from __future__ import annotations

import functools
import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import DIRTY_RUN
from ..layout import DEFAULT_LAYOUT, Layout
from .html_dom import RAW_TEXT_ELEMENTS, parse_html

S = T.StringType()
B = T.BooleanType()
I = T.IntegerType()

PAGE_KEY_FIELDS = [
    T.StructField("url", S),
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html_present", B),
]

LISTING_CARD = T.StructType(
    [T.StructField("pos", I), T.StructField("name", S), T.StructField("href", S)]
)
LISTING_PARSED = T.StructType(
    PAGE_KEY_FIELDS
    + [T.StructField("ready", B), T.StructField("cards", T.ArrayType(LISTING_CARD))]
)

ARTICLE_CARD = T.StructType(
    [
        T.StructField("pos", I),
        T.StructField("has_title", B),
        T.StructField("title", S),
        T.StructField("href", S),
        T.StructField("date_label", S),
    ]
)
PROFILE_FIELDS = [
    "followers",
    "picture",
    "has_cards",
    "since_text",
    "bio_text",
    "company_text",
]
PROFILE_PARSED = T.StructType(
    PAGE_KEY_FIELDS
    + [
        T.StructField("ready", B),
        T.StructField("expanded", B),
        T.StructField("followers", S),
        T.StructField("picture", S),
        T.StructField("has_cards", B),
        T.StructField("since_text", S),
        T.StructField("bio_text", S),
        T.StructField("company_text", S),
        T.StructField("error", S),
        T.StructField("cards", T.ArrayType(ARTICLE_CARD)),
    ]
)

STORY_PARSED = T.StructType(
    PAGE_KEY_FIELDS + [T.StructField("ready", B), T.StructField("text", S)]
)

PROFILE_TEXTS = T.StructType(
    PAGE_KEY_FIELDS
    + [T.StructField("ready", B)]
    + [T.StructField(name, S) for name in ("followers", "bio_text", "company_text", "since_text")]
)

READY_PARSED = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("url", S), T.StructField("ready", B)]
)

# What each kind of parse reads, side by side, for pages parsed before it is
# known what they are needed for.
EVERY_KIND = T.StructType(
    PAGE_KEY_FIELDS
    + [
        T.StructField(kind, T.StructType(parsed.fields[len(PAGE_KEY_FIELDS):]))
        for kind, parsed in (("listing", LISTING_PARSED), ("profile", PROFILE_PARSED), ("story", STORY_PARSED))
    ]
)

# Where a page shows what: each element's path with digests of its cleaned text.
PAGE_VALUE = T.StructType([T.StructField("path", S), T.StructField("is_picture", B), T.StructField("digest", S)])
PAGE_VALUES = T.StructType([T.StructField("url", S), T.StructField("shown", T.ArrayType(PAGE_VALUE))])

# Rows parsed per output batch; bounds the memory a task holds at once.
CHUNK_ROWS = 256


# --------------------------------------------------------------------------
# Per-page readers (plain Python, used inside the Arrow batches)
# --------------------------------------------------------------------------


def read_listing(html, layout: Layout = DEFAULT_LAYOUT, tree=parse_html):
    """(ready, cards) of a listing page; cards are (pos, name, href).

    ``tree`` builds the page's tree; readers that share a page can share it.
    """
    if not html or layout.listing_ready[1] not in html:
        return False, None
    root = tree(html)
    if root.find(*layout.listing_ready) is None:
        return False, None
    container = root.find(*layout.listing_container)
    if container is None:
        return True, []
    cards = []
    for pos, card in enumerate(container.find_all(*layout.listing_card), start=1):
        link = card.find(*layout.listing_link)
        if link is None:
            cards.append({"pos": pos, "name": None, "href": None})
        else:
            cards.append({"pos": pos, "name": link.text(), "href": link.get("href")})
    return True, cards


def _article_cards(root, layout: Layout):
    container = root.find(*layout.cards_container)
    if container is None:
        return None
    cards = []
    for pos, card in enumerate(container.find_all(*layout.card), start=1):
        title_box = card.find(*layout.card_title)
        title = href = None
        if title_box is not None:
            link = title_box.find(*layout.card_title_link)
            if link is not None:
                title = link.text()
                href = link.get("href")
        date_node = card.find_path(layout.card_info, layout.card_date)
        cards.append(
            {
                "pos": pos,
                "has_title": title_box is not None,
                "title": title,
                "href": href,
                "date_label": None if date_node is None else date_node.text(),
            }
        )
    return cards


def read_profile(html, layout: Layout = DEFAULT_LAYOUT, tree=parse_html):
    """Header fields and article cards of one profile page.

    Fields are read in page order: followers, picture, card container, then
    the layout's biography fields. The first missing required item sets
    ``error`` and leaves it and every later field NULL, keeping what was read
    before it. Cards are read whenever the page is ready.
    """
    out = {k: None for k in PROFILE_FIELDS}
    out.update(ready=False, expanded=False, error=None, cards=None)
    if not html:
        out["error"] = "no html"
        return out
    if layout.profile_ready[1] not in html and layout.short_bio[1] not in html:
        out["error"] = "not ready"
        return out
    root = tree(html)
    short_bio = root.find(*layout.short_bio)
    out["expanded"] = short_bio is not None and short_bio.find("a", None) is not None
    if root.find(*layout.profile_ready) is None:
        out["error"] = "not ready"
        return out
    out["ready"] = True
    out["has_cards"] = False
    out["cards"] = _article_cards(root, layout)

    followers = root.find_path(*layout.followers)
    if followers is None:
        out["error"] = "missing followers"
        return out
    out["followers"] = followers.text()
    img = root.find_path(*layout.picture)
    if img is None or img.get(layout.picture_attr) is None:
        out["error"] = "missing picture"
        return out
    out["picture"] = img.get(layout.picture_attr)
    out["has_cards"] = out["cards"] is not None
    if not out["has_cards"]:
        out["error"] = "missing card container"
        return out

    if out["expanded"]:
        since = root.find(*layout.expanded_since)
        if since is None:
            out["error"] = "missing since"
            return out
        out["since_text"] = since.text()
        bio = root.find(*layout.expanded_bio)
        if bio is None:
            out["error"] = "missing biography"
            return out
        out["bio_text"] = bio.text()
        company = root.find(*layout.expanded_company)
        out["company_text"] = None if company is None else company.text()
    else:
        if short_bio is None:
            out["error"] = "missing biography"
            return out
        out["bio_text"] = short_bio.text()
        since = root.find(*layout.compact_since)
        if since is None:
            out["error"] = "missing since"
            return out
        out["since_text"] = since.text()
        company = root.find(*layout.compact_company)
        if company is None:
            out["error"] = "missing company"
            return out
        out["company_text"] = company.text()
    return out


def read_profile_texts(html, layout: Layout = DEFAULT_LAYOUT) -> dict:
    """Header texts of a profile page; a missing element leaves out only its own."""
    if not html or layout.profile_ready[1] not in html:
        return {"ready": False}
    root = parse_html(html)
    if root.find(*layout.profile_ready) is None:
        return {"ready": False}
    bio = root.find(*layout.short_bio)
    expanded = bio is not None and bio.find("a", None) is not None
    found = {
        "followers": root.find_path(*layout.followers),
        "bio_text": root.find(*layout.expanded_bio) if expanded else bio,
        "company_text": root.find(*(layout.expanded_company if expanded else layout.compact_company)),
        "since_text": root.find(*(layout.expanded_since if expanded else layout.compact_since)),
    }
    return {"ready": True} | {name: node.text() for name, node in found.items() if node is not None}


def read_story(html, layout: Layout = DEFAULT_LAYOUT, tree=parse_html):
    """(ready, text) of a story page: all text of the first body container."""
    if not html or layout.story_body[1] not in html:
        return False, None
    root = tree(html)
    body = root.find(*layout.story_body)
    if body is None:
        return False, None
    return True, body.text()


def read_every_kind(html, layout: Layout = DEFAULT_LAYOUT) -> dict:
    """What the listing, profile and story readers find, from one tree."""
    tree = functools.cache(parse_html)
    return {
        "listing": dict(zip(("ready", "cards"), read_listing(html, layout, tree))),
        "profile": read_profile(html, layout, tree),
        "story": dict(zip(("ready", "text"), read_story(html, layout, tree))),
    }


def elements_with_text(root):
    """``(element, path, text)`` of every element below ``root``.

    A path names the tag and its classes; an element without classes is found
    by its parent's path. All texts are cut from one string, so deep pages cost no
    more to read than flat ones.
    """
    found, parts, size = [], [], 0
    stack = [(child, "") for child in reversed(root.children)]
    while stack:
        node, above = stack.pop()
        if isinstance(node, int):  # the end of the element found at this place
            found[node][3] = size
        elif isinstance(node, str):
            parts.append(node)
            size += len(node)
        else:
            path = ".".join([node.tag, *sorted(node.classes)]) if node.classes else f"{above} {node.tag}".lstrip()
            found.append([node, path, size, size])
            if node.tag not in RAW_TEXT_ELEMENTS:
                stack.append((len(found) - 1, path))
                stack.extend((child, path) for child in reversed(node.children))
    text = "".join(parts)
    return [(node, path, text[start:end]) for node, path, start, end in found]


def value_digest(text: str) -> str:
    """Digest of a cleaned text, equal to that of ``functions.text.value_digest``."""
    return hashlib.md5(re.sub(DIRTY_RUN, " ", text).strip(" ").encode("utf-8", "replace")).hexdigest()


def read_page_values(html, layout: Layout = DEFAULT_LAYOUT) -> list[dict]:
    """What each path of a page shows: texts, parts after a last colon, and pictures.

    Every path occurs at least once, if only without a digest.
    """
    shown = set()
    for node, path, text in elements_with_text(parse_html(html or "")):
        shown.add((path, False, None))
        shown |= {(path, False, value_digest(part)) for part in {text, text.rsplit(":", 1)[-1]} if part}
        if node.get(layout.picture_attr):
            shown.add((path, True, value_digest(node.get(layout.picture_attr))))
    return [dict(zip(("path", "is_picture", "digest"), value)) for value in shown]


def page_is_ready(html, marker_class) -> bool:
    """True when an element (of any tag) carries the marker class token."""
    if not html or not marker_class or marker_class not in html:
        return False
    return parse_html(html).find(None, marker_class) is not None


# --------------------------------------------------------------------------
# Arrow batch drivers
# --------------------------------------------------------------------------


def _keep(chunk, arrow, name):
    """Pass a column of the input batch through with the declared Arrow type."""
    return chunk.column(name).cast(arrow.field(name).type)


def _chunks(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            yield batch.slice(start, CHUNK_ROWS)


def ship_helpers() -> None:
    """Pickle this package's helpers by value into each task.

    The parse functions then travel with the task itself, so executors need
    no installed copy of the package (``--py-files`` works as well).
    """
    import sys

    from pyspark import cloudpickle

    root = sys.modules[__name__.split(".")[0]]
    cloudpickle.register_pickle_by_value(root)


def _arrow_schema(struct):
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(struct)


def _pages(df: DataFrame) -> DataFrame:
    """The columns a parse needs. Pages are parsed where they are read, so their
    bodies are never shuffled; smaller scan tasks spread the work further."""
    ship_helpers()
    return df.select(
        "url", "page_id", "fetched_at", F.col("html").isNotNull().alias("html_present"), "html"
    )


def parse_listings(pages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per listing page: ``ready`` and its ``cards`` array."""
    arrow = _arrow_schema(LISTING_PARSED)
    card_type = arrow.field("cards").type

    def run(batches):
        for chunk in _chunks(batches):
            parsed = [read_listing(h, layout) for h in chunk.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    _keep(chunk, arrow, "url"),
                    _keep(chunk, arrow, "page_id"),
                    _keep(chunk, arrow, "fetched_at"),
                    _keep(chunk, arrow, "html_present"),
                    pa.array([p[0] for p in parsed], pa.bool_()),
                    pa.array([p[1] for p in parsed], card_type),
                ],
                schema=arrow,
            )

    return _pages(pages).mapInArrow(run, LISTING_PARSED)


def parse_profiles(pages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per profile page: header fields, ``error`` and ``cards``."""
    arrow = _arrow_schema(PROFILE_PARSED)
    names = [f.name for f in PROFILE_PARSED.fields[len(PAGE_KEY_FIELDS):]]

    def run(batches):
        for chunk in _chunks(batches):
            parsed = [read_profile(h, layout) for h in chunk.column("html").to_pylist()]
            cols = [
                _keep(chunk, arrow, "url"),
                _keep(chunk, arrow, "page_id"),
                _keep(chunk, arrow, "fetched_at"),
                _keep(chunk, arrow, "html_present"),
            ]
            for name in names:
                cols.append(pa.array([p[name] for p in parsed], arrow.field(name).type))
            yield pa.RecordBatch.from_arrays(cols, schema=arrow)

    return _pages(pages).mapInArrow(run, PROFILE_PARSED)


def parse_profile_texts(pages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per profile page: its header texts, each read by itself."""
    arrow = _arrow_schema(PROFILE_TEXTS)
    keys = [f.name for f in PAGE_KEY_FIELDS]
    names = arrow.names[len(keys):]

    def run(batches):
        for chunk in _chunks(batches):
            parsed = [read_profile_texts(h, layout) for h in chunk.column("html").to_pylist()]
            cols = [_keep(chunk, arrow, key) for key in keys]
            cols += [pa.array([p.get(name) for p in parsed], arrow.field(name).type) for name in names]
            yield pa.RecordBatch.from_arrays(cols, schema=arrow)

    return _pages(pages).mapInArrow(run, PROFILE_TEXTS)


def parse_stories(pages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per story page: ``ready`` and the raw body ``text``."""
    arrow = _arrow_schema(STORY_PARSED)

    def run(batches):
        for chunk in _chunks(batches):
            parsed = [read_story(h, layout) for h in chunk.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    _keep(chunk, arrow, "url"),
                    _keep(chunk, arrow, "page_id"),
                    _keep(chunk, arrow, "fetched_at"),
                    _keep(chunk, arrow, "html_present"),
                    pa.array([p[0] for p in parsed], pa.bool_()),
                    pa.array([p[1] for p in parsed], arrow.field("text").type),
                ],
                schema=arrow,
            )

    return _pages(pages).mapInArrow(run, STORY_PARSED)


def parse_every_kind(pages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per page with the results of all three parses in ``listing``,
    ``profile`` and ``story``, whatever the page's URL looks like."""
    arrow = _arrow_schema(EVERY_KIND)
    keys = [f.name for f in PAGE_KEY_FIELDS]
    kinds = arrow.names[len(keys):]

    def run(batches):
        for chunk in _chunks(batches):
            parsed = [read_every_kind(h, layout) for h in chunk.column("html").to_pylist()]
            cols = [_keep(chunk, arrow, key) for key in keys]
            cols += [pa.array([p[kind] for p in parsed], arrow.field(kind).type) for kind in kinds]
            yield pa.RecordBatch.from_arrays(cols, schema=arrow)

    return _pages(pages).mapInArrow(run, EVERY_KIND)


def parse_page_values(pages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per page: its ``url`` and what its elements show, see ``read_page_values``."""
    arrow = _arrow_schema(PAGE_VALUES)

    def run(batches):
        for chunk in _chunks(batches):
            shown = [read_page_values(h, layout) for h in chunk.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([_keep(chunk, arrow, "url"), pa.array(shown, arrow.field("shown").type)], schema=arrow)

    return _pages(pages).mapInArrow(run, PAGE_VALUES)


def parse_headings(pages: DataFrame) -> DataFrame:
    """``(page_id, heading)``: the text of each page's first ``h1``, NULL without one."""
    ship_helpers()

    def run(batches):
        for chunk in _chunks(batches):
            found = [parse_html(h).find("h1") if h and "<h1" in h.lower() else None for h in chunk.column("html").to_pylist()]
            yield pa.record_batch([chunk.column("page_id"), pa.array([None if h is None else h.text() for h in found], pa.string())], names=["page_id", "heading"])

    return pages.select("page_id", "html").mapInArrow(run, "page_id long, heading string")


PARSERS = {"listing": parse_listings, "profile": parse_profiles, "story": parse_stories}


def extract_authors(pages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Listing pages to author cards: ``(listing_url, pos, name, href)``.

    One row per card of every ready listing page, ``pos`` counting from 1 in
    document order; repeated deliveries of a page give its cards once.
    """
    parsed = parse_listings(pages, layout).distinct().filter("ready")
    return parsed.select(F.col("url").alias("listing_url"), F.explode("cards").alias("c")).select(
        "listing_url", "c.pos", "c.name", "c.href"
    )


def filter_ready_pages(pages: DataFrame, marker_class: str) -> DataFrame:
    """Pages holding an element of class ``marker_class`` (a whole class token).

    A native substring test drops most other pages before the exact token
    test runs in Python, so only candidates are looked at closely.
    """
    candidates = pages.filter(F.col("html").contains(marker_class))
    marked = mark_ready(candidates.withColumn("_marker", F.lit(marker_class)), "_marker")
    ready = marked.filter("ready").select("page_id", "url").distinct()
    return candidates.join(ready, ["page_id", "url"], "left_semi")


def mark_ready(pages: DataFrame, marker_column: str = "marker") -> DataFrame:
    """``(page_id, url, ready)``: whether each page holds its marker class.

    ``marker_column`` names a string column with the class to look for (NULL
    means the page kind has no marker and is never ready).
    """
    ship_helpers()
    arrow = _arrow_schema(READY_PARSED)

    def run(batches):
        for chunk in _chunks(batches):
            html = chunk.column("html").to_pylist()
            markers = chunk.column(marker_column).to_pylist()
            ready = [page_is_ready(h, m) for h, m in zip(html, markers)]
            yield pa.RecordBatch.from_arrays(
                [_keep(chunk, arrow, "page_id"), _keep(chunk, arrow, "url"), pa.array(ready, pa.bool_())],
                schema=arrow,
            )

    return pages.select("page_id", "url", "html", marker_column).mapInArrow(run, READY_PARSED)
