"""The streaming ingest on made-up captures: one parse a page, late links, restarts, captures by kind."""

import pytest

from compare import spark_rows
from table_folders import data_dir
from made_up_site import SITE, listing, profile, save, story
from quillspark.operators import extract
from quillspark.plans import capture_layout, ingest_queries
from quillspark.plans.ingest import IngestPlan
from quillspark.sources.tables import load
from quillspark.streaming import ingest_stream, keyed_ingest


@pytest.fixture(scope="module")
def arriving(spark, tmp_path_factory):
    # Dealt into four arrivals by page_id: 4, 8 | 1, 5 | 2 | 3, 7.
    return save(
        spark,
        tmp_path_factory.mktemp("arriving"),
        start=["/leaders/a"],
        captures=[
            (4, "/article/1", story("before its link"), 1),
            (8, "/author/ada", profile(("One", "/article/1", "Thu, Dec. 20"), ("Two", "/article/2", "Today")), 2),
            (8, "/author/ada", profile(("One", "/article/1", "Thu, Dec. 20"), ("Two", "/article/2", "Today")), 2),
            (1, "/leaders/a", listing(("Ada", "/author/ada")), 3),
            (5, "/article/9", story("never linked"), 3),
            (2, "/article/1", story("a later version"), 4),
            (3, "/article/2", story("after its link"), 5),
            (7, "/author/ada", profile(("One again", "/article/1", "Today")), 6),
        ],
    )


def test_articles_are_stored_once_when_link_and_story_are_there(spark, arriving):
    got = keyed_ingest.parse_once_per_stream(spark, arriving).select("url", "title", "text", "arrival", "story_page_id")
    assert spark_rows(got) == {
        (f"{SITE}/article/1", "One", "before its link", 2, 4): 1,
    }


def test_restarted_stream_stores_the_same(spark, arriving):
    assert spark_rows(keyed_ingest.stream_restart_equivalence(spark, arriving, arrivals=2)) == {
        ("authors", 1, 1, True): 1,
        ("articles", 1, 1, True): 1,
    }


def test_a_repeated_batch_that_was_stored_computes_nothing(spark, arriving, tmp_path, monkeypatch):
    job = keyed_ingest.KeyedIngest(
        spark, f"{arriving}/captures.parquet", str(tmp_path), load(spark, arriving, "start_pages"), seeds=arriving)
    assert not job.run(stop_after_batches=1)
    monkeypatch.setattr(job, "changes", None)
    assert job.run() and job.stored_articles().count() == 1


def test_links_taken_back_and_stored_urls(spark, tmp_path):
    # Arrivals: 3 | 1, 4 | 2, 5, 8, 11. Bo is no longer listed, and Ada's card moved, when the stories come.
    tables = save(
        spark, tmp_path, start=["/leaders/a"],
        captures=[(3, "/leaders/a", listing(("Bo", "/author/bo"), ("Ada", "/author/ada")), 1),
                  (1, "/author/bo", profile(("Bo's", "/article/1", "Today"), ("Both", "/article/2", "Today")), 2),
                  (4, "/author/ada", profile(("Known", "/article/3", "Today"), ("Both too", "/article/2", "Today")), 2),
                  (11, "/leaders/a", listing(("Ada L.", "/author/ada")), 3),
                  (2, "/article/1", story("one"), 4), (5, "/article/2", story("two"), 4), (8, "/article/3", story("three"), 4)],
        historic=[("h", f"{SITE}/article/3", "Known", None, None, "three", None)],
    )
    got = keyed_ingest.parse_once_per_stream(spark, tables, arrivals=3).select("url", "title", "author_url", "text", "arrival")
    assert spark_rows(got) == {(f"{SITE}/article/2", "Both too", f"{SITE}/author/ada", "two", 3): 1}


def test_known_facts_are_kept_without_python_and_only_asked_urls_are_answered(spark, tmp_path):
    tables = save(spark, tmp_path / "tables", [(1, "/x", "", 1)])
    job = keyed_ingest.KeyedIngest(spark, "", str(tmp_path / "job"), load(spark, tables, "start_pages"))
    rows = lambda data: spark.createDataFrame([(*row, None, None) for row in data], keyed_ingest.FACT)
    page = lambda *time_and_id: (*time_and_id, "file", True, True, None, None)
    job._ask(rows([("a", page(5, 1), None), ("a", page(None, 9), "ada"), ("b", page(5, 2), None)]))
    job._ask(rows([("a", page(4, 7), "bo"), ("a", None, "ada")]))
    answer = job._ask(rows([("a", None, None), ("new", None, None)]))
    assert {r.url: (r.page and r.page.page_id, set(r.shown_by)) for r in answer.collect()} == {
        "a": (1, {"ada", "bo"}), "new": (None, set())}
    plans = [str(row) for row in job.known()._jdf.queryExecution().logical().toString().splitlines()]
    assert any("Aggregate" in row for row in plans) and not any("Python" in row or "PySpark" in row for row in plans)


def test_replaced_captures_are_not_parsed(spark, tmp_path):
    tables = save(spark, tmp_path, [(n, "/leaders/a", str(n), None if n == 9 else n % 3 + 1) for n in range(10)] + [(None, "/x", None, None)])
    left = keyed_ingest.without_replaced(load(spark, tables, "captures")).select("page_id", "html")
    assert spark_rows(left) == {(8, "8"): 1, (None, None): 1}


def test_streamed_in_one_arrival_equals_the_batch_ingest(spark):
    odd = data_dir("odd")
    streamed = keyed_ingest.parse_once_per_stream(spark, odd, arrivals=1).drop("arrival", "story_page_id")
    assert spark_rows(streamed) == spark_rows(ingest_queries.ingest_new_articles(spark, odd))
    assert spark_rows(ingest_stream.stream_pending_urls(spark, odd)) == spark_rows(
        ingest_queries.ingest_pending_urls(spark, odd)
    )


def test_every_kind_is_read_from_one_tree(monkeypatch):
    built = []
    parse = extract.parse_html
    monkeypatch.setattr(extract, "parse_html", lambda html: built.append(1) or parse(html))
    page = listing(("Ada", "/author/ada")) + profile(("One", "/article/1", "Today")) + story("text")
    found = extract.read_every_kind(page)
    assert (len(built), found["story"]["text"], found["profile"]["followers"]) == (1, "text", "10")
    assert found["listing"]["cards"] == [{"pos": 1, "name": "Ada", "href": "/author/ada"}]


def test_refresh_keeps_what_a_profile_does_not_show(spark, tmp_path):
    url = f"{SITE}/author/ada"
    tables = save(
        spark, tmp_path, start=["/leaders/a"],
        captures=[(1, "/leaders/a", listing(("Ada L.", "/author/ada"), ("Bo", "/author/bo")), 1),
                  (2, "/author/ada", profile(followers="11", firm="no colon").replace("/i.png", "/new.png"), 2),
                  (3, "/author/bo", "<p>maintenance</p>", 2)],
        authors=[(url, "Ada", "5", "/c.png", "u-1", "2001", "old", "Old firm"), (url, "Ada", None, None, "u-2", None, None, None),
                 ("gone", "Gone", "1", None, "u-3", None, None, None)],
    )
    got = {r.user_id: r for r in ingest_queries.refresh_authors_store(spark, tables).collect()}
    assert got["u-3"].name == "Gone" and len(got) == 4
    # The page has no element of class author-article-title, so only the name is fresh.
    assert tuple(got["u-1"]) == (url, "Ada L.", "5", "/c.png", "u-1", "2001", "old", "Old firm")


def test_ingest_over_captures_by_kind(spark, tmp_path):
    odd = data_dir("odd")
    captures = load(spark, odd, "captures")
    store = capture_layout.captures_by_kind(spark, str(tmp_path / "store"))
    capture_layout.add_captures(store, captures.filter("page_id % 2 = 0"))
    capture_layout.add_captures(store, captures.filter("page_id % 2 != 0"))
    assert spark_rows(store.read().drop("kind")) == spark_rows(captures)
    start = load(spark, odd, "start_pages")
    plans = [IngestPlan(start, pages) for pages in (store.read(), captures)]
    assert spark_rows(plans[0].new_articles) == spark_rows(plans[1].new_articles)
    scans = plans[0].parsed_stories._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(kind" in scans or "PartitionFilters: [(kind" in scans
