"""Link depths on a made-up site whose URLs don't tell what a page holds."""

from made_up_site import SITE, listing, profile, save, story
from quillspark.plans.crawl import crawl_depth


def test_pages_are_known_by_what_they_hold(spark, tmp_path):
    captures = [
        (1, "/top", listing(("Ada", "/author/ada/"), ("Reader", "/user/1")), 1),
        (2, "/author/ada", profile(("One", "/article/1", "Today"), ("More", "/authors-of-the-week", "Today")), 1),
        (3, "/authors-of-the-week", listing(("Bob", "author/bob")), 2), (4, "/authors-of-the-week", "<p>old</p>", 1),
        (5, "/article/1", story("text"), 1), (6, "/leaders/closed", "<p>maintenance</p>", 1),
    ]
    found = crawl_depth(spark, save(spark, tmp_path, captures, start=("/top", "/leaders/closed")))
    assert {(r.url.removeprefix(SITE), r.depth, r.captured) for r in found.collect()} == {
        ("/top", 0, True), ("/leaders/closed", 0, True), ("/author/ada", 1, True), ("/article/1", 2, True),
        ("/authors-of-the-week", 2, True), ("/author/bob", 3, False)}
