"""URL rules against a plain search, with invented hosts."""

import os
import random

import duckdb
import pytest

from quillspark.llm import queries, url_rules

PARTS = ["a", "b", "ab", "a-b", "com", "net", ""]
PATHS = ["", "/", "/a", "/a/", "/a/b", "/ä/x"]


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = lambda text, marks: text[: min([text.find(m) for m in marks if m in text] + [len(text)])]
    host = cut(rest, "/?#")
    path = cut(rest[len(host) :], "?#")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [(len(h) + len(p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_longest_rule_decides(spark):
    dice = random.Random(3)
    host = lambda: ".".join(dice.choice(PARTS) for _ in range(dice.randrange(1, 4)))
    urls = [f"{dice.choice(['http', 'x'])}://{host()}{dice.choice(PATHS)}{dice.choice(['', '?q=://c/', '#a/b'])}" for _ in range(1500)]
    # One address with a third of all rows, upper case, a port, a line end, and no address at all.
    urls += ["http://a.com/"] * 700 + ["HTTP://A.COM/A", "http://a.com:80/", "http://a.com/a\nb", "a.com/", "", None, "://", "http://É.com/"]
    rules = {(host(), dice.choice(PATHS), dice.choice(["allow", "block"])) for _ in range(60)} | {("com", "/", "allow"), ("com", "/", "block")}
    rules = [r for r in rules if r[0]]
    found = url_rules.judge(spark.createDataFrame([(n, u, "x") for n, u in enumerate(urls)], "page_id long, url string, host string"),
                            spark.createDataFrame(rules + [(None, "/", "block")], "host string, path string, verdict string"))
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {n: plain_verdict(u, rules) for n, u in enumerate(urls)}


def test_empty_tables(spark):
    pages, rules = spark.createDataFrame([(1, "http://a/")], "page_id long, url string"), spark.createDataFrame([("a", "/", "block")], "host string, path string, verdict string")
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    assert [r.verdict for r in url_rules.judge(pages, rules.limit(0)).collect()] == ["allow"]


@pytest.mark.parametrize("ranges", [[], ["b."], ["b.", "b.", "b."], ["a.", "b.", "b.c.", "b.c.", "c."]])
def test_rules_reach_every_range_that_holds_their_hosts(ranges):
    for rule in ("a.", "b.", "b.c.", "c.", "d."):
        for rest in ("", "a.", "c.", "c.d.", "z."):
            for dice in range(5):
                assert url_rules.page_range(ranges, rule + rest, dice) in url_rules.rule_ranges(ranges, rule)


def test_verdicts_of_all_pages_equal_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW pages AS SELECT * FROM '{folder}/pages.parquet'")
        want = db.execute(queries.URL_VERDICTS_SQL).fetchall()
    assert sorted(map(tuple, queries.url_verdicts(spark, folder).collect()), key=str) == sorted(want, key=str)
