"""Repair of the article stores and the history laid out by year."""

import datetime as dt

from compare import diff, spark_rows
from quillspark import schemas
from quillspark.plans.archive import ArchiveStores, run_archive
from quillspark.plans.history_by_year import ArchiveStoresByYear, historic_by_publication_year
from quillspark.plans.store_repair import run_repair
from quillspark.sources.tables import load


def article(key, url, seen_on=None, label="Tue, Jul. 2"):
    return key, url, "title", label, "author", "text", seen_on


def test_repair_keeps_one_row_per_url(spark, tmp_path):
    early, late = dt.date(2019, 1, 1), dt.date(2019, 2, 1)
    stores = ArchiveStores(spark, str(tmp_path))
    stores.live.write(spark.createDataFrame(
        [article("a", "moved"), article("b", "twice", late), article("c", "twice", early), article("d", "same-id")], schemas.ARTICLES))
    stores.historic.write(spark.createDataFrame(
        [article("z", "moved", late), article("d", "old", early), article("e", "old"), article("f", "old")], schemas.ARTICLES))
    assert tuple(run_repair(stores).counts().first()) == (2, 2)
    assert {(r.id, r.url) for r in stores.live.read().collect()} == {("c", "twice"), ("d", "same-id")}
    assert {(r.id, r.url) for r in stores.historic.read().collect()} == {("z", "moved"), ("e", "old")}
    assert tuple(run_repair(stores).counts().first()) == (0, 0)


def test_history_by_year_holds_every_row_and_reads_single_years(spark, sf001):
    laid_out = historic_by_publication_year(spark, sf001)
    only_store, only_table = diff(spark_rows(laid_out.drop("year")), spark_rows(load(spark, sf001, "historic_articles")))
    assert not only_store and not only_table
    plan = laid_out.filter("year = 2018")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_archive_run_adds_moved_rows_under_their_years(spark, tmp_path):
    stores = ArchiveStoresByYear(spark, str(tmp_path), "2019-12-31")
    seen = dt.date(2019, 1, 15)
    stores.historic.write(spark.createDataFrame(
        [article("a", "a", seen, "Mon, Dec. 31"), article("b", "b", seen, "Sat, Feb. 29"), article("c", "c", seen, "Today")], schemas.ARTICLES))
    stores.live.write(spark.createDataFrame([article("d", "d", seen, "Thu, Jan. 3"), article("e", "e", seen, None)], schemas.ARTICLES))
    run_archive(spark, stores, "2019-12-31", 30)
    assert {r.id: r.year for r in stores.historic.read().collect()} == {"a": 2018, "b": 2016, "c": None, "d": 2019}
