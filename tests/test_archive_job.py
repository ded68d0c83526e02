"""The archive job: write order, reruns and interrupted moves."""

import datetime as dt

from pyspark.sql import functions as F

from quillspark import schemas
from quillspark.operators.dedup import new_records
from quillspark.plans.archive import ArchiveStores, moved_articles, run_archive

AS_OF = "2019-07-01"


def article(i, label, seen):
    return (f"id-{i}", f"https://news.example.com/article/{i}", f"T{i}", label,
            "https://news.example.com/author/a", f"text {i}", seen)


def seed(spark, folder):
    live = spark.createDataFrame(
        [
            article(1, "Mon, May. 27", dt.date(2019, 5, 27)),   # both rules move it
            article(2, "Thu, Dec. 20", dt.date(2018, 12, 20)),  # only the calendar rule
            article(3, "Sat, Jun. 29", dt.date(2019, 6, 29)),   # recent: stays
            article(4, None, dt.date(2019, 1, 1)),              # no label: stays
            article(5, "Yesterday", None),                      # invalid label: stays
            article(6, "Tue, Jan. 1", None),                    # no capture day: uses as_of
        ],
        schemas.ARTICLES,
    )
    historic = spark.createDataFrame([article(1, "Mon, May. 27", dt.date(2019, 5, 27))], schemas.ARTICLES)
    live.write.parquet(f"{folder}/articles.parquet")
    historic.write.parquet(f"{folder}/historic_articles.parquet")
    return live, historic


def test_modes_differ_as_documented(spark, tmp_path):
    live, _ = seed(spark, str(tmp_path))
    cal = {r.id for r in moved_articles(live, AS_OF, 30, "calendar").collect()}
    md = {r.id for r in moved_articles(live, AS_OF, 30, "month_day").collect()}
    assert cal == {"id-1", "id-2", "id-6"}
    assert md == {"id-1", "id-6"}


def test_archive_run_rerun_and_conservation(spark, tmp_path):
    seed(spark, str(tmp_path / "seed"))
    stores = ArchiveStores(spark, str(tmp_path / "store"), seeds=str(tmp_path / "seed"))
    before = {r.id for r in stores.live.read().collect()} | {r.id for r in stores.historic.read().collect()}
    counts = run_archive(spark, stores, AS_OF, 30).counts().first()
    # id-1 was already historic, so it moves but is not inserted again.
    assert (counts.moved, counts.inserted, counts.live_after, counts.historic_after) == (3, 2, 3, 3)
    live_ids = [r.id for r in stores.live.read().collect()]
    hist_ids = [r.id for r in stores.historic.read().collect()]
    assert len(hist_ids) == len(set(hist_ids))
    assert set(live_ids) | set(hist_ids) == before
    assert not set(live_ids) & set(hist_ids)
    again = run_archive(spark, ArchiveStores(spark, str(tmp_path / "store"), seeds=str(tmp_path / "seed")), AS_OF, 30)
    assert again.counts().first().moved == 0


def test_interrupted_move_is_finished_by_the_next_run(spark, tmp_path):
    seed(spark, str(tmp_path / "seed"))
    stores = ArchiveStores(spark, str(tmp_path / "store"), seeds=str(tmp_path / "seed"))
    # Simulate a crash after the history append and before the live write.
    live = stores.live.read()
    moved = moved_articles(live, AS_OF, 30).select(*schemas.ARTICLE_COLUMNS)
    stores.historic.append(new_records(moved, stores.historic.read(), "id").checkpoint(), cluster_by=("id",))
    both = stores.live.read().join(stores.historic.read().select("id"), "id")
    assert both.count() == 3
    counts = run_archive(spark, stores, AS_OF, 30).counts().first()
    assert (counts.moved, counts.inserted) == (3, 0)
    assert stores.live.read().join(stores.historic.read().select("id"), "id").count() == 0
    assert stores.historic.read().groupBy("id").count().filter(F.col("count") > 1).count() == 0
