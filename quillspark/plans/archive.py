"""The archive job: move ageing articles from the live to the historic store.

An article is *stale* when its year-less date label is valid and falls
before ``cutoff = as_of - n_days``. Two age rules are offered:

* ``calendar`` (the default): compare the inferred ``published_on`` date
  (see ``functions.dates``) with the cutoff;
* ``month_day``: compare only month and day, ignoring the year
  (``month * 100 + day`` against the cutoff's), which is how the original
  crawler's archive script compared dates.

NULL or invalid labels never move. The job appends the moved rows that are
not historic yet to the history **first**, then writes the live table without
the moved ids as a new version. A crash in between leaves a row in both tables
(the next run finishes the move), never in neither.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import month_day, published_on
from ..operators.dedup import new_records, remove_by_key, union_history
from ..operators.records import row_counts
from ..session import table_job, work_dir
from ..sources.stores import VersionedTable
from ..sources.tables import load, table_path

MODES = ("calendar", "month_day")
# Reproducible default date for the bundled reports: mid-way through the
# capture period of the example stores, so both rules have rows to move.
DEFAULT_AS_OF = "2019-07-01"
DEFAULT_N_DAYS = 30


def _as_of_col(as_of):
    return F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)


def stale_calendar(as_of, n_days: int, label="update_date", seen_on="seen_on"):
    cutoff = F.date_sub(_as_of_col(as_of), n_days)
    pub = published_on(label, seen_on, _as_of_col(as_of))
    return F.coalesce(pub < cutoff, F.lit(False))


def stale_month_day(as_of, n_days: int, label="update_date"):
    cutoff = F.date_sub(_as_of_col(as_of), n_days)
    key = F.month(cutoff) * 100 + F.dayofmonth(cutoff)
    return F.coalesce(month_day(label) < key, F.lit(False))


def flag_stale(articles: DataFrame, as_of, n_days: int = DEFAULT_N_DAYS) -> DataFrame:
    """Every article with its stale flag under both rules (never NULL)."""
    return articles.withColumns(
        {
            "stale_calendar": stale_calendar(as_of, n_days),
            "stale_month_day": stale_month_day(as_of, n_days),
        }
    )


def moved_articles(articles: DataFrame, as_of, n_days: int = DEFAULT_N_DAYS, mode: str = "calendar") -> DataFrame:
    """Live rows that an archive run moves, unchanged plus the compared key.

    ``calendar`` adds ``published_on``; ``month_day`` adds ``month_day``.
    """
    if mode == "calendar":
        return articles.filter(stale_calendar(as_of, n_days)).withColumn(
            "published_on", published_on("update_date", "seen_on", _as_of_col(as_of))
        )
    if mode == "month_day":
        return articles.filter(stale_month_day(as_of, n_days)).withColumn(
            "month_day", month_day("update_date")
        )
    raise ValueError(f"unknown archive mode {mode!r}; expected one of {MODES}")


def next_live(articles: DataFrame, moved: DataFrame) -> DataFrame:
    """The live table after the run: every row whose id did not move."""
    return remove_by_key(articles, moved, "id")


def next_historic(historic: DataFrame, moved: DataFrame) -> DataFrame:
    """The historic table after the run: old rows plus moved ids not there yet."""
    return union_history(historic, moved.select(*historic.columns), "id")


def count_transfers(moved: DataFrame, mode: str) -> DataFrame:
    return moved.agg(F.count(F.lit(1)).alias("moved")).select(F.lit(mode).alias("mode"), "moved")


def archive(articles: DataFrame, historic: DataFrame, n_days: int = DEFAULT_N_DAYS, as_of=DEFAULT_AS_OF,
            mode: str = "calendar") -> dict[str, DataFrame]:
    """The archive over DataFrames: ``next_live``, ``next_historic``, ``count``.

    Nothing is written; ``run_archive`` stores the results history first.
    """
    moved = moved_articles(articles, as_of, n_days, mode)
    return {
        "next_live": next_live(articles, moved),
        "next_historic": next_historic(historic, moved),
        "count": count_transfers(moved, mode),
    }


# -- reports ----------------------------------------------------------------------


def _stores(spark, tables_dir):
    return load(spark, tables_dir, "articles"), load(spark, tables_dir, "historic_articles")


@table_job
def archive_transfer_count(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                           n_days: int = DEFAULT_N_DAYS, modes=MODES) -> DataFrame:
    live, _ = _stores(spark, tables_dir)
    out = None
    for mode in modes:
        one = count_transfers(moved_articles(live, as_of, n_days, mode), mode)
        out = one if out is None else out.unionByName(one)
    return out


@table_job
def flag_stale_articles(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                        n_days: int = DEFAULT_N_DAYS) -> DataFrame:
    live, _ = _stores(spark, tables_dir)
    return flag_stale(live, as_of, n_days).select("id", "update_date", "stale_calendar", "stale_month_day")


# -- the job --------------------------------------------------------------------------


class ArchiveStores:
    """Live articles (replaced by whole versions) and history (append-only)."""

    def __init__(self, spark: SparkSession, root: str, seeds: str | None = None):
        def seed(name):
            return table_path(seeds, name) if seeds else None

        self.root = root.rstrip("/")
        self.live = VersionedTable(spark, f"{self.root}/articles", schemas.ARTICLES, seed("articles"), key="url")
        self.historic = VersionedTable(
            spark, f"{self.root}/historic_articles", schemas.ARTICLES, seed("historic_articles")
        )


@dataclass
class ArchiveRun:
    """What one archive run moved and wrote."""

    stores: ArchiveStores
    moved: DataFrame
    inserted: DataFrame

    def counts(self) -> DataFrame:
        """One row: moved, inserted, and the row counts of both tables after."""
        metrics = [
            ("moved", self.moved),
            ("inserted", self.inserted),
            ("live_after", self.stores.live.read()),
            ("historic_after", self.stores.historic.read()),
        ]
        return row_counts(metrics)


def run_archive(spark: SparkSession, stores: ArchiveStores, as_of, n_days: int = DEFAULT_N_DAYS,
                mode: str = "calendar") -> ArchiveRun:
    """One archive run: history first, then the next version of the live table.

    The run reads the current versions of both stores, whose files never
    change, so the writes cannot alter what it computes. The moved rows (with
    their compared key) are checkpointed once, since history, the live table
    and the counts all use them. The live table is written anew without the
    moved ids.
    """
    live = stores.live.read()
    historic = stores.historic.read()
    moved = moved_articles(live, as_of, n_days, mode).checkpoint()
    inserted = new_records(moved.select(*schemas.ARTICLE_COLUMNS), historic, "id")
    history_part = stores.historic.append(inserted, cluster_by=("id",))
    stores.live.write(next_live(live, moved), cluster_by=("id",))
    return ArchiveRun(stores, moved, stores.historic.read_part(history_part))


def archive_tables(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, n_days: int = DEFAULT_N_DAYS,
                   mode: str = "calendar", store_root: str | None = None) -> ArchiveRun:
    """Run one archive over stores seeded from ``tables_dir``.

    The stores live in ``store_root``, or a new folder under the shared
    checkpoint folder; the tables in ``tables_dir`` are read, never written.
    """
    root = store_root or work_dir(spark, "archive")
    return run_archive(spark, ArchiveStores(spark, root, seeds=tables_dir), as_of, n_days, mode)


@table_job
def batch_archive_job(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                      n_days: int = DEFAULT_N_DAYS, mode: str = "calendar",
                      store_root: str | None = None) -> DataFrame:
    """Run one archive; one row of counts (moved, inserted, tables after)."""
    return archive_tables(spark, tables_dir, as_of, n_days, mode, store_root).counts()


@table_job
def archive_moved_articles(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                           n_days: int = DEFAULT_N_DAYS) -> DataFrame:
    """Run a calendar-mode archive; the rows it moved, with ``published_on``."""
    return archive_tables(spark, tables_dir, as_of, n_days, "calendar").moved


@table_job
def archive_moved_month_day(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                            n_days: int = DEFAULT_N_DAYS) -> DataFrame:
    """Run a month-and-day archive; the rows it moved, with ``month_day``."""
    return archive_tables(spark, tables_dir, as_of, n_days, "month_day").moved


@table_job
def archive_next_live(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                      n_days: int = DEFAULT_N_DAYS) -> DataFrame:
    """Run a calendar-mode archive; the live table version it published."""
    return archive_tables(spark, tables_dir, as_of, n_days, "calendar").stores.live.read()


@table_job
def archive_next_historic(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                          n_days: int = DEFAULT_N_DAYS) -> DataFrame:
    """Run a calendar-mode archive; the history it left (old rows plus new ones)."""
    return archive_tables(spark, tables_dir, as_of, n_days, "calendar").stores.historic.read()
