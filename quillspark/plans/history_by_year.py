"""The historic article store laid out by inferred publication year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.dates import published_on
from ..session import table_job, work_dir
from ..sources.stores import VersionedTable
from ..sources.tables import load
from .archive import DEFAULT_AS_OF, ArchiveStores


class HistoryByYear(VersionedTable):
    """Historic articles whose files lie in one folder per publication year.

    A filter on ``year`` reads only the folders of those years. Rows without a
    valid date label have no year and a folder of their own. The year is derived
    on writing, so an archive run appends to this store like to any other.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: str):
        schema = T.StructType([*schemas.ARTICLES.fields, T.StructField("year", T.IntegerType())])
        super().__init__(spark, root, schema, partition_by=("year",))
        self.as_of = as_of

    def _write_part(self, df: DataFrame, cluster_by, once: str | None = None) -> tuple[str, str]:
        year = F.year(published_on("update_date", "seen_on", self.as_of))
        return super()._write_part(df.withColumn("year", year), cluster_by, once)


class ArchiveStoresByYear(ArchiveStores):
    """Stores of an archive whose history is laid out by year."""

    def __init__(self, spark: SparkSession, root: str, as_of: str, seeds: str | None = None):
        super().__init__(spark, root, seeds)
        self.historic = HistoryByYear(spark, f"{self.root}/historic_by_year", as_of)


@table_job
def historic_by_publication_year(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                                 store_root: str | None = None) -> DataFrame:
    """Write the historic articles of ``tables_dir`` by year and read them back."""
    stores = ArchiveStoresByYear(spark, store_root or work_dir(spark, "history"), as_of, seeds=tables_dir)
    stores.historic.write(load(spark, tables_dir, "historic_articles"), cluster_by=("id",))
    return stores.historic.read()
