"""The capture store laid out by page kind.

Listings, profiles and stories are parsed in separate passes. With one folder
per kind, each pass reads only the page bodies of its own kind. New captures
are appended as another part; earlier ones are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas
from ..functions.links import page_kind
from ..session import table_job, work_dir
from ..sources.stores import VersionedTable
from ..sources.tables import load

CAPTURES_BY_KIND = T.StructType([*schemas.CAPTURES.fields, T.StructField("kind", T.StringType())])


def captures_by_kind(spark: SparkSession, root: str) -> VersionedTable:
    """The store under ``root``; an ``IngestPlan`` takes what it reads as captures."""
    return VersionedTable(spark, root, CAPTURES_BY_KIND, partition_by=("kind",))


def add_captures(store: VersionedTable, captures: DataFrame) -> str:
    """Append every row as it is, repeated deliveries and broken pages included."""
    return store.append(captures.withColumn("kind", page_kind("url")), cluster_by=())


@table_job
def capture_layout_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the capture table out by page kind; the new store read back."""
    store = captures_by_kind(spark, work_dir(spark, "captures-by-kind"))
    add_captures(store, load(spark, tables_dir, "captures"))
    return store.read()
