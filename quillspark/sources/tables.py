"""Scans of the input tables and the start list.

Tables live as Parquet under one folder, ``<folder>/<name>.parquet``. Every
reader passes a fixed schema, so no inference pass runs over the data and a
missing column fails loudly instead of appearing as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

TABLE_SCHEMAS = {
    "captures": schemas.CAPTURES,
    "profile_visits": schemas.CAPTURES,
    "start_pages": schemas.START_PAGES,
    "start_files": schemas.START_FILES,
    "authors": schemas.AUTHORS,
    "articles": schemas.ARTICLES,
    "historic_articles": schemas.ARTICLES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Full scan of a stored table with a fixed schema."""
    return spark.read.schema(schema).parquet(path)


def empty_table(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its known schema."""
    return read_table(spark, table_path(folder, name), TABLE_SCHEMAS[name])


# First CSV field of a line. A quoted field loses its quotes, a doubled quote
# stands for one quote, and characters between the closing quote and the next
# comma are kept; an unquoted field runs to the first comma.
QUOTED_FIELD = r'^"((?:[^"]|"")*)"?([^,]*)'
UNQUOTED_FIELD = r"^([^,]*)"


def first_csv_field(line) -> "F.Column":
    col = F.col(line) if isinstance(line, str) else line
    quoted = F.concat(
        F.replace(F.regexp_extract(col, QUOTED_FIELD, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(col, QUOTED_FIELD, 2),
    )
    return F.when(col.startswith('"'), quoted).otherwise(F.regexp_extract(col, UNQUOTED_FIELD, 1))


def read_start_list(start_pages: DataFrame) -> DataFrame:
    """``(line_id, url)``: the first CSV field of every non-empty line.

    Fields are kept exactly as written: no trimming, no header skip and no
    de-duplication, so a header line yields its first column name.
    """
    return start_pages.filter(F.col("line") != "").select(
        "line_id", first_csv_field("line").alias("url")
    )
