"""Start lists kept as whole CSV files, with quoted fields that may span lines."""

from __future__ import annotations

import csv
import io
import sys

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_job
from .tables import load


def first_fields(content: str | None) -> list[str]:
    """The first field of every CSV record, as written; empty lines are no records."""
    csv.field_size_limit(sys.maxsize)
    return [record[0] for record in csv.reader(io.StringIO(content or "", newline=None)) if record]


def start_file_records(files: DataFrame, key: str = "file_id", content: str = "content") -> DataFrame:
    """``(key, record, url)`` for every record of every file, counted from 1.

    ``files`` has one row per file, so files are read side by side and each one
    from its start, as only that tells which line ends are inside quotes.
    """
    def run(batches):
        for batch in batches:
            urls = [first_fields(text) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(urls, pa.list_(pa.string()))], names=[key, "urls"])

    key_type = files.schema[key].dataType.simpleString()
    read = files.select(key, content).mapInArrow(run, f"{key} {key_type}, urls array<string>")
    return read.select(key, F.posexplode("urls").alias("record", "url")).withColumn("record", F.col("record") + 1)


def read_start_folder(spark: SparkSession, path: str) -> DataFrame:
    """``(file, record, url)`` for the CSV files in a folder."""
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file"), "value")
    return start_file_records(files, "file", "value")


@table_job
def read_start_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing URLs of all stored start-list files."""
    return start_file_records(load(spark, tables_dir, "start_files"))
