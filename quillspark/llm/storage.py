"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet into a new folder under the checkpoint folder
    and read back: computed once, and still there when an executor is lost."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str = "numbered-rows") -> DataFrame:
    """``df`` with a number of its own for each row in ``_row``, written so that it stays the same."""
    return written(df.withColumn("_row", F.monotonically_increasing_id()), name)
