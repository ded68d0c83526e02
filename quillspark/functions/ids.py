"""Replayable surrogate ids.

Records get the lower-case hexadecimal SHA-256 of the UTF-8 bytes of their
logical key (the URL). Unlike random UUIDs, equal URLs get equal ids in any
run, on any table, so reruns and cross-table checks line up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_id(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sha2(col, 256)


def assign_ids(df: DataFrame, key: str = "url", out: str = "id") -> DataFrame:
    return df.withColumn(out, url_id(key))
