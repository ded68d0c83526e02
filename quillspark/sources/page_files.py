"""Pages that crawlers saved as text files, loaded into the capture store.

A file holds one JSON object per line with the capture columns. A crawler that
dies leaves its last line cut short; such lines go to a reject table as they are,
and every other line is stored.

The folder is read as a stream that ends with the files present. Its checkpoint
remembers which files were taken, so a later load reads new ones only. Both tables
are written under the batch's name: a load that died is repeated to its end
without storing a line twice, and no file is ever visible in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from .stores import VersionedTable

CUT_LINES = T.StructType([T.StructField("file", T.StringType()), T.StructField("line", T.StringType())])


def parse_page_lines(lines: DataFrame) -> DataFrame:
    """Adds ``page``, the capture that a ``line`` holds, and ``whole``: false for a line that is no complete object."""
    schema = T.StructType([*schemas.CAPTURES.fields, T.StructField("_damaged", T.StringType())])
    page = F.from_json("line", schema, {"columnNameOfCorruptRecord": "_damaged"})
    return lines.withColumn("page", page).withColumn("whole", F.col("page").isNotNull() & F.col("page._damaged").isNull())


class PageFileLoader:
    """Loads the files of ``folder`` into stores under ``root``; use one root for each folder."""

    def __init__(self, spark: SparkSession, folder: str, root: str):
        self.spark = spark
        self.folder = folder
        self.root = root.rstrip("/")
        self.captures = VersionedTable(spark, f"{self.root}/captures", schemas.CAPTURES)
        self.cut_lines = VersionedTable(spark, f"{self.root}/cut_lines", CUT_LINES)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        parsed, once = parse_page_lines(batch), f"load-{batch_id}"
        self.cut_lines.append(parsed.filter("NOT whole").select("file", "line"), cluster_by=(), once=once)
        self.captures.append(parsed.filter("whole").select("page.*"), cluster_by=(), once=once)

    def load(self) -> None:
        """Store the lines of all files that no earlier load has taken."""
        lines = self.spark.readStream.option("lineSep", "\n").text(self.folder).select(
            F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
        lines.writeStream.foreachBatch(self._store).option("checkpointLocation", f"{self.root}/_loaded").trigger(
            availableNow=True).start().awaitTermination()
