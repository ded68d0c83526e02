"""Writable stores whose every change is published atomically.

Parquet folders cannot delete or merge rows in place, and a job that dies
while writing into a table folder can leave part of its files behind. The
stores here therefore never write into a folder a reader is reading:

* Every write goes to a fresh *part* folder that nobody reads yet. Once it is
  complete, one log entry makes it part of the table. A crash before the entry
  leaves the table as it was.
* An **append** adds its part; old rows are never rewritten. A **replace** adds
  its part and takes out those that its writer had read.
* The table is what the entries leave over. No entry undoes another writer's, so
  jobs can append at the same time, and an append survives a replace that was
  computed before it.

Two appends at the same time can bring the same record. A table with a ``key``
stores it once: an entry names the parts its writer knew, and of two writers who
did not know of each other, the later one's rows give way where keys are equal.

A store may start from a seed table (for instance the tables an earlier crawler
left behind), which is read but never written. Rewriting a store (archive,
repair) is for one job at a time: two replaces at once both leave their part.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PARTS = T.ArrayType(T.StringType())
CHANGE = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("replaced", PARTS),
        T.StructField("known", PARTS),
    ]
)


class VersionedTable:
    """A table made of immutable part folders, changed by publishing entries.

    ``partition_by`` names columns, last in ``schema``, that get a folder per
    value; ``key`` a column whose values concurrent appends must not repeat.
    An object belongs to one job: its writes count as based on what it read last.
    """

    def __init__(self, spark: SparkSession, root: str, schema, seed: str | None = None, partition_by=(),
                 key: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.seed = seed
        self.partition_by = partition_by
        self.key = key
        self.seen: list[str] | None = None

    def _changes(self) -> list:
        """All log entries, oldest first; none when nothing was published yet.

        Only a missing log means that. Any other error is raised: taking it for
        an empty table would let rows be stored again.
        """
        try:
            log = self.spark.read.schema(CHANGE).parquet(f"{self.root}/_changes/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(log.collect(), key=lambda change: change.version)

    def _current(self) -> dict[str, set[str]]:
        """Part folders in the order of their entries, each with the parts its writer knew."""
        changes = self._changes()
        replaced = {part for change in changes for part in change.replaced}
        parts = {self.seed: set()} if self.seed else {}
        parts |= {change.part: set(change.known) for change in changes}
        return {part: known for part, known in parts.items() if part not in replaced}

    def _read_parts(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:  # one scan finds the value folders below one root only
            return reduce(DataFrame.unionByName, [reader.parquet(part) for part in parts])
        return reader.parquet(*parts)

    def _read_current(self, current: dict[str, set[str]], seed: bool = True) -> DataFrame:
        unknown = {}
        if self.key:
            order = list(current)
            unknown = {part: [p for p in order[:n] if p not in current[part]] for n, part in enumerate(order)}
        found = self._read_parts([p for p in current if not unknown.get(p) and (seed or p != self.seed)])
        for part, others in unknown.items():
            if others:
                stored = self._read_parts(others).select(self.key)
                found = found.unionByName(self._read_parts([part]).join(stored, self.key, "left_anti"))
        return found.select(self.schema.names)

    def read(self) -> DataFrame:
        """The table as it is now. Its files are listed now and never change later."""
        current = self._current()
        self.seen = list(current)
        return self._read_current(current)

    def added(self) -> DataFrame:
        """Rows of the table that are not in the seed."""
        return self._read_current(self._current(), seed=False)

    def part_named(self, name: str | None) -> str | None:
        """The current part that a write with ``once=name`` published, if any."""
        return next((p for p in self._current() if name and p.endswith(f".{name}")), None)

    def _write_part(self, df: DataFrame, cluster_by, once: str | None = None) -> str:
        path = f"{self.root}/part-{uuid.uuid4().hex[:12]}" + (f".{once}" if once else "")
        out = df.select([f.name for f in self.schema.fields])
        if cluster_by:
            out = out.sortWithinPartitions(*self.partition_by, *cluster_by)
        out.write.mode("errorifexists").partitionBy(*self.partition_by).parquet(path)
        return path

    def _publish(self, part: str, known: list[str], replaced: list[str]) -> None:
        changes = self._changes()
        number = int(changes[-1].version.split("-")[0]) + 1 if changes else 1
        version = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        # A folder for each entry: two jobs that write into one folder can delete each other's files.
        self.spark.createDataFrame([(version, part, replaced, known)], CHANGE).coalesce(1).write.parquet(
            f"{self.root}/_changes/{version}")

    def write(self, df: DataFrame, cluster_by=("url",), once: str | None = None) -> str:
        """Replace what this object last read (or the whole table) by ``df``; returns the new part folder.

        ``once`` names the write: if the table already holds a part of that name,
        as when a batch is replayed, nothing is computed or written.
        """
        return self._add(df, cluster_by, once, replace=True)

    def append(self, df: DataFrame, cluster_by=("url",), once: str | None = None) -> str:
        """Add the rows of ``df`` to the table; returns the new part folder. ``once`` as in ``write``."""
        return self._add(df, cluster_by, once, replace=False)

    def _add(self, df: DataFrame, cluster_by, once: str | None, replace: bool) -> str:
        current = list(self._current())
        if done := next((p for p in current if once and p.endswith(f".{once}")), None):
            return done
        known = current if self.seen is None else self.seen
        part = self._write_part(df, cluster_by, once)
        self._publish(part, known, known if replace else [])
        # The next write of this object comes after this one.
        self.seen = None if self.seen is None else ([] if replace else self.seen) + [part]
        return part

    def read_part(self, *paths: str) -> DataFrame:
        """The rows of given part folders, such as the one an append returned."""
        return self._read_parts(list(paths))
