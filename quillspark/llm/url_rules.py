"""Allow and block lists for URLs: each URL gets the verdict of the longest rule that fits.

A rule names a host and the start of a path, and also fits all subdomains. With
its labels reversed (``net.example.``), a host comes right before its subdomains,
so a rule covers one stretch of the sorted hosts. URLs and rules are sorted
together in ranges; a rule goes to each range that its stretch reaches into.
One sweep per range keeps the rules that cover the current host on a stack.

A task holds the rules of one host and of the domains above it at a time. URLs
pass through it as a stream, and a host with very many URLs fills several ranges.
"""

from __future__ import annotations

import string
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_RANGE = 64


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (``A-Z`` in lower case) and path; both empty when there is no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host from its last label to its first, each with a dot behind it: the start of its subdomains' keys."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def range_bounds(keys: DataFrame, ranges: int) -> list[str]:
    """Keys that part the rows into ranges of about equal size.

    They come from a random sample of ``SAMPLE_PER_RANGE`` keys a range, which
    bears on the balance of the tasks alone. A frequent key may occur repeatedly.
    """
    sample = sorted(r[0] for r in keys.orderBy(F.rand(11)).limit(ranges * SAMPLE_PER_RANGE).collect())
    return [sample[len(sample) * n // ranges] for n in range(1, ranges)] if sample else []


def _same_bounds(bounds: list[str], key: str, at: int) -> int:
    return bisect_left(bounds, True, lo=at, key=lambda bound: bound != key) - at


def page_range(bounds: list[str], key: str, dice: int) -> int:
    """The range of a URL; if its key is a repeated bound, ``dice`` picks one of the ranges between."""
    at = bisect_left(bounds, key)
    same = _same_bounds(bounds, key, at)
    return at + 1 + dice % same if same else at


def rule_ranges(bounds: list[str], key: str) -> range:
    """All ranges in which keys that start with ``key`` may lie."""
    at = bisect_left(bounds, key)
    inside = bisect_left(bounds, True, lo=at, key=lambda bound: not bound.startswith(key)) - at
    return range(at + (1 if _same_bounds(bounds, key, at) else 0), at + inside + 1)


def _dealt(bounds: list[str], pages: bool):
    def run(batches):
        for batch in batches:
            keys = batch.column("key").to_pylist()
            if pages:
                parts = [[page_range(bounds, key, dice)] for key, dice in zip(keys, batch.column("dice").to_pylist())]
            else:
                parts = [rule_ranges(bounds, key) for key in keys]
            rows = pa.array([n for n, found in enumerate(parts) for _ in found], pa.int64())
            yield pa.record_batch([pa.array([p for found in parts for p in found], pa.int32()), *(c.take(rows) for c in batch.columns)],
                                  names=["part", *batch.schema.names])

    return run


class ActiveRules:
    """The rules whose hosts cover the current one, outermost first."""

    def __init__(self):
        self.stack: list[tuple[str, dict[str, str], set[int]]] = []
        self.part = None

    def move_to(self, part: int, key: str) -> None:
        if part != self.part:
            self.stack, self.part = [], part
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, path: str, verdict: str) -> None:
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}, set()))
        self.stack[-1][1][path] = verdict
        self.stack[-1][2].add(len(path))

    def best(self, path: str) -> tuple[str | None, str | None]:
        """Rule and verdict; of equally long rules, the one with the longer host."""
        length, found = -1, (None, None)
        for key, paths, sizes in self.stack:
            for size in sizes:
                if len(key) + size >= length and path[:size] in paths and size <= len(path):
                    host = ".".join(reversed(key.split(".")[:-1]))
                    length, found = len(key) + size, (host + path[:size], paths[path[:size]])
        return found


def _sweep(default: str, id_col: str):
    def run(batches):
        active, last, answer = ActiveRules(), None, None
        for batch in batches:
            kept, rules, verdicts = [], [], []
            columns = (batch.column(c).to_pylist() for c in ("part", "key", "is_page", "path", "verdict"))
            for n, (part, key, is_page, path, verdict) in enumerate(zip(*columns)):
                active.move_to(part, key)
                if not is_page:
                    active.add(key, path, verdict)
                    continue
                if last != (part, key, path):
                    last, answer = (part, key, path), active.best(path)
                kept.append(n)
                rules.append(answer[0])
                verdicts.append(answer[1] or default)
            pages = batch.take(pa.array(kept, pa.int64()))
            yield pa.record_batch([pages.column("id"), pages.column("host"), pages.column("path"), pa.array(rules, pa.string()),
                                   pa.array(verdicts, pa.string())], names=[id_col, "host", "path", "rule", "verdict"])

    return run


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """``(id_col, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has ``(host, path, verdict)``, hosts in lower case. The longest
    fitting rule (host and path together) decides; of two equally long ones, that
    with the longer host; a rule given twice has the greater verdict, so ``block``
    beats ``allow``. A URL that no rule fits has a null ``rule`` and the verdict
    ``default``, and so has a null or one without ``://``. Rules with a null are
    ignored. Repeated rows are judged each for itself, further columns are
    ignored whatever they are called, and empty tables are allowed.
    """
    kind = pages.schema[id_col].dataType.simpleString()
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.pmod(F.xxhash64(id_col, url_col), F.lit(1 << 20)).alias("dice"))
    urls = urls.select(host_key(F.col("host")).alias("key"), F.lit(True).alias("is_page"), "id", "host", "path", F.lit(None).cast("string").alias("verdict"), "dice")
    single = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    listed = single.select(host_key(F.col("host")).alias("key"), F.lit(False).alias("is_page"), F.lit(None).cast(kind).alias("id"), "host", "path", "verdict",
                           F.lit(0).cast("long").alias("dice"))
    bounds = range_bounds(urls.select("key"), ranges)
    schema = f"part int, key string, is_page boolean, id {kind}, host string, path string, verdict string, dice long"
    both = urls.mapInArrow(_dealt(bounds, True), schema).unionByName(listed.mapInArrow(_dealt(bounds, False), schema)).drop("dice")
    return both.repartitionById(ranges, F.col("part")).sortWithinPartitions("part", "key", "is_page", "path").mapInArrow(
        _sweep(default, id_col), f"{id_col} {kind}, host string, path string, rule string, verdict string")
