"""Keyed de-duplication: first row per key and insert-if-absent.

Both are written as aggregates or anti-joins with a map-side combine, so a
key that holds a large share of the rows is reduced to one row per map task
before any shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key, order_by, keep_count: str | None = None,
                  weight: str | None = None) -> DataFrame:
    """The first row of each ``key`` by ``order_by`` (all columns break ties).

    Implemented as ``min(struct(order..., rest...))`` per key: a partial
    aggregate runs before the shuffle, so a hot key costs one row per map
    task. ``keep_count`` adds the number of rows of each key under that name,
    or the sum of their ``weight`` where a row stands for several. NULL keys are
    dropped.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    aggs = [F.min(packed).alias("_first")]
    if keep_count:
        aggs.append((F.sum(weight) if weight else F.count(F.lit(1))).alias(keep_count))
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    grouped = df.filter(cond).groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in order + rest]
    if keep_count:
        cols.append(F.col(keep_count))
    return grouped.select(*cols).select(*(df.columns + ([keep_count] if keep_count else [])))


def new_records(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``incoming`` whose ``key`` is not stored yet.

    NULL keys are rejected first. The stored keys are de-duplicated (hash
    aggregate with map-side combine) before the anti-join, which also leaves
    them partitioned by the key for the join.
    """
    known = stored.select(key).filter(F.col(key).isNotNull()).distinct()
    return incoming.filter(F.col(key).isNotNull()).join(known, key, "left_anti")


def remove_by_key(live: DataFrame, moved: DataFrame, key: str = "id") -> DataFrame:
    """Keyed difference: rows of ``live`` whose ``key`` is not in ``moved``."""
    gone = moved.select(key).distinct()
    return live.join(gone, key, "left_anti")


def union_history(historic: DataFrame, moved: DataFrame, key: str = "id") -> DataFrame:
    """``historic`` plus the rows of ``moved`` whose key it does not hold yet."""
    fresh = new_records(moved, historic, key)
    return historic.unionByName(fresh.select(*historic.columns))
