"""Versioned stores: appends and replaces are published whole or not at all."""

import os

import pytest

from pyspark.sql import types as T

from quillspark.sources.stores import VersionedTable

SCHEMA = T.StructType([T.StructField("url", T.StringType()), T.StructField("n", T.LongType())])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_append_keeps_old_parts_and_seed(spark, tmp_path):
    seed = str(tmp_path / "seed.parquet")
    spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA).write.parquet(seed)
    table = VersionedTable(spark, str(tmp_path / "t"), SCHEMA, seed)
    assert rows(table.read()) == [("a", 1), ("b", 2)]
    part = table.append(spark.createDataFrame([("c", 3)], SCHEMA))
    assert rows(table.read()) == [("a", 1), ("b", 2), ("c", 3)]
    assert rows(table.read_part(part)) == [("c", 3)]
    assert rows(table.added()) == [("c", 3)]
    # The seed folder is read, never written.
    assert rows(spark.read.parquet(seed)) == [("a", 1), ("b", 2)]


def test_replace_and_reader_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), SCHEMA)
    assert table.read().count() == 0
    table.write(spark.createDataFrame([("a", 1)], SCHEMA))
    before = table.read()
    table.write(spark.createDataFrame([("z", 9)], SCHEMA))
    # A reader holding the old version still sees it whole.
    assert rows(before) == [("a", 1)]
    assert rows(table.read()) == [("z", 9)]


def test_unpublished_part_is_invisible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), SCHEMA)
    table.write(spark.createDataFrame([("a", 1)], SCHEMA))
    # A crash after the data files were written but before the version row.
    path = table._write_part(spark.createDataFrame([("b", 2)], SCHEMA), ("url",))
    assert os.path.isdir(path)
    assert rows(table.read()) == [("a", 1)]


def test_storage_error_is_raised_and_loses_nothing(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path / "t"), SCHEMA)
    table.append(spark.createDataFrame([("a", 1)], SCHEMA))

    def refuse(self, *paths):
        raise PermissionError("listing refused")

    # A made-up listing error, as a store without read rights would give.
    with monkeypatch.context() as patch:
        patch.setattr(type(spark.read), "parquet", refuse)
        with pytest.raises(PermissionError):
            table.append(spark.createDataFrame([("b", 2)], SCHEMA))
    table.append(spark.createDataFrame([("c", 3)], SCHEMA))
    assert rows(table.read()) == [("a", 1), ("c", 3)]


def test_overlapping_appends_both_survive(spark, tmp_path):
    root, seed = str(tmp_path / "t"), str(tmp_path / "seed.parquet")
    spark.createDataFrame([("a", 1), ("a", 2)], SCHEMA).write.parquet(seed)
    one, two, third = (VersionedTable(spark, root, SCHEMA, seed, key="url") for _ in range(3))
    # Both runs read the store before either writes, and both find "c".
    one.read(), two.read()
    one.append(spark.createDataFrame([("b", 1), ("c", 1)], SCHEMA))
    two.append(spark.createDataFrame([("c", 2), ("d", 2)], SCHEMA))
    assert rows(third.read()) == [("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 2)]
    assert rows(third.added()) == [("b", 1), ("c", 1), ("d", 2)]
    third.append(spark.createDataFrame([("e", 3)], SCHEMA))
    assert rows(one.read())[-2:] == [("d", 2), ("e", 3)]


def test_an_append_survives_a_replace_computed_before_it(spark, tmp_path):
    root = str(tmp_path / "t")
    archive, ingest = (VersionedTable(spark, root, SCHEMA) for _ in range(2))
    archive.write(spark.createDataFrame([("old", 1), ("kept", 2)], SCHEMA))
    kept = archive.read().filter("n = 2")
    ingest.append(spark.createDataFrame([("new", 3)], SCHEMA))
    archive.write(kept)
    assert rows(ingest.read()) == [("kept", 2), ("new", 3)]


def test_every_replace_counts_once(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), SCHEMA)
    for n in range(3):
        table.write(spark.createDataFrame([("a", n)], SCHEMA))
    assert [change.version[:12] for change in table._changes()] == [f"{n:012d}" for n in (1, 2, 3)]
    assert rows(table.read()) == [("a", 2)]


def test_a_named_write_happens_once(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), SCHEMA)
    part = table.append(spark.createDataFrame([("a", 1)], SCHEMA), once="batch-1")
    table.append(spark.createDataFrame([("b", 2)], SCHEMA), once="batch-11")
    assert table.append(spark.createDataFrame([("a", 3)], SCHEMA), once="batch-1") == part
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1), ("b", 2)]
