"""Versioned tables: replacing a table, replacing single partitions, missing tables."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from candlewick.sources import store

SCHEMA = T.StructType([T.StructField("v", T.LongType()), T.StructField("day", T.StringType())])


def test_write_replaces_table(spark, scratch):
    path = f"{scratch}/t"
    store.write_table(spark.createDataFrame([(1, "a")], SCHEMA), path)
    store.write_table(spark.createDataFrame([(2, "b"), (3, "c")], SCHEMA), path)
    assert sorted(r.v for r in store.read_table(spark, path, SCHEMA).collect()) == [2, 3]


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        store.read_table(spark, f"{scratch}/none", SCHEMA)


def test_partition_rewrite_replaces_only_its_partitions(spark, scratch):
    path = f"{scratch}/p"
    store.write_partitions(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), path, ["day"])
    store.write_partitions(spark.createDataFrame([(3, "b")], SCHEMA), path, ["day"])
    got = sorted((r.day, r.v) for r in store.read_partitions(spark, path, SCHEMA, ["day"]).collect())
    assert got == [("a", 1), ("b", 3)]
    store.write_partitions(spark.createDataFrame([(3, "b")], SCHEMA), path, ["day"])
    again = sorted((r.day, r.v) for r in store.read_partitions(spark, path, SCHEMA, ["day"]).collect())
    assert again == got


def test_named_partitions_are_read_without_opening_others(spark, scratch):
    path = f"{scratch}/p"
    store.write_partitions(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], SCHEMA), path, ["day"])
    got = store.read_partitions(spark, path, SCHEMA, ["day"], only={"day=a", "day=c"})
    assert [(r.day, r.v) for r in got.collect()] == [("a", 1)]
    assert all("day=a" in file for file in got.inputFiles())
    assert store.read_partitions(spark, path, SCHEMA, ["day"], only=set()).count() == 0
