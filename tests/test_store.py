"""Stored tables survive failed writes."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.sources.store import BucketedTable, TableStore


def test_failed_overwrite_keeps_the_old_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("t") is None
    store.overwrite("t", spark.range(5))
    broken = spark.range(100).repartition(4).select(F.when(F.col("id") < 50, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        store.overwrite("t", broken)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4]


def test_overwrite_may_read_the_old_table_and_append_extends_the_new_one(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.overwrite("t", spark.range(3))
    store.overwrite("t", store.read("t").where("id > 0"))
    store.append("t", spark.range(7, 8))
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2, 7]


def test_a_failed_commit_leaves_the_whole_earlier_set(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.committed("book") is None
    store.commit("book", {"lines": spark.range(3), "stock": spark.range(2)})
    broken = spark.range(4).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        store.commit("book", {"lines": spark.range(9), "stock": broken})
    assert {name: table.count() for name, table in store.committed("book").items()} == {"lines": 3, "stock": 2}


def test_bucketed_table_replaces_only_some_buckets(spark, tmp_path):
    table = BucketedTable(TableStore(spark, str(tmp_path)), "t", "id", buckets=4)
    assert table.read() is None
    table.replace(spark.range(100).withColumn("v", F.lit(1)))
    folders = table._folders()
    some = table.buckets_of(spark.range(1))
    changed = table.read(some).withColumn("v", F.lit(2))
    table.replace(changed, some)
    kept = {b: f for b, f in table._folders().items() if b not in some}
    assert len(kept) == 3 and all(folders[b] == f for b, f in kept.items())
    rows = {r.id: r.v for r in table.read().collect()}
    assert len(rows) == 100 and rows[0] == 2 and 1 in rows.values()
    table.clear()
    assert table.read() is None
