"""Balanced per-group numbering and prefix sums equal the plain window forms."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import rank_within_groups, running_sum_within_groups


@pytest.fixture(params=[0, 1])
def hot_frame(spark, request):
    rng = random.Random(request.param)
    # one group holds most rows; a NULL group and singleton groups are included
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None]), i, rng.randint(-5, 9)) for i in range(400)]
    rows += [(100 + i, 1000 + i, 1) for i in range(20)]
    return spark.createDataFrame(rows, "g int, s long, v int").repartition(7)


def test_rank_equals_row_number(spark, hot_frame):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = rank_within_groups(hot_frame, ["g"], ["s"], "pos")
        want = hot_frame.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("s")))
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_running_sum_equals_window(spark, hot_frame):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = running_sum_within_groups(hot_frame, ["g"], ["s"], "v", "cs")
        w = Window.partitionBy("g").orderBy("s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        want = hot_frame.withColumn("cs", F.sum("v").over(w))
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_global_numbering_without_groups(spark):
    df = spark.range(0, 1000, 3).select((F.col("id") * 7 % 1000).alias("k")).repartition(5)
    got = rank_within_groups(df, [], ["k"], "n").orderBy("k").collect()
    assert [r.n for r in got] == list(range(1, len(got) + 1))


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("groups", [[], ["g"]])
def test_three_million_rows_keep_their_numbers(spark, adaptive, groups):
    """One group holds nearly all rows; columns besides the keys stay with their row."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        key = (F.col("id") * 7919) % 3_000_000
        rows = spark.range(3_000_000).select(
            F.when(key % 1000 == 0, 2).otherwise(1).alias("g"), key.alias("k"), F.hash("id").alias("extra")
        )
        got = rank_within_groups(rows, groups, ["k"], "n")
        below = F.floor((F.col("k") + 999) / 1000) if groups else F.lit(0)
        want = F.when((F.col("g") == 2) & F.lit(bool(groups)), F.col("k") / 1000 + 1).otherwise(F.col("k") + 1 - below)
        checked = got.agg(F.count("*"), F.countDistinct("k"), F.sum((F.col("n") != want).cast("int"))).first()
        assert tuple(checked) == (3_000_000, 3_000_000, 0)
        summed = running_sum_within_groups(rows.withColumn("one", F.lit(1)), ["g"], ["k"], "one", "s")
        assert summed.groupBy("g").agg(F.countDistinct("s")).agg(F.sum("count(DISTINCT s)")).first()[0] == 3_000_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
