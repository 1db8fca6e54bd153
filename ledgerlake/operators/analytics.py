"""Generic analytical operators over DataFrames, parameterised by column names.

Each operator reduces its input with an aggregation (map-side combined)
before any window, so a window only ever sees one row per (key, day) or per
(key, month) and no window partition grows with the raw row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import days_between


def date_islands(df: DataFrame, keys: list[str], date_col: str) -> DataFrame:
    """Runs of consecutive calendar days per key.

    Several rows on one day count once.  A day minus its rank among the key's
    days is constant along a run, which names the island.
    Returns ``keys + [start_day, end_day, days]``.
    """
    days = df.select(*keys, F.to_date(date_col).alias("day")).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    return (
        days.withColumn("island", F.date_sub("day", rank))
        .groupBy(*keys, "island")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count(F.lit(1)).cast(T.IntegerType()).alias("days"),
        )
        .drop("island")
    )


def symmetric_pairs(df: DataFrame, x: str, y: str, distinct_rows: bool = False) -> DataFrame:
    """Distinct (x, y) with x <= y whose mirror (y, x) also occurs.

    A pair (x, x) is its own mirror, so one row qualifies it; with
    ``distinct_rows`` it needs two rows.
    """
    counted = df.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(
        F.count(F.lit(1)).alias("n")
    )
    pairs = counted.select("x", "y")
    if distinct_rows:
        pairs = counted.filter((F.col("x") != F.col("y")) | (F.col("n") > 1)).select("x", "y")
    mirror = counted.select(F.col("y").alias("x"), F.col("x").alias("y"))
    return (
        pairs.filter(F.col("x") <= F.col("y"))
        .join(mirror, ["x", "y"], "left_semi")
        .select(F.col("x").alias(x), F.col("y").alias(y))
    )


def daily_streak_leaders(
    activity: DataFrame,
    entity: str,
    ts: str,
    start: dt.date | str,
    end: dt.date | str,
) -> DataFrame:
    """Per active day in [start, end]: entities active on every day since ``start``,
    and the day's most active entity (ties to the lower id).

    Returns ``day, streak_count, leader_id``.
    """
    start_d = F.lit(str(start)).cast(T.DateType())
    daily = (
        activity.filter(F.col(entity).isNotNull() & days_between(ts, start, end))
        .groupBy(F.col(entity).alias("entity"), F.to_date(ts).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    nth_day = F.row_number().over(Window.partitionBy("entity").orderBy("day"))
    unbroken = nth_day == F.datediff("day", start_d) + 1
    return (
        daily.withColumn("unbroken", unbroken)
        .groupBy("day")
        .agg(
            F.count(F.when(F.col("unbroken"), True)).alias("streak_count"),
            F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("entity")))["entity"].alias(
                "leader_id"
            ),
        )
    )


def manhattan_extent(df: DataFrame, x: str, y: str, scale: int = 4) -> DataFrame:
    """One row: (max x - min x) + (max y - min y) over rows with both values."""
    both = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return both.agg(
        ((F.max(x) - F.min(x)) + (F.max(y) - F.min(y)))
        .cast(T.DecimalType(12, scale))
        .alias("extent")
    )


def share_within_group(
    df: DataFrame, group: str, part: str, value: str, digits: int = 2
) -> DataFrame:
    """Sum of ``value`` per (group, part) and its percentage of the group's sum.

    The percentage is NULL when the group's sum is 0.  The group total is a
    window over the already aggregated rows, not a join back.
    """
    sums = df.groupBy(group, part).agg(F.sum(value).alias(value))
    total = F.sum(value).over(Window.partitionBy(group))
    scale = sums.schema[value].dataType.scale if isinstance(
        sums.schema[value].dataType, T.DecimalType
    ) else 0
    num = F.col(value).cast(T.DecimalType(28, scale)) * 100
    den = total.cast(T.DecimalType(28, scale))
    pct = F.round(F.try_divide(num.cast(T.DecimalType(28, scale)), den), digits)
    return sums.withColumn("share_pct", pct.cast(T.DoubleType()))


def _round_ratio(num: Column, den: Column, digits: int, factor: int = 100) -> Column:
    """``round(factor * num / den, digits)`` as decimal; NULL unless den > 0."""
    n = (num.cast(T.DecimalType(28, 6)) * factor).cast(T.DecimalType(28, 6))
    d = den.cast(T.DecimalType(28, 6))
    return F.when(den > 0, F.round(F.try_divide(n, d), digits))


def monthly_ratio_change(
    monthly: DataFrame, unit: str, month: str, num: str, den: str, digits: int = 2
) -> DataFrame:
    """Add ``ratio`` = 100 x num / den per (unit, month), the previous month's ratio and
    the change in points and percent.

    ``monthly`` holds one row per unit and month.  Ratios are rounded before
    they are compared; the previous month is the unit's last earlier month
    present.  Results are doubles; the arithmetic is decimal.
    """
    ratio = _round_ratio(F.col(num), F.col(den), digits)
    prev = F.lag("ratio_d").over(Window.partitionBy(unit).orderBy(month))
    with_prev = monthly.withColumn("ratio_d", ratio).withColumn("prev_d", prev)
    change_pct = F.when(
        F.col("prev_d") > 0,
        F.round(
            F.try_divide(
                ((F.col("ratio_d") - F.col("prev_d")) * 100).cast(T.DecimalType(28, 6)),
                F.col("prev_d").cast(T.DecimalType(28, 6)),
            ),
            digits,
        ),
    )
    return with_prev.select(
        "*",
        F.col("ratio_d").cast(T.DoubleType()).alias("ratio"),
        F.col("prev_d").cast(T.DoubleType()).alias("prev_ratio"),
        (F.col("ratio_d") - F.col("prev_d")).cast(T.DoubleType()).alias("change_points"),
        change_pct.cast(T.DoubleType()).alias("change_pct"),
    ).drop("ratio_d", "prev_d")


def monthly_weighted_average(
    monthly: DataFrame, unit: str, month: str, weighted_sum: str, weight: str, digits: int = 2
) -> DataFrame:
    """Add the rounded weighted mean ``weighted_sum / weight`` per (unit, month), the
    previous month's value and the difference.  NULL where the weight is 0.
    """
    mean = F.round(
        F.try_divide(
            F.col(weighted_sum).cast(T.DecimalType(28, 6)),
            F.col(weight).cast(T.DecimalType(28, 0)),
        ),
        digits,
    )
    prev = F.lag("mean_d").over(Window.partitionBy(unit).orderBy(month))
    return (
        monthly.withColumn("mean_d", mean)
        .withColumn("prev_d", prev)
        .select(
            "*",
            F.col("mean_d").cast(T.DoubleType()).alias("weighted_price"),
            F.col("prev_d").cast(T.DoubleType()).alias("prev_price"),
            (F.col("mean_d") - F.col("prev_d")).cast(T.DoubleType()).alias("diff"),
        )
        .drop("mean_d", "prev_d")
    )
