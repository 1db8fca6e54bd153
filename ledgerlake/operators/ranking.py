"""Row numbers, running totals and neighbours within groups that stay balanced when one group is huge.

``Window.partitionBy(g).orderBy(o)`` sends every row of a group to one task, so
a group holding a third of the data becomes one third of the job on one core.
Here Spark samples the sort keys instead and cuts the rows into ranges, also
within a group.  The ranges are written to the checkpoint folder once; a row's
number is its position inside its range plus the rows of its group in earlier
ranges.  Those offsets come from a table of one row per range and group, and
both it and the rows are read from the same written copy, so they always agree.
Neighbours in another range are the first and last rows of the ranges around it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir


def _in_ranges(df: DataFrame, group_cols: list[str], order_cols: list[Column | str]) -> DataFrame:
    """The rows with their range ``_part`` and their place ``_pos`` in it, computed once."""
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in [*group_cols, *order_cols]]
    return (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )


def _with_earlier(
    placed: DataFrame, group_cols: list[str], total: Column, combine: Callable[[str], Column] = F.sum, start: int | None = 0
) -> DataFrame:
    """Adds ``_earlier``, the ``total`` of the row's group in earlier ranges, and the group's first ``_pos`` here."""
    aliases = [f"_g{i}" for i in range(len(group_cols))]
    pieces = placed.groupBy(
        F.col("_part").alias("_opart"), *[F.col(c).alias(a) for c, a in zip(group_cols, aliases)]
    ).agg(total.alias("_total"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*aliases).orderBy("_opart").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_earlier", F.coalesce(combine("_total").over(before), F.lit(start))).drop("_total")
    same = [F.col("_part") == F.col("_opart")] + [F.col(c).eqNullSafe(F.col(a)) for c, a in zip(group_cols, aliases)]
    return placed.join(offsets, same).drop("_opart", *aliases)


def rank_within_groups(
    df: DataFrame, group_cols: list[str], order_cols: list[Column | str], name: str = "position"
) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... per group in ``order_cols`` order.

    ``order_cols`` must make the order total within a group (end with a key),
    so the numbering is deterministic and equals ``row_number()``.  With no
    group columns the whole frame is numbered.
    """
    placed = _with_earlier(_in_ranges(df, group_cols, order_cols), group_cols, F.count(F.lit(1)))
    number = F.col("_earlier") + F.col("_pos") - F.col("_first") + 1
    return placed.withColumn(name, number).drop("_part", "_pos", "_first", "_earlier")


def running_sum_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    value: str,
    name: str = "running_sum",
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the group's rows up to and including
    this one, in ``order_cols`` order (which must be total within a group)."""
    placed = _with_earlier(_in_ranges(df, group_cols, order_cols), group_cols, F.sum(value))
    piece = Window.partitionBy("_part", *group_cols).orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return placed.withColumn(name, F.col("_earlier") + F.sum(value).over(piece)).drop(
        "_part", "_pos", "_first", "_earlier"
    )


def running_max_within_groups(
    df: DataFrame, group_cols: list[str], order_cols: list[Column | str], value: str, name: str = "running_max"
) -> DataFrame:
    """Add ``name`` = largest ``value`` of the group's rows up to and including this
    one; NULL values are passed over.  Rows equal in ``order_cols`` must not differ in what they may see."""
    placed = _with_earlier(_in_ranges(df, group_cols, order_cols), group_cols, F.max(value), F.max, None)
    piece = Window.partitionBy("_part", *group_cols).orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return placed.withColumn(name, F.greatest("_earlier", F.max(value).over(piece))).drop(
        "_part", "_pos", "_first", "_earlier"
    )


def neighbours_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    next_cols: dict[str, str] | None = None,
    prev_cols: dict[str, str] | None = None,
    last: str = "is_last",
) -> DataFrame:
    """Add columns of the group's next and previous row in ``order_cols`` order (total within a group).

    ``next_cols`` and ``prev_cols`` map a column to the name it gets; where there is
    no such row they are NULL.  ``last`` marks each group's final row.
    """
    placed = _in_ranges(df, group_cols, order_cols)
    wanted = list(dict.fromkeys([*group_cols, *(next_cols or {}), *(prev_cols or {})]))
    row = F.struct(*wanted)
    # one row per range, so a single ordered window over them stays small
    ranges = Window.orderBy("_part")
    edges = (
        placed.groupBy("_part")
        .agg(F.min_by(row, "_pos").alias("_head"), F.max_by(row, "_pos").alias("_tail"))
        .select("_part", F.lead("_head").over(ranges).alias("_after"), F.lag("_tail").over(ranges).alias("_before"))
    )
    inside = Window.partitionBy("_part").orderBy("_pos")
    beside = placed.join(edges, "_part").withColumns(
        {"_next": F.coalesce(F.lead(row).over(inside), "_after"), "_prev": F.coalesce(F.lag(row).over(inside), "_before")}
    )

    def same_group(side: str) -> Column:
        same = F.col(side).isNotNull()
        for c in group_cols:
            same = same & F.col(side)[c].eqNullSafe(F.col(c))
        return same

    found = {last: ~same_group("_next")}
    for side, cols in (("_next", next_cols), ("_prev", prev_cols)):
        found |= {name: F.when(same_group(side), F.col(side)[c]) for c, name in (cols or {}).items()}
    kept = [c for c in df.columns if c not in found]
    return beside.select(*kept, *[value.alias(name) for name, value in found.items()])
