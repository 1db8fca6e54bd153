"""Order-line hygiene shared by every job that reads order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lines that a task gets at most, give or take the chance of hashing.
LINES_PER_TASK = 500_000


def unique_lines(detail: DataFrame, cluster_by: str | None = None) -> DataFrame:
    """Order lines with repeated ``sales_order_detail_id`` rows counted once.

    Rows sharing a line id are exact copies, so any one of them stands for the
    line.  With ``cluster_by`` (a column equal on all copies, such as
    ``sales_order_id``) the rows are hash-partitioned and sorted on that column
    first, and copies are told by their neighbours; a task holds one sort that can
    spill, no hash table of its lines, and a following join or aggregation on the
    same column reuses the partitioning and the order.  The number of partitions
    follows the number of rows, so what a task holds, also for sums over other
    columns after the join, does not grow with the table.
    """
    if cluster_by is None:
        return detail.dropDuplicates(["sales_order_detail_id"])
    slots = detail.sparkSession.sparkContext.defaultParallelism
    parts = max(slots, -(-detail.count() // LINES_PER_TASK))
    copies = Window.partitionBy(cluster_by, "sales_order_detail_id").orderBy("sales_order_detail_id")
    return (
        detail.repartition(parts, cluster_by)
        .withColumn("copy", F.row_number().over(copies))
        .filter("copy = 1")
        .drop("copy")
    )
