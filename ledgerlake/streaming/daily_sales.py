"""Daily sales per territory, kept up to date while orders and their lines arrive as two streams.

Both streams feed one query.  Each micro-batch is handled with ``foreachBatch``:

* its rows join an append-only log, one folder per batch and bucket of orders;
* the log's rows of the same orders tell which lines are counted from this batch on:
  those whose first copy, or whose order's header, came with it;
* what these lines add to the daily totals is written to a folder of the batch.

Both folders are overwritten when a batch is replayed, and a batch looks only at
itself and earlier ones, so a replay changes nothing.  The daily totals are the sum
over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.schemas import SCHEMAS
from ledgerlake.sources.store import TableStore

LOG = "daily_sales_log"
CHANGES = "daily_sales_changes"
TOTALS = "daily_sales"
BUCKETS = 32


def apply_sales_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Log one micro-batch of orders and lines, and write what it adds to the daily totals."""
    bucket = F.pmod(F.hash("sales_order_id"), F.lit(BUCKETS))
    placed = batch.withColumn("bucket", bucket).repartitionByRange("bucket", "sales_order_id")
    placed.write.mode("overwrite").partitionBy("bucket").parquet(f"{store.path(LOG)}/batch={batch_id}")
    log = store.read(LOG)
    if log is None:
        return
    arrived = log.filter(F.col("batch") == batch_id)
    buckets = [r["bucket"] for r in arrived.select("bucket").distinct().collect()]
    known = log.filter((F.col("batch") <= batch_id) & F.col("bucket").isin(buckets)).join(
        arrived.select("sales_order_id").distinct(), "sales_order_id", "left_semi"
    )
    orders = (
        known.filter(F.col("sales_order_detail_id").isNull())
        .groupBy("sales_order_id")
        .agg(F.min("batch").alias("order_batch"), F.first(F.struct("day", "territory_id")).alias("place"))
    )
    lines = (
        known.filter(F.col("sales_order_detail_id").isNotNull())
        .groupBy("sales_order_id", "sales_order_detail_id")
        .agg(F.min("batch").alias("line_batch"), F.first(F.struct("order_qty", "line_total")).alias("line"))
    )
    counted = lines.join(orders, "sales_order_id").withColumn(
        "is_new", F.greatest("order_batch", "line_batch") == batch_id
    )
    changes = (
        counted.groupBy("sales_order_id", "place")
        .agg(
            F.every("is_new").cast("int").alias("orders"),
            F.count_if("is_new").alias("lines"),
            F.sum(F.when(F.col("is_new"), F.col("line.order_qty"))).alias("units"),
            F.sum(F.when(F.col("is_new"), F.col("line.line_total"))).alias("revenue"),
        )
        .filter("lines > 0")
        .groupBy("place.day", "place.territory_id")
        .agg(*[F.sum(name).alias(name) for name in ("orders", "units", "revenue")])
    )
    changes.write.mode("overwrite").parquet(f"{store.path(CHANGES)}/batch={batch_id}")


def daily_totals(store: TableStore) -> DataFrame | None:
    """Orders, units and revenue per day and territory over all batches."""
    changes = store.read(CHANGES)
    if changes is None:
        return None
    return changes.groupBy("day", "territory_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
    )


def run_daily_sales_stream(
    spark: SparkSession,
    orders: str,
    lines: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame | None:
    """Process every order and line file now available, store the daily totals and return them.

    ``orders`` and ``lines`` are folders (or globs) of Parquet files.  Rerunning with
    the same checkpoint processes only new files.
    """

    def stream(table: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    headers = stream("sales_order_header", orders).select(
        "sales_order_id", F.to_date("order_date").alias("day"), "territory_id"
    )
    details = stream("sales_order_detail", lines).select(
        "sales_order_id", "sales_order_detail_id", "order_qty", "line_total"
    )
    query = (
        headers.unionByName(details, allowMissingColumns=True)
        .writeStream.foreachBatch(lambda batch, batch_id: apply_sales_batch(store, batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    totals = daily_totals(store)
    return None if totals is None else store.overwrite(TOTALS, totals)
