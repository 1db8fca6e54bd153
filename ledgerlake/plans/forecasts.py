"""Forecasts of the coming quarter, learned only from the orders before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import day_start, month_key
from ledgerlake.operators.lines import unique_lines
from ledgerlake.sources.catalog import Tables


def forecast_product_demand(spark: SparkSession, source_dir: str, quarter_start: str = "2024-10-01") -> DataFrame:
    """Units of each catalog product expected in each month of the quarter.

    All products together are expected to sell what they sold in the same month a
    year before, times the growth of the last three months over the same months of
    the previous year; without sales a year before, the mean of the last three
    months.  Each product takes its share of the last two years' units.
    """
    t = Tables(spark, source_dir)
    start = F.lit(quarter_start).cast("date")
    months_ago = F.months_between(start, F.trunc("order_date", "month")).cast("int")
    orders = t.sales_order_header.filter(
        (F.col("order_date") < day_start(quarter_start))
        & (F.col("order_date") >= F.add_months(start, -24).cast("timestamp_ntz"))
    ).select("sales_order_id", months_ago.alias("ago"))
    lines = unique_lines(
        t.sales_order_detail.select("sales_order_id", "sales_order_detail_id", "product_id", "order_qty"), "sales_order_id"
    )

    def units(first: int, last: int) -> Column:
        return F.sum(F.when(F.col("ago").between(first, last), F.col("order_qty")).otherwise(0))

    sold = (
        lines.join(orders, "sales_order_id")
        .groupBy("product_id")
        .agg(
            F.greatest(units(1, 24), F.lit(0)).alias("units"),
            units(1, 3).alias("recent"),
            units(13, 15).alias("year_before"),
            *[units(13 - month, 13 - month).alias(f"last_{month}") for month in (1, 2, 3)],
        )
    )
    catalog = t.product_catalog.select("product_id").join(sold, "product_id", "left")
    totals = catalog.agg(*[F.sum(name).alias(f"all_{name}") for name in sold.columns[1:]])

    def expected(month: int) -> Column:
        last = F.col(f"all_last_{month}")
        seasonal = F.when(
            (last > 0) & (F.col("all_year_before") > 0), last * F.col("all_recent") / F.col("all_year_before")
        )
        total = F.greatest(F.coalesce(seasonal, F.col("all_recent") / 3), F.lit(0.0))
        share = F.when(F.col("all_units") > 0, F.col("units") / F.col("all_units"))
        return F.struct(
            month_key(F.add_months(start, month - 1)).alias("month"), F.coalesce(share * total, F.lit(0.0)).alias("units")
        )

    # totals is one row
    return (
        catalog.crossJoin(F.broadcast(totals))
        .select("product_id", F.explode(F.array(*[expected(month) for month in (1, 2, 3)])).alias("f"))
        .select("product_id", "f.month", "f.units")
    )


def _order_levels(orders: DataFrame, day: Column) -> DataFrame:
    """Per customer with an order before ``day``: how many there were, and in the last year, on a log scale."""
    moment = day.cast("timestamp_ntz")
    last_year = F.col("order_date") >= F.add_months(day, -12).cast("timestamp_ntz")

    def level(count: Column) -> Column:
        return F.floor(2 * F.log2(count + 1))

    return (
        orders.filter(F.col("order_date") < moment)
        .groupBy("customer_id")
        .agg(level(F.count("*")).alias("ever"), level(F.count_if(last_year)).alias("lately"))
    )


def predict_next_quarter_buyers(
    spark: SparkSession, source_dir: str, quarter_start: str = "2024-10-01", prior_customers: int = 20
) -> DataFrame:
    """Probability that each past customer orders in the quarter.

    It is the share of customers with as many orders who ordered in the quarter
    before, as known at that quarter's start.  Each group of such customers is mixed
    with ``prior_customers`` average ones, so small groups stay near the average.
    """
    start = F.lit(quarter_start).cast("date")
    before = F.add_months(start, -3)
    orders = (
        Tables(spark, source_dir)
        .sales_order_header.select("customer_id", "order_date")
        .filter(F.col("order_date") < day_start(quarter_start))
    )
    buyers = orders.filter(F.col("order_date") >= before.cast("timestamp_ntz")).select("customer_id").distinct()
    known = _order_levels(orders, before).join(buyers.withColumn("bought", F.lit(1)), "customer_id", "left")
    # a row per pair of levels, whose number grows with the logarithm of the orders of one customer
    groups = known.groupBy("ever", "lately").agg(F.count("*").alias("customers"), F.count("bought").alias("bought"))
    average = groups.agg((F.sum("bought") / F.sum("customers")).alias("average"))
    mean = F.coalesce("average", F.lit(0.5))
    mixed = (F.coalesce("bought", F.lit(0)) + prior_customers * mean) / (F.coalesce("customers", F.lit(0)) + prior_customers)
    return (
        _order_levels(orders, start)
        .join(groups, ["ever", "lately"], "left")
        .crossJoin(F.broadcast(average))
        .select("customer_id", mixed.alias("probability"))
    )
