"""Order reports: revenue by geography and salesperson, top spenders, line
statistics, store order views and the monthly sales close.

Totals are summed in decimal (``decimal(19,4)`` money sums to
``decimal(29,4)``).  Repeated order-line rows are copies and count once.
Aggregations run before joins wherever the grain allows it, so the shuffle
carries one row per key instead of one per order.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import (
    compact_date,
    dashed_date,
    day_start,
    days_between,
    month_key,
)
from ledgerlake.functions.text import ci_equals
from ledgerlake.operators.lines import unique_lines
from ledgerlake.sources.catalog import Tables, table_glob
from ledgerlake.sources.store import TableStore
from ledgerlake.streaming.daily_sales import run_daily_sales_stream


def _sales_by_bill_country(t: Tables) -> DataFrame:
    per_address = t.sales_order_header.groupBy(
        F.col("bill_to_address_id").alias("address_id")
    ).agg(F.sum("total_due").alias("total_due"))
    countries = t.address.select("address_id", "country_region_name")
    return (
        per_address.join(countries, "address_id")
        .groupBy("country_region_name")
        .agg(F.sum("total_due").cast(T.DecimalType(29, 4)).alias("total_due"))
    )


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total due per billing country, largest first.

    Headers are first summed per bill-to address, so the join to addresses
    carries one row per address rather than one per order.
    """
    return _sales_by_bill_country(Tables(spark, source_dir)).orderBy(
        F.col("total_due").desc(), "country_region_name"
    )


SALES_BY_COUNTRY_SQL = """
SELECT a.country_region_name, sum(h.total_due)::DECIMAL(29,4) AS total_due
FROM sales_order_header h JOIN address a ON a.address_id = h.bill_to_address_id
GROUP BY a.country_region_name
ORDER BY total_due DESC, a.country_region_name
"""


def top_countries(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` billing countries with the largest total due (ties by name)."""
    return (
        _sales_by_bill_country(Tables(spark, source_dir))
        .orderBy(F.col("total_due").desc(), "country_region_name")
        .limit(n)
    )


TOP_COUNTRIES_SQL = SALES_BY_COUNTRY_SQL + "LIMIT 10\n"


def sales_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total due per salesperson; orders without one are left out."""
    t = Tables(spark, source_dir)
    return (
        t.sales_order_header.filter(F.col("sales_person_id").isNotNull())
        .groupBy("sales_person_id")
        .agg(F.sum("total_due").cast(T.DecimalType(29, 4)).alias("total_due"))
    )


SALES_BY_EMPLOYEE_SQL = """
SELECT sales_person_id, sum(total_due)::DECIMAL(29,4) AS total_due
FROM sales_order_header WHERE sales_person_id IS NOT NULL GROUP BY sales_person_id
"""


def _spend(t: Tables) -> DataFrame:
    return t.sales_order_header.groupBy("customer_id").agg(
        F.sum("total_due").cast(T.DecimalType(29, 4)).alias("total_spent")
    )


def best_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order of the customer(s) whose total spend is the largest; ties all kept."""
    t = Tables(spark, source_dir)
    spend = _spend(t)
    top = spend.agg(F.max("total_spent").alias("total_spent"))
    best = spend.join(F.broadcast(top), "total_spent").select("customer_id")
    return (
        t.sales_order_header.select("sales_order_id", "customer_id", "total_due")
        .join(best, "customer_id", "left_semi")
        .select("sales_order_id", "customer_id", "total_due")
    )


BEST_CUSTOMER_ORDERS_SQL = """
WITH s AS (SELECT customer_id, sum(total_due) AS spent FROM sales_order_header GROUP BY customer_id)
SELECT h.sales_order_id, h.customer_id, h.total_due FROM sales_order_header h
WHERE h.customer_id IN (SELECT customer_id FROM s WHERE spent = (SELECT max(spent) FROM s))
"""


def top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest spend, ties to the lower customer id."""
    return (
        _spend(Tables(spark, source_dir))
        .orderBy(F.col("total_spent").desc(), "customer_id")
        .limit(n)
    )


TOP_CUSTOMERS_SQL = """
SELECT customer_id, sum(total_due)::DECIMAL(29,4) AS total_spent
FROM sales_order_header GROUP BY customer_id
ORDER BY total_spent DESC, customer_id LIMIT 10
"""


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: the total due over all orders."""
    return Tables(spark, source_dir).sales_order_header.agg(
        F.sum("total_due").cast(T.DecimalType(29, 4)).alias("total_due")
    )


TOTAL_REVENUE_SQL = """
SELECT sum(total_due)::DECIMAL(29,4) AS total_due FROM sales_order_header
"""


def employee_orders_for_customer_range(
    spark: SparkSession, source_dir: str, low: str = "A", high: str = "AO"
) -> DataFrame:
    """Order count per salesperson (NULL is a group) for customer codes in [low, high]."""
    t = Tables(spark, source_dir)
    customers = t.customer_account.filter(
        F.col("customer_code").between(low, high)
    ).select("customer_id")
    per_customer = t.sales_order_header.groupBy("customer_id", "sales_person_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_customer.join(customers, "customer_id", "left_semi")
        .groupBy("sales_person_id")
        .agg(F.sum("n").alias("order_count"))
    )


EMPLOYEE_ORDERS_FOR_CUSTOMER_RANGE_SQL = """
SELECT h.sales_person_id, count(*)::BIGINT AS order_count
FROM sales_order_header h JOIN customer_account c ON c.customer_id = h.customer_id
WHERE c.customer_code COLLATE "binary" BETWEEN 'A' AND 'AO'
GROUP BY h.sales_person_id
"""


def first_order_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lowest-id line of the earliest order (ties to the lower id) that has lines."""
    t = Tables(spark, source_dir)
    line_orders = t.sales_order_detail.select("sales_order_id").distinct()
    first = (
        t.sales_order_header.select("sales_order_id", "order_date", "customer_id")
        .join(line_orders, "sales_order_id", "left_semi")
        .orderBy("order_date", "sales_order_id")
        .limit(1)
    )
    lines = t.sales_order_detail.select("sales_order_id", "sales_order_detail_id", "product_id")
    return (
        lines.join(F.broadcast(first), "sales_order_id")
        .orderBy("sales_order_detail_id")
        .limit(1)
        .select("sales_order_id", "order_date", "customer_id", "sales_order_detail_id", "product_id")
    )


FIRST_ORDER_LINE_SQL = """
WITH o AS (
  SELECT h.sales_order_id, h.order_date, h.customer_id FROM sales_order_header h
  WHERE h.sales_order_id IN (SELECT sales_order_id FROM sales_order_detail)
  ORDER BY h.order_date, h.sales_order_id LIMIT 1)
SELECT o.sales_order_id, o.order_date, o.customer_id, d.sales_order_detail_id, d.product_id
FROM o JOIN sales_order_detail d ON d.sales_order_id = o.sales_order_id
ORDER BY d.sales_order_detail_id LIMIT 1
"""


def most_expensive_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All lines of the order with the largest summed line total (ties to the lower id)."""
    t = Tables(spark, source_dir)
    lines = t.sales_order_detail.select(
        "sales_order_id", "sales_order_detail_id", "product_id", "line_total"
    )
    top = (
        unique_lines(lines, cluster_by="sales_order_id")
        .groupBy("sales_order_id")
        .agg(F.sum("line_total").alias("order_total"))
        .orderBy(F.col("order_total").desc(), "sales_order_id")
        .limit(1)
        .select("sales_order_id")
    )
    # one order's lines are picked first, so only they are searched for repeated rows
    return unique_lines(lines.join(F.broadcast(top), "sales_order_id")).select(
        "sales_order_id", "sales_order_detail_id", "product_id", "line_total"
    )


MOST_EXPENSIVE_ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT sales_order_id, sales_order_detail_id, product_id, line_total FROM sales_order_detail),
top AS (SELECT sales_order_id FROM l GROUP BY sales_order_id
        ORDER BY sum(line_total) DESC, sales_order_id LIMIT 1)
SELECT l.* FROM l JOIN top USING (sales_order_id)
"""


def _order_lines(t: Tables, *cols: str) -> DataFrame:
    lines = t.sales_order_detail.select("sales_order_detail_id", *cols)
    return unique_lines(lines, cluster_by="sales_order_id")


def order_quantity_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean (floating point), minimum and maximum line quantity per order."""
    t = Tables(spark, source_dir)
    return (
        _order_lines(t, "sales_order_id", "order_qty")
        .groupBy("sales_order_id")
        .agg(
            F.avg("order_qty").alias("avg_qty"),
            F.min("order_qty").alias("min_qty"),
            F.max("order_qty").alias("max_qty"),
        )
    )


ORDER_QUANTITY_STATS_SQL = """
SELECT sales_order_id, avg(order_qty)::DOUBLE AS avg_qty, min(order_qty) AS min_qty, max(order_qty) AS max_qty
FROM (SELECT DISTINCT sales_order_detail_id, sales_order_id, order_qty FROM sales_order_detail)
GROUP BY sales_order_id
"""


def large_quantity_orders(
    spark: SparkSession, source_dir: str, threshold: int = 300
) -> DataFrame:
    """Orders whose summed line quantity is over ``threshold``."""
    t = Tables(spark, source_dir)
    return (
        _order_lines(t, "sales_order_id", "order_qty")
        .groupBy("sales_order_id")
        .agg(F.sum("order_qty").cast(T.LongType()).alias("total_qty"))
        .filter(F.col("total_qty") > threshold)
    )


LARGE_QUANTITY_ORDERS_SQL = """
SELECT sales_order_id, sum(order_qty)::BIGINT AS total_qty
FROM (SELECT DISTINCT sales_order_detail_id, sales_order_id, order_qty FROM sales_order_detail)
GROUP BY sales_order_id HAVING sum(order_qty) > 300
"""


def orders_since(
    spark: SparkSession, source_dir: str, since: dt.date | str = "2024-06-30"
) -> DataFrame:
    """Order headers dated at or after midnight of ``since`` (pushed into the scan)."""
    t = Tables(spark, source_dir)
    return t.sales_order_header.filter(F.col("order_date") >= day_start(since)).select(
        "sales_order_id", "order_date", "customer_id", "total_due"
    )


ORDERS_SINCE_SQL = """
SELECT sales_order_id, order_date, customer_id, total_due FROM sales_order_header
WHERE order_date >= TIMESTAMP '2024-06-30 00:00:00'
"""


def orders_shipped_to(
    spark: SparkSession, source_dir: str, country: str = "Belmora"
) -> DataFrame:
    """Order headers whose ship-to address lies in ``country`` (case ignored)."""
    t = Tables(spark, source_dir)
    addresses = t.address.filter(ci_equals("country_region_name", country)).select(
        F.col("address_id").alias("ship_to_address_id")
    )
    return t.sales_order_header.select(
        "sales_order_id", "order_date", "ship_to_address_id"
    ).join(addresses, "ship_to_address_id", "left_semi").select(
        "sales_order_id", "order_date", "ship_to_address_id"
    )


ORDERS_SHIPPED_TO_SQL = """
SELECT h.sales_order_id, h.order_date, h.ship_to_address_id
FROM sales_order_header h JOIN address a ON a.address_id = h.ship_to_address_id
WHERE lower(a.country_region_name) = 'belmora'
"""


def orders_above_total(
    spark: SparkSession, source_dir: str, amount: Decimal | str = "5000"
) -> DataFrame:
    """Order headers with total due over ``amount``."""
    t = Tables(spark, source_dir)
    return t.sales_order_header.filter(
        F.col("total_due") > F.lit(Decimal(str(amount)))
    ).select("sales_order_id", "total_due")


ORDERS_ABOVE_TOTAL_SQL = """
SELECT sales_order_id, total_due FROM sales_order_header WHERE total_due > 5000
"""


def most_expensive_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order with the largest total due (ties to the lower id), with its date."""
    t = Tables(spark, source_dir)
    return (
        t.sales_order_header.select("sales_order_id", "order_date", "total_due")
        .orderBy(F.col("total_due").desc(), "sales_order_id")
        .limit(1)
    )


MOST_EXPENSIVE_ORDER_DATE_SQL = """
SELECT sales_order_id, order_date, total_due FROM sales_order_header
ORDER BY total_due DESC, sales_order_id LIMIT 1
"""


def format_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order date as 'MM-dd-yyyy' and as 'yyyyMMdd' text."""
    t = Tables(spark, source_dir)
    return t.sales_order_header.select(
        "sales_order_id",
        dashed_date("order_date").alias("order_date_dashed"),
        compact_date("order_date").alias("order_date_compact"),
    )


FORMAT_ORDER_DATES_SQL = """
SELECT sales_order_id, strftime(order_date, '%m-%d-%Y') AS order_date_dashed,
       strftime(order_date, '%Y%m%d') AS order_date_compact
FROM sales_order_header
"""


def store_order_lines(t: Tables, product_filter=None, order_filter=None) -> DataFrame:
    """Unique lines of store customers' orders with store, date and product name.

    Store orders are headers whose customer account has a store.  Lines whose
    product is not in the catalog are left out.
    """
    stores = t.customer_account.filter(F.col("store_id").isNotNull()).select(
        "customer_id", "store_name"
    )
    headers = t.sales_order_header
    if order_filter is not None:
        headers = headers.filter(order_filter)
    headers = headers.select("sales_order_id", "customer_id", "order_date").join(
        stores, "customer_id"
    )
    products = t.product_catalog
    if product_filter is not None:
        products = products.filter(product_filter)
    products = products.select("product_id", "product_name")
    lines = unique_lines(
        t.sales_order_detail.select(
            "sales_order_detail_id", "sales_order_id", "product_id", "order_qty", "unit_price"
        ),
        cluster_by="sales_order_id",
    )
    return lines.join(headers, "sales_order_id").join(products, "product_id")


def customer_orders_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store customers' order lines with the undiscounted amount quantity x price."""
    t = Tables(spark, source_dir)
    v = store_order_lines(t).select(
        "sales_order_detail_id",
        "store_name",
        "sales_order_id",
        "order_date",
        "product_name",
        "order_qty",
        "unit_price",
        (F.col("order_qty") * F.col("unit_price")).alias("line_amount"),
    )
    v.createOrReplaceTempView("customer_orders_view")
    return v


CUSTOMER_ORDERS_VIEW_SQL = """
WITH l AS (SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, order_qty, unit_price
           FROM sales_order_detail)
SELECT l.sales_order_detail_id, c.store_name, h.sales_order_id, h.order_date, p.product_name,
       l.order_qty, l.unit_price, (l.order_qty * l.unit_price)::DECIMAL(30,4) AS line_amount
FROM l JOIN sales_order_header h ON h.sales_order_id = l.sales_order_id
JOIN customer_account c ON c.customer_id = h.customer_id AND c.store_id IS NOT NULL
JOIN product_catalog p ON p.product_id = l.product_id
"""


def customer_orders_yesterday(
    spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Store order lines placed on the day before ``as_of``, at any time of day.

    Without ``as_of`` the day is the latest calendar day that has such a line.
    """
    t = Tables(spark, source_dir)
    if as_of is None:
        latest = store_order_lines(t).agg(F.max(F.to_date("order_date"))).first()[0]
        day = latest
    else:
        day = dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=1)
    if day is None:
        v = store_order_lines(t).where(F.lit(False))
    else:
        # a literal day range on the header scan is pushed into Parquet
        v = store_order_lines(t, order_filter=days_between("order_date", day, day))
    return v.withColumn("order_day", F.to_date("order_date")).select(
        "sales_order_detail_id",
        "store_name",
        "sales_order_id",
        "order_day",
        "product_name",
        "order_qty",
        "unit_price",
        (F.col("order_qty") * F.col("unit_price")).alias("line_amount"),
    )


CUSTOMER_ORDERS_YESTERDAY_SQL = """
WITH v AS (""" + CUSTOMER_ORDERS_VIEW_SQL + """)
SELECT sales_order_detail_id, store_name, sales_order_id, order_date::DATE AS order_day,
       product_name, order_qty, unit_price, line_amount
FROM v WHERE order_date::DATE = (SELECT max(order_date::DATE) FROM v)
"""


def ended_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store order lines of products that have a sell-end date."""
    t = Tables(spark, source_dir)
    v = store_order_lines(t, product_filter=F.col("sell_end_date").isNotNull())
    return v.select(
        "sales_order_detail_id", "store_name", "product_name", "order_qty", "unit_price"
    )


ENDED_PRODUCT_SALES_SQL = """
WITH l AS (SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, order_qty, unit_price
           FROM sales_order_detail)
SELECT l.sales_order_detail_id, c.store_name, p.product_name, l.order_qty, l.unit_price
FROM l JOIN sales_order_header h ON h.sales_order_id = l.sales_order_id
JOIN customer_account c ON c.customer_id = h.customer_id AND c.store_id IS NOT NULL
JOIN product_catalog p ON p.product_id = l.product_id
WHERE p.sell_end_date IS NOT NULL
"""


def geography_level_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per billing country code: distinct states, cities, customers and orders with orders."""
    t = Tables(spark, source_dir)
    geo = t.address.select(
        F.col("address_id").alias("bill_to_address_id"),
        "country_region_code",
        "state_province_code",
        "city",
    )
    # one row per (address, customer) with its distinct orders, so the address join
    # and the distinct counts carry far fewer rows than the headers
    per_address = t.sales_order_header.groupBy("bill_to_address_id", "customer_id").agg(
        F.count_distinct("sales_order_id").alias("n")
    )
    return (
        per_address.join(geo, "bill_to_address_id")
        .groupBy("country_region_code")
        .agg(
            F.count_distinct("state_province_code").alias("states"),
            F.count_distinct("state_province_code", "city").alias("cities"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("n").alias("orders"),
        )
    )


GEOGRAPHY_LEVEL_COUNTS_SQL = """
SELECT a.country_region_code,
       count(DISTINCT a.state_province_code) AS states,
       count(DISTINCT (a.state_province_code, a.city)) AS cities,
       count(DISTINCT h.customer_id) AS customers,
       count(DISTINCT h.sales_order_id) AS orders
FROM sales_order_header h JOIN address a ON a.address_id = h.bill_to_address_id
GROUP BY a.country_region_code
"""


def country_rollup_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, total due, lines and units rolled up to the billing country.

    Lines are summed per order before the join so no fact counts twice;
    countries whose four totals add to zero or less are dropped.
    """
    t = Tables(spark, source_dir)
    per_order_lines = (
        unique_lines(
            t.sales_order_detail.select("sales_order_id", "sales_order_detail_id", "order_qty"),
            cluster_by="sales_order_id",
        )
        .groupBy("sales_order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("order_qty").cast(T.LongType()).alias("units"),
        )
    )
    geo = t.address.select(F.col("address_id").alias("bill_to_address_id"), "country_region_name")
    per_address = (
        t.sales_order_header.select("sales_order_id", "bill_to_address_id", "total_due")
        .join(per_order_lines, "sales_order_id", "left")
        .groupBy("bill_to_address_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_due").alias("total_due"),
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
        )
    )
    rolled = (
        per_address.join(geo, "bill_to_address_id")
        .groupBy("country_region_name")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("total_due").cast(T.DecimalType(29, 4)).alias("total_due"),
            F.coalesce(F.sum("line_count"), F.lit(0)).cast(T.LongType()).alias("line_count"),
            F.coalesce(F.sum("units"), F.lit(0)).cast(T.LongType()).alias("units"),
        )
    )
    return rolled.filter(
        F.col("order_count") + F.col("total_due") + F.col("line_count") + F.col("units") > 0
    )


COUNTRY_ROLLUP_METRICS_SQL = """
WITH l AS (SELECT DISTINCT sales_order_detail_id, sales_order_id, order_qty FROM sales_order_detail),
pl AS (SELECT sales_order_id, count(*) AS line_count, sum(order_qty) AS units FROM l GROUP BY sales_order_id),
r AS (
  SELECT a.country_region_name, count(*)::BIGINT AS order_count,
         sum(h.total_due)::DECIMAL(29,4) AS total_due,
         coalesce(sum(pl.line_count), 0)::BIGINT AS line_count,
         coalesce(sum(pl.units), 0)::BIGINT AS units
  FROM sales_order_header h JOIN address a ON a.address_id = h.bill_to_address_id
  LEFT JOIN pl ON pl.sales_order_id = h.sales_order_id
  GROUP BY a.country_region_name)
SELECT * FROM r WHERE order_count + total_due + line_count + units > 0
"""


def month_end_sales_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly close: orders, customers, total due, line revenue and the best product."""
    t = Tables(spark, source_dir)
    headers = t.sales_order_header.select(
        "sales_order_id", "customer_id", "total_due", month_key("order_date").alias("month")
    )
    per_month = headers.groupBy("month").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_due").cast(T.DecimalType(29, 4)).alias("total_due"),
    )
    lines = unique_lines(
        t.sales_order_detail.select(
            "sales_order_id", "sales_order_detail_id", "product_id", "line_total"
        ),
        cluster_by="sales_order_id",
    )
    product_month = (
        lines.join(headers.select("sales_order_id", "month"), "sales_order_id")
        .groupBy("month", "product_id")
        .agg(F.sum("line_total").alias("revenue"))
    )
    best = product_month.groupBy("month").agg(
        F.sum("revenue").alias("line_revenue"),
        F.min(
            F.struct((-F.col("revenue")).alias("neg_revenue"), F.col("product_id"))
        )["product_id"].alias("top_product_id"),
    )
    return per_month.join(best, "month", "left").select(
        "month",
        "order_count",
        "customers",
        "total_due",
        F.coalesce("line_revenue", F.lit(0)).cast(T.DecimalType(38, 6)).alias("line_revenue"),
        "top_product_id",
    )


MONTH_END_SALES_CLOSE_SQL = """
WITH h AS (SELECT sales_order_id, customer_id, total_due, strftime(order_date, '%Y-%m') AS month
           FROM sales_order_header),
m AS (SELECT month, count(*)::BIGINT AS order_count, count(DISTINCT customer_id)::BIGINT AS customers,
             sum(total_due)::DECIMAL(29,4) AS total_due FROM h GROUP BY month),
l AS (SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, line_total FROM sales_order_detail),
pm AS (SELECT h.month, l.product_id, sum(l.line_total) AS revenue
       FROM l JOIN h ON h.sales_order_id = l.sales_order_id GROUP BY h.month, l.product_id),
b AS (SELECT month, sum(revenue) AS line_revenue,
             arg_min(product_id, (-revenue, product_id)) AS top_product_id
      FROM pm GROUP BY month)
SELECT m.month, m.order_count, m.customers, m.total_due,
       coalesce(b.line_revenue, 0)::DECIMAL(38,6) AS line_revenue, b.top_product_id
FROM m LEFT JOIN b ON b.month = m.month
"""


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read orders and lines as two streams into stored daily totals per territory, and return these.

    A rerun resumes from the stream's checkpoint and counts nothing twice.
    """
    store = TableStore.for_dataset(spark, source_dir)
    totals = run_daily_sales_stream(
        spark,
        table_glob(source_dir, "sales_order_header"),
        table_glob(source_dir, "sales_order_detail"),
        store,
        store.path("_checkpoints/daily_sales_stream"),
    )
    if totals is None:
        columns = "day date, territory_id int, orders bigint, units bigint, revenue decimal(38,6)"
        return spark.createDataFrame([], columns)
    return totals


STREAM_DAILY_SALES_SQL = """
SELECT order_date::DATE AS day, territory_id, count(DISTINCT sales_order_id) AS orders,
       sum(order_qty)::BIGINT AS units, sum(line_total)::DECIMAL(38,6) AS revenue
FROM (SELECT DISTINCT sales_order_detail_id, sales_order_id, order_qty, line_total FROM sales_order_detail)
JOIN sales_order_header USING (sales_order_id)
GROUP BY order_date::DATE, territory_id
"""
