"""Product reports: catalog listings, sales by product, vendors, stock and primes.

Order lines are filtered by product or order *before* repeated rows are
removed, so the de-duplicating shuffle only carries the lines a report needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import days_between
from ledgerlake.functions.text import ci_equals, ci_startswith
from ledgerlake.operators.baskets import pair_counts
from ledgerlake.operators.lines import unique_lines
from ledgerlake.operators.sequences import prime_numbers
from ledgerlake.sources.catalog import Tables


def products_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product's id, name and number, by name (binary order) then id."""
    t = Tables(spark, source_dir)
    return t.product_catalog.select("product_id", "product_name", "product_number").orderBy(
        "product_name", "product_id"
    )


PRODUCTS_SORTED_SQL = """
SELECT product_id, product_name, product_number FROM product_catalog
ORDER BY product_name COLLATE "binary", product_id
"""


def products_by_prefix(spark: SparkSession, source_dir: str, prefix: str = "A") -> DataFrame:
    """Products whose name starts with ``prefix``, case ignored."""
    t = Tables(spark, source_dir)
    return t.product_catalog.filter(ci_startswith("product_name", prefix)).select(
        "product_id", "product_name", "product_number"
    )


PRODUCTS_BY_PREFIX_SQL = """
SELECT product_id, product_name, product_number FROM product_catalog
WHERE starts_with(lower(product_name), 'a')
"""


def discontinued_products_ordered(
    spark: SparkSession,
    source_dir: str,
    start: dt.date | str = "2022-01-01",
    end: dt.date | str = "2022-12-31",
) -> DataFrame:
    """Discontinued products with a line in an order dated in [start, end] (whole days)."""
    t = Tables(spark, source_dir)
    orders = t.sales_order_header.filter(days_between("order_date", start, end)).select(
        "sales_order_id"
    )
    ordered = (
        t.sales_order_detail.select("sales_order_id", "product_id")
        .join(orders, "sales_order_id", "left_semi")
        .select("product_id")
        .distinct()
    )
    return (
        t.product_catalog.filter(F.col("discontinued_date").isNotNull())
        .select("product_id", "product_name")
        .join(ordered, "product_id", "left_semi")
    )


DISCONTINUED_PRODUCTS_ORDERED_SQL = """
SELECT p.product_id, p.product_name FROM product_catalog p
WHERE p.discontinued_date IS NOT NULL AND EXISTS (
  SELECT 1 FROM sales_order_detail d JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
  WHERE d.product_id = p.product_id AND h.order_date::DATE BETWEEN DATE '2022-01-01' AND DATE '2022-12-31')
"""


def order_product_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order id and product name of every unique line whose product is in the catalog."""
    t = Tables(spark, source_dir)
    lines = unique_lines(
        t.sales_order_detail.select("sales_order_detail_id", "sales_order_id", "product_id")
    )
    return lines.join(t.product_catalog.select("product_id", "product_name"), "product_id").select(
        "sales_order_detail_id", "sales_order_id", "product_name"
    )


ORDER_PRODUCT_NAMES_SQL = """
SELECT DISTINCT d.sales_order_detail_id, d.sales_order_id, p.product_name
FROM sales_order_detail d JOIN product_catalog p ON p.product_id = d.product_id
"""


def product_postal_codes(
    spark: SparkSession, source_dir: str, product: str = "Summit Bottle-100"
) -> DataFrame:
    """Distinct ship-to postal codes of orders with a line of ``product`` (namesakes count)."""
    t = Tables(spark, source_dir)
    products = t.product_catalog.filter(ci_equals("product_name", product)).select("product_id")
    orders = (
        t.sales_order_detail.select("sales_order_id", "product_id")
        .join(products, "product_id", "left_semi")
        .select("sales_order_id")
    )
    ship_to = t.sales_order_header.select(
        "sales_order_id", F.col("ship_to_address_id").alias("address_id")
    ).join(orders, "sales_order_id", "left_semi")
    return (
        t.address.select("address_id", "postal_code")
        .join(ship_to, "address_id", "left_semi")
        .select("postal_code")
        .distinct()
    )


PRODUCT_POSTAL_CODES_SQL = """
SELECT DISTINCT a.postal_code FROM address a
JOIN sales_order_header h ON h.ship_to_address_id = a.address_id
WHERE h.sales_order_id IN (
  SELECT d.sales_order_id FROM sales_order_detail d JOIN product_catalog p ON p.product_id = d.product_id
  WHERE lower(p.product_name) = lower('Summit Bottle-100'))
"""


def products_shipped_to(
    spark: SparkSession, source_dir: str, country: str = "Belmora"
) -> DataFrame:
    """Distinct names of products on orders shipped to ``country`` (case ignored)."""
    t = Tables(spark, source_dir)
    addresses = t.address.filter(ci_equals("country_region_name", country)).select(
        F.col("address_id").alias("ship_to_address_id")
    )
    orders = t.sales_order_header.select("sales_order_id", "ship_to_address_id").join(
        addresses, "ship_to_address_id", "left_semi"
    )
    shipped = (
        t.sales_order_detail.select("sales_order_id", "product_id")
        .join(orders.select("sales_order_id"), "sales_order_id", "left_semi")
        .select("product_id")
        .distinct()
    )
    return (
        t.product_catalog.select("product_id", "product_name")
        .join(shipped, "product_id", "left_semi")
        .select("product_name")
        .distinct()
    )


PRODUCTS_SHIPPED_TO_SQL = """
SELECT DISTINCT p.product_name FROM product_catalog p
JOIN sales_order_detail d ON d.product_id = p.product_id
JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
JOIN address a ON a.address_id = h.ship_to_address_id
WHERE lower(a.country_region_name) = 'belmora'
"""


def vendor_product_categories(
    spark: SparkSession, source_dir: str, vendor: str = "Brenford Works 0001"
) -> DataFrame:
    """Products with a vendor named ``vendor`` (case ignored), with their category."""
    t = Tables(spark, source_dir)
    return t.product_catalog.filter(
        F.exists("vendors", lambda v: ci_equals(v["vendor_name"], vendor))
    ).select("product_id", "product_name", "category_name")


VENDOR_PRODUCT_CATEGORIES_SQL = """
SELECT product_id, product_name, category_name FROM product_catalog
WHERE list_bool_or([lower(v.vendor_name) = lower('Brenford Works 0001') FOR v IN vendors])
"""


def products_never_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on no order line."""
    t = Tables(spark, source_dir)
    ordered = t.sales_order_detail.select("product_id").distinct()
    return t.product_catalog.select("product_id", "product_name").join(
        ordered, "product_id", "left_anti"
    )


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT product_id, product_name FROM product_catalog p
WHERE NOT EXISTS (SELECT 1 FROM sales_order_detail d WHERE d.product_id = p.product_id)
"""


def low_stock_unordered(spark: SparkSession, source_dir: str, threshold: int = 10) -> DataFrame:
    """Inventory rows under ``threshold`` whose product's all-time ordered quantity is 0."""
    t = Tables(spark, source_dir)
    ordered = (
        unique_lines(t.sales_order_detail.select("sales_order_detail_id", "product_id", "order_qty"))
        .groupBy("product_id")
        .agg(F.sum("order_qty").alias("ordered"))
    )
    low = t.product_inventory.filter(F.col("quantity") < threshold).select(
        "product_id", "location_id", "quantity"
    )
    return (
        low.join(ordered, "product_id", "left")
        .filter(F.coalesce("ordered", F.lit(0)) == 0)
        .select("product_id", "location_id", "quantity")
    )


LOW_STOCK_UNORDERED_SQL = """
WITH o AS (SELECT product_id, sum(order_qty) AS q FROM
           (SELECT DISTINCT sales_order_detail_id, product_id, order_qty FROM sales_order_detail)
           GROUP BY product_id)
SELECT i.product_id, i.location_id, i.quantity FROM product_inventory i
LEFT JOIN o ON o.product_id = i.product_id
WHERE i.quantity < 10 AND coalesce(o.q, 0) = 0
"""


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summed line total per product name (namesakes merge), largest first."""
    t = Tables(spark, source_dir)
    per_product = (
        unique_lines(t.sales_order_detail.select("sales_order_detail_id", "product_id", "line_total"))
        .groupBy("product_id")
        .agg(F.sum("line_total").alias("revenue"))
    )
    return (
        per_product.join(t.product_catalog.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(F.sum("revenue").cast(T.DecimalType(38, 6)).alias("revenue"))
        .orderBy(F.col("revenue").desc(), "product_name")
    )


REVENUE_BY_PRODUCT_SQL = """
SELECT p.product_name, sum(l.line_total)::DECIMAL(38,6) AS revenue
FROM (SELECT DISTINCT sales_order_detail_id, product_id, line_total FROM sales_order_detail) l
JOIN product_catalog p ON p.product_id = l.product_id
GROUP BY p.product_name ORDER BY revenue DESC, p.product_name COLLATE "binary"
"""


def products_per_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct products listing each vendor, by vendor name then id."""
    t = Tables(spark, source_dir)
    vendors = t.product_catalog.select("product_id", F.explode("vendors").alias("v")).select(
        "product_id", F.col("v.vendor_id").alias("vendor_id"), F.col("v.vendor_name").alias("vendor_name")
    )
    return (
        vendors.groupBy("vendor_id")
        .agg(
            F.min("vendor_name").alias("vendor_name"),
            F.count_distinct("product_id").alias("product_count"),
        )
        .orderBy("vendor_name", "vendor_id")
    )


PRODUCTS_PER_VENDOR_SQL = """
SELECT u.v.vendor_id AS vendor_id, min(u.v.vendor_name) AS vendor_name,
       count(DISTINCT p.product_id) AS product_count
FROM product_catalog p CROSS JOIN unnest(p.vendors) AS u(v)
GROUP BY u.v.vendor_id ORDER BY vendor_name COLLATE "binary", vendor_id
"""


def top_distinct_list_prices(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Products whose list price is one of the ``n`` highest distinct list prices."""
    t = Tables(spark, source_dir)
    prices = t.product_catalog.select("list_price")
    top = prices.distinct().orderBy(F.col("list_price").desc()).limit(n)
    return (
        t.product_catalog.select("product_id", "list_price")
        .join(F.broadcast(top), "list_price", "left_semi")
        .select("product_id", "list_price")
    )


TOP_DISTINCT_LIST_PRICES_SQL = """
SELECT product_id, list_price FROM product_catalog
WHERE list_price IN (SELECT DISTINCT list_price FROM product_catalog ORDER BY list_price DESC LIMIT 5)
"""


def restock_report(
    spark: SparkSession,
    source_dir: str,
    window_start: dt.date | str = "2024-10-03",
    window_end: dt.date | str = "2024-12-31",
) -> DataFrame:
    """Products stocked below safety level, with units sold in the recent window."""
    t = Tables(spark, source_dir)
    stock = t.product_inventory.groupBy("product_id").agg(
        F.sum("quantity").cast(T.LongType()).alias("stock")
    )
    low = (
        t.product_catalog.select("product_id", "product_name", "safety_stock_level")
        .join(stock, "product_id")
        .filter(F.col("stock") < F.col("safety_stock_level"))
    )
    recent_orders = t.sales_order_header.filter(
        days_between("order_date", window_start, window_end)
    ).select("sales_order_id")
    units = (
        unique_lines(
            t.sales_order_detail.select("sales_order_detail_id", "sales_order_id", "product_id", "order_qty")
            .join(low.select("product_id"), "product_id", "left_semi")
            .join(recent_orders, "sales_order_id", "left_semi")
        )
        .groupBy("product_id")
        .agg(F.sum("order_qty").cast(T.LongType()).alias("units_90d"))
    )
    return low.join(units, "product_id", "left").select(
        "product_id",
        "product_name",
        "stock",
        "safety_stock_level",
        F.coalesce("units_90d", F.lit(0)).cast(T.LongType()).alias("units_90d"),
    )


RESTOCK_REPORT_SQL = """
WITH s AS (SELECT product_id, sum(quantity)::BIGINT AS stock FROM product_inventory GROUP BY product_id),
l AS (SELECT DISTINCT d.sales_order_detail_id, d.product_id, d.order_qty FROM sales_order_detail d
      JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
      WHERE h.order_date::DATE BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'),
u AS (SELECT product_id, sum(order_qty) AS units FROM l GROUP BY product_id)
SELECT p.product_id, p.product_name, s.stock, p.safety_stock_level, coalesce(u.units, 0)::BIGINT AS units_90d
FROM product_catalog p JOIN s ON s.product_id = p.product_id
LEFT JOIN u ON u.product_id = p.product_id
WHERE s.stock < p.safety_stock_level
"""


def purchase_proposal(
    spark: SparkSession,
    source_dir: str,
    window_start: dt.date | str = "2024-10-03",
    window_end: dt.date | str = "2024-12-31",
) -> DataFrame:
    """What to buy, and from whom, for each product stocked below its safety level.

    The cheapest vendor delivers, of equal ones the fastest.  The quantity fills the
    stock up to the safety level and covers the sales expected until delivery, at the
    pace of the window's 90 days.  Products without a usable vendor keep a row of nulls.
    """
    usable = F.filter(
        "vendors",
        lambda v: v["vendor_id"].isNotNull() & v["standard_price"].isNotNull() & v["average_lead_time"].isNotNull(),
    )
    best = F.array_min(
        F.transform(usable, lambda v: F.struct(v["standard_price"], v["average_lead_time"], v["vendor_id"]))
    )
    vendors = Tables(spark, source_dir).product_catalog.select("product_id", best.alias("best"))
    until_delivery = F.greatest(F.col("units_90d") * F.col("best.average_lead_time"), F.lit(0))
    quantity = F.col("safety_stock_level") - F.col("stock") + F.expr("(until_delivery + 89) div 90")
    return (
        restock_report(spark, source_dir, window_start, window_end)
        .join(vendors, "product_id")
        .withColumn("until_delivery", until_delivery)
        .withColumn("order_qty", F.when(F.col("best").isNotNull(), quantity).cast("bigint"))
        .select(
            "product_id",
            F.col("best.vendor_id").alias("vendor_id"),
            "order_qty",
            (F.col("order_qty") * F.col("best.standard_price")).cast("decimal(38,4)").alias("cost"),
        )
    )


PURCHASE_PROPOSAL_SQL = f"""
WITH r AS ({RESTOCK_REPORT_SQL}),
v AS (SELECT product_id, v.vendor_id AS vendor_id, v.standard_price AS price, v.average_lead_time AS days,
             row_number() OVER (PARTITION BY product_id ORDER BY v.standard_price, v.average_lead_time, v.vendor_id) AS rn
      FROM (SELECT product_id, unnest(vendors) AS v FROM product_catalog)
      WHERE v.vendor_id IS NOT NULL AND v.standard_price IS NOT NULL AND v.average_lead_time IS NOT NULL),
q AS (SELECT r.product_id, vendor_id, price,
             (safety_stock_level - stock + greatest(ceil(units_90d * days / 90.0), 0))::BIGINT AS order_qty
      FROM r LEFT JOIN v ON v.product_id = r.product_id AND rn = 1)
SELECT product_id, vendor_id, CASE WHEN vendor_id IS NOT NULL THEN order_qty END AS order_qty,
       (CASE WHEN vendor_id IS NOT NULL THEN order_qty END * price::DECIMAL(18,4))::DECIMAL(38,4) AS cost
FROM q
"""


def prime_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """All primes up to the number of catalog products, from a distributed sieve."""
    t = Tables(spark, source_dir)
    limit = t.product_catalog.count()
    return prime_numbers(spark, limit)


PRIME_SERIES_SQL = """
WITH n AS (SELECT count(*) AS lim FROM product_catalog),
c AS (SELECT range AS k FROM range(2, (SELECT lim FROM n) + 1))
SELECT k::BIGINT AS prime FROM c
WHERE NOT EXISTS (SELECT 1 FROM range(2, CAST(floor(sqrt(c.k)) AS BIGINT) + 1) d(x) WHERE c.k % d.x = 0)
"""


def products_bought_together(spark: SparkSession, source_dir: str, min_baskets: int = 3) -> DataFrame:
    """Pairs of products in at least ``min_baskets`` orders, with support, confidence both ways and lift.

    Orders count with all their different products, also those without a header.
    """
    lines = Tables(spark, source_dir).sales_order_detail.select("sales_order_id", "product_id").distinct()
    orders = lines.select("sales_order_id").distinct().count()
    share_a, share_b = F.col("baskets_a") / orders, F.col("baskets_b") / orders
    return pair_counts(lines, "sales_order_id", "product_id", min_baskets).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        "baskets",
        (F.col("baskets") / orders).alias("support"),
        (F.col("baskets") / F.col("baskets_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("baskets_b")).alias("confidence_ba"),
        (F.col("baskets") / orders / (share_a * share_b)).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT sales_order_id, product_id FROM sales_order_detail),
n AS (SELECT count(DISTINCT sales_order_id) AS n FROM l),
h AS (SELECT product_id, count(*) AS held FROM l GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
      FROM l a JOIN l b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
      GROUP BY ALL HAVING count(*) >= 3)
SELECT product_a, product_b, baskets, baskets / n AS support, baskets / a.held AS confidence_ab,
       baskets / b.held AS confidence_ba, (baskets / n) / ((a.held / n) * (b.held / n)) AS lift
FROM p, n JOIN h a ON a.product_id = product_a JOIN h b ON b.product_id = product_b
"""
