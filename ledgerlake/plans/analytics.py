"""Analytical reports built from the generic operators in ``operators.analytics``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import month_key
from ledgerlake.operators.analytics import (
    daily_streak_leaders as streak_leaders,
    date_islands,
    manhattan_extent as extent,
    monthly_ratio_change,
    monthly_weighted_average,
    share_within_group,
    symmetric_pairs,
)
from ledgerlake.operators.lines import unique_lines
from ledgerlake.sources.catalog import Tables


def customer_order_islands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive order days per customer, shortest first."""
    t = Tables(spark, source_dir)
    return date_islands(
        t.sales_order_header.select("customer_id", "order_date"), ["customer_id"], "order_date"
    ).orderBy("days", "start_day", "customer_id")


CUSTOMER_ORDER_ISLANDS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, order_date::DATE AS day FROM sales_order_header),
g AS (SELECT customer_id, day,
             day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT customer_id, min(day) AS start_day, max(day) AS end_day, count(*)::INTEGER AS days
FROM g GROUP BY customer_id, grp
ORDER BY days, start_day, customer_id
"""


def mutual_preference_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subject pairs ranked first-and-second by some students and second-and-first by others."""
    t = Tables(spark, source_dir)

    def ranked(rank: int):
        return F.array_min(
            F.transform(
                F.filter("preferences", lambda p: p["preference"] == rank),
                lambda p: p["subject_id"],
            )
        )

    firsts = t.student_application.select(ranked(1).alias("x"), ranked(2).alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    return symmetric_pairs(firsts, "x", "y")


MUTUAL_PREFERENCE_PAIRS_SQL = """
WITH p AS (
  SELECT DISTINCT
    list_min([e.subject_id FOR e IN preferences IF e.preference = 1]) AS x,
    list_min([e.subject_id FOR e IN preferences IF e.preference = 2]) AS y
  FROM student_application)
SELECT a.x, a.y FROM p a
WHERE a.x IS NOT NULL AND a.y IS NOT NULL AND a.x COLLATE "binary" <= a.y COLLATE "binary"
  AND EXISTS (SELECT 1 FROM p b WHERE b.x = a.y AND b.y = a.x)
"""


def daily_streak_leaders(
    spark: SparkSession,
    source_dir: str,
    start: dt.date | str = "2024-12-01",
    end: dt.date | str = "2024-12-15",
) -> DataFrame:
    """Per day: salespeople with orders on every day since ``start``, and the day's leader."""
    t = Tables(spark, source_dir)
    days = streak_leaders(
        t.sales_order_header.select("sales_person_id", "order_date"),
        "sales_person_id",
        "order_date",
        start,
        end,
    )
    names = t.person.select(
        F.col("business_entity_id").alias("leader_id"), F.col("last_name").alias("leader_last_name")
    )
    return days.join(names, "leader_id", "left").select(
        "day", "streak_count", "leader_id", "leader_last_name"
    )


DAILY_STREAK_LEADERS_SQL = """
WITH d AS (
  SELECT sales_person_id AS sp, order_date::DATE AS day, count(*) AS n FROM sales_order_header
  WHERE sales_person_id IS NOT NULL AND order_date::DATE BETWEEN DATE '2024-12-01' AND DATE '2024-12-15'
  GROUP BY 1, 2),
days AS (SELECT DISTINCT day FROM d),
streak AS (
  SELECT days.day, (SELECT count(*) FROM (SELECT sp FROM d WHERE d.day <= days.day GROUP BY sp
                    HAVING count(*) = days.day - DATE '2024-12-01' + 1)) AS streak_count
  FROM days),
lead AS (SELECT day, arg_min(sp, (-n, sp)) AS leader_id FROM d GROUP BY day)
SELECT s.day, s.streak_count::BIGINT AS streak_count, l.leader_id, p.last_name AS leader_last_name
FROM streak s JOIN lead l ON l.day = s.day
LEFT JOIN person p ON p.business_entity_id = l.leader_id
"""


def manhattan_extent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latitude range plus longitude range over addresses with both, to four decimals."""
    return extent(Tables(spark, source_dir).address, "latitude", "longitude")


MANHATTAN_EXTENT_SQL = """
SELECT ((max(latitude) - min(latitude)) + (max(longitude) - min(longitude)))::DECIMAL(12,4) AS extent
FROM address WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""


def _lines_with_orders(t: Tables, *header_cols) -> DataFrame:
    lines = unique_lines(
        t.sales_order_detail.select(
            "sales_order_id", "sales_order_detail_id", "product_id", "order_qty", "unit_price", "line_total"
        ),
        cluster_by="sales_order_id",
    )
    return lines.join(t.sales_order_header.select("sales_order_id", *header_cols), "sales_order_id")


def category_share_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per (territory, category) and its share of the territory's revenue."""
    t = Tables(spark, source_dir)
    per_product = (
        _lines_with_orders(t, "territory_id")
        .groupBy("territory_id", "product_id")
        .agg(F.sum("line_total").alias("revenue"))
    )
    with_category = per_product.join(
        t.product_catalog.select("product_id", "category_name"), "product_id"
    )
    shares = share_within_group(with_category, "territory_id", "category_name", "revenue")
    return shares.select(
        "territory_id",
        "category_name",
        F.col("revenue").cast(T.DecimalType(38, 6)).alias("revenue"),
        "share_pct",
    )


CATEGORY_SHARE_BY_TERRITORY_SQL = """
WITH l AS (SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, line_total FROM sales_order_detail),
r AS (SELECT h.territory_id, p.category_name, sum(l.line_total) AS revenue
      FROM l JOIN sales_order_header h ON h.sales_order_id = l.sales_order_id
      JOIN product_catalog p ON p.product_id = l.product_id
      GROUP BY h.territory_id, p.category_name)
SELECT territory_id, category_name, revenue::DECIMAL(38,6) AS revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY territory_id) = 0 THEN NULL ELSE
       round(100 * revenue::DECIMAL(38,6) / sum(revenue) OVER (PARTITION BY territory_id), 2)::DOUBLE END AS share_pct
FROM r
"""


def monthly_cost_revenue_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, cost and cost-to-revenue ratio per category, with its change."""
    t = Tables(spark, source_dir)
    per_product = (
        _lines_with_orders(t, month_key("order_date").alias("month"))
        .groupBy("month", "product_id")
        .agg(F.sum("line_total").alias("revenue"), F.sum("order_qty").alias("qty"))
    )
    monthly = (
        per_product.join(
            t.product_catalog.select("product_id", "category_name", "standard_cost"), "product_id"
        )
        .groupBy("category_name", "month")
        .agg(
            F.sum("revenue").cast(T.DecimalType(38, 6)).alias("revenue"),
            F.sum(F.col("qty") * F.col("standard_cost")).cast(T.DecimalType(38, 4)).alias("cost"),
        )
    )
    return monthly_ratio_change(monthly, "category_name", "month", "cost", "revenue").select(
        "category_name", "month", "revenue", "cost", "ratio", "prev_ratio", "change_points", "change_pct"
    )


MONTHLY_COST_REVENUE_RATIO_SQL = """
WITH l AS (SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, order_qty, line_total FROM sales_order_detail),
m AS (SELECT p.category_name, strftime(h.order_date, '%Y-%m') AS month,
             sum(l.line_total)::DECIMAL(38,6) AS revenue,
             sum(l.order_qty * p.standard_cost)::DECIMAL(38,4) AS cost
      FROM l JOIN sales_order_header h ON h.sales_order_id = l.sales_order_id
      JOIN product_catalog p ON p.product_id = l.product_id
      GROUP BY 1, 2),
r AS (SELECT *, CASE WHEN revenue > 0 THEN round(100 * cost::DECIMAL(38,10) / revenue, 2) END AS ratio FROM m),
q AS (SELECT *, lag(ratio) OVER (PARTITION BY category_name ORDER BY month) AS prev_ratio FROM r)
SELECT category_name, month, revenue, cost, ratio::DOUBLE AS ratio, prev_ratio::DOUBLE AS prev_ratio,
       (ratio - prev_ratio)::DOUBLE AS change_points,
       CASE WHEN prev_ratio > 0 THEN round(100 * (ratio - prev_ratio)::DECIMAL(38,10) / prev_ratio, 2) END::DOUBLE AS change_pct
FROM q
"""


def monthly_weighted_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity-weighted mean unit price per product and month, with the monthly change."""
    t = Tables(spark, source_dir)
    monthly = (
        _lines_with_orders(t, month_key("order_date").alias("month"))
        .groupBy("product_id", "month")
        .agg(
            F.sum(F.col("unit_price") * F.col("order_qty")).alias("amount"),
            F.sum("order_qty").alias("qty"),
        )
    )
    return monthly_weighted_average(monthly, "product_id", "month", "amount", "qty").select(
        "product_id", "month", "weighted_price", "prev_price", "diff"
    )


MONTHLY_WEIGHTED_PRICE_SQL = """
WITH l AS (SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, order_qty, unit_price FROM sales_order_detail),
m AS (SELECT l.product_id, strftime(h.order_date, '%Y-%m') AS month,
             sum(l.unit_price * l.order_qty) AS amount, sum(l.order_qty) AS qty
      FROM l JOIN sales_order_header h ON h.sales_order_id = l.sales_order_id GROUP BY 1, 2),
n AS (SELECT *, (amount * 10000)::HUGEINT * sign(qty) AS num, 100 * abs(qty)::HUGEINT AS den FROM m),
r AS (SELECT *, CASE WHEN qty <> 0 THEN
        (sign(num) * ((2 * abs(num) + den) // (2 * den)))::DECIMAL(38,0) / 100 END AS wp FROM n),
q AS (SELECT *, lag(wp) OVER (PARTITION BY product_id ORDER BY month) AS pp FROM r)
SELECT product_id, month, wp::DOUBLE AS weighted_price, pp::DOUBLE AS prev_price, (wp - pp)::DOUBLE AS diff FROM q
"""
