"""Table jobs: raw loading, constraint reports, clean ingest with quarantine,
the date dimension and append-only customer inserts.

Jobs that store tables are rerunnable: each write either replaces a table
(``overwrite``) or appends only rows that are not there yet, so a rerun or a
restart after a failure leaves the same tables as one clean run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.calendar import DATE_DIMENSION_COLUMNS, date_dimension
from ledgerlake.operators.lines import unique_lines
from ledgerlake.operators.tables import (
    duplicate_keys,
    failed_checks,
    insert_missing,
    missing_references,
)
from ledgerlake.sources.catalog import Tables, read_table_checked
from ledgerlake.sources.schemas import TABLE_NAMES
from ledgerlake.sources.store import TableStore, raw_database


def load_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every raw table unchanged as a managed table, refusing schema drift.

    The tables keep their names, in the dataset's own database (see
    ``raw_database``).  Each file's schema is compared with the declared one
    before anything is written; a missing column or another type fails the job.
    A rerun replaces each stored table.  Returns the stored row count per table.
    """
    frames = {name: read_table_checked(spark, source_dir, name) for name in TABLE_NAMES}
    database = raw_database(spark, source_dir)

    def store(name: str) -> DataFrame:
        frames[name].write.mode("overwrite").format("parquet").saveAsTable(f"{database}.{name}")
        stored = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
        return stored.select(F.lit(name).alias("table_name"), "row_count")

    # the tables are independent, so their write jobs run side by side
    with ThreadPoolExecutor(max_workers=min(len(frames), 8)) as pool:
        return reduce(DataFrame.unionByName, pool.map(store, frames))


LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM {name}" for name in TABLE_NAMES
)


def validate_order_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every violation of the order tables' keys, references and quantity check."""
    t = Tables(spark, source_dir)
    header = t.sales_order_header.select("sales_order_id", "customer_id")
    detail = t.sales_order_detail.select("sales_order_detail_id", "sales_order_id", "product_id", "order_qty")
    return reduce(
        DataFrame.unionByName,
        [
            duplicate_keys(header, "sales_order_id", "header_pk"),
            duplicate_keys(detail, "sales_order_detail_id", "detail_pk"),
            missing_references(detail, "sales_order_id", header, "sales_order_id", "detail_order_fk"),
            missing_references(
                detail, "product_id", t.product_catalog.select("product_id"), "product_id", "detail_product_fk"
            ),
            missing_references(
                header, "customer_id", t.customer_account.select("customer_id"), "customer_id", "header_customer_fk"
            ),
            failed_checks(detail, F.col("order_qty") > 0, "sales_order_detail_id", "detail_qty_check"),
        ],
    )


VALIDATE_ORDER_CONSTRAINTS_SQL = """
SELECT 'header_pk' AS constraint_name, sales_order_id::VARCHAR AS key_value, count(*) AS rows
FROM sales_order_header WHERE sales_order_id IS NOT NULL GROUP BY sales_order_id HAVING count(*) > 1
UNION ALL
SELECT 'detail_pk', sales_order_detail_id::VARCHAR, count(*) FROM sales_order_detail
WHERE sales_order_detail_id IS NOT NULL GROUP BY sales_order_detail_id HAVING count(*) > 1
UNION ALL
SELECT 'detail_order_fk', d.sales_order_id::VARCHAR, count(*) FROM sales_order_detail d
WHERE d.sales_order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sales_order_header h WHERE h.sales_order_id = d.sales_order_id)
GROUP BY d.sales_order_id
UNION ALL
SELECT 'detail_product_fk', d.product_id::VARCHAR, count(*) FROM sales_order_detail d
WHERE d.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = d.product_id)
GROUP BY d.product_id
UNION ALL
SELECT 'header_customer_fk', h.customer_id::VARCHAR, count(*) FROM sales_order_header h
WHERE h.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_account c WHERE c.customer_id = h.customer_id)
GROUP BY h.customer_id
UNION ALL
SELECT 'detail_qty_check', sales_order_detail_id::VARCHAR, count(*) FROM sales_order_detail
WHERE order_qty <= 0 GROUP BY sales_order_detail_id
"""

CLEAN_LINE_COLUMNS = [
    "sales_order_detail_id",
    "sales_order_id",
    "product_id",
    "order_qty",
    "special_offer_id",
    "unit_price",
    "unit_price_discount",
    "line_total",
    "order_date",
]


def ingest_sales_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean line table plus a quarantine of lines breaking references or quantity rules.

    Repeated line rows count once.  A line is rejected for the first failing
    rule: 'no_order' (no header), 'no_product' (not in the catalog),
    'bad_quantity' (quantity <= 0).  Both tables are replaced on every run,
    so reruns and restarts leave no duplicates.
    """
    t = Tables(spark, source_dir)
    lines = unique_lines(
        t.sales_order_detail.select(*[c for c in CLEAN_LINE_COLUMNS if c != "order_date"]),
        cluster_by="sales_order_id",
    )
    headers = t.sales_order_header.select("sales_order_id", "order_date", F.lit(True).alias("_has_order"))
    products = t.product_catalog.select("product_id", F.lit(True).alias("_has_product"))
    classified = (
        lines.join(headers, "sales_order_id", "left")
        .join(products, "product_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("_has_order").isNull(), "no_order")
            .when(F.col("_has_product").isNull(), "no_product")
            .when(F.col("order_qty") <= 0, "bad_quantity"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    store = TableStore.for_dataset(spark, source_dir)
    store.overwrite(
        "order_lines_quarantine",
        classified.filter(F.col("reason").isNotNull()).select(
            *[c for c in CLEAN_LINE_COLUMNS if c != "order_date"], "reason"
        ),
    )
    clean = store.overwrite(
        "order_lines_clean", classified.filter(F.col("reason").isNull()).select(*CLEAN_LINE_COLUMNS)
    )
    classified.unpersist()
    return clean


INGEST_SALES_ORDERS_SQL = """
SELECT DISTINCT d.sales_order_detail_id, d.sales_order_id, d.product_id, d.order_qty, d.special_offer_id,
       d.unit_price, d.unit_price_discount, d.line_total, h.order_date
FROM sales_order_detail d
JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
JOIN product_catalog p ON p.product_id = d.product_id
WHERE d.order_qty > 0
"""


def build_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar rows for every day of each year with orders, inserted only when missing."""
    t = Tables(spark, source_dir)
    years = t.sales_order_header.select(F.year("order_date").alias("year")).distinct()
    wanted = date_dimension(years)
    store = TableStore.for_dataset(spark, source_dir)
    existing = store.read("date_dimension")
    if existing is None:
        return store.overwrite("date_dimension", wanted).select(*DATE_DIMENSION_COLUMNS)
    missing = insert_missing(existing, wanted, ["date"])
    return store.append("date_dimension", missing).select(*DATE_DIMENSION_COLUMNS)


BUILD_DATE_DIMENSION_SQL = """
WITH y AS (SELECT DISTINCT year(order_date) AS y FROM sales_order_header),
d AS (SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS date FROM y)
SELECT date, day(date)::INTEGER AS calendar_day, month(date)::INTEGER AS calendar_month,
       quarter(date)::INTEGER AS calendar_quarter, year(date)::INTEGER AS calendar_year,
       dayname(date) AS day_name_long, left(dayname(date), 3) AS day_name_short,
       (dayofweek(date) + 1)::INTEGER AS day_number_of_week, dayofyear(date)::INTEGER AS day_number_of_year,
       ((dayofyear(date) + dayofweek(make_date(year(date), 1, 1)) - 1) // 7 + 1)::INTEGER AS fiscal_week,
       month(date)::INTEGER AS fiscal_period, quarter(date)::INTEGER AS fiscal_quarter,
       year(date)::INTEGER AS fiscal_year, (year(date) * 100 + month(date))::INTEGER AS fiscal_year_period
FROM d
"""


def insert_missing_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append customers seen in the change feed but absent from the customer table.

    The customer table is kept in the table store with all columns of the
    customer accounts; each run first adds the accounts that are new since the
    last one.  Existing rows are never updated and a rerun appends nothing.
    Returns the rows the feed has added, with each customer's earliest change
    time.
    """
    t = Tables(spark, source_dir)
    store = TableStore.for_dataset(spark, source_dir)
    accounts = t.customer_account.withColumns(
        {"first_seen": F.lit(None).cast(T.TimestampNTZType()), "origin": F.lit("account")}
    )
    target = store.read("customer_accounts")
    if target is None:
        target = store.overwrite("customer_accounts", accounts)
    else:
        new = insert_missing(target, accounts.where("customer_id IS NOT NULL"), ["customer_id"])
        target = store.append("customer_accounts", new)
    feed = t.customer_address_change.groupBy("customer_id").agg(F.min("changed_at").alias("first_seen"))
    missing = insert_missing(target, feed, ["customer_id"]).withColumn("origin", F.lit("change_feed"))
    empty = target.where(F.lit(False))
    stored = store.append("customer_accounts", empty.unionByName(missing, allowMissingColumns=True))
    return stored.filter(F.col("origin") == "change_feed").select("customer_id", "first_seen")


INSERT_MISSING_CUSTOMERS_SQL = """
SELECT customer_id, min(changed_at) AS first_seen FROM customer_address_change
WHERE customer_id NOT IN (SELECT customer_id FROM customer_account)
GROUP BY customer_id
"""
