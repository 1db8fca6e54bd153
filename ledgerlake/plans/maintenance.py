"""Order and stock maintenance jobs.

The request-driven jobs take the request batch as a DataFrame (built by the
caller from an inbox, an API log or any other source), apply it with the
operators in ``operators.stock``, write every affected table to a table
store and return the per-request outcomes.  Inserts, updates and deletes each
replace the stored table ``order_lines``, which keeps every column and row of
the lines they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import stock as S
from ledgerlake.operators.lines import unique_lines
from ledgerlake.sources.catalog import Tables
from ledgerlake.sources.store import TableStore


def product_stock(inventory: DataFrame) -> DataFrame:
    """Stock per product: quantity summed over its locations."""
    return inventory.groupBy("product_id").agg(F.sum("quantity").cast(T.LongType()).alias("stock"))


def admit_requests(
    store: TableStore, requests: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Judge line requests against stock; store new stock and outcomes.

    ``requests`` holds ``sales_order_detail_id`` (the order of judgement),
    ``product_id`` and ``order_qty``.
    """
    result = S.admit_against_stock(
        requests, product_stock(inventory), "sales_order_detail_id", "product_id", "order_qty"
    )
    store.overwrite("product_stock_after_admission", result.stock)
    return store.overwrite("admission_outcomes", result.outcomes)


def insert_lines(
    store: TableStore,
    requests: DataFrame,
    state_lines: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """Apply line-insert requests; store the line table with the new lines, new stock and outcomes.

    New lines carry the time of insertion and no tracking number.
    """
    result = S.insert_order_lines(requests, state_lines, products, product_stock(inventory))
    store.overwrite("order_lines", _with_new_lines(state_lines, result.inserted))
    store.overwrite("product_stock_after_insert", result.stock)
    return store.overwrite("line_insert_outcomes", result.outcomes)


def _with_new_lines(lines: DataFrame, inserted: DataFrame) -> DataFrame:
    """``lines`` and the inserted ones, which get the time of insertion and NULL in unknown columns."""
    added = inserted.withColumns({"line_total": S.line_total(), "modified_date": F.localtimestamp()})
    return lines.unionByName(
        added.select(
            *[
                (F.col(field.name) if field.name in added.columns else F.lit(None)).cast(field.dataType).alias(field.name)
                for field in lines.schema
            ]
        )
    )


def update_lines(
    store: TableStore, lines: DataFrame, patches: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Apply line patches; store the patched line table and adjusted stock."""
    result = S.update_order_lines(lines, patches, product_stock(inventory))
    store.overwrite("product_stock_after_update", result.stock)
    return store.overwrite("order_lines", result.lines)


def delete_lines(store: TableStore, lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply keyed line deletes; store the remaining line table; return outcomes."""
    result = S.delete_order_lines(lines, requests)
    store.overwrite("order_lines", result.lines)
    return result.outcomes


def fetch_lines(lines: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Lines of the requested orders with return code 0, or a NULL row with code 1.

    Repeated rows of a line count once; only requested orders are searched for them.
    """
    wanted = lines.join(order_ids.select("sales_order_id"), "sales_order_id", "left_semi")
    return S.get_order_lines(unique_lines(wanted), order_ids)


def cascade_delete_orders(spark: SparkSession, source_dir: str, status: int = 6) -> DataFrame:
    """Delete orders with ``status`` (6 = cancelled) and their lines.

    Lines of other orders, of orders missing from the header and with NULL
    order ids stay, repeated rows included.  Both remaining tables are stored;
    the remaining lines are returned.
    """
    t = Tables(spark, source_dir)
    headers, lines = S.cascade_delete(
        t.sales_order_header,
        t.sales_order_detail,
        "sales_order_id",
        F.col("status") == status,
    )
    store = TableStore.for_dataset(spark, source_dir)
    store.overwrite("order_headers_after_cascade", headers)
    kept = store.overwrite("order_lines_after_cascade", lines)
    return kept.select("sales_order_detail_id", "sales_order_id")


CASCADE_DELETE_ORDERS_SQL = """
SELECT d.sales_order_detail_id, d.sales_order_id FROM sales_order_detail d
WHERE d.sales_order_id IS NULL OR d.sales_order_id NOT IN (
  SELECT sales_order_id FROM sales_order_header WHERE status = 6)
"""


def order_lines(t: Tables) -> DataFrame:
    """The line table with repeated rows counted once."""
    return unique_lines(t.sales_order_detail)


ORDER_BOOK = "order_book"


def open_order_book(store: TableStore, lines: DataFrame, inventory: DataFrame) -> None:
    """Start the stored order lines and their products' stock, which batches then change together."""
    outcomes = store.spark.createDataFrame([], "action string, request_id long, outcome string, lines long")
    store.commit(ORDER_BOOK, {"lines": lines, "stock": product_stock(inventory), "outcomes": outcomes})


def apply_line_batch(store: TableStore, action: str, requests: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Apply a batch of line requests to what the batches before left; return the stored lines.

    ``action`` is ``insert`` (requests are lines with order, product and quantity; prices
    and offers come from the lines and ``products``), ``update`` (patches per order and product) or
    ``delete`` (orders and products).  Lines, stock and the outcome of every request so
    far are committed together: a batch that fails midway leaves the last state whole.
    """
    book = store.committed(ORDER_BOOK)
    lines, stock = book["lines"], book["stock"]
    if action == "insert":
        result = S.insert_order_lines(requests, lines, products, stock)
        lines, stock = _with_new_lines(lines, result.inserted), result.stock
        taken = F.col("status").startswith("inserted").cast("long")
        outcomes = result.outcomes.select(F.col("sales_order_detail_id").alias("request_id"), F.col("status").alias("outcome"), taken.alias("lines"))
    elif action == "update":
        held = lines.groupBy("sales_order_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))
        result = S.update_order_lines(lines, requests, stock)
        lines, stock = result.lines, result.stock
        outcomes = requests.join(held, ["sales_order_id", "product_id"], "left").select(
            F.col("patch_id").alias("request_id"),
            F.when(F.col("lines").isNull(), "no_line").otherwise("updated").alias("outcome"),
            F.coalesce("lines", F.lit(0)).alias("lines"),
        )
    elif action == "delete":
        result = S.delete_order_lines(lines, requests)
        lines = result.lines
        outcomes = result.outcomes.select(
            "request_id",
            F.when(F.col("return_code") == 0, "deleted").otherwise("no_line").alias("outcome"),
            F.col("deleted_lines").alias("lines"),
        )
    else:
        raise ValueError(f"unknown action: {action}")
    outcomes = book["outcomes"].unionByName(outcomes.withColumn("action", F.lit(action)))
    return store.commit(ORDER_BOOK, {"lines": lines, "stock": stock, "outcomes": outcomes})["lines"]


def stock_ledger(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Opening stock, accepted quantity and closing stock per product and day with requests.

    ``requests`` holds ``sales_order_detail_id`` (the order of judgement, whatever the day),
    ``product_id``, ``order_qty`` and ``day``.  Products without stock rows accept nothing
    and have NULL stock.
    """
    stock = product_stock(inventory)
    judged = S.admit_against_stock(requests, stock, "sales_order_detail_id", "product_id", "order_qty").outcomes
    accepted = judged.filter("accepted").select("sales_order_detail_id", F.lit(True).alias("accepted"))
    daily = (
        requests.join(accepted, "sales_order_detail_id", "left")
        .groupBy("product_id", "day")
        .agg(F.coalesce(F.sum(F.when(F.col("accepted"), F.col("order_qty"))), F.lit(0)).alias("accepted_qty"))
    )
    # at most one row per day is left of each product
    so_far = F.sum("accepted_qty").over(Window.partitionBy("product_id").orderBy("day"))
    closing = F.col("stock") - F.col("so_far")
    return (
        daily.withColumn("so_far", so_far)
        .join(stock, "product_id", "left")
        .select("product_id", "day", (closing + F.col("accepted_qty")).alias("opening_stock"), "accepted_qty", closing.alias("closing_stock"))
    )
