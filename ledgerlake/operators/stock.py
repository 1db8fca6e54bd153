"""Order-line maintenance against product stock.

Every operator takes a *batch* of requests with a unique sequence column and
returns what applying them one at a time in sequence order would give.  The
batch forms replace row-by-row procedures:

* ``admit_against_stock`` - judge requests per product against the stock
  left by earlier accepted requests (not a running sum: with stock 10,
  requests 6, 7, 3 are accepted, rejected, accepted).
* ``insert_order_lines`` - price, offer and stock checks, then admission.
* ``update_order_lines`` - patch lines by key, last non-NULL value winning,
  and move stock by the quantity change.
* ``delete_order_lines`` / ``get_order_lines`` - keyed deletes and lookups
  with per-request return codes.
* ``cascade_delete`` - remove parents and their children.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.ranking import running_sum_within_groups
from ledgerlake.session import ensure_checkpoint_dir


def line_total() -> Column:
    """Quantity times unit price, less the discount."""
    price = F.col("unit_price") * (1 - F.col("unit_price_discount"))
    return (F.col("order_qty") * price).cast(T.DecimalType(38, 6))


class Admission(NamedTuple):
    outcomes: DataFrame  # seq, product, accepted, stock_after
    stock: DataFrame  # product, stock (after all requests)
    rounds: int


def admit_against_stock(
    requests: DataFrame,
    stock: DataFrame,
    seq: str,
    product: str,
    qty: str,
    stock_col: str = "stock",
    eligible: str | None = None,
) -> Admission:
    """Judge each request in ``seq`` order per product against the remaining stock.

    A request is accepted when its quantity is positive and at most the
    stock left by earlier accepted requests; it then uses that quantity.
    Otherwise it is rejected and uses nothing.  Requests of products missing
    from ``stock`` are rejected with NULL ``stock_after``.  With ``eligible``
    (a boolean column) only eligible requests may be accepted; the others are
    rejected without using stock.

    The accepted set is found in rounds.  Remaining stock never grows, so a
    request larger than the current remainder ``r`` is rejected for good.
    Among the undecided requests no larger than ``r``, the prefix whose
    running sum fits in ``r`` is accepted at once; the first one that does
    not fit is rejected, and the next round continues after it with the
    smaller remainder.  Every round accepts at least one request per
    unfinished product.  Running sums use ``running_sum_within_groups``,
    so a product with a large share of the requests is spread over tasks.
    """
    spark = requests.sparkSession
    ensure_checkpoint_dir(spark)
    ok = F.col(qty).isNotNull() & (F.col(qty) > 0)
    if eligible is not None:
        ok = ok & F.coalesce(F.col(eligible), F.lit(False))
    reqs = requests.select(seq, product, qty, ok.alias("_ok"))
    start = stock.select(product, F.col(stock_col).cast(T.LongType()).alias("_stock"))
    pending = (
        reqs.filter("_ok")
        .join(start, product)
        .select(seq, product, F.col(qty).cast(T.LongType()).alias("_q"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    state = start.select(
        product,
        F.lit(None).cast(pending.schema[seq].dataType).alias("_after"),
        F.col("_stock").alias("_left"),
    )
    rounds_summed: list[DataFrame] = []
    while True:
        cands = pending.join(state, product).filter(
            (F.col("_after").isNull() | (F.col(seq) > F.col("_after")))
            & (F.col("_q") <= F.col("_left"))
        )
        summed = running_sum_within_groups(cands, [product], [seq], "_q", "_cs").checkpoint(
            eager=True
        )
        if summed.isEmpty():
            break
        rounds_summed.append(summed)
        state = (
            summed.groupBy(product)
            .agg(
                F.min(F.when(F.col("_cs") > F.col("_left"), F.col(seq))).alias("_stop"),
                F.max(F.when(F.col("_cs") <= F.col("_left"), F.col("_cs"))).alias("_used"),
                F.max("_left").alias("_left"),
            )
            .filter(F.col("_stop").isNotNull())
            .select(
                product,
                F.col("_stop").alias("_after"),
                (F.col("_left") - F.coalesce("_used", F.lit(0))).alias("_left"),
            )
            .checkpoint(eager=True)
        )
        if state.isEmpty():
            break
    pending.unpersist()
    rounds = len(rounds_summed)
    accepted = reduce(
        DataFrame.unionByName,
        [r.filter(F.col("_cs") <= F.col("_left")).select(seq, product, "_q") for r in rounds_summed],
        pending.select(seq, product, "_q").where(F.lit(False)),
    )

    judged = (
        requests.select(seq, product)
        .join(accepted.select(seq, "_q"), seq, "left")
        .withColumn("accepted", F.col("_q").isNotNull())
        .withColumn("_use", F.coalesce("_q", F.lit(0)).cast(T.LongType()))
        .join(start, product, "left")
    )
    used = running_sum_within_groups(judged, [product], [seq], "_use", "_used")
    outcomes = used.select(
        seq,
        product,
        "accepted",
        F.when(F.col("_stock").isNotNull(), F.col("_stock") - F.col("_used")).alias("stock_after"),
    )
    total = accepted.groupBy(product).agg(F.sum("_q").alias("_taken"))
    new_stock = start.join(total, product, "left").select(
        product, (F.col("_stock") - F.coalesce("_taken", F.lit(0))).alias(stock_col)
    )
    return Admission(outcomes, new_stock, rounds)


class LineInsert(NamedTuple):
    outcomes: DataFrame  # seq, product, status, price, offer_id, stock_after
    inserted: DataFrame  # the new lines
    stock: DataFrame  # product, stock


def insert_order_lines(
    requests: DataFrame,
    state_lines: DataFrame,
    products: DataFrame,
    stock: DataFrame,
) -> LineInsert:
    """Apply insert requests (``sales_order_detail_id`` is the sequence).

    Price is the unit price of the product's existing line with the highest
    line id; the offer is the lowest ``special_offer_id`` in the product's
    offers.  The first failing check names the status: 'no_price',
    'no_offer', 'no_stock' (no stock row), 'bad_quantity' (quantity <= 0),
    'short' (stock below the quantity when the request is judged).  Others
    are inserted, as 'inserted_low' when the remaining stock falls below the
    product's safety stock level.
    """
    seq, product = "sales_order_detail_id", "product_id"
    ensure_checkpoint_dir(requests.sparkSession)
    price = state_lines.groupBy(product).agg(
        F.max(F.struct("sales_order_detail_id", "unit_price"))["unit_price"].alias("_price")
    )
    offer = products.select(
        product,
        F.array_min(F.transform("offers", lambda o: o["special_offer_id"])).alias("_offer"),
        "safety_stock_level",
    )
    stock_rows = stock.select(product, F.lit(True).alias("_has_stock"))
    checked = (
        requests.join(price, product, "left")
        .join(offer, product, "left")
        .join(stock_rows, product, "left")
        .withColumn(
            "_precheck",
            F.when(F.col("_price").isNull(), "no_price")
            .when(F.col("_offer").isNull(), "no_offer")
            .when(F.col("_has_stock").isNull(), "no_stock")
            .when(F.col("order_qty").isNull() | (F.col("order_qty") <= 0), "bad_quantity"),
        )
    ).persist(StorageLevel.MEMORY_AND_DISK)
    admission = admit_against_stock(
        checked.withColumn("_eligible", F.col("_precheck").isNull()),
        stock,
        seq,
        product,
        "order_qty",
        eligible="_eligible",
    )
    # outcomes and inserted lines both read the judged requests
    judged = checked.join(admission.outcomes.select(seq, "accepted", "stock_after"), seq).checkpoint(
        eager=True
    )
    checked.unpersist()
    inserted_flag = F.col("_precheck").isNull() & F.col("accepted")
    status = (
        F.when(F.col("_precheck").isNotNull(), F.col("_precheck"))
        .when(~F.col("accepted"), "short")
        .when(F.col("stock_after") < F.col("safety_stock_level"), "inserted_low")
        .otherwise("inserted")
    )
    outcomes = judged.select(
        seq,
        product,
        status.alias("status"),
        F.when(inserted_flag, F.col("_price")).alias("price"),
        F.when(inserted_flag, F.col("_offer")).alias("offer_id"),
        "stock_after",
    )
    inserted = judged.filter(inserted_flag).select(
        "sales_order_id",
        seq,
        product,
        "order_qty",
        F.col("_offer").alias("special_offer_id"),
        F.col("_price").alias("unit_price"),
        F.lit(0).cast(T.DecimalType(5, 4)).alias("unit_price_discount"),
    )
    return LineInsert(outcomes, inserted, admission.stock)


class LineUpdate(NamedTuple):
    lines: DataFrame
    stock: DataFrame


def update_order_lines(
    lines: DataFrame,
    patches: DataFrame,
    stock: DataFrame,
    key: list[str] = ["sales_order_id", "product_id"],
    seq: str = "patch_id",
    fields: dict[str, str] = {
        "order_qty": "new_qty",
        "unit_price": "new_price",
        "unit_price_discount": "new_discount",
    },
) -> LineUpdate:
    """Overwrite line fields by key with the last non-NULL patch value of each field.

    The patched lines are checkpointed (``spark.checkpoint.dir``) because both
    outputs read them.

    Patches whose key matches no line change nothing.  A ``line_total`` column
    is computed anew for patched lines.  Each product's stock
    gains (old quantity - new quantity) summed over its patched lines; there
    is no stock check.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    last = patches.groupBy(*key).agg(
        *[
            F.max(F.when(F.col(src).isNotNull(), F.struct(F.col(seq), F.col(src))))[src].alias(src)
            for src in fields.values()
        ]
    )
    joined = lines.join(last.withColumn("_patched", F.lit(True)), key, "left")
    updated = joined.select(
        *[
            F.coalesce(F.col(fields[c]), F.col(c)).cast(lines.schema[c].dataType).alias(c)
            if c in fields
            else F.col(c)
            for c in lines.columns
        ],
        (F.col("order_qty") - F.coalesce(F.col(fields["order_qty"]), F.col("order_qty"))).alias("_delta"),
        F.coalesce("_patched", F.lit(False)).alias("_patched"),
    )
    if "line_total" in lines.columns:
        total = F.when(F.col("_patched"), line_total()).otherwise(F.col("line_total"))
        updated = updated.withColumn("line_total", total)
    updated = updated.checkpoint(eager=True)  # both the lines and the stock read it
    delta = updated.filter("_patched").groupBy("product_id").agg(F.sum("_delta").alias("_delta"))
    new_stock = stock.join(delta, "product_id", "left").select(
        "product_id", (F.col("stock") + F.coalesce("_delta", F.lit(0))).alias("stock")
    )
    return LineUpdate(updated.drop("_delta", "_patched"), new_stock)


class LineDelete(NamedTuple):
    outcomes: DataFrame  # request_id, key..., return_code, deleted_lines
    lines: DataFrame  # remaining lines


def delete_order_lines(
    lines: DataFrame,
    requests: DataFrame,
    key: list[str] = ["sales_order_id", "product_id"],
    seq: str = "request_id",
) -> LineDelete:
    """Delete every line of each requested key, in request order.

    The first request of a key that has lines deletes them all (return code
    0); any other request finds nothing left (return code -1).  Stock is
    not touched.
    """
    counts = lines.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    first = requests.groupBy(*key).agg(F.min(seq).alias("_first"))
    judged = requests.join(first, key).join(counts, key, "left")
    deletes = (F.col(seq) == F.col("_first")) & F.col("_n").isNotNull()
    outcomes = judged.select(
        seq,
        *key,
        F.when(deletes, 0).otherwise(-1).alias("return_code"),
        F.when(deletes, F.col("_n")).otherwise(F.lit(0)).cast(T.LongType()).alias("deleted_lines"),
    )
    remaining = lines.join(requests.select(*key), key, "left_anti")
    return LineDelete(outcomes, remaining)


def get_order_lines(lines: DataFrame, order_ids: DataFrame, key: str = "sales_order_id") -> DataFrame:
    """All lines of each requested order (return code 0), or one NULL row with code 1."""
    wanted = order_ids.select(key).distinct()
    found = wanted.join(lines, key, "left")
    cols = [c for c in lines.columns if c != key]
    return found.select(
        key, *cols, F.when(F.col(cols[0]).isNull(), 1).otherwise(0).alias("return_code")
    )


def cascade_delete(
    parents: DataFrame, children: DataFrame, key: str, doomed
) -> tuple[DataFrame, DataFrame]:
    """Remove parents matching ``doomed`` and the children pointing at them.

    Children whose key is NULL or names no parent stay.
    """
    gone = parents.filter(F.coalesce(doomed, F.lit(False))).select(key)
    kept_parents = parents.filter(~F.coalesce(doomed, F.lit(False)))
    kept_children = children.join(gone, key, "left_anti")
    return kept_parents, kept_children
