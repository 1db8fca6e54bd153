"""Customer dimensions (SCD types 0-6) and the elective change-request history.

Each job applies a whole change batch as if its changes were applied one by
one in arrival order (``change_id`` / ``request_id``), whatever their
timestamps say, writes the resulting table to the dataset's table store and
returns the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import history as H
from ledgerlake.operators.lines import unique_lines
from ledgerlake.operators.ranking import running_max_within_groups
from ledgerlake.sources.catalog import Tables, table_glob
from ledgerlake.sources.store import BucketedTable, TableStore
from ledgerlake.streaming.change_requests import run_change_request_stream

KEY, SEQ, TS = "customer_id", "change_id", "changed_at"
ATTRS = ["customer_name", "address"]


def address_changes(t: Tables) -> DataFrame:
    """The customer change feed with repeated change rows counted once."""
    return t.customer_address_change.dropDuplicates([SEQ])


def _store(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore.for_dataset(spark, source_dir)


def scd0_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 0: each customer keeps the values of its first change."""
    dim = H.scd0(address_changes(Tables(spark, source_dir)), KEY, SEQ, ATTRS)
    return _store(spark, source_dir).overwrite("dim_customer_type0", dim)


SCD_CHANGES_SQL = "WITH c AS (SELECT DISTINCT * FROM customer_address_change)\n"

SCD0_CUSTOMER_SQL = SCD_CHANGES_SQL + """
SELECT customer_id, customer_name, address, change_id
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_id) AS rn FROM c)
WHERE rn = 1
"""


def scd1_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1: each customer holds the values of its last change (NULLs overwrite)."""
    dim = H.scd1(address_changes(Tables(spark, source_dir)), KEY, SEQ, ATTRS)
    return _store(spark, source_dir).overwrite("dim_customer_type1", dim)


SCD1_CUSTOMER_SQL = SCD_CHANGES_SQL + """
SELECT customer_id, customer_name, address, change_id
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) AS rn FROM c)
WHERE rn = 1
"""


def scd2_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2: one version per change with validity range and a current flag."""
    versions = H.scd2(
        address_changes(Tables(spark, source_dir)), KEY, SEQ, ATTRS, TS, surrogate="customer_key"
    )
    dim = versions.select(SEQ, "customer_key", KEY, *ATTRS, "start_ts", "end_ts", "is_current")
    return _store(spark, source_dir).overwrite("dim_customer_type2", dim)


SCD2_CUSTOMER_SQL = SCD_CHANGES_SQL + """
SELECT change_id, row_number() OVER (ORDER BY change_id) AS customer_key, customer_id,
       customer_name, address, changed_at AS start_ts,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY change_id) AS end_ts,
       lead(change_id) OVER (PARTITION BY customer_id ORDER BY change_id) IS NULL AS is_current
FROM c
"""


def scd3_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 3: last values per customer plus the address before the last change."""
    dim = H.scd3(address_changes(Tables(spark, source_dir)), KEY, SEQ, ATTRS, "address")
    return _store(spark, source_dir).overwrite("dim_customer_type3", dim)


SCD3_CUSTOMER_SQL = SCD_CHANGES_SQL + """
SELECT customer_id, customer_name, address, previous_address, change_id FROM (
  SELECT *, lag(address) OVER (PARTITION BY customer_id ORDER BY change_id) AS previous_address,
         row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) AS rn FROM c)
WHERE rn = 1
"""


def scd4_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 4: current table of last values, and a history of every replaced version.

    Both tables are written; the history table is returned.
    """
    current, history = H.scd4(address_changes(Tables(spark, source_dir)), KEY, SEQ, ATTRS, TS)
    store = _store(spark, source_dir)
    store.overwrite("dim_customer_type4_current", current)
    return store.overwrite("dim_customer_type4_history", history)


SCD4_CUSTOMER_SQL = SCD_CHANGES_SQL + """
SELECT change_id, customer_id, customer_name, address, replaced_at FROM (
  SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY change_id) AS replaced_at,
         lead(change_id) OVER (PARTITION BY customer_id ORDER BY change_id) AS nxt FROM c)
WHERE nxt IS NOT NULL
"""


def scd6_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 6: type 2 versions, each carrying the address of the version it closed."""
    versions = H.scd6(
        address_changes(Tables(spark, source_dir)),
        KEY,
        SEQ,
        ATTRS,
        "address",
        TS,
        surrogate="customer_key",
    )
    dim = versions.select(
        SEQ, "customer_key", KEY, *ATTRS, "previous_address", "start_ts", "end_ts", "is_current"
    )
    return _store(spark, source_dir).overwrite("dim_customer_type6", dim)


SCD6_CUSTOMER_SQL = SCD_CHANGES_SQL + """
SELECT change_id, row_number() OVER (ORDER BY change_id) AS customer_key, customer_id,
       customer_name, address,
       lag(address) OVER (PARTITION BY customer_id ORDER BY change_id) AS previous_address,
       changed_at AS start_ts,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY change_id) AS end_ts,
       lead(change_id) OVER (PARTITION BY customer_id ORDER BY change_id) IS NULL AS is_current
FROM c
"""


def assign_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense surrogate keys for the feed's customers, in order of first appearance."""
    t = Tables(spark, source_dir)
    first = t.customer_address_change.groupBy(KEY).agg(F.min(SEQ).alias("first_change"))
    return H.surrogate_keys(first, ["first_change"], "customer_key").select(KEY, "customer_key")


ASSIGN_CUSTOMER_KEYS_SQL = """
SELECT customer_id, row_number() OVER (ORDER BY min(change_id)) AS customer_key
FROM customer_address_change GROUP BY customer_id
"""


def subject_requests(t: Tables) -> DataFrame:
    """The change-request inbox with repeated request rows counted once."""
    return t.subject_change_request.select("request_id", "student_id", "subject_id").dropDuplicates(
        ["request_id"]
    )


def subject_history(requests: DataFrame) -> DataFrame:
    """Validity-flagged allotment history from an empty start."""
    inserted = H.apply_change_requests(requests, "student_id", "subject_id", "request_id")
    return H.flag_valid(inserted, "student_id", "request_id").select(
        "request_id", "student_id", "subject_id", "is_valid"
    )


def consume_requests(store: TableStore, name: str, inbox: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Apply the requests of ``inbox`` that the stored history ``name`` has not consumed yet.

    The history and the ids of all consumed requests are committed together, so no
    request applies twice, whenever a run stops.  ``start`` holds the
    (``student_id``, ``subject_id``) that are valid before the first request.  Returns the
    stored history; rows from ``start`` have no ``request_id``.
    """
    saved = store.committed(name)
    if saved is None:
        first = start if start is not None else inbox.where(F.lit(False))
        history = first.select(
            F.lit(None).cast("long").alias("request_id"), "student_id", "subject_id", F.lit(True).alias("is_valid")
        )
        fresh, consumed = inbox, inbox.select("request_id")
    else:
        history = saved["history"]
        fresh = inbox.join(saved["consumed"], "request_id", "left_anti")
        if fresh.isEmpty():
            return history
        consumed = saved["consumed"].unionByName(fresh.select("request_id"))
    extended = H.extend_history(history, fresh, "student_id", "subject_id", "request_id")
    return store.commit(name, {"history": extended, "consumed": consumed})["history"]


def apply_subject_change_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the inbox's new requests to the stored allotment history, which starts empty."""
    return consume_requests(
        _store(spark, source_dir), "subject_allotment_history", subject_requests(Tables(spark, source_dir))
    )


SUBJECT_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT request_id, student_id, subject_id FROM subject_change_request),
l AS (SELECT *, lag(subject_id) OVER (PARTITION BY student_id ORDER BY request_id) AS prev FROM r),
ins AS (SELECT request_id, student_id, subject_id FROM l WHERE prev IS NULL OR prev <> subject_id)
SELECT request_id, student_id, subject_id,
       request_id = max(request_id) OVER (PARTITION BY student_id) AS is_valid
FROM ins
"""

APPLY_SUBJECT_CHANGE_REQUESTS_SQL = SUBJECT_HISTORY_SQL


def current_subject_allotments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each student's valid elective after all requests, with the request that set it."""
    history = subject_history(subject_requests(Tables(spark, source_dir)))
    return history.filter("is_valid").select("student_id", "subject_id", "request_id")


CURRENT_SUBJECT_ALLOTMENTS_SQL = (
    "SELECT student_id, subject_id, request_id FROM (" + SUBJECT_HISTORY_SQL + ") WHERE is_valid\n"
)


def stream_subject_change_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consume the request inbox as a stream into the stored history and return it.

    The inbox is the dataset's request table; a rerun resumes from the
    stream checkpoint and so applies nothing twice.
    """
    store = _store(spark, source_dir)
    history = run_change_request_stream(
        spark,
        table_glob(source_dir, "subject_change_request"),
        store,
        store.path("_checkpoints/subject_change_request_stream"),
    )
    if history is None:
        return spark.createDataFrame(
            [], "request_id bigint, student_id bigint, subject_id string, is_valid boolean"
        )
    return history


STREAM_SUBJECT_CHANGE_REQUESTS_SQL = SUBJECT_HISTORY_SQL


def change_feed_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer in the change feed: changes, late arrivals and no-op repeats.

    A change is *late* when its ``changed_at`` is earlier than that of the
    customer's previous change in arrival order, and a *repeat* when its name
    and address equal the previous change's (NULLs compared as values).
    Repeated change rows count once.
    """
    changes = address_changes(Tables(spark, source_dir))
    marked = H.with_neighbours(
        changes.select(KEY, SEQ, TS, *ATTRS, F.lit(True).alias("_present")),
        KEY,
        [SEQ],
        prev_cols={
            TS: "_prev_ts",
            "customer_name": "_prev_name",
            "address": "_prev_address",
            "_present": "_has_prev",
        },
    )
    has_prev = F.col("_has_prev").isNotNull()
    repeat = (
        has_prev
        & F.col("customer_name").eqNullSafe(F.col("_prev_name"))
        & F.col("address").eqNullSafe(F.col("_prev_address"))
    )
    return marked.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(has_prev & (F.col(TS) < F.col("_prev_ts")), True)).alias("late_changes"),
        F.count(F.when(repeat, True)).alias("repeated_values"),
        F.min(TS).alias("first_change_at"),
        F.max(TS).alias("last_change_at"),
    )


CHANGE_FEED_QUALITY_SQL = SCD_CHANGES_SQL + """,
l AS (SELECT *,
        lag(changed_at) OVER w AS prev_ts,
        lag(customer_name) OVER w AS prev_name,
        lag(address) OVER w AS prev_address,
        row_number() OVER w AS k
      FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY change_id))
SELECT customer_id, count(*) AS changes,
       count(*) FILTER (WHERE k > 1 AND changed_at < prev_ts) AS late_changes,
       count(*) FILTER (WHERE k > 1 AND customer_name IS NOT DISTINCT FROM prev_name
                        AND address IS NOT DISTINCT FROM prev_address) AS repeated_values,
       min(changed_at) AS first_change_at, max(changed_at) AS last_change_at
FROM l GROUP BY customer_id
"""


def build_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that point to their calendar day and to the customer version in force at the order.

    A version is in force from its change until the customer's next one by arrival.
    Late changes make versions overlap; the last to arrive then counts, which is the
    last arrival among all versions that had started by then.  So one pass over versions
    and orders in time order finds each order's version, without pairing them.  The
    fact table is replaced as a whole.
    """
    t = Tables(spark, source_dir)
    versions = H.surrogate_keys(address_changes(t), [SEQ], "customer_key")
    orders = t.sales_order_header.select(KEY, F.col("order_date").alias("at"), "sales_order_id")
    timeline = versions.select(KEY, F.col(TS).alias("at"), "customer_key").unionByName(orders, allowMissingColumns=True)
    # at the same moment a version comes before the orders it holds for
    seen = running_max_within_groups(timeline, [KEY], ["at", F.col("sales_order_id").isNotNull()], "customer_key", "version")
    placed = seen.filter("sales_order_id IS NOT NULL").select("sales_order_id", KEY, "at", "version")
    fact = unique_lines(
        t.sales_order_detail.select("sales_order_detail_id", "sales_order_id", "product_id", "order_qty", "line_total"),
        cluster_by="sales_order_id",
    ).join(placed, "sales_order_id")
    return _store(spark, source_dir).overwrite(
        "sales_fact",
        fact.select(
            "sales_order_detail_id",
            F.to_date("at").alias("order_day"),
            KEY,
            F.col("version").alias("customer_key"),
            "product_id",
            "order_qty",
            "line_total",
        ),
    )


BUILD_SALES_FACT_SQL = SCD_CHANGES_SQL + """,
v AS (SELECT customer_id, change_id, row_number() OVER (ORDER BY change_id) AS customer_key, changed_at AS since,
             lead(changed_at) OVER (PARTITION BY customer_id ORDER BY change_id) AS until FROM c),
l AS (SELECT DISTINCT * FROM sales_order_detail),
o AS (SELECT h.sales_order_id, h.customer_id, h.order_date, max(v.customer_key) AS customer_key
      FROM sales_order_header h LEFT JOIN v ON v.customer_id = h.customer_id AND v.since <= h.order_date
           AND (v.until IS NULL OR h.order_date < v.until)
      GROUP BY ALL)
SELECT l.sales_order_detail_id, o.order_date::DATE AS order_day, o.customer_id, o.customer_key, l.product_id, l.order_qty,
       l.line_total
FROM l JOIN o USING (sales_order_id)
"""


def apply_address_batch(dimension: BucketedTable, changes: DataFrame, batch: int) -> DataFrame:
    """Apply a batch of address changes to the stored type 2 dimension; return the whole dimension.

    Only the buckets of the customers in the batch are read and written.  New
    versions continue the numbering of ``customer_key``.
    """
    stored = dimension.read()
    last = 0 if stored is None else stored.agg(F.max("customer_key")).first()[0]
    keyed = H.surrogate_keys(changes, [SEQ], "_number").withColumn("customer_key", F.col("_number") + last)
    touched = dimension.buckets_of(changes)
    before = dimension.read(touched)
    current = None if before is None else before.filter("is_current")
    versions = H.scd2_batch(current, keyed, KEY, SEQ, ATTRS, TS, "customer_key", batch)
    if before is not None:
        versions = before.filter("NOT is_current").unionByName(versions)
    dimension.replace(versions, touched, order=SEQ)
    stored = dimension.read()
    return versions if stored is None else stored


def require_same_rows(one: DataFrame, other: DataFrame) -> None:
    """Fail unless both tables hold the same rows, in any order, compared by count and summed row hashes."""
    def totals(table: DataFrame):
        hashes = [F.sum(F.xxhash64(F.lit(seed), *table.columns).cast("decimal(38,0)")) for seed in (1, 2)]
        return table.agg(F.count(F.lit(1)), *hashes).first()

    if totals(one) != totals(other.select(one.columns)):
        raise ValueError("the tables differ")
