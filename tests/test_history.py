"""Dimensions and change-request history: SQL statements and a one-at-a-time model."""

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from ledgerlake.operators import history as H
from ledgerlake.plans import history as P
from ledgerlake.sources.store import BucketedTable, TableStore
from tests.oracle import assert_same_rows

CASES = [
    (P.scd0_customer, P.SCD0_CUSTOMER_SQL),
    (P.scd1_customer, P.SCD1_CUSTOMER_SQL),
    (P.scd2_customer, P.SCD2_CUSTOMER_SQL),
    (P.scd3_customer, P.SCD3_CUSTOMER_SQL),
    (P.scd4_customer, P.SCD4_CUSTOMER_SQL),
    (P.scd6_customer, P.SCD6_CUSTOMER_SQL),
    (P.assign_customer_keys, P.ASSIGN_CUSTOMER_KEYS_SQL),
    (P.apply_subject_change_requests, P.APPLY_SUBJECT_CHANGE_REQUESTS_SQL),
    (P.current_subject_allotments, P.CURRENT_SUBJECT_ALLOTMENTS_SQL),
    (P.change_feed_quality, P.CHANGE_FEED_QUALITY_SQL),
    (P.build_sales_fact, P.BUILD_SALES_FACT_SQL),
    (P.stream_subject_change_requests, P.STREAM_SUBJECT_CHANGE_REQUESTS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_history_matches_sql(spark, duck, data_root, dataset, fn, sql):
    source = f"{data_root}/{dataset}"
    assert_same_rows(fn(spark, source), duck(source), sql)


def _changes(spark, rows):
    return spark.createDataFrame(
        rows, "change_id long, customer_id long, customer_name string, address string, changed_at timestamp_ntz"
    )


def test_scd_types_on_current_p_then_q_q_r(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (1, 7, "Ann", "p", t0),
        (2, 7, "Ann", "q", t0 + dt.timedelta(days=2)),
        (3, 7, "Ann", "q", t0 + dt.timedelta(days=1)),
        (4, 7, None, "r", t0 + dt.timedelta(days=3)),
    ]
    ch = _changes(spark, rows)
    attrs = ["customer_name", "address"]
    assert [tuple(r) for r in H.scd0(ch, "customer_id", "change_id", attrs).collect()] == [(7, "Ann", "p", 1)]
    assert [tuple(r) for r in H.scd1(ch, "customer_id", "change_id", attrs).collect()] == [(7, None, "r", 4)]
    s3 = H.scd3(ch, "customer_id", "change_id", attrs, "address").collect()
    assert [tuple(r) for r in s3] == [(7, None, "r", "q", 4)]
    s6 = sorted(H.scd6(ch, "customer_id", "change_id", attrs, "address", "changed_at").collect())
    assert [r.previous_address for r in s6] == [None, "p", "q", "q"]
    assert [r.is_current for r in s6] == [False, False, False, True]
    # a late change ends the previous version before it started; it is kept
    assert s6[1].end_ts < s6[1].start_ts
    _, hist = H.scd4(ch, "customer_id", "change_id", attrs, "changed_at")
    assert sorted(r.address for r in hist.collect()) == ["p", "q", "q"]


def _model_requests(requests):
    """Plain one-request-at-a-time model of the validity-flagged history."""
    valid, rows = {}, []
    for rid, student, subject in sorted(requests):
        if student in valid and rows[valid[student]][2] == subject:
            continue
        if student in valid:
            rows[valid[student]][3] = False
        rows.append([rid, student, subject, True])
        valid[student] = len(rows) - 1
    return sorted(tuple(r) for r in rows)


def test_change_requests_match_model_and_split_batches(spark):
    rng = random.Random(7)
    reqs = [(i, rng.randint(1, 6), rng.choice("pqr")) for i in range(1, 200)]
    df = spark.createDataFrame(reqs, "request_id long, student_id long, subject_id string")
    got = sorted(tuple(r) for r in P.subject_history(df).collect())
    assert got == _model_requests(reqs)
    # applying the first half, then the rest on top of the valid rows, gives the same history
    first = spark.createDataFrame(reqs[:90], "request_id long, student_id long, subject_id string")
    rest = spark.createDataFrame(reqs[90:], "request_id long, student_id long, subject_id string")
    ins1 = H.apply_change_requests(first, "student_id", "subject_id", "request_id")
    valid1 = H.flag_valid(ins1, "student_id", "request_id").filter("is_valid")
    ins2 = H.apply_change_requests(rest, "student_id", "subject_id", "request_id", current=valid1)
    both = H.flag_valid(ins1.unionByName(ins2), "student_id", "request_id")
    assert sorted(tuple(r) for r in both.select("request_id", "student_id", "subject_id", "is_valid").collect()) == got


def test_requests_p_q_q_p_on_current_p(spark):
    cur = spark.createDataFrame([(0, 1, "p")], "request_id long, student_id long, subject_id string")
    req = spark.createDataFrame(
        [(1, 1, "p"), (2, 1, "q"), (3, 1, "q"), (4, 1, "p")], "request_id long, student_id long, subject_id string"
    )
    ins = H.apply_change_requests(req, "student_id", "subject_id", "request_id", current=cur)
    assert sorted(tuple(r) for r in ins.collect()) == [(2, 1, "q"), (4, 1, "p")]


def _split_run(spark, data_root, op, **kw):
    """Apply the first half of the feed, then the rest on top of it."""
    from pyspark.sql import functions as F

    ch = spark.read.parquet(f"{data_root}/odd/customer_address_change.parquet").dropDuplicates(["change_id"])
    cut = ch.approxQuantile("change_id", [0.5], 0.0)[0]
    first, rest = ch.filter(F.col("change_id") <= cut), ch.filter(F.col("change_id") > cut)
    attrs = ["customer_name", "address"]
    once = op(ch, "customer_id", "change_id", attrs, **kw)
    half = op(first, "customer_id", "change_id", attrs, **kw)
    return once, half, rest, attrs


@pytest.mark.parametrize("kind", ["scd0", "scd1", "scd3"])
def test_overwriting_types_on_stored_dimension_equal_one_run(spark, data_root, kind):
    op = getattr(H, kind)
    kw = {"tracked": "address"} if kind == "scd3" else {}
    once, half, rest, attrs = _split_run(spark, data_root, op, **kw)
    both = op(rest, "customer_id", "change_id", attrs, dim=half, **kw)
    assert sorted(map(tuple, both.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


@pytest.mark.parametrize("kind", ["scd2", "scd6"])
def test_versioned_types_on_stored_dimension_equal_one_run(spark, data_root, kind):
    op = getattr(H, kind)
    kw = {"effective": "changed_at", "surrogate": "customer_key"}
    if kind == "scd6":
        kw["tracked"] = "address"
    once, half, rest, attrs = _split_run(spark, data_root, op, **kw)
    both = op(rest, "customer_id", "change_id", attrs, dim=half, **kw)
    cols = once.columns
    assert sorted(map(tuple, both.select(*cols).collect()), key=repr) == sorted(
        map(tuple, once.collect()), key=repr
    )


def test_type4_history_on_stored_table_equals_one_run(spark, data_root):
    from pyspark.sql import functions as F

    ch = spark.read.parquet(f"{data_root}/odd/customer_address_change.parquet").dropDuplicates(["change_id"])
    cut = ch.approxQuantile("change_id", [0.5], 0.0)[0]
    attrs = ["customer_name", "address"]
    cur_once, hist_once = H.scd4(ch, "customer_id", "change_id", attrs, "changed_at")
    cur_half, hist_half = H.scd4(ch.filter(F.col("change_id") <= cut), "customer_id", "change_id", attrs, "changed_at")
    cur_both, hist_more = H.scd4(ch.filter(F.col("change_id") > cut), "customer_id", "change_id", attrs, "changed_at", dim=cur_half)
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert rows(cur_both) == rows(cur_once)
    assert rows(hist_half.unionByName(hist_more)) == rows(hist_once)


def test_skip_unchanged_records_only_real_changes(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (1, 7, "Ann", "p", t0),
        (2, 7, "Ann", "p", t0),
        (3, 7, "Ann", "q", t0),
        (4, 7, "Ann", "q", t0),
        (5, 7, None, "q", t0),
        (6, 7, None, "q", t0),
    ]
    ch = _changes(spark, rows)
    attrs = ["customer_name", "address"]
    s2 = H.scd2(ch, "customer_id", "change_id", attrs, "changed_at", skip_unchanged=True)
    assert sorted(r.change_id for r in s2.collect()) == [1, 3, 5]
    s6 = H.scd6(ch, "customer_id", "change_id", attrs, "address", "changed_at", skip_unchanged=True)
    assert sorted((r.change_id, r.previous_address) for r in s6.collect()) == [(1, None), (3, "p"), (5, "q")]
    s3 = H.scd3(ch, "customer_id", "change_id", attrs, "address", skip_unchanged=True).collect()
    assert [(r.address, r.previous_address, r.change_id) for r in s3] == [("q", "q", 5)]
    cur, hist = H.scd4(ch, "customer_id", "change_id", attrs, "changed_at", skip_unchanged=True)
    assert sorted(r.change_id for r in hist.collect()) == [1, 3]
    assert [r.change_id for r in cur.collect()] == [5]


def test_address_batches_on_a_stored_dimension_equal_one_run(spark, tmp_path):
    rng = random.Random(8)
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (i, 1 if rng.random() < 0.4 else rng.randrange(30), rng.choice(["Ann", None]), str(i % 3), t0 + dt.timedelta(days=rng.randrange(50)))
        for i in range(1, 301)
    ]
    changes = _changes(spark, rows)
    dimension = BucketedTable(TableStore(spark, str(tmp_path)), "dim", "customer_id", buckets=8)
    for batch, (low, high) in enumerate([(1, 120), (121, 125), (126, 300)], 1):
        stored = P.apply_address_batch(dimension, changes.filter(F.col("change_id").between(low, high)), batch)
    once = H.scd2(changes, "customer_id", "change_id", P.ATTRS, "changed_at", surrogate="customer_key")
    P.require_same_rows(once, stored)
    with pytest.raises(ValueError):
        P.require_same_rows(once, stored.filter("change_id > 1"))
    batch_of = {i: 1 + (i > 120) + (i > 125) for i in range(1, 301)}
    following, last = {}, {}
    for row in rows:
        following[last.get(row[1])] = row[0]
        last[row[1]] = row[0]
    for r in stored.collect():
        assert r.opened_batch == batch_of[r.change_id]
        assert r.closed_batch == batch_of.get(following.get(r.change_id))


def test_requests_are_consumed_once_over_several_runs(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    schema = "request_id long, student_id long, subject_id string"
    rows = [(1, 7, "a"), (2, 7, "a"), (3, 7, "b"), (4, 8, "c"), (5, 7, "a"), (6, 9, "x")]
    start = spark.createDataFrame([(7, "a"), (9, "z")], "student_id long, subject_id string")

    def run(upto):
        history = P.consume_requests(store, "h", spark.createDataFrame(rows[:upto], schema), start=start)
        return sorted(map(tuple, history.collect()), key=str)

    run(3)
    want = [(3, 7, "b", False), (4, 8, "c", True), (5, 7, "a", True), (6, 9, "x", True), (None, 7, "a", False), (None, 9, "z", False)]
    assert run(6) == want
    versions = len(store._committed("h", "record/"))
    assert run(6) == want
    assert len(store._committed("h", "record/")) == versions
