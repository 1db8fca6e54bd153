"""Stock operators on small hand-built batches, against a one-at-a-time model."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import stock as S
from ledgerlake.plans import maintenance as M
from tests.oracle import assert_same_rows


def _admit(spark, reqs, stock):
    rdf = spark.createDataFrame(reqs, "seq long, product long, qty int")
    sdf = spark.createDataFrame(list(stock.items()), "product long, stock long")
    res = S.admit_against_stock(rdf, sdf, "seq", "product", "qty")
    return {r.seq: (r.accepted, r.stock_after) for r in res.outcomes.collect()}, res


def _model(reqs, stock):
    left, out = dict(stock), {}
    for seq, p, q in sorted(reqs):
        if p not in left:
            out[seq] = (False, None)
            continue
        ok = q is not None and 0 < q <= left[p]
        left[p] -= q if ok else 0
        out[seq] = (ok, left[p])
    return out


def test_not_a_running_sum(spark):
    got, res = _admit(spark, [(1, 9, 6), (2, 9, 7), (3, 9, 3), (4, 9, 1)], {9: 10})
    assert got == {1: (True, 4), 2: (False, 4), 3: (True, 1), 4: (True, 0)}
    assert [tuple(r) for r in res.stock.collect()] == [(9, 0)]


def test_unknown_product_and_bad_quantities(spark):
    reqs = [(1, 1, 5), (2, 2, 0), (3, 2, -4), (4, 2, None), (5, 2, 3)]
    got, _ = _admit(spark, reqs, {2: 3})
    assert got == {1: (False, None), 2: (False, 3), 3: (False, 3), 4: (False, 3), 5: (True, 0)}


@pytest.mark.parametrize("seed", range(3))
def test_random_batches(spark, seed):
    rng = random.Random(seed)
    # one product carries most of the requests
    reqs = [(i, rng.choice([1, 1, 1, 2, 3]), rng.choice([-1, 0, 1, 2, 3, 5, 8, 20])) for i in range(300)]
    stock = {1: 60, 2: 15}
    got, _ = _admit(spark, reqs, stock)
    assert got == _model(reqs, stock)


def test_update_then_price_only_patch(spark):
    lines = spark.createDataFrame(
        [(1, 10, 7, 5, 2.0, 0.0)],
        "sales_order_detail_id long, sales_order_id long, product_id long, order_qty int, unit_price double, unit_price_discount double",
    )
    patches = spark.createDataFrame(
        [(1, 10, 7, 8, None, None), (2, 10, 7, None, 3.5, None), (3, 99, 7, 1, None, None)],
        "patch_id long, sales_order_id long, product_id long, new_qty int, new_price double, new_discount double",
    )
    stock = spark.createDataFrame([(7, 20)], "product_id long, stock long")
    res = S.update_order_lines(lines, patches, stock)
    row = res.lines.collect()[0]
    assert (row.order_qty, row.unit_price) == (8, 3.5)
    assert res.stock.collect()[0].stock == 17


def test_delete_same_key_twice(spark):
    lines = spark.createDataFrame([(1, 10, 7), (2, 10, 7), (3, 11, 7)], "id long, sales_order_id long, product_id long")
    reqs = spark.createDataFrame([(5, 10, 7), (6, 10, 7), (7, 12, 7)], "request_id long, sales_order_id long, product_id long")
    res = S.delete_order_lines(lines, reqs)
    got = sorted(tuple(r) for r in res.outcomes.collect())
    assert got == [(5, 10, 7, 0, 2), (6, 10, 7, -1, 0), (7, 12, 7, -1, 0)]
    assert [r.id for r in res.lines.collect()] == [3]


def test_cascade_keeps_other_and_null_children(spark):
    parents = spark.createDataFrame([(1, 6), (2, 5)], "order_id long, status int")
    children = spark.createDataFrame([(10, 1), (11, 2), (12, None), (13, 3)], "line long, order_id long")
    kept_p, kept_c = S.cascade_delete(parents, children, "order_id", F.col("status") == 6)
    assert [r.order_id for r in kept_p.collect()] == [2]
    assert sorted(r.line for r in kept_c.collect()) == [11, 12, 13]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cascade_delete_orders_matches_sql(spark, duck, data_root, dataset):
    source = f"{data_root}/{dataset}"
    assert_same_rows(M.cascade_delete_orders(spark, source), duck(source), M.CASCADE_DELETE_ORDERS_SQL)


def test_admission_split_in_two_batches_equals_one(spark):
    rng = random.Random(11)
    reqs = [(i, rng.choice([1, 1, 2]), rng.choice([-2, 1, 2, 3, 7, 13])) for i in range(200)]
    stock = {1: 90, 2: 30}
    one, _ = _admit(spark, reqs, stock)
    first, res = _admit(spark, reqs[:120], stock)
    left = {r.product: r.stock for r in res.stock.collect()}
    second, _ = _admit(spark, reqs[120:], left)
    assert {**first, **second} == one


def test_patches_split_in_two_batches_equal_one(spark):
    rng = random.Random(5)
    lines = spark.createDataFrame(
        [(i, i % 9, i % 4, rng.randint(1, 9), float(rng.randint(1, 50)), 0.0) for i in range(60)],
        "sales_order_detail_id long, sales_order_id long, product_id long, order_qty int, unit_price double, unit_price_discount double",
    )
    patch_rows = [
        (p, rng.randint(0, 8), rng.randint(0, 3), rng.choice([None, rng.randint(1, 9)]),
         rng.choice([None, float(rng.randint(1, 50))]), None)
        for p in range(40)
    ]
    schema = "patch_id long, sales_order_id long, product_id long, new_qty int, new_price double, new_discount double"
    stock = spark.createDataFrame([(p, 100) for p in range(4)], "product_id long, stock long")
    one = S.update_order_lines(lines, spark.createDataFrame(patch_rows, schema), stock)
    half = S.update_order_lines(lines, spark.createDataFrame(patch_rows[:25], schema), stock)
    two = S.update_order_lines(half.lines, spark.createDataFrame(patch_rows[25:], schema), half.stock)
    assert sorted(map(tuple, two.lines.collect())) == sorted(map(tuple, one.lines.collect()))
    assert sorted(map(tuple, two.stock.collect())) == sorted(map(tuple, one.stock.collect()))
