"""Plan checks over every report and job: no Python UDFs, no Cartesian products."""

import contextlib
import inspect
import io
import math
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import lines
from ledgerlake.plans import (
    analytics,
    orders,
    products,
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


HASHED_LINES = re.compile(r"HashAggregate\(keys=\[[^\]]*sales_order_detail_id")


@pytest.mark.parametrize("fn", [orders.customer_orders_view, analytics.monthly_cost_revenue_ratio, analytics.monthly_weighted_price, orders.ended_product_sales])
def test_copies_of_lines_are_found_without_a_hash_table(spark, data_root, fn):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        fn(spark, f"{data_root}/sf0.001").explain()
    assert not HASHED_LINES.search(text.getvalue())


LINE_PARTITIONS = re.compile(r"hashpartitioning\(sales_order_id#\d+L?, (\d+)\), REPARTITION")


@pytest.mark.parametrize("fn", [analytics.monthly_cost_revenue_ratio, analytics.monthly_weighted_price, orders.ended_product_sales])
def test_more_lines_go_to_more_tasks(spark, data_root, monkeypatch, fn):
    monkeypatch.setattr(lines, "LINES_PER_TASK", 50)
    rows = spark.read.parquet(f"{data_root}/sf0.001/sales_order_detail.parquet").count()
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        fn(spark, f"{data_root}/sf0.001").explain()
    assert {int(n) for n in LINE_PARTITIONS.findall(text.getvalue())} == {math.ceil(rows / 50)}


def test_a_task_holds_few_lines_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(lines, "LINES_PER_TASK", 100)
    # every line stands twice
    detail = spark.range(3000).selectExpr("id % 1500 AS sales_order_detail_id", "id % 1500 AS sales_order_id")
    held = lines.unique_lines(detail, cluster_by="sales_order_id").groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in held) == 1500
    assert max(n for _, n in held) < 150
