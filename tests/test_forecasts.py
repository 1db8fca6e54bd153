"""Forecasts hold up against the quarter that followed and never see it."""

import bisect
import shutil

import pytest

from ledgerlake.plans.forecasts import forecast_product_demand, predict_next_quarter_buyers

UNITS = """
SELECT product_id, coalesce(sum(order_qty), 0) FROM product_catalog LEFT JOIN (
  SELECT DISTINCT sales_order_detail_id, d.product_id, order_qty FROM sales_order_detail d
  JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id AND order_date >= DATE '2024-10-01') USING (product_id)
GROUP BY product_id
"""
BUYERS = """
SELECT customer_id, max((order_date >= DATE '2024-10-01')::INT) FROM sales_order_header
GROUP BY customer_id HAVING min(order_date) < DATE '2024-10-01'
"""


def rightly_ordered(actual, forecast):
    """Share of all pairs of different actual values whose forecasts are in the same order; ties count half."""
    right = pairs = 0
    lower = []
    for value in sorted(set(actual.values())):
        level = [forecast[key] for key in actual if actual[key] == value]
        for guess in level:
            right += (bisect.bisect_left(lower, guess) + bisect.bisect_right(lower, guess)) / 2
        pairs += len(level) * len(lower)
        lower = sorted(lower + level)
    return right / pairs


def test_demand_is_near_what_was_sold(spark, duck, data_root):
    source = f"{data_root}/sf0.1"
    actual = dict(duck(source).execute(UNITS).fetchall())
    rows = forecast_product_demand(spark, source).collect()
    assert len(rows) == 3 * len(actual) and {r.month for r in rows} == {"2024-10", "2024-11", "2024-12"}
    assert min(r.units for r in rows) >= 0
    forecast = dict.fromkeys(actual, 0.0)
    for r in rows:
        forecast[r.product_id] += r.units
    assert abs(sum(forecast.values()) / float(sum(actual.values())) - 1) < 0.12
    assert rightly_ordered(actual, forecast) >= 0.62


def test_buyers_are_told_from_others(spark, duck, data_root):
    source = f"{data_root}/sf0.1"
    actual = dict(duck(source).execute(BUYERS).fetchall())
    chance = {r.customer_id: r.probability for r in predict_next_quarter_buyers(spark, source).collect()}
    assert chance.keys() == actual.keys() and 0 <= min(chance.values()) and max(chance.values()) <= 1
    assert rightly_ordered(actual, chance) >= 0.66
    share = sum(actual.values()) / len(actual)
    error = sum((chance[key] - actual[key]) ** 2 for key in actual) / len(actual)
    assert error <= 0.9 * share * (1 - share)


@pytest.mark.parametrize("forecast", [forecast_product_demand, predict_next_quarter_buyers])
def test_later_orders_change_nothing(spark, duck, data_root, tmp_path, forecast):
    source = f"{data_root}/odd"
    for name in ("product_catalog", "sales_order_detail"):
        shutil.copy(f"{source}/{name}.parquet", tmp_path)
    before = "SELECT * FROM sales_order_header WHERE order_date < DATE '2024-10-01'"
    duck(source).execute(f"COPY ({before}) TO '{tmp_path}/sales_order_header.parquet'")
    full, cut = (sorted(map(tuple, forecast(spark, folder).collect())) for folder in (source, str(tmp_path)))
    assert full == cut and full
