"""Each report agrees with its plain-SQL statement, on clean and on dirty data."""

import pytest

from ledgerlake.plans import analytics as A
from ledgerlake.plans import orders as O
from ledgerlake.plans import products as P
from ledgerlake.plans import workforce as W
from tests.oracle import assert_same_rows

ORDERED = {O.sales_by_country, O.top_countries}

MORE_CASES = [
    (P.products_sorted, P.PRODUCTS_SORTED_SQL),
    (P.products_by_prefix, P.PRODUCTS_BY_PREFIX_SQL),
    (P.discontinued_products_ordered, P.DISCONTINUED_PRODUCTS_ORDERED_SQL),
    (P.order_product_names, P.ORDER_PRODUCT_NAMES_SQL),
    (P.product_postal_codes, P.PRODUCT_POSTAL_CODES_SQL),
    (P.products_shipped_to, P.PRODUCTS_SHIPPED_TO_SQL),
    (P.vendor_product_categories, P.VENDOR_PRODUCT_CATEGORIES_SQL),
    (P.products_never_ordered, P.PRODUCTS_NEVER_ORDERED_SQL),
    (P.low_stock_unordered, P.LOW_STOCK_UNORDERED_SQL),
    (P.revenue_by_product, P.REVENUE_BY_PRODUCT_SQL),
    (P.products_per_vendor, P.PRODUCTS_PER_VENDOR_SQL),
    (P.top_distinct_list_prices, P.TOP_DISTINCT_LIST_PRICES_SQL),
    (P.restock_report, P.RESTOCK_REPORT_SQL),
    (P.purchase_proposal, P.PURCHASE_PROPOSAL_SQL),
    (P.prime_series, P.PRIME_SERIES_SQL),
    (P.products_bought_together, P.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (W.manager_headcount, W.MANAGER_HEADCOUNT_SQL),
    (W.managers_over_headcount, W.MANAGERS_OVER_HEADCOUNT_SQL),
    (W.employee_supervisors, W.EMPLOYEE_SUPERVISORS_SQL),
    (W.department_manager_counts, W.DEPARTMENT_MANAGER_COUNTS_SQL),
    (W.employees_by_name, W.EMPLOYEES_BY_NAME_SQL),
    (W.headcount_share_by_title, W.HEADCOUNT_SHARE_BY_TITLE_SQL),
    (W.classify_org_nodes, W.CLASSIFY_ORG_NODES_SQL),
    (W.employees_outranked_by_manager, W.EMPLOYEES_OUTRANKED_BY_MANAGER_SQL),
    (W.zero_stripped_pay_error, W.ZERO_STRIPPED_PAY_ERROR_SQL),
    (W.swap_name_columns, W.SWAP_NAME_COLUMNS_SQL),
    (W.ranked_pivot_names, W.RANKED_PIVOT_NAMES_SQL),
    (W.department_headcount_by_month, W.DEPARTMENT_HEADCOUNT_BY_MONTH_SQL),
    (W.reporting_line_rollup, W.REPORTING_LINE_ROLLUP_SQL),
]

MORE_ORDERED = {P.products_sorted, P.revenue_by_product, P.products_per_vendor, W.employees_outranked_by_manager}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", MORE_CASES, ids=[f.__name__ for f, _ in MORE_CASES])
def test_more_reports_match_sql(spark, duck, data_root, dataset, fn, sql):
    source = f"{data_root}/{dataset}"
    df = fn(spark, source)
    assert_same_rows(df, duck(source), sql, ordered=fn in MORE_ORDERED)


ANALYTIC_CASES = [
    (A.customer_order_islands, A.CUSTOMER_ORDER_ISLANDS_SQL),
    (A.mutual_preference_pairs, A.MUTUAL_PREFERENCE_PAIRS_SQL),
    (A.daily_streak_leaders, A.DAILY_STREAK_LEADERS_SQL),
    (A.manhattan_extent, A.MANHATTAN_EXTENT_SQL),
    (A.category_share_by_territory, A.CATEGORY_SHARE_BY_TERRITORY_SQL),
    (A.monthly_cost_revenue_ratio, A.MONTHLY_COST_REVENUE_RATIO_SQL),
    (A.monthly_weighted_price, A.MONTHLY_WEIGHTED_PRICE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", ANALYTIC_CASES, ids=[f.__name__ for f, _ in ANALYTIC_CASES])
def test_analytics_match_sql(spark, duck, data_root, dataset, fn, sql):
    source = f"{data_root}/{dataset}"
    df = fn(spark, source)
    assert_same_rows(df, duck(source), sql, ordered=fn is A.customer_order_islands)


def test_sql_date_functions(spark):
    import datetime as dt

    from ledgerlake.functions.dates import register_sql_functions

    register_sql_functions(spark)
    spark.createDataFrame([(dt.date(2006, 11, 21),), (dt.date(2020, 1, 5),)], "d date").createOrReplaceTempView("days")
    rows = spark.sql(
        "SELECT format_date_dashed(d), format_date_compact(d), sunday_week_of_year(d) FROM days ORDER BY d"
    ).collect()
    assert [tuple(r) for r in rows] == [("11-21-2006", "20061121", 47), ("01-05-2020", "20200105", 2)]


def test_symmetric_pairs_lone_and_repeated_self_pairs(spark):
    from ledgerlake.operators.analytics import symmetric_pairs

    df = spark.createDataFrame([(20, 20), (20, 20), (20, 21), (21, 20), (7, 7), (22, 23), (23, 22), (1, 2)], "x int, y int")
    assert sorted(map(tuple, symmetric_pairs(df, "x", "y").collect())) == [(7, 7), (20, 20), (20, 21), (22, 23)]
    strict = symmetric_pairs(df, "x", "y", distinct_rows=True)
    assert sorted(map(tuple, strict.collect())) == [(20, 20), (20, 21), (22, 23)]


def test_orders_yesterday_with_explicit_as_of(spark, data_root):
    import datetime as dt

    source = f"{data_root}/sf0.01"
    default = O.customer_orders_yesterday(spark, source).collect()
    day = default[0].order_day
    explicit = O.customer_orders_yesterday(spark, source, as_of=day + dt.timedelta(days=1)).collect()
    assert sorted(map(tuple, explicit)) == sorted(map(tuple, default))
    assert O.customer_orders_yesterday(spark, source, as_of="1990-01-01").count() == 0
