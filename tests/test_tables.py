"""Table jobs: SQL statements, reruns and calendar edge cases."""

import datetime as dt

import pytest

from ledgerlake.operators.calendar import date_dimension
from ledgerlake.plans import tables as P
from ledgerlake.sources.catalog import SchemaDriftError, read_table, read_table_checked
from ledgerlake.sources.schemas import TABLE_NAMES
from ledgerlake.sources.store import TableStore, raw_database
from tests.oracle import assert_same_rows

CASES = [
    (P.load_raw_tables, P.LOAD_RAW_TABLES_SQL),
    (P.validate_order_constraints, P.VALIDATE_ORDER_CONSTRAINTS_SQL),
    (P.ingest_sales_orders, P.INGEST_SALES_ORDERS_SQL),
    (P.build_date_dimension, P.BUILD_DATE_DIMENSION_SQL),
    (P.insert_missing_customers, P.INSERT_MISSING_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_table_jobs_match_sql_and_reruns_change_nothing(spark, duck, data_root, dataset, fn, sql):
    source = f"{data_root}/{dataset}"
    assert_same_rows(fn(spark, source), duck(source), sql)
    assert_same_rows(fn(spark, source), duck(source), sql)


def test_calendar_week_edges(spark):
    years = spark.createDataFrame([(2000,), (2020,), (2021,)], "year int")
    rows = {r.date: r for r in date_dimension(years).collect()}
    assert len([d for d in rows if d.year == 2020]) == 366
    assert rows[dt.date(2020, 1, 5)].fiscal_week == 2
    assert rows[dt.date(2000, 12, 31)].fiscal_week == 54
    assert rows[dt.date(2021, 1, 1)].fiscal_week == 1
    jan1 = rows[dt.date(2020, 1, 1)]
    assert (jan1.day_number_of_week, jan1.day_name_long, jan1.day_name_short, jan1.fiscal_year_period) == (
        4, "Wednesday", "Wed", 202001,
    )


def test_schema_drift_is_refused(spark, data_root, tmp_path):
    drifted = tmp_path / "elective_subject.parquet"
    spark.read.parquet(f"{data_root}/sf0.01/elective_subject.parquet").selectExpr(
        "subject_id", "subject_name", "CAST(max_seats AS BIGINT) AS max_seats", "remaining_seats"
    ).write.parquet(str(drifted))
    with pytest.raises(SchemaDriftError):
        read_table_checked(spark, str(tmp_path), "elective_subject")


def test_schema_drift_in_a_later_file_is_refused(spark, data_root, tmp_path):
    folder = str(tmp_path / "elective_subject.parquet")
    subjects = spark.read.parquet(f"{data_root}/sf0.01/elective_subject.parquet")
    subjects.coalesce(1).write.parquet(folder)
    assert read_table_checked(spark, str(tmp_path), "elective_subject").count() == subjects.count()
    subjects.drop("remaining_seats").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(SchemaDriftError, match="missing column remaining_seats"):
        read_table_checked(spark, str(tmp_path), "elective_subject")


def test_customer_table_keeps_all_account_columns(spark, data_root):
    source = f"{data_root}/sf0.01"
    added = P.insert_missing_customers(spark, source).count()
    accounts = spark.read.parquet(f"{source}/customer_account.parquet")
    customers = TableStore.for_dataset(spark, source).read("customer_accounts")
    assert customers.where("origin = 'account'").select(accounts.columns).exceptAll(accounts).count() == 0
    assert customers.count() == accounts.count() + added


def test_raw_tables_are_managed_and_unchanged(spark, data_root):
    source = f"{data_root}/odd"
    for _ in range(2):
        P.load_raw_tables(spark, source)
    database = raw_database(spark, source)
    kinds = {t.name: t.tableType for t in spark.catalog.listTables(database) if not t.isTemporary}
    assert kinds == dict.fromkeys(TABLE_NAMES, "MANAGED")
    for name in TABLE_NAMES:
        raw, stored = read_table(spark, source, name), spark.table(f"{database}.{name}")
        assert stored.schema == raw.schema
        assert stored.exceptAll(raw).isEmpty() and raw.exceptAll(stored).isEmpty()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rejected_lines_are_kept_with_their_first_reason(spark, duck, data_root, dataset):
    source = f"{data_root}/{dataset}"
    P.ingest_sales_orders(spark, source)
    rejected = TableStore.for_dataset(spark, source).read("order_lines_quarantine")
    sql = """
    SELECT * FROM (
      SELECT DISTINCT d.sales_order_detail_id, d.sales_order_id, d.product_id, d.order_qty, d.special_offer_id,
             d.unit_price, d.unit_price_discount, d.line_total,
             CASE WHEN d.sales_order_id IS NULL OR d.sales_order_id NOT IN (
                    SELECT sales_order_id FROM sales_order_header WHERE sales_order_id IS NOT NULL) THEN 'no_order'
                  WHEN d.product_id IS NULL OR d.product_id NOT IN (
                    SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL) THEN 'no_product'
                  WHEN d.order_qty <= 0 THEN 'bad_quantity' END AS reason
      FROM sales_order_detail d)
    WHERE reason IS NOT NULL
    """
    assert_same_rows(rejected, duck(source), sql)
