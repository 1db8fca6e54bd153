"""Daily totals fed by two streams equal one run over whole tables, after restarts and replays too."""

import os

import pyarrow.parquet as pq

from ledgerlake.plans.orders import STREAM_DAILY_SALES_SQL, stream_daily_sales
from ledgerlake.sources.store import TableStore
from ledgerlake.streaming.daily_sales import LOG, apply_sales_batch, daily_totals, run_daily_sales_stream
from tests.oracle import assert_same_rows


def test_whole_tables_and_a_rerun(spark, duck, sf001):
    for _ in range(2):
        assert_same_rows(stream_daily_sales(spark, sf001), duck(sf001), STREAM_DAILY_SALES_SQL)


def test_small_batches_restart_and_replay(spark, duck, odd, tmp_path):
    orders = pq.read_table(f"{odd}/sales_order_header.parquet")
    lines = pq.read_table(f"{odd}/sales_order_detail.parquet")
    for name in ("orders", "lines"):
        os.makedirs(tmp_path / name)

    def arrive(table, name, part, start, stop):
        rows = table.slice(int(start * table.num_rows), int(stop * table.num_rows) - int(start * table.num_rows))
        pq.write_table(rows, tmp_path / name / f"{part}.parquet")

    store = TableStore(spark, str(tmp_path / "store"))

    def run():
        folders = str(tmp_path / "orders"), str(tmp_path / "lines")
        return run_daily_sales_stream(spark, *folders, store, str(tmp_path / "checkpoint"), max_files_per_trigger=1)

    # the last orders come first, most lines wait for theirs, and some lines come twice
    arrive(orders, "orders", "a", 0.6, 1)
    arrive(lines, "lines", "a", 0, 0.5)
    arrive(lines, "lines", "b", 0.3, 0.7)
    run()
    arrive(orders, "orders", "b", 0, 0.6)
    arrive(lines, "lines", "c", 0.7, 1)
    assert_same_rows(run(), duck(odd), STREAM_DAILY_SALES_SQL)

    replayed = spark.read.parquet(f"{store.path(LOG)}/batch=1").drop("bucket").collect()
    schema = spark.read.parquet(f"{store.path(LOG)}/batch=1").drop("bucket").schema
    apply_sales_batch(store, spark.createDataFrame(replayed, schema), 1)
    assert_same_rows(daily_totals(store), duck(odd), STREAM_DAILY_SALES_SQL)
