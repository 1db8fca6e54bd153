"""The change-request stream equals one batch run, across micro-batches,
restarts, replays and repeated request ids."""

import os

import pyarrow.parquet as pq

from ledgerlake.plans.history import subject_history, subject_requests
from ledgerlake.sources.catalog import Tables
from ledgerlake.sources.store import TableStore
from ledgerlake.streaming.change_requests import (
    apply_request_batch,
    run_change_request_stream,
    stored_history,
)


def _rows(df):
    return sorted(tuple(r) for r in df.select("request_id", "student_id", "subject_id", "is_valid").collect())


def _write_inbox(table, folder, chunks):
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    step = (n + chunks - 1) // chunks
    for i in range(chunks):
        path = os.path.join(folder, f"part-{i:02d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_stream_matches_batch_and_survives_restart_and_replay(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    table = pq.read_table(f"{source}/subject_change_request.parquet").sort_by("request_id")
    inbox = str(tmp_path / "inbox")
    _write_inbox(table.slice(0, table.num_rows * 3 // 4), inbox, 3)
    store = TableStore(spark, str(tmp_path / "store"))
    checkpoint = str(tmp_path / "checkpoint")

    run_change_request_stream(spark, inbox, store, checkpoint, max_files_per_trigger=1)
    # the rest arrives later, repeating some already-applied rows
    rest = table.slice(table.num_rows * 3 // 4)
    pq.write_table(rest, os.path.join(inbox, "part-03.parquet"))
    pq.write_table(table.slice(0, 50), os.path.join(inbox, "part-04.parquet"))
    os.utime(os.path.join(inbox, "part-03.parquet"), (1_700_000_010, 1_700_000_010))
    os.utime(os.path.join(inbox, "part-04.parquet"), (1_700_000_011, 1_700_000_011))
    history = run_change_request_stream(spark, inbox, store, checkpoint, max_files_per_trigger=1)

    expected = _rows(subject_history(subject_requests(Tables(spark, source))))
    assert _rows(history) == expected

    # replaying a committed micro-batch rewrites the same rows
    first = spark.read.parquet(os.path.join(inbox, "part-00.parquet"))
    apply_request_batch(store, first, 0)
    assert _rows(stored_history(store)) == expected
