"""Consume the elective change-request inbox as a Structured Streaming query.

Each micro-batch is applied to the stored allotment history with
``foreachBatch``:

* the history lives in the table store as an append-only *log* of inserted
  rows, one folder per batch and bucket of students (``log/batch=<id>/bucket=<n>``),
  and a log of the request ids each batch consumed, cut the same way;
* batch ``n`` reads only the buckets of its own students from the folders of
  batches before ``n``, drops requests
  already seen, starts from each student's valid row and writes its own two
  folders with ``overwrite``, so replaying batch ``n`` rewrites the same rows;
* the streaming checkpoint records which input files were committed, so a
  restarted query resumes after the last committed batch.

A row is valid when it is its student's last inserted row, which is derived
when the history is read; no stored row is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.history import apply_change_requests, flag_valid
from ledgerlake.sources.schemas import SCHEMAS
from ledgerlake.sources.store import TableStore

LOG = "subject_history_log"
SEEN = "subject_requests_seen"


BUCKETS = 32


def _read_before(store: TableStore, name: str, batch_id: int, buckets: list[int]) -> DataFrame | None:
    df = store.read(name)
    if df is None or "batch" not in df.columns:
        return None
    return df.filter((F.col("batch") < batch_id) & F.col("bucket").isin(buckets)).drop("batch", "bucket")


def _write(store: TableStore, name: str, batch_id: int, rows: DataFrame) -> None:
    """Write one batch's folder, a file or more for each bucket of students."""
    placed = rows.withColumn("bucket", _bucket()).repartitionByRange("bucket", "request_id")
    placed.write.mode("overwrite").partitionBy("bucket").parquet(f"{store.path(name)}/batch={batch_id}")


def _bucket():
    return F.pmod(F.hash("student_id"), F.lit(BUCKETS))


def apply_request_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of requests on top of the history of earlier batches."""
    requests = batch.select("request_id", "student_id", "subject_id").dropDuplicates(["request_id"])
    buckets = sorted(r[0] for r in requests.select(_bucket()).distinct().collect())
    seen = _read_before(store, SEEN, batch_id, buckets)
    if seen is not None:
        requests = requests.join(seen.select("request_id"), "request_id", "left_anti")
    log = _read_before(store, LOG, batch_id, buckets)
    current = None
    if log is not None:
        # only the students in this batch need their valid row
        current = (
            log.join(requests.select("student_id").distinct(), "student_id", "left_semi")
            .groupBy("student_id")
            .agg(F.max(F.struct("request_id", "subject_id")).alias("v"))
            .select("v.request_id", "student_id", "v.subject_id")
        )
    inserted = apply_change_requests(requests, "student_id", "subject_id", "request_id", current=current)
    _write(store, SEEN, batch_id, requests.select("request_id", "student_id"))
    _write(store, LOG, batch_id, inserted)


def stored_history(store: TableStore) -> DataFrame | None:
    """The validity-flagged history: every inserted row, valid if last for its student."""
    log = store.read(LOG)
    if log is None:
        return None
    return flag_valid(log.drop("batch", "bucket"), "student_id", "request_id").select(
        "request_id", "student_id", "subject_id", "is_valid"
    )


def run_change_request_stream(
    spark: SparkSession,
    inbox: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame | None:
    """Process every request file now available under ``inbox`` and stop.

    ``inbox`` is a folder (or a glob) of Parquet files with the request
    schema.  Rerunning with the same checkpoint processes only new files.
    """
    reader = spark.readStream.schema(SCHEMAS["subject_change_request"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(inbox)
        .writeStream.foreachBatch(lambda df, batch_id: apply_request_batch(store, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_history(store)
