"""Where jobs keep the tables they produce.

A ``TableStore`` is a folder of Parquet tables on shared storage.  Replacing a
table writes a new version beside the old one; readers take the newest version
whose write was committed, so a failed job leaves the previous table in place.
Tables that must agree are committed together, and a bucketed table commits only
the buckets that changed.  Earlier versions stay until the storage's own clean-up
removes them.  By default the folder lies in the session's SQL warehouse, one
namespace per input dataset.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import warehouse_dir


def dataset_name(source_dir: str) -> str:
    """The dataset folder's base name plus a short hash of its full path."""
    folder = source_dir.rstrip("/")
    return f"{os.path.basename(folder) or 'root'}-{hashlib.sha1(folder.encode()).hexdigest()[:8]}"


def raw_database(spark: SparkSession, source_dir: str) -> str:
    """The catalog database of a dataset's raw tables, created if the catalog has none.

    A catalog that lasts for one session only does not know the folders of earlier
    sessions, so a new database begins in a folder of its own.
    """
    name = "raw_" + re.sub(r"\W", "_", dataset_name(source_dir))
    if not spark.catalog.databaseExists(name):
        quoted = f"{warehouse_dir(spark)}/{name}/{uuid.uuid4().hex}".replace("'", r"\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{quoted}'")
    return name


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_dataset(cls, spark: SparkSession, source_dir: str, namespace: str = "ledgerlake"):
        """Store under the warehouse, named after the dataset folder it derives from."""
        return cls(spark, f"{warehouse_dir(spark)}/{namespace}/{dataset_name(source_dir)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _committed(self, name: str, last: str = "") -> list[str]:
        """Folders of the table's versions whose last write was committed, oldest first."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/version-*/{last}_SUCCESS")
        files = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(file.getPath().getParent().toString() for file in files or [])

    def _current(self, name: str) -> str:
        return (self._committed(name) or [self.path(name)])[-1]

    def read(self, name: str) -> DataFrame | None:
        """The stored table, or None when it was never written."""
        try:
            return self.spark.read.parquet(self._current(name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table with ``df`` and return the stored table; ``df`` may read the old one."""
        version = self._new_version(name)
        df.write.parquet(version)
        return self.spark.read.parquet(version)

    def _new_version(self, name: str) -> str:
        return f"{self.path(name)}/version-{time.time_ns():020d}"

    def append(self, name: str, df: DataFrame) -> DataFrame:
        path = self._current(name)
        df.write.mode("append").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, name: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace a set of tables at once.

        Readers see either all tables of the set as they were or all new ones: a
        version counts only once its ``record``, written last, is there.
        """
        version = self._new_version(name)
        for part, table in tables.items():
            table.write.parquet(f"{version}/{part}")
        record = [(part, f"{version}/{part}") for part in tables]
        self.spark.createDataFrame(record, "part string, folder string").coalesce(1).write.parquet(f"{version}/record")
        return {part: self.spark.read.parquet(folder) for part, folder in record}

    def committed(self, name: str) -> dict[str, DataFrame] | None:
        """The newest complete set of tables, or None before the first commit."""
        records = self._committed(name, "record/")
        if not records:
            return None
        return {r["part"]: self.spark.read.parquet(r["folder"]) for r in self.spark.read.parquet(records[-1]).collect()}


class BucketedTable:
    """A stored table cut into buckets by key, of which a write replaces only some."""

    def __init__(self, store: TableStore, name: str, key: str, buckets: int = 64):
        self.store, self.name, self.key, self.buckets = store, name, key, buckets

    def bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``, at most ``buckets`` numbers."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def _folders(self) -> dict[int, str]:
        records = self.store._committed(self.name, "record/")
        rows = self.store.spark.read.parquet(records[-1]).collect() if records else []
        return {r["bucket"]: r["folder"] for r in rows}

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The rows of some buckets or of all, or None if they have none."""
        folders = [folder for bucket, folder in self._folders().items() if buckets is None or bucket in buckets]
        return self.store.spark.read.parquet(*folders) if folders else None

    def replace(self, rows: DataFrame, buckets: list[int] | None = None, order: str | None = None) -> None:
        """Put ``rows`` in the place of the given buckets, or of the whole table.

        The rows are range-partitioned by bucket and ``order``, so a large bucket is
        written by several tasks.  ``rows`` may read the present table.
        """
        version = self.store._new_version(self.name)
        placed = rows.withColumn("bucket", self.bucket()).repartitionByRange("bucket", order or self.key)
        placed.write.partitionBy("bucket").parquet(f"{version}/rows")
        kept = {} if buckets is None else {b: f for b, f in self._folders().items() if b not in buckets}
        written = self.buckets_of(rows.sparkSession.read.schema(rows.schema).parquet(f"{version}/rows"))
        self._record(version, kept | {b: f"{version}/rows/bucket={b}" for b in written})

    def clear(self) -> None:
        """Start over with an empty table."""
        self._record(self.store._new_version(self.name), {})

    def _record(self, version: str, folders: dict[int, str]) -> None:
        record = self.store.spark.createDataFrame(list(folders.items()), "bucket int, folder string")
        record.coalesce(1).write.parquet(f"{version}/record")
