"""Readers for the raw tables of one dataset folder.

A dataset folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  ``Tables`` hands out lazily-read DataFrames with the
declared schema, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.schemas import SCHEMAS, schema_drift


class SchemaDriftError(ValueError):
    """A raw file's schema differs from the declared schema of its table."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def table_glob(source_dir: str, name: str) -> str:
    """A glob matching exactly the table's file or folder.

    File streams need a folder or a pattern rather than a single file path;
    the one-letter character class keeps the pattern equal to the name.
    """
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_table_checked(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table, failing when the schema of any of its files drifted.

    Only the Parquet footer of each file is read; no data is scanned.
    """
    table = read_table(spark, source_dir, name)

    def drift(file: str) -> list[str]:
        return schema_drift(spark.read.parquet(unquote(file)).schema, SCHEMAS[name])

    with ThreadPoolExecutor(max_workers=8) as pool:
        problems = sorted({problem for found in pool.map(drift, table.inputFiles()) for problem in found})
    if problems:
        raise SchemaDriftError(f"{name}: " + "; ".join(problems))
    return table


class Tables:
    """Attribute access to the raw tables of one dataset folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)
