"""Generic table operators: constraint checks and append-only inserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VIOLATION_SCHEMA = "constraint_name string, key_value string, rows bigint"


def _as_text(c: Column) -> Column:
    return c.cast(T.StringType())


def duplicate_keys(df: DataFrame, key: str, name: str) -> DataFrame:
    """Key values held by more than one row (NULL keys are not checked)."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(name).alias("constraint_name"), _as_text(F.col(key)).alias("key_value"), "rows")
    )


def missing_references(
    child: DataFrame, fk: str, parent: DataFrame, pk: str, name: str
) -> DataFrame:
    """Referenced values absent from the parent, with the number of child rows
    pointing at each.  A NULL reference passes."""
    # count per referenced value first, so the anti join sees one row per value
    return (
        child.filter(F.col(fk).isNotNull())
        .groupBy(fk)
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(parent.select(F.col(pk).alias(fk)), fk, "left_anti")
        .select(F.lit(name).alias("constraint_name"), _as_text(F.col(fk)).alias("key_value"), "rows")
    )


def failed_checks(df: DataFrame, check: Column, key: str, name: str) -> DataFrame:
    """Rows failing ``check`` (NULL passes, as in SQL CHECK), counted per ``key``."""
    return (
        df.filter(~F.coalesce(check, F.lit(True)))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("constraint_name"), _as_text(F.col(key)).alias("key_value"), "rows")
    )


def insert_missing(target: DataFrame, source: DataFrame, key: list[str]) -> DataFrame:
    """Source rows whose key is absent from the target (the rows an append-only
    load would add; existing rows are never updated)."""
    return source.join(target.select(*key), key, "left_anti")
