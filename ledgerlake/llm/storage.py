"""Intermediate tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerlake.session import ensure_checkpoint_dir


def stored(table: DataFrame) -> DataFrame:
    """The same rows, computed once and read back from the session's checkpoint folder.

    Later jobs start from the written files, so neither a lost executor nor a
    second use computes the table again.
    """
    spark = table.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
