"""Number series built with ``spark.range`` and exploded sequences."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _div(a, b):
    """Exact integer division of non-negative longs."""
    return ((a - F.pmod(a, b)) / b).cast("long")


PRIME_SCHEMA = T.StructType([T.StructField("prime", T.LongType(), False)])


def prime_numbers(spark: SparkSession, limit: int, block: int = 1 << 20) -> DataFrame:
    """Primes ``p`` with ``2 <= p <= limit`` as a segmented sieve of Eratosthenes.

    The base primes up to sqrt(limit) come from the same sieve, recursively.
    Each base prime strikes its multiples block by block, so no generated array
    holds more than ``block / p`` numbers; the primes are the candidates that
    no strike hits (an equi anti join).
    """
    if limit < 2:
        return spark.createDataFrame([], PRIME_SCHEMA)
    candidates = spark.range(2, limit + 1).select(F.col("id").alias("prime"))
    root = math.isqrt(limit)
    if root < 2:
        return candidates
    base = prime_numbers(spark, root, block)
    b = F.lit(block).cast("long")
    n = F.lit(limit).cast("long")
    p = F.col("p")
    square = p * p
    per_block = base.select(F.col("prime").alias("p")).select(
        "p", F.explode(F.sequence(_div(square, b), _div(n, b))).alias("blk")
    )
    start = F.col("blk") * b
    lo = F.greatest(square, start + F.pmod(-start, p))
    hi = F.least(n, (F.col("blk") + 1) * b - 1)
    struck = per_block.filter(lo <= hi).select(
        F.explode(F.sequence(lo, hi, p)).alias("prime")
    )
    return candidates.join(struck, "prime", "left_anti")
