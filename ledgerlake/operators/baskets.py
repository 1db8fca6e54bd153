"""Things that are often bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ITEMS = 64


def pair_counts(items: DataFrame, basket: str, item: str, min_baskets: int, part_items: int = PART_ITEMS) -> DataFrame:
    """Pairs of items that share at least ``min_baskets`` baskets.

    ``items`` holds each item of a basket once; rows without a basket or an item
    count nowhere.  Items in fewer baskets cannot be part of such a pair and are
    dropped first.  Baskets are cut into parts of about ``part_items`` items, and
    every two parts of a basket are paired in a row of their own, so a large basket
    is spread over tasks.  Columns: ``item_a`` < ``item_b``, ``baskets``, and
    ``baskets_a`` and ``baskets_b``, the baskets holding each.
    """
    items = items.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna()
    support = items.groupBy("item").agg(F.count("*").alias("held")).filter(F.col("held") >= min_baskets)
    usual = items.join(support.select("item"), "item")
    sizes = usual.groupBy("basket").agg(F.ceil(F.count("*") / part_items).cast("int").alias("parts"))
    parts = (
        usual.join(sizes, "basket")
        .groupBy("basket", "parts", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int").alias("part"))
        .agg(F.collect_list("item").alias("own"))
    )
    split = parts.filter("parts > 1")
    later = split.select(
        "basket", F.col("own").alias("other"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("part").alias("of")
    ).filter("part < of")
    within = _pairs(parts.select("own", F.col("own").alias("other"))).filter("a < b")
    across = _pairs(split.join(later, ["basket", "part"]).select("own", "other"))
    together = (
        within.union(across)
        .groupBy(F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b"))
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
    return together.join(support.toDF("item_a", "baskets_a"), "item_a").join(support.toDF("item_b", "baskets_b"), "item_b")


def _pairs(lists: DataFrame) -> DataFrame:
    """Each item of ``own`` with each of ``other``."""
    return lists.select(F.explode("own").alias("a"), "other").select("a", F.explode("other").alias("b"))
