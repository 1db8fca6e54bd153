"""Totals over all levels of a hierarchy in which each node has at most one parent.

Every round doubles how far each node sees: it adds the totals of the nodes whose
pointer ends at it, then points where its own pointer's node points.  A
hierarchy of depth d takes about log2(d) rounds, each with one row per node,
however many pairs of nodes stand above each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir


def _summed(nodes: DataFrame, amount_type) -> DataFrame:
    """Each node's ``top``, number of nodes ``above``, and totals of its subtree, itself included.

    ``nodes`` holds ``node``, ``up`` (its parent or NULL) and ``amount``.  Nodes that
    lead into a circle keep a non-NULL ``up``, which then lies on the circle, and
    ``low`` is the circle's smallest node for those on it.
    """
    state = nodes.select(
        "node",
        "up",
        F.coalesce("up", "node").alias("top"),
        F.least("up", "node").alias("low"),
        F.col("up").isNotNull().cast("long").alias("above"),
        F.lit(1).cast("long").alias("nodes"),
        "amount",
    ).checkpoint()
    # no chain is longer than the nodes with a parent, so what is open beyond them runs in a circle;
    # only there sums can grow beyond their type, and nobody reads them
    seen, longest = 1, state.filter("up IS NOT NULL").count()
    open_nodes = longest
    while open_nodes and seen <= longest:
        gained = (
            state.filter("up IS NOT NULL")
            .groupBy(F.col("up").alias("node"))
            .agg(F.try_sum("nodes").alias("_nodes"), F.try_sum("amount").alias("_amount"))
        )
        further = state.select(
            F.col("node").alias("up"), F.col("up").alias("_up"), F.col("top").alias("_top"),
            F.col("low").alias("_low"), F.col("above").alias("_above"),
        )
        state = (
            state.join(gained, "node", "left")
            .join(further, "up", "left")
            .select(
                "node",
                F.col("_up").alias("up"),
                F.coalesce("_top", "top").alias("top"),
                F.least("_low", "low").alias("low"),
                (F.col("above") + F.coalesce("_above", F.lit(0))).alias("above"),
                F.try_add("nodes", F.coalesce("_nodes", F.lit(0))).alias("nodes"),
                F.try_add("amount", F.coalesce("_amount", F.lit(0))).try_cast(amount_type).alias("amount"),
            )
            .checkpoint()
        )
        seen *= 2
        open_nodes = state.filter("up IS NOT NULL").count()
    return state if not open_nodes else state.withColumn("circular", F.lit(True))


def roll_up_hierarchy(table: DataFrame, key: str, parent: str, amount: str) -> DataFrame:
    """Per row of ``table``: how many others stand above it, below it directly and at any level,
    and the summed ``amount`` of all those below.

    ``key`` is unique.  A parent that is NULL, absent from the table or the row itself
    counts as none.  Missing amounts count as 0.  Where parents run in a circle,
    each member is above and below all others once, and never itself.
    Columns: ``key``, ``above``, ``direct``, ``below``, ``amount_below``.
    """
    ensure_checkpoint_dir(table.sparkSession)
    amount_type = table.select(F.sum(amount)).schema[0].dataType
    own = table.select(
        F.col(key).alias("node"), F.col(parent).alias("up"), F.coalesce(F.col(amount), F.lit(0)).cast(amount_type).alias("amount")
    )
    known = own.select(F.col("node").alias("up"), F.lit(True).alias("_known"))
    nodes = own.join(known, "up", "left").select(
        "node", F.when(F.col("_known") & (F.col("up") != F.col("node")), F.col("up")).alias("up"), "amount"
    ).checkpoint()
    direct = nodes.filter("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(F.count("*").alias("direct"))

    totals = _summed(nodes, amount_type)
    if "circular" in totals.columns:
        totals = _with_circles(nodes, totals, amount_type)
    return (
        totals.join(nodes.select("node", F.col("amount").alias("_own")), "node")
        .join(direct, "node", "left")
        .select(
            F.col("node").alias(key),
            "above",
            F.coalesce("direct", F.lit(0)).alias("direct"),
            (F.col("nodes") - 1).alias("below"),
            (F.col("amount") - F.col("_own")).cast(amount_type).alias("amount_below"),
        )
    )


def _with_circles(nodes: DataFrame, looped: DataFrame, amount_type) -> DataFrame:
    """Totals where some parents run in circles: the circles are cut open, then share what hangs below any member."""
    members = looped.filter("up IS NOT NULL").select(F.col("up").alias("node")).distinct()
    circle = looped.join(members, "node", "left_semi").select("node", F.col("low").alias("circle")).checkpoint()
    cut = nodes.join(circle, "node", "left").select("node", F.when(F.col("circle").isNull(), F.col("up")).alias("up"), "amount")
    trees = _summed(cut, amount_type)
    whole = (
        trees.join(circle, "node")
        .groupBy("circle")
        .agg(F.count("*").alias("_size"), F.sum("nodes").alias("_nodes"), F.sum("amount").alias("_amount"))
    )
    shared = circle.join(whole, "circle").drop("circle")
    above = shared.select(F.col("node").alias("top"), (F.col("_size") - 1).alias("_more"))
    return (
        trees.join(shared, "node", "left")
        .join(above, "top", "left")
        .select(
            "node",
            (F.col("above") + F.coalesce("_more", F.lit(0))).alias("above"),
            F.coalesce("_nodes", "nodes").alias("nodes"),
            F.coalesce("_amount", "amount").cast(amount_type).alias("amount"),
        )
    )
