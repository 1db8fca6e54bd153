"""Merkle manifest of a dataset: one digest that stands for every row, with a proof per row.

The rows of a group are the leaves of a binary tree, and the roots of these
trees are the leaves of a last one.  Only every ``STEP``-th level of a tree is
stored.  Proofs are taken from the top down: the missing levels of each aligned
subtree are computed again from its stored nodes, give their siblings and are
dropped.  No subtree has more than ``WIDTH`` nodes, so a group of any size is
spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.operators.ranking import rank_within_groups

STEP = 6
WIDTH = 1 << STEP


def digest(*parts: Column) -> Column:
    """Lowercase hex sha256 of the joined parts."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value as its UTF-8 byte count, ``:`` and itself, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: str) -> Column:
    """The root that a leaf and the siblings in its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def proof_digest(proof: str) -> Column:
    """The digest of all siblings in a proof, from the leaf's to the last."""
    return digest(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""))


def _parents(nodes: Column) -> Column:
    """The digests of every two consecutive nodes; a last single one is digested alone."""
    firsts = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
    return F.transform(firsts, lambda i: digest(F.get(nodes, i * 2), F.coalesce(F.get(nodes, i * 2 + 1), F.lit(""))))


def _subtrees(nodes: DataFrame, group: str) -> DataFrame:
    """One row per aligned subtree: its stored nodes as ``members`` and all its ``levels`` from them up."""
    others = [c for c in nodes.columns if c not in (group, "position", "node")]
    grouped = nodes.groupBy(group, F.floor(F.col("position") / WIDTH).alias("above")).agg(
        F.array_sort(F.collect_list(F.struct("position", "node", *others))).alias("members")
    )
    # only a tree's single subtree can have fewer nodes than fill its levels
    count = F.size("members")
    alone = F.when(count > 1, F.length(F.bin(count - 1))).otherwise(0)
    height = F.when(F.col("above") == 0, alone).otherwise(STEP)
    steps = F.filter(F.sequence(F.lit(0), F.lit(STEP)), lambda i: (i > 0) & (i <= height))
    kind = "array<array<string>>"
    stored_level = F.array(F.transform("members", lambda m: m["node"])).cast(kind)
    levels = F.aggregate(
        steps, stored_level, lambda made, _: F.concat(made, F.array(_parents(F.element_at(made, -1)))).cast(kind)
    )
    return grouped.withColumn("levels", levels)


def _grown(leaves: DataFrame, group: str) -> list[DataFrame]:
    """The stored levels of the groups' trees, from their leaves to one root each."""
    levels, last = [leaves], True
    while last:
        tops = _subtrees(levels[-1].select(group, "position", "node"), group).select(
            group, F.col("above").alias("position"), F.get(F.element_at("levels", -1), F.lit(0)).alias("node")
        )
        levels.append(stored(tops))
        last = levels[-1].agg(F.max("position")).first()[0]
    return levels


def _sibling(levels: str, position: Column, level: Column) -> Column:
    """What stands left and right of a node's ancestor at a level of its subtree; empty where nothing does."""
    nodes, place = F.get(levels, level), F.call_function("shiftright", position, level)
    left = F.when(place % 2 == 1, F.get(nodes, place - 1))
    right = F.when(place % 2 == 0, F.get(nodes, place + 1))
    return F.struct(F.coalesce(left, F.lit("")).alias("left"), F.coalesce(right, F.lit("")).alias("right"))


def _below(nodes: DataFrame, group: str, above: DataFrame) -> DataFrame:
    """The nodes with their proofs, from those ``above``, whose other columns they take over."""
    taken = [c for c in above.columns if c not in (group, "position", "node", "proof")]
    parents = above.select(F.col(group).alias("_group"), F.col("position").alias("_above"), *taken, "proof")
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("above") == F.col("_above"))
    members = _subtrees(nodes, group).join(parents, same).select(
        group, *taken, "proof", "levels", F.explode("members").alias("member")
    )
    position = (F.col("member.position") % WIDTH).cast("int")
    inner = F.slice(F.sequence(F.lit(0), F.lit(STEP)), F.lit(1), F.size("levels") - 1)
    siblings = F.transform(inner, lambda level: _sibling("levels", position, level))
    return members.select(group, *taken, "member.*", F.concat(siblings, "proof").alias("proof"))


def _with_proofs(levels: list[DataFrame], group: str, roots: DataFrame) -> DataFrame:
    """The leaves with their proofs, from the roots down."""
    return reduce(lambda above, nodes: _below(nodes, group, above), reversed(levels[:-1]), roots)


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with the digests ``subroot`` (of the row's group) and ``root`` (of all rows), and ``proof``.

    ``leaf`` holds the digest of each row.  Leaves ascend by ``order`` in their
    group, then by digest, nulls first; groups ascend too, a null group first.
    Every two consecutive nodes become one until one remains, and a last single
    one is digested alone.  ``proof`` lists what stands ``left`` and ``right`` of
    the row's ancestor at each level, for ``fold``.  Equal rows have a place each;
    an empty table gives no rows.
    """
    own = {"group": F.col(group), "node": F.col(leaf), "row": F.struct("*")}
    leaves = rows.select(F.col(order).alias("order"), *[value.alias(name) for name, value in own.items()])
    numbered = rank_within_groups(leaves, ["group"], ["order", "node"], "position").drop("order")
    levels = _grown(numbered.withColumn("position", F.col("position") - 1), "group")

    subroots = levels[-1].select("group", F.col("node").alias("subroot"))
    tops = rank_within_groups(subroots, [], ["group"], "position").select(
        F.lit(0).alias("all"), F.col("position") - 1, F.col("subroot").alias("node"), "group", "subroot"
    )
    tops = tops.toDF("all", "position", "node", "group", "subroot")
    top_levels = _grown(tops, "all")
    no_proof = F.array().cast("array<struct<left: string, right: string>>")
    root = top_levels[-1].select("all", "position", F.col("node").alias("root"), no_proof.alias("proof"))
    roots = _with_proofs(top_levels, "all", root).select("group", "subroot", "root", F.lit(0).alias("position"), "proof")
    return _with_proofs(levels, "group", roots).select("row.*", "subroot", "root", "proof")


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its proof, checked after some documents' ``n_chars`` were changed by one."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    n_chars = F.col("n_chars")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0

    def leaf(size: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), size, F.col("text"))

    rows = documents.select("doc_id", "lang", leaf(n_chars).alias("leaf"), F.when(changed, leaf(n_chars + 1)).alias("found"))
    proven = build_manifest(rows, "lang", "doc_id").withColumn("found", fold(F.coalesce("found", "leaf"), "proof"))
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest("proof").alias("proof_sha256"),
        F.col("found").alias("folded_root"),
        (F.col("found") == F.col("root")).alias("verified"),
    )
