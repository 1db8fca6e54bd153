import hashlib
import random
import zlib

import pytest

from ledgerlake.llm.manifest import build_manifest, document_proofs, fold, proof_digest, row_digest
from pyspark.sql import functions as F


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root, and for each node what stands left and right of its ancestors."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at, strict=True):
            left, right = (nodes[i - 1], "") if i % 2 else ("", "".join(nodes[i + 1 : i + 2]))
            proof.append((left, right))
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], proofs


def expected(rows):
    """(group, order, leaf) -> (subroot, root, proof), one tree at a time in plain Python."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([row[2] for row in groups[name]]) for name in names]
    root, above = tree([subroot for subroot, _ in trees])
    return sorted(
        (str(row), subroot, root, [*proof, *upper])
        for name, (subroot, proofs), upper in zip(names, trees, above, strict=True)
        for row, proof in zip(groups[name], proofs, strict=True)
    )


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "b": 64, "a": 65, "é": 3, "": 2}, {"x": 4500, None: 130}])
def test_manifest_equals_whole_trees(spark, sizes):
    rng = random.Random(3)
    rows = [(g, rng.choice([None, *range(10**6)]), h(str(rng.random()))) for g, n in sizes.items() for _ in range(n)]
    rows += rows[:1]  # a repeated row
    table = spark.createDataFrame(rows, "group string, position long, leaf string")
    found = build_manifest(table, "group", "position")
    got = found.withColumn("folded", fold(F.col("leaf"), "proof")).collect()
    assert all(r["folded"] == r["root"] for r in got)
    keyed = sorted((str(tuple(r)[:3]), r["subroot"], r["root"], [tuple(p) for p in r["proof"]]) for r in got)
    assert keyed == expected(rows)


def test_row_digest_tells_nulls_and_lengths_apart(spark):
    values = [(1, None, "é"), (1, "", "é"), (None, "1:x", "-")]
    table = spark.createDataFrame(values, "a int, b string, c string")
    got = [r[0] for r in table.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [leaf(*v) for v in values]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "lang string, id long, leaf string")
    assert build_manifest(empty, "lang", "id").select(proof_digest("proof")).collect() == []


def test_changed_documents_fail_and_others_pass(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    names = ["source", "lang", "n_chars", "text"]
    want = expected([(r["lang"], r["doc_id"], leaf(r["doc_id"], *[r[n] for n in names])) for r in rows])
    by_id = {r["doc_id"]: r for r in rows}
    got = {r["doc_id"]: r for r in document_proofs(spark, folder).collect()}
    assert len(got) == len(rows) == len(want)
    for text, subroot, root, proof in want:
        _, doc_id, original = eval(text)
        row, r = by_id[doc_id], got[doc_id]
        changed = zlib.crc32(str(doc_id).encode()) % 7 == 0 and row["n_chars"] is not None
        folded = leaf(doc_id, row["source"], row["lang"], row["n_chars"] + 1, row["text"]) if changed else original
        for left, right in proof:
            folded = h(left, folded, right)
        assert tuple(r) == (
            doc_id, original, subroot, root, h(*[a + b for a, b in proof]), folded, not changed,
        )
