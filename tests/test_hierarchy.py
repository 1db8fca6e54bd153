"""Hierarchy totals against following every chain one step at a time."""

import random

from ledgerlake.operators.hierarchy import roll_up_hierarchy


def _model(rows):
    parent = {k: p for k, p, _ in rows}
    pay = {k: a or 0 for k, _, a in rows}
    parent = {k: p if p in parent and p != k else None for k, p in parent.items()}
    out = {k: [0, 0, 0, 0] for k in parent}
    for k, p in parent.items():
        if p is not None:
            out[p][1] += 1
        above = set()
        while p is not None and p not in above:
            above.add(p)
            p = parent[p]
        above.discard(k)
        out[k][0] = len(above)
        for a in above:
            out[a][2] += 1
            out[a][3] += pay[k]
    return out


def _check(spark, rows):
    table = spark.createDataFrame(rows, "id long, boss long, pay long")
    got = {r[0]: list(r[1:]) for r in roll_up_hierarchy(table, "id", "boss", "pay").collect()}
    assert got == _model(rows)


def test_random_hierarchies_with_circles(spark):
    rng = random.Random(11)
    for bosses in (12, 60):
        ids = range(60)
        _check(spark, [(i, rng.choice([None, i, 999, *range(bosses)]), rng.choice([None, i])) for i in ids])
    _check(spark, [(1, 2, 5), (2, 1, 7), (3, 1, 1), (4, 3, 1), (5, None, 2), (6, 6, 1)])
    _check(spark, [(1, None, None)])


def test_a_chain_of_ten_thousand(spark):
    n = 10_000
    chain = spark.range(n).selectExpr("id", "nullif(id - 1, -1) AS boss", "1L AS pay")
    rows = roll_up_hierarchy(chain, "id", "boss", "pay").collect()
    assert len(rows) == n
    assert all((r["above"], r["below"], r["amount_below"]) == (r["id"], n - 1 - r["id"], n - 1 - r["id"]) for r in rows)


def test_empty_table(spark):
    assert roll_up_hierarchy(spark.createDataFrame([], "id long, boss long, pay long"), "id", "boss", "pay").collect() == []
