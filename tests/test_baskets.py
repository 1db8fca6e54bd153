"""Pair counts against counting every pair of every basket."""

import itertools
import random
from collections import Counter

import pytest

from ledgerlake.operators.baskets import pair_counts


@pytest.mark.parametrize("part_items", [3, 64])
def test_pairs_of_small_large_and_odd_baskets(spark, part_items):
    rng = random.Random(4)
    baskets = {b: set(rng.sample(range(40), rng.choice([1, 2, 3, 30]))) | ({0} if b % 10 == 0 else set()) for b in range(60)}
    rows = [(b, i) for b, items in baskets.items() for i in items] + [(None, 1), (None, 2), (7000, None)]
    table = spark.createDataFrame(rows, "basket long, item long")
    held = Counter(i for items in baskets.values() for i in items) + Counter()
    pairs = Counter(p for items in baskets.values() for p in itertools.combinations(sorted(items), 2))
    want = {(a, b): (n, held[a], held[b]) for (a, b), n in pairs.items() if n >= 4}
    got = pair_counts(table, "basket", "item", 4, part_items).select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == want
