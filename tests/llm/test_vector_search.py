"""Both vector searches compared with all products of small tables that the tests make up."""

import math

import numpy as np
from pyspark.sql import functions as F

from cardlife.llm.hard_negatives import hard_negatives
from cardlife.llm.top_products import top_products

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _table(width=9, n=400):
    """Random vectors of very different length, with copies, ties and rows that can't take part."""
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((n, width)) * rng.choice([0.05, 0.4, 3], (n, 1))
    rows[50:140] = rows[50]
    rows[140:160] = 0
    table = [(i, [float(np.float32(x)) for x in v], int(i % 3), "") for i, v in enumerate(rows)]
    odd = [None, [], [1.0], [math.nan] * width, [math.inf] + [0.0] * (width - 1), [None] * width]
    table += [(n + i, v, 1, None) for i, v in enumerate(odd)]
    return [*table, (None, table[0][1], 1, ""), (n + 20, table[1][1], None, ""), table[10], table[50]]


def _integers(table, scale, labelled):
    width = max(len(v) for _, v, _, _ in table if v)
    good = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    kept = {i: (v, label) for i, v, label, _ in table if i is not None and good(v) and (label is not None or not labelled)}
    whole = lambda v: [math.floor(scale * x) for x in v] + [0] * (width - len(v))
    return {i: (whole(v), label) for i, (v, label) in kept.items()}


def _product(a, b):
    return sum(x * y for x, y in zip(a, b, strict=True))


def test_top_products_equal_brute_force(spark):
    table = _table()
    rows = _integers(table, 64, labelled=False)
    want = set()
    for q in (i for i in rows if i % 5 == 0):
        found = sorted((-_product(rows[q][0], v), i) for i, (v, _) in rows.items() if i != q)
        want |= {(q, k, i, -s) for k, (s, i) in enumerate(found[:20], 1)}
    df = spark.createDataFrame(table, SCHEMA).repartition(4)
    got = top_products(df, F.col("vec_id") % 5 == 0, most=20, scale=64).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_hard_negatives_equal_brute_force(spark):
    table = _table(width=70)
    rows = _integers(table, 256, labelled=True)
    want = set()
    for a in (i for i in rows if i % 4 == 0):
        vector, label = rows[a]
        scored = sorted((-_product(vector, v), i, other) for i, (v, other) in rows.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(s, i) for s, i, other in scored if other != label and -50 * p <= -100 * s <= -95 * p]
            want |= {(a, positive, k, i, -p, -s) for k, (s, i) in enumerate(fit[:3], 1)}
    df = spark.createDataFrame(table, SCHEMA).repartition(4)
    got = hard_negatives(df, F.col("vec_id") % 4 == 0, positives=5, negatives=3, percent=(50, 95), scale=256).collect()
    assert len(want) > 100 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_vectors_and_fewer_than_asked_for(spark):
    none = spark.createDataFrame([], SCHEMA)
    two = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [0.5, 0.5], 1, "")], SCHEMA)
    every = F.col("vec_id") >= 0
    assert top_products(none, every, most=3, scale=64).collect() == []
    assert {tuple(r) for r in top_products(two, every, most=3, scale=64).collect()} == {(0, 1, 1, 2048), (1, 1, 0, 2048)}
    for df in (none, two):
        assert hard_negatives(df, every, positives=5, negatives=3, percent=(50, 95), scale=256).collect() == []
