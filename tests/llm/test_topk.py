import math
import random

from adloom.llm.topk import top_products


def brute_force(rows, queries, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sorted(queries & usable.keys()):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return out


def test_products_match_brute_force(spark, monkeypatch):
    import adloom.llm.topk as topk

    monkeypatch.setattr(topk, "SHARD", 150)
    monkeypatch.setattr(topk, "BLOCK", 9)
    rng = random.Random(1)
    middles = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [m + rng.gauss(0, 0.1) for m in rng.choice(middles)]) for i in range(700)]
    rows += [(i, [1.0, 0.0, 0.0, 0.0, 0.0, 0.0]) for i in range(700, 850)]  # ties
    rows += [(850, None), (900, [None, 1.0]), (950, [math.nan] * 6), (1000, [math.inf] * 6), (1050, []), (1100, [2.0, 1.0]), (1150, [1.0] * 8), (None, [9.0] * 6)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, shard int").repartition(3)
    got = top_products(table, table.where("vec_id % 50 = 0"), k=5).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, set(range(0, 1200, 50)), 5)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_products(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_products(table.limit(0), table.limit(0)).count() == 0
