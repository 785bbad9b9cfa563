import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adloom.llm import mixture
from adloom.llm.mixture import fit_budget, fit_source, mix_sources, source_targets


def test_budgets_match_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        lengths = rng.sample(range(1, 30), rng.randrange(1, 5))
        counts = [rng.randrange(0, 5) for _ in lengths]
        budget = rng.randrange(0, 120)
        taken = fit_budget(np.array(lengths), np.array(counts), budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        sums = {sum(x * k for x, k in zip(lengths, ks)) for ks in itertools.product(*(range(c + 1) for c in counts))}
        assert sum(taken * lengths) == max(s for s in sums if s <= budget)


def test_large_budgets_are_met():
    lengths, counts = np.arange(1, 4000, 3), np.full(1333, 700)
    size = int((lengths * counts).sum())
    for target in (0.0, 17.0, size * 0.4, size * 2.75 + 1):
        rounds, extra = fit_source(lengths, counts, target)
        assert 0 <= extra.min() and (extra <= counts).all()
        assert rounds * size + int((lengths * extra).sum()) == round(target)


def shares(sizes, weights, most):
    """Share by weight, and share what is above a limit again until nothing is."""
    left, open_sources, target = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_sources:
        unit = left / sum(weights[k] for k in open_sources)
        full = {k for k in open_sources if weights[k] * unit > most * sizes[k]}
        for k in full or open_sources:
            target[k] = most * sizes[k] if full else weights[k] * unit
            left -= target[k]
        open_sources -= full or open_sources
    return target


@pytest.mark.parametrize("sizes", [[100, 1, 10, 30, 0, 5, 1000], [7], [0, 0], [1, 1, 1, 1, 1, 50]])
def test_targets_match_repeated_sharing(spark, sizes):
    weights = [k % 3 + 1 for k in range(len(sizes))]
    rows = spark.createDataFrame([(None if k == 1 else f"s{k}", s, w) for k, (s, w) in enumerate(zip(sizes, weights))], "source string, source_size long, weight int")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    want = shares(sizes, weights, 3)
    assert [got[None if k == 1 else f"s{k}"] for k in range(len(sizes))] == pytest.approx(want)


def test_mix_reaches_its_targets_with_whole_documents(spark, monkeypatch):
    monkeypatch.setattr(mixture, "RANKED", 40)  # so that a common length is dealt to several buckets
    rng = random.Random(3)
    rows = [(k, rng.choice(["a", "b", "b", "b", None, "d"]), rng.choice([7, 7, 7, None, 0, *range(1, 60)])) for k in range(3000)]
    rows += [(None, "a", 7)] * 50 + [(5, "a", 7)] * 3 + [(3001, "alone", 12), (3002, "unweighed", 9)]
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], "doc_id long, source string, words int, size int, n int").repartition(4)
    weights = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("d", 1), ("alone", 2), ("no documents", 9)], "source string, weight int")
    mixed = mix_sources(docs, F.col("words"), weights).collect()
    assert sorted((r.doc_id or -1, r.size) for r in mixed) == sorted((i or -1 if i != 0 else -1, w or 0) for i, _, w in rows)
    taken, targets = defaultdict(int), {}
    for r in mixed:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        targets[r.source] = r.target
    assert targets["alone"] == 36 and targets["unweighed"] == 0
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1, source
    again = mix_sources(docs.where("doc_id is not null").repartition(2), F.col("words"), weights).collect()
    more = mix_sources(docs.where("doc_id is not null"), F.col("words"), weights).collect()
    assert sorted(map(str, again)) == sorted(map(str, more))
    assert mix_sources(docs.limit(0), F.col("words"), weights).count() == 0
