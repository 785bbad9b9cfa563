"""Mixing the documents of several sources to target weights, in whole documents.

Each source has a budget of words.  It is spent in three steps:

1. Every document is taken as often as the budget pays for the whole source.
2. Of the rest, documents of each exact length are taken in proportion to how many there are,
   up to a small remainder.
3. Which lengths add up to that remainder is a subset-sum problem with a bounded number of documents
   of each length, solved by dynamic programming.

So a source is fitted from its counts by length alone.  Last, a seeded draw picks the documents
of each length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.session import materialize

#: Words that the dynamic program can fit; what lies above is first filled by long documents.
CELLS = 1 << 17
#: Documents of one length that a task may rank.
RANKED = 20_000


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to ``budget`` as they can from below.

    ``lengths`` are distinct and positive, ``counts`` says how many documents have each.  Above ``CELLS``
    words, the longest documents that fit are taken first.
    """
    taken = np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths)
    for k in order.tolist():
        if budget <= CELLS:
            break
        taken[k] = min(counts[k], budget // lengths[k])
        budget -= int(taken[k] * lengths[k])
    budget = min(budget, CELLS)
    # ``through[w]`` is the item that first made w words; a count is split into items of 1, 2, 4, ... documents.
    through = np.full(budget + 1, -1, np.int64)
    through[0] = 0
    items = [(0, 0)]
    for k in order.tolist():
        left, many = int(counts[k] - taken[k]), 1
        while left > 0 and through[budget] < 0 and lengths[k] * min(many, left) <= budget:
            many = min(many, left)
            size = int(lengths[k]) * many
            new = np.flatnonzero((through[:-size] >= 0) & (through[size:] < 0)) + size
            through[new] = len(items)
            items.append((k, many))
            left, many = left - many, many * 2
    words = int(np.flatnonzero(through >= 0)[-1])
    while words:
        k, many = items[through[words]]
        taken[k] += many
        words -= int(lengths[k]) * many
    return taken


def fit_source(lengths: np.ndarray, counts: np.ndarray, target: float) -> tuple[int, np.ndarray]:
    """How often to take every document of a source, and how many of each length once more, to reach ``target`` words."""
    size = int((lengths * counts).sum())
    rounds = int(target // size)
    rest = round(target) - rounds * size
    # Rounding the running count keeps the words of this share within one longest document of their budget.
    share = max(0.0, rest - 2 * int(lengths.max())) / size
    many = np.diff(np.floor(share * np.cumsum(counts)).astype(np.int64), prepend=0)
    left = rest - int((lengths * many).sum())
    return rounds, many + fit_budget(lengths, counts - many, max(0, left))


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """``sizes`` (``source, source_size, weight``) with a ``target``: how many words each source gives to the mix.

    The mix is as large as all sources together and shared by weight, but a source gives at most ``most`` times
    its own size; what it can't give goes to the others by weight.  Sources are taken by how soon they are
    full, so that one running sum over the few rows settles them all.  A source without a weight gives nothing.
    """
    sooner = Window.orderBy(F.try_divide("source_size", "weight").asc_nulls_last(), F.col("source").asc_nulls_last())
    everything, before = Window.partitionBy(), sooner.rowsBetween(Window.unboundedPreceding, -1)
    full_words, full_weights = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("source_size", "weight"))
    # Words for each unit of weight, if all sources before this one are full; the first that isn't full tells the right level.
    level = F.try_divide(F.sum("source_size").over(everything) - most * full_words, F.sum("weight").over(everything) - full_weights)
    levels = sizes.select("*", F.when(level * F.col("weight") <= most * F.col("source_size"), level).alias("level"))
    share = F.least(F.max("level").over(everything) * F.col("weight"), most * F.col("source_size"))
    return levels.select(*sizes.columns, F.when(F.col("weight") > 0, share).otherwise(0.0).alias("target"))


def _fitted(source: pd.DataFrame) -> pd.DataFrame:
    source = source.sort_values("size")
    lengths, counts = source["size"].to_numpy(np.int64), source["n"].to_numpy(np.int64)
    rounds, extra, some = 0, np.zeros(len(source), np.int64), lengths > 0
    if some.any():
        rounds, extra[some] = fit_source(lengths[some], counts[some], float(source["target"].iloc[0]))
    return source.assign(rounds=rounds, extra=extra)


def _with_cuts(plan: DataFrame, rows: DataFrame) -> DataFrame:
    """``plan`` with the ``cut`` bucket of each length: documents in earlier buckets are drawn, and the first ``need`` of the cut one.

    Documents of a common length are dealt to buckets of about ``RANKED`` by their ticket, so that no task ranks them all.
    """
    crowded = plan.where(F.col("n") > RANKED).select(F.struct("source", "size").alias("at"), "n", "extra")
    dealt = rows.select(F.struct("source", "size").alias("at"), "ticket").join(crowded, "at")
    counts = dealt.groupBy("at", "extra", _bucket().alias("cut")).agg(F.count("*").alias("met"))
    before = F.sum("met").over(Window.partitionBy("at").orderBy("cut")) - F.col("met")
    cuts = counts.withColumn("need", F.col("extra") - before).where("need > 0 and need <= met").select("at", "cut", "need")
    joined = plan.withColumn("at", F.struct("source", "size")).join(cuts, "at", "left")
    whole = F.when(F.col("n") > RANKED, 0).otherwise(F.col("extra"))
    return joined.select("at", "n", "source_size", "target", "rounds", F.coalesce("cut", F.lit(0)).alias("cut"), F.coalesce("need", whole).alias("need"))


def _bucket() -> Column:
    return F.pmod("ticket", F.ceil(F.col("n") / RANKED))


def mix_sources(docs: DataFrame, size: Column, weights: DataFrame, most: int = 3, seed: int = 0) -> DataFrame:
    """How often to take each document so that the sources reach their weights: ``doc_id, source, size, source_size, target, copies``.

    Takes ``doc_id`` and ``source``; ``size`` counts the words of a row (null: none), and ``weights`` has the
    ``weight`` of each ``source``, a null source included.  No document is taken more than ``most`` times, one
    without words never.  The same documents, seed and weights give the same mix.  Rows with equal
    doc_ids each give a row; those without one are drawn by their place in the table.
    """
    place = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    rows = docs.select("doc_id", "source", F.coalesce(size.cast("long"), F.lit(0)).alias("size"), F.xxhash64(F.lit(seed), "doc_id", place).alias("ticket"))
    rows = materialize(rows, "sized_documents")
    lengths = materialize(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "documents_by_length")
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    weighed = sizes.join(weights.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named")), "left")
    targets = source_targets(weighed.select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")), float(most))
    targets = targets.select(F.col("source").alias("named"), "source_size", "target")
    counted = lengths.join(targets, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    fitted = counted.groupBy("source").applyInPandas(_fitted, "source string, size long, n long, source_size long, target double, rounds long, extra long")
    plan = materialize(_with_cuts(materialize(fitted, "documents_to_take"), rows), "drawing_plan")
    drawn = rows.withColumn("at", F.struct("source", "size")).join(plan, "at").withColumn("bucket", _bucket())
    rank = F.row_number().over(Window.partitionBy("at", "bucket").orderBy("ticket"))
    chosen = (F.col("bucket") < F.col("cut")) | ((F.col("bucket") == F.col("cut")) & (rank <= F.col("need")))
    return drawn.select("doc_id", "source", "size", "source_size", "target", (F.col("rounds") + chosen.cast("int")).alias("copies"))
