"""Exact search for the vectors with the largest inner products, by ball trees.

Vectors are dealt to shards, each with a ball tree.  A block of queries goes down a
tree together: no vector of a ball can score above the product of a query with the
ball's centre plus the query's norm times the radius, so a ball is skipped by
every query that already has enough better scores.  A block first searches one
shard; its k-th scores from there are shared with the searches of all other shards.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.session import materialize

#: Vectors in a shard, queries in a block, and vectors in a leaf.
SHARD, BLOCK, LEAF = 4096, 1024, 64
_NONE = -(2**62)


class Node(NamedTuple):
    """A ball around the rows from ``start`` to ``end``; a leaf has no children."""

    centre: np.ndarray
    radius: float
    start: int
    end: int
    children: tuple[Node, ...]


def ball_tree(rows: np.ndarray, order: np.ndarray, start: int, end: int) -> Node:
    """A ball tree over ``rows[order[start:end]]``; sorts that part of ``order`` so that each ball is a stretch of it."""
    own = rows[order[start:end]]
    centre = own.mean(0)
    away = np.sqrt(((own - centre) ** 2).sum(1))
    children = ()
    if end - start > LEAF and away.max() > 0:
        pole = own[away.argmax()]
        far = own[((own - pole) ** 2).sum(1).argmax()]
        middle = (end - start) // 2
        order[start:end] = order[start:end][np.argpartition(own @ (far - pole), middle)]
        children = (ball_tree(rows, order, start, start + middle), ball_tree(rows, order, start + middle, end))
    return Node(centre, float(away.max()), start, end, children)


class Best:
    """The k best scores of each query so far, with ties to the smaller vec_id."""

    def __init__(self, n: int, k: int, floor: np.ndarray):
        self.scores, self.ids = np.full((n, k), _NONE), np.full((n, k), np.iinfo(np.int64).max)
        self.floor = floor.copy()  # scores below it can't be among the best

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        scores, ids = np.hstack((self.scores[at], scores)), np.hstack((self.ids[at], np.broadcast_to(ids, scores.shape)))
        first = np.lexsort((ids, -scores), axis=-1)[:, :k]
        self.scores[at], self.ids[at] = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)
        self.floor[at] = np.maximum(self.floor[at], self.scores[at, -1])


def search(node: Node, rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, norms: np.ndarray, own: np.ndarray, best: Best, at: np.ndarray) -> None:
    """Improve ``best`` of the queries ``at`` with the vectors below ``node``; a query never finds its own id."""
    bound = queries[at] @ node.centre + norms[at] * node.radius
    at = at[bound + 1e-9 * np.abs(bound) + 1 >= best.floor[at]]
    if not len(at):
        return
    if node.children:
        for child in sorted(node.children, key=lambda c: -float((queries[at] @ c.centre + norms[at] * c.radius).mean())):
            search(child, rows, ids, queries, norms, own, best, at)
    else:
        here = ids[node.start : node.end]
        scores = (queries[at] @ rows[node.start : node.end].T).astype(np.int64)
        best.add(at, np.where(own[at][:, None] == here, _NONE, scores), here)


def _whole_numbers(batch: pa.RecordBatch, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled vectors, without those that are null or hold a null or non-finite component; short ones end in zeros."""
    rows = [(i, np.floor(scale * np.array(v, np.float64))) for i, v in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist()) if i is not None and v is not None and None not in v]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all()]
    out = np.zeros((len(rows), max((len(v) for _, v in rows), default=0)))
    for k, (_, v) in enumerate(rows):
        out[k, : len(v)] = v
    return np.array([i for i, _ in rows], np.int64), out


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` largest inner products of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` (unique) and ``embedding``.  Components x count as
    floor(scale * x), so scores are whole numbers and exact below 2**53.  A query
    doesn't find its own vec_id, ties go to the smaller vec_id, and a query has fewer
    rows if there are fewer vectors.  Vectors that are null, or hold a null or non-finite
    component, and null ids take no part; where lengths differ, the shorter vector is
    taken to end in zeros.  Other columns are ignored.
    """
    n_shards = -(-vectors.count() // SHARD) or 1
    n_blocks = -(-queries.count() // BLOCK) or 1

    def dealt(table: DataFrame, parts: int) -> DataFrame:
        return table.select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), F.col("vec_id").cast("long"), "embedding")

    def packed(table: pa.Table) -> pa.Table:
        ids, rows = _whole_numbers(table.combine_chunks().to_batches()[0], scale)
        return pa.table({"part": table["part"][:1], "data": pa.array([pickle.dumps((ids, rows))], pa.binary())})

    def planted(table: pa.Table) -> pa.Table:
        ids, rows = _whole_numbers(table.combine_chunks().to_batches()[0], scale)
        order = np.arange(len(ids))
        tree = ball_tree(rows, order, 0, len(ids)) if len(ids) else None
        return pa.table({"part": table["part"][:1], "data": pa.array([pickle.dumps((tree, rows[order], ids[order]))], pa.binary())})

    shards = materialize(dealt(vectors, n_shards).groupBy("part").applyInArrow(planted, "part int, data binary").toDF("shard", "tree"), "ball_trees")
    blocks = materialize(dealt(queries, n_blocks).groupBy("part").applyInArrow(packed, "part int, data binary").toDF("block", "queries"), "queries")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch[name][at].as_py() for name in batch.schema.names}
                (tree, rows, ids), (own, wanted) = pickle.loads(row["tree"]), pickle.loads(row["queries"])
                floor = np.frombuffer(row["floor"], np.int64) if row["floor"] else np.full(len(own), _NONE)
                best = Best(len(own), k, floor)
                if tree is not None and len(own):
                    rows, wanted = _same_width(rows, wanted)
                    # Centres are as wide as the tree's own rows, which can be narrower than the queries.
                    if len(tree.centre) < rows.shape[1]:
                        order = np.arange(len(ids))
                        tree = ball_tree(rows, order, 0, len(ids))
                        rows, ids = rows[order], ids[order]
                    search(tree, rows, ids, wanted, np.sqrt((wanted**2).sum(1)), own, best, np.arange(len(own)))
                result = pickle.dumps((own, best.ids, best.scores))
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]], pa.int32()), pa.array([row["shard"]], pa.int32()), pa.array([best.floor.tobytes()], pa.binary()), pa.array([result], pa.binary())], names=["block", "shard", "floor", "found"])

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, floor in zip(batch["found"].to_pylist(), batch["floor"].to_pylist()):
                own, ids, scores = pickle.loads(found)
                good = (scores != _NONE) & (scores >= np.frombuffer(floor, np.int64)[:, None])
                yield pa.RecordBatch.from_arrays([np.repeat(own, good.sum(1)), ids[good], scores[good]], names=["query_id", "vec_id", "score"])

    schema = "block int, shard int, floor binary, found binary"
    home = blocks.withColumn("shard", F.col("block") % n_shards).withColumn("floor", F.lit(None).cast("binary"))
    first = materialize(home.join(shards, "shard").mapInArrow(searched, schema), "first_search")
    known = blocks.join(first.select("block", "floor", F.col("shard").alias("home")), "block")
    others = known.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))).where("shard <> home").drop("home")
    rest = others.join(shards, "shard").mapInArrow(searched, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = first.union(rest).mapInArrow(hits, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
