"""Finding keys that occur in more than one document, without a row per key.

Keys (64-bit names of word runs) travel as packed arrays: a map task sorts the
keys of about a million words, keeps each key once with its smallest doc_id and
cuts the sorted array into buckets; a bucket task merges the arrays of all map
tasks.  A key that sits in a third of all documents therefore reaches its
bucket once per map batch, not once per document.  Answers travel back packed
by groups of documents.  The number of buckets follows ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from adloom.llm.words import mix

#: Keys that a map task gathers before it sorts and sends them.
BATCH_KEYS = 1_500_000

_PACKED = "bucket int, decided boolean, ids binary, keys binary"


def text_batches(batches: Iterator[pa.RecordBatch], most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes, and one row at least."""
    for batch in batches:
        size, rows = max(batch.nbytes, 1), batch.num_rows
        step = max(1, rows * most // size)
        for at in range(0, rows, step):
            yield batch.slice(at, step)


def binary_rows(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose rows are consecutive stretches of ``values``."""
    offsets = np.concatenate(([0], np.cumsum(counts))) * values.itemsize
    if offsets[-1] >= 2**31:
        return pa.array([values[a // values.itemsize : b // values.itemsize].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _heads(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1])))


def _send(ids: np.ndarray, keys: np.ndarray, buckets: int, later: bool) -> Iterator[pa.RecordBatch]:
    order = np.lexsort((ids, keys)) if len(ids) > 1 and np.any(ids[1:] < ids[:-1]) else np.argsort(keys, kind="stable")
    ids, keys = ids[order], keys[order]
    heads = _heads(keys)
    sizes = np.diff(np.append(heads, len(keys)))
    first = np.repeat(ids[heads], sizes)
    known = ids != first
    if not later:
        known |= np.repeat(np.maximum.reduceat(ids, heads) != ids[heads], sizes)
    known_ids, known_keys = ids[known], keys[known]
    rows = []  # what is known already goes to any bucket, in small pieces
    for at in range(0, len(known_keys), 16384):
        piece = slice(at, at + 16384)
        rows.append((int(known_keys[at] % np.uint64(buckets)), True, known_ids[piece].tobytes(), known_keys[piece].tobytes()))
    ids, keys = ids[heads], keys[heads]
    cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
    rows += [(b, False, ids[s:e].tobytes(), keys[s:e].tobytes()) for b, (s, e) in enumerate(zip(cuts, cuts[1:])) if e > s]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.bool_(), pa.binary(), pa.binary()))], names=["bucket", "decided", "ids", "keys"])


def _slices(order_by: np.ndarray, ids: np.ndarray, keys: np.ndarray):
    """One row for each value of ``order_by``, with the packed ids and keys that have it."""
    order = np.argsort(order_by, kind="stable")
    order_by, ids, keys = order_by[order], ids[order], keys[order]
    heads = _heads(order_by) if len(order_by) else np.zeros(0, np.int64)
    counts = np.diff(np.append(heads, len(order_by)))
    return order_by[heads], binary_rows(ids, counts), binary_rows(keys, counts)


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, keys = (b"".join(table[c].to_pylist()) for c in ("ids", "keys"))
    return np.frombuffer(ids, np.int64), np.frombuffer(keys, np.uint64)


def _merge(buckets: int, later: bool):
    """Find the shared keys of one bucket and address them to the parts that their documents fall in."""

    def merge(table: pa.Table) -> pa.Table:
        known_ids, known_keys = _unpacked(table.filter(table["decided"]))
        ids, keys = _unpacked(table.filter(pc.invert(table["decided"])))
        if len(keys):
            order = np.argsort(keys, kind="stable")
            ids, keys = ids[order], keys[order]
            heads = _heads(keys)
            sizes = np.diff(np.append(heads, len(keys)))
            least = np.repeat(np.minimum.reduceat(ids, heads), sizes)
            found = ids > least if later else np.repeat(np.maximum.reduceat(ids, heads), sizes) != least
            ids, keys = ids[found], keys[found]
        ids, keys = np.concatenate((known_ids, ids)), np.concatenate((known_keys, keys))
        parts, ids, keys = _slices((mix(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32), ids, keys)
        return pa.table({"part": parts, "ids": ids, "keys": keys})

    return merge


def _gather(table: pa.Table) -> pa.Table:
    """The keys of each document of one part."""
    ids, keys = _unpacked(table)
    order = np.lexsort((keys, ids))
    ids, keys = ids[order], keys[order]
    new = np.concatenate(([True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])))[: len(ids)]
    ids, _, keys = _slices(ids[new], ids[new], keys[new])
    return pa.table({"doc_id": ids, "keys": keys})


def shared_keys(rows: DataFrame, key_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], later: bool = False) -> DataFrame:
    """For each document the keys that another document has too: ``doc_id, keys`` (packed).

    ``key_of`` turns a batch of ``rows`` into the doc_id (int64) and the key
    (uint64) of every occurrence.  With ``later``, a document gets only keys that
    a document with a *smaller* doc_id has.  Each key is there once, in ascending
    order; a document without shared keys has no row.
    """
    buckets = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in text_batches(batches):
            ids, keys = key_of(batch)
            held.append((ids, keys))
            size += len(keys)
            if size >= BATCH_KEYS:
                yield from _send(*(np.concatenate(x) for x in zip(*held)), buckets, later)
                held, size = [], 0
        if size:
            yield from _send(*(np.concatenate(x) for x in zip(*held)), buckets, later)

    packed = rows.mapInArrow(pack, _PACKED)
    parts = packed.groupBy("bucket").applyInArrow(_merge(buckets, later), "part int, ids binary, keys binary")
    return parts.groupBy("part").applyInArrow(_gather, "doc_id long, keys binary")
