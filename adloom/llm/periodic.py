"""Stretches of text that repeat with a period, found by online dyadic square catching.

A square is a stretch of words followed by itself.  Texts are read as they would arrive, word
after word.  At level s (1, 2, 4, ...) the words behind are cut into completed blocks of s, each
with a catcher that waits for its block to come again.  An appended word compares the last s
words with the two catchers that stand 2s - 1 to 4s - 2 words back.  A square of any period p
holds a block of the level with 2s - 1 <= p <= 4s - 2 and its copy p words on, so none escapes.

Catches of neighbouring blocks at one distance merge; where they end, the comparison goes on word
by word (in halving steps) to the ends of the run.  Numpy takes the comparisons of one level for
all words of a batch of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.sharing import text_batches
from adloom.llm.words import Words, mix, powers, split_words

_BASE = 0x9E3779B97F4A7C15


class _Stretches:
    """Comparison of any two equally long stretches of ``names`` by sums over their words."""

    def __init__(self, names: np.ndarray):
        n = len(names)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(names * powers(_BASE, n))))
        self.inverse = powers(pow(_BASE, -1, 2**64), n + 1)

    def names(self, size: int) -> np.ndarray:
        """A name for the stretch of ``size`` words that starts at each word."""
        return (self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size]

    def same(self, start: np.ndarray, size: int, apart: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``start`` on come again ``apart`` words later; stretches beyond the ends differ."""
        end = len(self.sums) - 1
        fits = (start >= 0) & (start + apart + size <= end)
        a = np.where(fits, start, 0)
        b = np.where(fits, start + apart, 0)
        one, other = (self.sums[np.minimum(x + size, end)] - self.sums[x] for x in (a, b))
        return fits & (one * self.inverse[a] == other * self.inverse[b])


def _catches(stretches: _Stretches, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``start, period`` of every block of ``size`` words that comes again 2 * size - 1 to 4 * size - 2 words later."""
    names = stretches.names(size)
    late = names[2 * size - 1 :]
    blocks = -(-len(late) // size)
    rows = np.zeros(blocks * size, np.uint64)
    rows[: len(late)] = late
    rows = rows.reshape(blocks, size)  # row k: what starts 2 * size - 1 words and more after block k
    caught = names[: blocks * size : size]
    starts, periods = [], []
    for back in (0, 1):  # the nearer and the farther of the two catchers of each word
        block, place = np.nonzero(rows[back:] == caught[: blocks - back, None])
        known = (block + back) * size + place < len(late)
        starts.append(block[known] * size)
        periods.append(place[known] + (2 + back) * size - 1)
    return np.concatenate(starts), np.concatenate(periods)


def _level_runs(stretches: _Stretches, size: int, exponent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, period`` of the runs whose period this level catches and that may be ``exponent`` periods long."""
    start, period = _catches(stretches, size)
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] != start[:-1] + size)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[: len(first)] - 1
    low, high, period = start[first], start[last] + size, period[first]
    # The next blocks on both sides differ, so that each end lies less than one block away.
    enough = high - low + 2 * (size - 1) >= (exponent - 1) * period
    low, high, period = low[enough], high[enough], period[enough]
    step = size // 2
    while step:
        low = np.where(stretches.same(low - step, step, period), low - step, low)
        high = np.where(stretches.same(high, step, period), high + step, high)
        step //= 2
    return low, high + period, period


def find_runs(words: Words, exponent: int = 4, shortest: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``text, start, length, period`` of every run in a batch of texts, by text, start and period.

    A run is a longest stretch of words with smallest period p (2 or more whole periods) that has
    ``shortest`` words and ``exponent`` periods at least.  ``start`` counts from the text's first word.
    """
    lengths, n_texts = words.counts, len(words.counts)
    texts = np.repeat(np.arange(n_texts), lengths)
    # A word of its own after each text keeps squares within the texts.
    names = mix(np.arange(1, len(texts) + n_texts + 1, dtype=np.uint64) ^ np.uint64(_BASE))
    names[np.arange(len(texts)) + texts] = words.names
    stretches = _Stretches(names)
    found, size, longest = [], 1, int(lengths.max(initial=0))
    while exponent * (2 * size - 1) <= longest:
        for low, end, period in zip(*(x.tolist() for x in _level_runs(stretches, size, exponent))):
            # Sums can agree by chance, words do not: keep what really is the same around the middle.
            differs = np.flatnonzero(names[low : end - period] != names[low + period : end])
            if len(differs):
                edges = np.concatenate(([-1], differs, [end - period - low]))
                widest = int(np.argmax(np.diff(edges)))
                low, end = low + int(edges[widest]) + 1, low + int(edges[widest + 1]) + period
            if end - low >= max(shortest, exponent * period):
                found.append((low, end, period))
        size *= 2
    # A run of period p is caught at multiples of p too, with the same ends.
    low, end, period = np.array(sorted(found), np.int64).reshape(-1, 3).T
    one = np.ones(len(low), bool)
    one[1:] = (low[1:] != low[:-1]) | (end[1:] != end[:-1])
    low, end, period = low[one], end[one], period[one]
    order = np.lexsort((period, low))
    low, end, period = low[order], end[order], period[order]
    first = words.ends - lengths + np.arange(n_texts)
    text = np.searchsorted(first, low, "right") - 1
    return text, low - first[text], end - low, period


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6) -> DataFrame:
    """Cut every periodic stretch of a text down to one period: ``doc_id, text, runs``.

    ``runs`` lists ``start, length, period`` (counted in words) of the stretches that repeat with a
    period, ``exponent`` times or more, over ``shortest`` words or more.  Of each run only the first
    period stays; where runs overlap, a word goes if any of them drops it.  The words that stay
    are joined by one space.

    A null, empty or blank text has no runs and gives an empty text.  Rows with equal or null
    doc_ids each give a row; other columns are ignored.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            given = batch["text"].to_pylist()
            words = split_words(given)
            text, start, length, period = find_runs(words, exponent, shortest)
            begins = words.ends - words.counts
            drops = np.zeros(len(words.names) + 1, np.int64)
            np.add.at(drops, begins[text] + start + period, 1)
            np.add.at(drops, begins[text] + start + length, -1)
            stays = np.cumsum(drops)[:-1] == 0
            kept = []
            for k, one in enumerate(given):
                parts = (one or "").encode("utf-8", "replace").split()
                kept.append(b" ".join(compress(parts, stays[begins[k] : words.ends[k]].tolist())))
            offsets = pa.array(np.searchsorted(text, np.arange(len(given) + 1)), pa.int32())
            spans = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], names=["start", "length", "period"])
            runs = pa.ListArray.from_arrays(offsets, spans).cast(_RUNS)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.binary()).cast(pa.string()), runs], names=["doc_id", "text", "runs"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(collapsed, "doc_id long, text string, runs array<struct<start: long, length: long, period: long>>")
