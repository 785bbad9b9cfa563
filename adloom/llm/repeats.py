"""Removal of passages that repeat across documents, found by recompression.

Recompression rewrites a sequence of words in rounds.  Each round names every
run of one symbol and then every adjacent pair whose left symbol falls in one
half of the alphabet and right symbol in the other.  Names and halves come from
the symbols' content alone, so they are global without a dictionary: equal
stretches of words get equal symbols inside, whatever stands around them.  Each
symbol keeps its *reach*, the words that decided it.

1. Every window of ``size`` words takes as anchor a symbol of the highest level
   whose reach lies in the window.  Equal windows have equal anchors, and neighbouring
   windows mostly share one, so there are several times fewer anchors than words.
2. Spark finds the anchors that two documents share.  Windows with another
   anchor occur in one document only and are settled.
3. For the rest, the names of whole windows are compared, which verifies the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.sharing import shared_keys, text_batches
from adloom.llm.words import Words, mix, powers, split_words, window_names

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(_BASE)
_ODD = np.uint64(0xD6E8FEB86659FD93)


def _merge_runs(names, low, high, text):
    """Give each run of one symbol in a text one name; it is decided by the symbols beside it too."""
    n = len(names)
    heads = np.flatnonzero(np.concatenate(([True], (names[1:] != names[:-1]) | (text[1:] != text[:-1]))))
    lasts = np.append(heads[1:], n) - 1
    sizes = (lasts - heads + 1).astype(np.uint64)
    new = np.where(sizes > 1, mix(names[heads] + sizes * _ODD), names[heads])
    return new, low[np.maximum(heads - 1, 0)], high[np.minimum(lasts + 1, n - 1)], text[heads]


def _merge_pairs(names, low, high, text, level: int):
    """Name each pair of a left-half and a right-half symbol; a single symbol is decided by its neighbour too."""
    n = len(names)
    left = (mix(names + np.uint64(level)) & np.uint64(1)).astype(bool)
    joined = np.zeros(n, bool)
    joined[:-1] = left[:-1] & ~left[1:] & (text[1:] == text[:-1])
    second = np.zeros(n, bool)
    second[1:] = joined[:-1]
    after, before = np.minimum(np.arange(n) + 1, n - 1), np.maximum(np.arange(n) - 1, 0)
    new = np.where(joined, mix(names * _ODD + names[after]), names)
    new_high = np.where(joined | left, high[after], high)
    new_low = np.where(joined | left, low, low[before])
    kept = ~second
    return new[kept], new_low[kept], new_high[kept], text[kept]


def _least_inside(values: np.ndarray, low: np.ndarray, high: np.ndarray, n: int, size: int):
    """For each window of ``size`` words the least value among symbols whose reach it holds, and whether it holds any."""
    first = np.cumsum(np.bincount(low + 1, minlength=n + 2))[:n]
    end = np.cumsum(np.bincount(high, minlength=n + size + 2))[size : n + size]
    count = end - first
    found = count > 0
    out = np.zeros(n, np.uint64)
    step, least = 1, values
    while True:  # ``least`` holds the least of ``step`` values from each symbol on
        now = np.flatnonzero((count >= step) & (count < 2 * step))
        out[now] = np.minimum(least[first[now]], least[end[now] - step])
        if not (count >= 2 * step).any():
            return out, found
        least = np.minimum(least[:-step], least[step:])
        step *= 2


def window_anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the anchor of the window that starts there, and whether a window fits there.

    An anchor is named by the words of its reach; of several symbols of the
    highest level it is the one with the least name.  It depends on the words of
    the window alone.
    """
    n = len(words.names)
    fits = np.arange(n) + size <= np.repeat(words.ends, words.counts)
    anchors = words.names.copy()
    if not fits.any():
        return anchors, fits
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.names * powers(_BASE, n))))
    inverse = powers(pow(_BASE, -1, 2**64), n)
    starts = words.ends - words.counts
    text = np.repeat(np.arange(len(words.ends), dtype=np.int32), words.counts)
    names, low, high = words.names, np.arange(n, dtype=np.int32), np.arange(1, n + 1, dtype=np.int32)
    for level in range(max(1, round(np.log2(size / 3)))):  # a further level would reach beyond most windows
        names, low, high, text = _merge_runs(names, low, high, text)
        # What stands at the edge of a text was decided by the edge, which no window holds.
        first = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
        last = np.append(first[1:], len(text)) - 1
        low[first], high[last] = starts[text[first]] - 1, words.ends[text[last]] + 1
        names, low, high, text = _merge_pairs(names, low, high, text, level)
        reach = (sums[np.minimum(high, n)] - sums[np.maximum(low, 0)]) * inverse[np.maximum(low, 0)]
        least, found = _least_inside(mix(reach + (high - low).astype(np.uint64) * _ODD), low, high, n, size)
        anchors = np.where(found & fits, least, anchors)
    return anchors, fits


def _occurrences(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    return np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64), words.counts)


def _packed(column: pa.Array) -> np.ndarray:
    """All keys of a column of packed arrays."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def _of_document(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mix(ids.astype(np.uint64) * _STEP + keys)


def without_repeats(docs: DataFrame, size: int = 13, keep: tuple[str, ...] = (), rejoin: bool = True) -> DataFrame:
    """Remove passages that a document with a smaller ``doc_id`` has too.

    Takes ``doc_id`` (unique) and ``text``; returns for each document ``doc_id,
    text, n_words, n_removed``.  A word goes if a window of ``size`` words that
    covers it also starts in a document with a smaller ``doc_id``; windows are
    judged on the given texts.  The words that stay are joined by one space; without
    ``rejoin``, a text that loses no word stays as it is.

    A null, empty or blank text has no words and gives an empty text; a text of
    fewer than ``size`` words stays whole.  Repeats within one document stay.
    Rows without a ``doc_id`` can't be ordered and are left out.  Columns named in
    ``keep`` follow the others; the rest are ignored.
    """
    carried = F.struct(*(F.col(c) for c in keep)) if keep else F.lit(None).cast("boolean")
    docs = docs.select("doc_id", "text", carried.alias("carried")).where("doc_id is not null")

    def anchors(batch: pa.RecordBatch):
        words = split_words(batch["text"].to_pylist())
        names, fits = window_anchors(words, size)
        ids = _occurrences(batch, words)
        new = fits.copy()  # one entry for neighbouring windows with one anchor
        new[1:] &= (names[1:] != names[:-1]) | (ids[1:] != ids[:-1]) | ~fits[:-1]
        return ids[new], names[new]

    def windows(batch: pa.RecordBatch):
        words = split_words(batch["text"].to_pylist())
        near = np.isin(window_anchors(words, size)[0], _packed(batch["keys"]))
        names, fits = window_names(words, size)
        near &= fits
        return _occurrences(batch, words)[near], names[near]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for big in batches for b in text_batches([big])):
            words = split_words(batch["text"].to_pylist())
            ids = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
            found = [np.frombuffer(row or b"", np.uint64) for row in batch["keys"].to_pylist()]
            goes = np.zeros(len(words.names) + 1, np.int64)
            if any(map(len, found)):
                repeated = _of_document(np.repeat(ids, [len(f) for f in found]), np.concatenate(found))
                names, fits = window_names(words, size)
                at = np.flatnonzero(fits & np.isin(_of_document(_occurrences(batch, words), names), repeated))
                np.add.at(goes, at, 1)
                np.add.at(goes, at + size, -1)
            stays = np.cumsum(goes)[:-1] == 0
            texts, removed, start = [], [], 0
            for text, end in zip(batch["text"].to_pylist(), words.ends.tolist()):
                own = stays[start:end]
                parts = (text or "").encode("utf-8", "replace").split()
                gone = len(own) - int(np.count_nonzero(own))
                texts.append(b" ".join(compress(parts, own.tolist()) if gone else parts) if gone or rejoin else (text or "").encode("utf-8", "replace"))
                removed.append(gone)
                start = end
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words.counts), pa.array(removed, pa.int64()), batch["carried"]],
                names=["doc_id", "text", "n_words", "n_removed", "carried"],
            )

    near = docs.join(shared_keys(docs, anchors), "doc_id")
    repeated = shared_keys(near, windows, later=True)
    kind = docs.schema["carried"].dataType.simpleString()
    result = docs.join(repeated, "doc_id", "left").mapInArrow(cut, f"doc_id long, text string, n_words long, n_removed long, carried {kind}")
    return result.select("doc_id", "text", "n_words", "n_removed", *(F.col("carried")[c].alias(c) for c in keep))
