"""Word splitting and hashing over whole batches of texts with numpy.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``.
Every function works on many texts at once, so Python does no work per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scramble: equal inputs stay equal, others spread evenly."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    names: np.ndarray  #: a 64-bit name for each word; equal words have equal names
    ends: np.ndarray  #: for each text, the index after its last word
    counts: np.ndarray  #: for each text, its number of words
    first_byte: np.ndarray  #: for each word, where it starts in ``data``
    lengths: np.ndarray  #: for each word, its bytes
    data: bytes  #: the texts in UTF-8, with a line feed after each


def split_words(texts: list[str | None], lower: bool = False) -> Words:
    """Split texts into words and name each word by its bytes; a null text has none.

    ``lower`` treats A-Z as a-z and leaves all other characters as they are.
    """
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = b"\n".join(parts) + b"\n"
    raw = np.frombuffer(data, np.uint8)
    inside = ~_SPACE[raw]
    edge = np.diff(inside.astype(np.int8), prepend=0)
    starts, stops = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    lengths = stops - starts
    text_ends = np.cumsum([len(p) + 1 for p in parts]) if parts else np.zeros(0, np.int64)
    ends = np.searchsorted(starts, text_ends)
    if len(starts):
        kept = raw[inside]
        first = np.cumsum(lengths) - lengths
        place = np.arange(len(kept)) - np.repeat(first, lengths)
        table = _BYTE_LOWER if lower else _BYTE
        names = mix(np.add.reduceat(table[kept] * powers(_BASE, int(lengths.max()))[place], first))
    else:
        names = np.zeros(0, np.uint64)
    return Words(names, ends, np.diff(ends, prepend=0), starts, lengths, data)


def window_names(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of all runs of ``size`` words, and for each word whether such a run starts there.

    The names array is as long as the words array; entries where no run fits in
    the text are meaningless and marked False.
    """
    n = len(words.names)
    names = np.zeros(n, np.uint64)
    fits = np.arange(n) + size <= np.repeat(words.ends, words.counts)
    if n >= size:
        run = np.zeros(n - size + 1, np.uint64)
        for k in range(size):
            run = run * np.uint64(_BASE) + words.names[k : n - size + 1 + k]
        names[: n - size + 1] = mix(run)
    return names, fits
