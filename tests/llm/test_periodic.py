import random
import re

import pytest

from adloom.llm.periodic import collapse_runs, find_runs
from adloom.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text, exponent, shortest):
    """``start, length, period`` of all runs and the words that stay, by comparing all words at every distance."""
    words = WORD.findall(text or "")
    n, least = len(words), {}
    for p in range(1, n // 2 + 1):
        i = 0
        while i < n - p:
            j = i
            while j < n - p and words[j] == words[j + p]:
                j += 1
            if j - i >= p:
                least.setdefault((i, j + p), p)  # the smallest period comes first
            i = max(j, i + 1)
    runs = sorted((i, j - i, p) for (i, j), p in least.items() if j - i >= max(shortest, exponent * p))
    gone = {k for i, length, p in runs for k in range(i + p, i + length)}
    return runs, " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a a", "a " * 6, "a " * 5, "a b " * 4, "x " + "a b c " * 9 + "a b z z z z z z z", "ä b " * 8, "a " * 700]
    for n in (8, 20, 60, 200):
        for letters in (1, 2, 3, 30):
            for _ in range(12):
                words = [str(rng.randrange(letters)) for _ in range(n)]
                start, period = rng.randrange(n), rng.randrange(1, n)
                for i in range(start + period, min(n, start + period * rng.randrange(2, 9))):
                    words[i] = words[i - period]
                texts.append(" ".join(words))
    thue_morse = "0"
    for _ in range(12):
        thue_morse += thue_morse.translate({48: "1", 49: "0"})
    texts.append(" ".join(thue_morse))  # no run, but sums of its halves agree
    texts.append(" ".join((thue_morse[:700]) * 5))
    return texts


@pytest.mark.parametrize("exponent,shortest", [(4, 6), (2, 2), (3, 10)])
def test_runs_match_brute_force(exponent, shortest):
    texts = made_up_texts()
    small = [t for t in texts if len(t or "") < 1500] if exponent == 2 else texts
    text, *runs = find_runs(split_words(small), exponent, shortest)
    found = [[] for _ in small]
    for k, *run in zip(text.tolist(), *(x.tolist() for x in runs)):
        found[k].append(tuple(run))
    for one, own in zip(small, found):
        assert own == brute_force(one, exponent, shortest)[0], one


def test_collapsed_texts_match_brute_force(spark):
    texts = made_up_texts()[:80]
    rows = [(k, t, "made up") for k, t in enumerate(texts)] + [(None, "a " * 9, None), (3, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = sorted(((r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in collapse_runs(docs).collect()), key=str)
    want = [(i, *reversed(brute_force(t, 4, 6))) for i, t, _ in rows]
    assert got == sorted(want, key=str)
    assert collapse_runs(docs.limit(0)).count() == 0
