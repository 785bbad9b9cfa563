import re

from adloom.llm.repeats import without_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, size):
    words = {i: WORD.findall(t or "") for i, t in docs}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k : k + size]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k : k + size])] < i:
                gone |= set(range(k, k + size))
        out[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    return out


def made_up_texts():
    passage = " ".join(f"p{k}" for k in range(30))
    run = "ha " * 40
    return [
        (5, "x y " + passage + " z"),
        (2, "a b c\td\n" + passage + " e f g"),
        (9, passage[:60]),
        (3, run),
        (4, "once " + run + "more"),
        (7, None),
        (8, ""),
        (10, " \n\t "),
        (11, "ab ab cd ab " * 30),
        (12, "cd ab ab ab " * 9 + passage),
        (13, passage),
        (14, passage + " " + passage),
        (15, "long" * 5000 + " " + " ".join(str(k % 97) for k in range(20000))),
        (16, " ".join(str(k % 97) for k in range(500, 3000))),
    ]


def test_repeats_match_brute_force(spark):
    docs = made_up_texts()
    for size in (13, 4):
        rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
        got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in without_repeats(rows, size).collect()}
        assert got == brute_force(docs, size)


def test_repeats_in_empty_and_wider_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(empty).count() == 0
    rows = spark.createDataFrame([(1, "a b", "k", 3), (None, "a b", "k", 4)], "doc_id long, text string, keys string, n_words int")
    assert [tuple(r) for r in without_repeats(rows).collect()] == [(1, "a b", 2, 0)]
