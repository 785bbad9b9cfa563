import random
import re

from adloom.llm.jaccard import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()


def brute_force(docs, size=5, percent=75):
    sets = {i: shingles(t, size) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    holders = {}
    for i in ids:
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    for i in ids:
        for j in {j for s in sets[i] for j in holders[s] if j > i}:
            common = len(sets[i] & sets[j])
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_texts():
    rng = random.Random(7)
    words = [f"w{k}" for k in range(400)]
    docs = [(100, None), (101, ""), (102, " \t "), (103, "One two"), (104, "one TWO"), (105, "one two three"), (106, "Éa b"), (107, "éa b")]
    notice = [rng.choice(words) for _ in range(60)]
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.choice((6, 40, 200)))]
        for copy in range(rng.choice((1, 2, 30))):
            text = list(base)
            for _ in range(copy % 5):  # chains of small changes
                text[rng.randrange(len(text))] = rng.choice(words)
            if copy % 3 == 1:
                base = text
            docs.append((1000 * family + copy + 2000, " ".join(text + notice * (family % 2))))
    template = "the shop is open today from nine to five for"  # texts that share most words and yet don't link
    docs += [(20_000 + k, f"{template} {rng.choice(words)} {rng.choice(words)} {k % 40}") for k in range(80)]
    return docs


def test_components_match_brute_force(spark):
    docs = made_up_texts()
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    for percent in (75, 50):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(rows, percent=percent).collect()}
        assert got == brute_force(docs, percent=percent)


def test_components_in_empty_and_wider_tables(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(1, "a b", "k", 3), (None, "a b", "k", 4)], "doc_id long, text string, content string, n int")
    assert [tuple(r) for r in near_duplicates(rows).collect()] == [(1, 1, 1)]
