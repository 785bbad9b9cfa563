import random
import re


from adloom.llm.quality import POLICIES, RULES, ablations, passes, rule_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measure(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    covered = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "a b c d e", "a b c d e f", "é ñ\n\né ñ\n# <b>\n", "a b c d e " * 4, "x " * 30, "\x0bab\x0ccd ef  ", "line\nline\n\n\nline"]
    return texts + [" ".join(rng.choice("abc") for _ in range(rng.randrange(80))) for _ in range(60)] + ["w" * 100_000 + " b" * 3000]


def test_measurements_match_brute_force(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string").repartition(3)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = {r.doc_id: tuple(r[c] for c in columns) for r in rule_ledger(rows).collect()}
    assert got == {i: measure(t) for i, t in enumerate(texts)}
    assert rule_ledger(rows.limit(0)).count() == 0


def test_policies_and_ablations_read_the_ledger(spark):
    rows = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")
    ledger = rule_ledger(rows).cache()
    bits = {r.doc_id: r.failures for r in ledger.collect()}
    failing = {rule: {i for i, b in bits.items() if b >> k & 1} for k, rule in enumerate(RULES)}
    for policy, rules in POLICIES.items():
        lost = {rule: failing[rule] for rule in rules}
        kept = {r.doc_id for r in ledger.where(passes(policy)).collect()}
        assert kept == set(bits) - set().union(*lost.values())
        want = {rule: (len(own), len(own - set().union(*(o for r, o in lost.items() if r != rule)))) for rule, own in lost.items()}
        assert {r.rule: (r.failed, r.only_this) for r in ablations(ledger, policy).collect()} == want
