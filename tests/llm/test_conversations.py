import itertools
import re

from adloom.llm.conversations import Automaton, apply_edits, repair_conversations, signature

ROLES = {"s": "system", "u": "user", "a": "assistant"}


def brute_force(letters, most):
    """The cheapest edits of at most ``most`` inserts that give a right order, by trying all of them."""
    best = None
    choices = [[("D", "", 2)] + ([] if c == "x" else [(k, r, cost + 5 * c.isupper()) for k, r, cost in [("K", c.lower(), 0), ("R", "u", 1), ("R", "a", 1)]]) for c in letters]
    inserts = [[("", "", 0), ("I", "u", 5), ("I", "a", 5), ("II", "ua", 10), ("II", "au", 10)]] * (len(letters) + 1)
    for edits in itertools.product(*choices):
        for new in itertools.product(*inserts):
            if sum(len(i[0]) for i in new) > most:
                continue
            steps = [new[0], *(x for pair in zip(edits, new[1:]) for x in pair)]
            if re.fullmatch("(s?(ua)+)?", "".join(s[1] for s in steps)):
                found = sum(s[2] for s in steps), "".join(s[0] for s in steps)
                best = min(best or found, found)
    return best


def test_edits_match_brute_force():
    automaton = Automaton()
    for n in range(4):
        for letters in itertools.product("suaoxSUAO", repeat=n):
            letters = "".join(letters)
            assert automaton.solve(letters[::-1]) == brute_force(letters, 2 if n < 3 else 1), letters


def test_order_of_signatures_does_not_matter():
    letters = ["".join(x) for n in (1, 5) for x in itertools.product("suaX"[:3] + "x", repeat=n)]
    one, automaton = {x: Automaton().solve(x) for x in letters}, Automaton()
    assert {x: automaton.solve(x) for x in sorted(letters)} == one
    assert Automaton().solve("au" * 20_000) == (0, "K" * 40_000)


def test_conversations_are_mended(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 2, "user", "Two."), (2, 3, "assistant", "And th"), (2, 3, "assistant", "And th"), (2, 7, "assistant", " \n"),
        (3, None, None, None), (3, None, "tool", "Found."), (3, 5, "assistant", "Done."),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
        (4, 1, "user", ""),
    ]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, cost int").repartition(3)
    got = {r.conv_id: (*r[1:8], [tuple(m) for m in r.messages]) for r in repair_conversations(table).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!")]),
        2: (4, 1, 1, 1, 3, 7, "KRDDD", [("user", "One."), ("assistant", "Two.")]),
        3: (0, 1, 0, 0, 2, 3, "DRK", [("user", "Found."), ("assistant", "Done.")]),
        4: (0, 1, 0, 0, 0, 2, "D", []),
        None: (0, 0, 0, 0, 0, 0, "KK", [("user", "Who?"), ("assistant", "Me.")]),
    }
    assert repair_conversations(table.limit(0)).count() == 0


def test_signature_and_edits_of_one_conversation():
    messages = [{"role": r, "text": t} for r, t in [("user", "a"), ("user", "a"), ("assistant", "b."), ("bot", "c.")]]
    assert signature(messages) == ("Uxao", 0, 1, 1, 2)
    assert apply_edits(messages, "KDKRI") == [messages[0], messages[2], {"role": "user", "text": "c."}, {"role": "assistant", "text": ""}]
