"""Repair of the turn structure of conversations with a suffix-shared automaton (DAWG).

Of a conversation's structure only a *signature* matters: one letter for each message, telling its
role and its fault.  Signatures are minimised from the end: all conversations that go on alike
share the nodes of what follows.  Each node gets, once for each state of the role grammar, the
least cost of putting the rest in order and the first edit of the best way, which leads on to
the next node; so the best list of edits for a signature is a path through the automaton.

Spark sorts the distinct signatures from their last letter on and cuts them into ranges.  Within
a range, neighbours share all nodes up to where they part, so a task holds one path at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.sharing import text_batches
from adloom.session import materialize

_BLANKS = " \t\n\v\f\r"
_ROLES = {"s": "system", "u": "user", "a": "assistant"}

# The order of roles is (s?(ua)+)?.  From each state the roles that may follow, and the state after them.
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_COMPLETE = (0, 3)

#: What each edit costs: Delete, Insert an empty message, Rerole; a truncated message that stays costs as much as an insert.
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

#: For each grammar state the least cost of the rest, the first edit towards it (empty at the end), and the next state.
Node = tuple[tuple[float, str, int], ...]


def _with_inserts(options: list[tuple[float, str, int]]) -> Node:
    """Let each state go on by an inserted message as well; of equal costs the edit that is first in ASCII wins."""
    for _ in _AFTER:
        for state, follow in enumerate(_AFTER):
            for role, then in follow.items():
                if role != "s":
                    options[state] = min(options[state], (options[then][0] + INSERT, "I", then))
    return tuple(options)


END = _with_inserts([(0.0, "", s) if s in _COMPLETE else (float("inf"), "", s) for s in range(len(_AFTER))])


def _before(letter: str, rest: Node) -> Node:
    """The node of a message followed by ``rest``."""
    options = []
    for state, follow in enumerate(_AFTER):
        ways = [(rest[state][0] + DELETE, "D", state)]
        if letter != "x":
            fault = TRUNCATED if letter.isupper() else 0
            for role, then in follow.items():
                if role == letter.lower():
                    ways.append((rest[then][0] + fault, "K", then))
                if role != "s":
                    ways.append((rest[then][0] + fault + REROLE, "R", then))
        options.append(min(ways))
    return _with_inserts(options)


class Automaton:
    """The suffix-shared nodes of signatures that are asked for in the order of their reversed letters.

    Only the nodes on the way from the end to the last signature are held; the next one keeps
    those that it shares.  Any other order gives the same answers and computes nodes again.
    """

    def __init__(self) -> None:
        self.path, self.letters = [END], ""

    def solve(self, backwards: str) -> tuple[int, str]:
        """The least cost and the best edits of a signature, given last letter first."""
        shared = len(commonprefix((self.letters, backwards)))
        del self.path[shared + 1 :]
        for letter in backwards[shared:]:
            self.path.append(_before(letter, self.path[-1]))
        self.letters = backwards
        state, at, edits = 0, len(self.path) - 1, []
        while self.path[at][state][1]:
            _, edit, state = self.path[at][state]
            edits.append(edit)
            at -= edit != "I"
        return int(self.path[-1][0][0]), "".join(edits)


def signature(messages: list[dict]) -> tuple[str, int, int, int, int]:
    """The signature of messages in order, and its numbers of blank, duplicate, truncated and out-of-order ones.

    A blank or duplicate message, which has to go, is an ``x``; any other is the initial of its
    role, or ``o`` if that isn't s, u or a, in upper case if its text breaks off without ``.``, ``!`` or ``?``.
    """
    seen, letters, counts, before, illegal = set(), [], [0, 0, 0], None, 0
    for m in messages:
        role, text = m["role"] or "", (m["text"] or "").strip(_BLANKS)
        own = (m["role"], m["text"])
        letter = role[0] if role[:1] in _ROLES else "o"
        fault = 0 if not text else 1 if own in seen else 2 if text[-1] not in ".!?" else None
        if fault is not None:
            counts[fault] += 1
            letter = letter.upper() if fault == 2 else "x"
        seen.add(own)
        letters.append(letter)
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
    return "".join(letters), *counts, illegal


def apply_edits(messages: list[dict], edits: str) -> list[dict]:
    """The messages after Keep, Rerole, Delete and Insert, one letter for each edit."""
    state, at, out = 0, 0, []
    for edit in edits:
        message = messages[at] if edit != "I" else {"role": None, "text": ""}
        at += edit != "I"
        if edit == "D":
            continue
        role = message["role"][0] if edit == "K" else next(r for r in _AFTER[state] if r != "s")
        state = _AFTER[state][role]
        out.append({"role": message["role"] if edit == "K" else _ROLES[role], "text": message["text"]})
    return out


_MESSAGES = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_ROW = "conv_id long, gaps long, messages array<struct<role: string, text: string>>, signature string, blank long, duplicate long, truncated long, illegal long"


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        found = list(zip(*(signature(m) for m in batch["messages"].to_pylist())))
        columns = [pa.array(found[0], pa.string()), *(pa.array(c, pa.int64()) for c in found[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "signature", "blank", "duplicate", "truncated", "illegal"])


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = Automaton()
    for batch in batches:
        given = batch["backwards"].to_pylist()
        answers = [automaton.solve(letters) for letters in given]
        columns = [pa.array([g[::-1] for g in given], pa.string()), pa.array([a[0] for a in answers], pa.int64()), pa.array([a[1] for a in answers], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["signature", "cost", "audit"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        done = [apply_edits(m, e) for m, e in zip(batch["messages"].to_pylist(), batch["audit"].to_pylist())]
        columns = {name: batch[name] for name in batch.schema.names} | {"messages": pa.array(done, _MESSAGES)}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Put the messages of every conversation in the order (system)? (user assistant)+ by the cheapest edits.

    Takes ``conv_id, turn, role, text``, a row for each message; returns for each conversation ``conv_id,
    gaps, blank, duplicate, truncated, illegal, cost, audit, messages``: missing turn numbers, messages
    by their first fault, neighbours whose roles can't follow each other, and the edits (K, R, D, I),
    of equally cheap ones those that come first in ASCII, with the repaired ``role, text`` list.

    Messages are taken by turn, those without one first, and by role and text within a turn.  Blank and
    repeated messages are deleted.  A null text is blank, and a null role has to be replaced.  A role counts by
    its initial.  Rows without a conv_id form one conversation; other columns are ignored.  All messages of
    a conversation meet in one row, so one conversation has to fit in a task.
    """
    message = F.struct("turn", "role", "text")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long")
    ordered = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(gaps.alias("gaps"), F.sort_array(F.collect_list(message)).alias("messages"))
    plain = F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))
    signed = materialize(ordered.select("conv_id", "gaps", plain.alias("messages")).mapInArrow(_signed, _ROW), "signatures")

    distinct = materialize(signed.select(F.reverse("signature").alias("backwards")).distinct(), "distinct_signatures")
    solved = distinct.repartitionByRange("backwards").sortWithinPartitions("backwards").mapInArrow(_solved, "signature string, cost long, audit string")
    edits = materialize(solved, "edits").withColumnRenamed("signature", "same")
    # Wrapped, the keys are shuffled for this join alone, so that adaptive execution can split a very common signature.
    joined = signed.join(edits, F.struct("signature") == F.struct("same")).drop("signature", "same")
    return joined.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "messages").mapInArrow(
        _repaired, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, messages array<struct<role: string, text: string>>"
    )
