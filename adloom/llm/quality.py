"""Quality rules kept as a bitmask ledger, in built-in Spark functions only.

``rule_ledger`` measures every text once and evaluates every rule once: bit k of
``failures`` says that rule k failed.  What is kept is decided afterwards: a
policy is a set of rules, so a new version, or a report of what each rule
alone costs, reads the ledger and not the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Each rule's place is its bit in the ledger: append new rules, never reorder.  A rule is true if a text fails it.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "long_words": "word_chars > 30 * n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
}
#: Versions of what a text must pass to be kept.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "many_symbols", "long_words"),
    "strict": tuple(RULES),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` and its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the list."""

    def of_windows(names: Column) -> Column:
        placed = F.array_sort(F.transform(names, lambda name, at: F.struct(name.alias("name"), at.alias("at"))))

        def twice(rows: Column) -> Column:
            beside = lambda k, step: F.get(rows, k + step)["name"]
            found = F.filter(rows, lambda row, k: F.coalesce(row["name"] == beside(k, -1), F.lit(False)) | F.coalesce(row["name"] == beside(k, 1), F.lit(False)))
            return F.array_sort(F.transform(found, lambda row: row["at"]))

        def covered(places: Column) -> Column:
            own = F.transform(places, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - at, F.lit(WINDOW))))
            return F.aggregate(own, F.lit(0), lambda total, n: total + n)

        return F.when(F.size(F.array_distinct(names)) == F.size(names), 0).otherwise(_let(_let(placed, twice), covered))

    def of_words(each: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(each) - WINDOW), lambda k: F.xxhash64(*(F.get(each, k + i) for i in range(WINDOW))))
        return _let(windows, of_windows)

    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(F.transform(words, lambda w: F.xxhash64(w)), of_words))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements, and ``failures``, a bit for each of ``RULES``.

    A null text counts as empty; a text without words has zero for every
    measurement.  A line counts as duplicate if it has a word and equals an earlier
    line.  Equal rows give equal results, null doc_ids stay, other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # One column of all measurements, so that the word and line lists never leave the row's evaluation.
    measured = _let(
        words,
        lambda w: _let(
            lines,
            lambda line: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
                F.size(line).cast("long").alias("n_lines"),
                (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
                _repeated_words(w).cast("long").alias("n_repeat_words"),
            ),
        ),
    )
    rows = docs.select("doc_id", F.explode(F.array(measured)).alias("m")).select("doc_id", "m.*")
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0).cast("long") for bit, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return rows.withColumn("failures", failures)


def policy_mask(policy: str) -> int:
    """The bits of the rules of a policy."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a row of the ledger passes every rule of a policy."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that would be kept without it.

    ``rule, failed, only_this``.  The ledger is first summed to one row for each
    combination of failures, so this costs one small aggregation.
    """
    mask = policy_mask(policy)
    combos = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("bit")) for bit, rule in enumerate(RULES) if mask >> bit & 1))
    each = combos.select("bits", "count", F.explode(rules).alias("r")).select("bits", "count", "r.*")
    counted = lambda found: F.coalesce(F.sum(F.when(found, F.col("count"))), F.lit(0))
    return each.groupBy("rule").agg(counted(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failed"), counted(F.col("bits") == F.col("bit")).alias("only_this"))
