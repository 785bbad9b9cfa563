"""Near-duplicate documents by exact Jaccard similarity of word shingles: a grouped prefix join.

Two documents link when their sets of ``words``-word shingles have a Jaccard
similarity of ``percent`` or more.  A document linked with another has at most
``slack`` shingles that the other lacks (25 % of them at 75), which is used twice:

1. *Which documents can link at all?*  Among the shingles named in the lowest third
   of the 64-bit range, a document with more than ``slack`` that no other document
   has is out.  This settles most documents with a third of their shingles.
2. *Which ones with each other?*  Shingles are put in one order, frequent ones
   last.  Documents that link share one of their first ``slack + 1``, the prefix.
   Documents with the same prefix and size are collapsed into one group, and groups meet at
   the shingles of their prefixes.  What stands before the first shingle that two groups
   share is in one of them only, so its place and the sizes rule most pairs of groups out.

At each shingle all groups are held against the one that has it earliest, which has the fewest
shingles of its own, and each member against the first of its group.  Only groups that meet and stay
in different components are expanded and their members compared with each other, so a
thousand copies of a text take a thousand comparisons.
Every comparison counts the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.sharing import shared_keys, text_batches
from adloom.llm.words import mix, split_words, window_names
from adloom.operators.components import connected_components
from adloom.session import drop_materialized, materialize

#: Share of all shingle names that the first filter looks at.
LOW_SHARE = 0.36
#: Shingles whose frequency is used to order prefixes; this bounds what is broadcast, and no result depends on it.
FREQUENT = 100_000


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle names of each text, A-Z read as a-z.

    A text with fewer than ``size`` words has its whole word sequence as one
    shingle, one without words has none.
    """
    words = split_words(texts, lower=True)
    names, _ = window_names(words, size)
    starts = words.ends - words.counts
    short = {k: mix(window_names(words, k)[0] + np.uint64(k)) for k in range(1, size) if (words.counts == k).any()}
    return [
        np.unique(names[s : e - size + 1]) if n >= size else short[n][s : s + 1] if n else names[:0]
        for s, e, n in zip(starts.tolist(), words.ends.tolist(), words.counts.tolist())
    ]


def _slack(n, percent: int):
    """How many shingles of a set of ``n`` a linked document can lack."""
    return n - -(-n * percent // 100)


def _summary(docs: DataFrame, size: int) -> DataFrame:
    low = np.uint64(int(LOW_SHARE * 2**64))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = shingle_sets(batch["text"].to_pylist(), size)
            twice = [(mix(s).sum(), mix(s ^ low).sum()) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(np.searchsorted(s, low)) for s in sets], pa.int64()),
                    pa.array([f"{int(a):x}-{int(b):x}" for a, b in twice]),
                ],
                names=["doc_id", "n_shingles", "n_low", "content"],
            )

    return docs.mapInArrow(summed, "doc_id long, n_shingles long, n_low long, content string")


def _candidates(docs: DataFrame, summary: DataFrame, size: int, percent: int) -> DataFrame:
    """The sets of all documents that may link with one of other content, each content once: ``doc_id, n, shingles``."""
    low = np.uint64(int(LOW_SHARE * 2**64))

    def low_keys(batch: pa.RecordBatch):
        sets = [s[: np.searchsorted(s, low)] for s in shingle_sets(batch["text"].to_pylist(), size)]
        ids = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
        return np.repeat(ids, [len(s) for s in sets]), np.concatenate(sets) if sets else np.zeros(0, np.uint64)

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = shingle_sets(batch["text"].to_pylist(), size)
            offsets = pa.array(np.concatenate(([0], np.cumsum([len(s) for s in sets]))), pa.int32())
            flat = pa.array(np.concatenate(sets).view(np.int64) if sets else [], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(offsets, flat)], names=["doc_id", "shingles"])

    shared = shared_keys(docs, low_keys).select("doc_id", (F.length("keys") / 8).cast("long").alias("n_shared"))
    first = summary.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("n_low").alias("n_low"))
    left = first.join(shared, "doc_id", "left").where(F.col("n_low") - F.coalesce("n_shared", F.lit(0)) <= _slack_column("n", percent))
    chosen = materialize(left.select("doc_id"), "candidates")
    return docs.join(chosen, "doc_id").mapInArrow(sets_of, "doc_id long, shingles array<long>")


def _slack_column(n: str, percent: int):
    return F.col(n) - F.ceil(F.col(n) * percent / 100)


def _postings(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id, n, prefix, print``: the size and prefix of each document; equal prefixes have equal prints."""
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where("count > 8")
    top = counts.orderBy(F.desc("count"), "shingle").limit(FREQUENT).toPandas().sort_values("shingle")
    known = sets.sparkSession.sparkContext.broadcast((top["shingle"].to_numpy(np.int64), top["count"].to_numpy(np.int64)))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, times = known.value
        for batch in batches:
            rows, prints = [], []
            for shingles in batch["shingles"]:
                own = shingles.values.to_numpy()
                weight = np.zeros(len(own), np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
                    weight = np.where(frequent[at] == own, times[at], 0)
                rows.append(own[np.lexsort((own, weight))][: _slack(len(own), percent) + 1])
                prints.append(rows[-1].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in batch["shingles"]], pa.int64()), pa.array(rows, pa.list_(pa.int64())), pa.array(prints, pa.binary())],
                names=["doc_id", "n", "prefix", "print"],
            )

    return sets.mapInArrow(prefixes, "doc_id long, n long, prefix array<long>, print binary")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that link, by their whole sets."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    both = pairs.join(one, "a").join(other, "b").select("a", "b", (F.size("x") + F.size("y")).alias("total"), common.alias("common"))
    return both.where(F.col("common") * 100 >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Components of documents linked by shingle similarity: ``doc_id, n_shingles, component_id``.

    Takes ``doc_id`` (unique) and ``text``.  ``component_id`` is the smallest doc_id
    that a chain of links reaches, a document itself included.  Documents with equal
    sets are linked.  A text that is null, empty or blank has no shingles and is linked
    with nothing; one of fewer than ``words`` words has its word sequence as its only
    shingle.  Rows without a ``doc_id`` are left out; other columns are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    summary = materialize(_summary(docs, words), "shingle_counts")
    sets = materialize(_candidates(docs, summary, words, percent), "shingle_sets")
    prefixes = materialize(_postings(sets, percent), "prefixes")
    # Documents of equal prefix and size are one group from here on, named by its first document.
    alike = F.struct("print", "n")
    groups = materialize(prefixes.groupBy(alike.alias("alike")).agg(F.min("doc_id").alias("lead"), F.first("n").alias("n"), F.first("prefix").alias("prefix")), "prefix_groups")
    members = prefixes.select("doc_id", alike.alias("own")).join(groups.select("lead", "alike"), F.struct("own") == F.struct("alike")).select("lead", "doc_id")

    # Sizes of linked documents differ by a factor of 100 / percent at most, so they lie in one range or in neighbouring ones.
    band = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent + 1e-9)).cast("int")
    meeting = groups.select("lead", "n", band.alias("band"), F.posexplode("prefix").alias("place", "shingle"))
    meeting = meeting.select("lead", "n", "place", F.explode(F.array(F.struct("shingle", "band"), F.struct("shingle", (F.col("band") + 1).alias("band")))).alias("at"))
    first = meeting.groupBy("at").agg(F.min(F.struct("place", "lead", "n")).alias("first"), F.count("*").alias("met")).where("met > 1")
    postings = materialize(meeting.join(first.select(F.struct("at").alias("k"), "first"), F.struct("at") == F.col("k")).drop("k"), "postings")
    # Neither set can share more than what stands from the meeting on, and what stands before it is not shared.
    fits = " and ".join(
        (
            f"{100 + percent} * least(n - place, m - other_place) >= {percent} * (n + m)",
            f"{100 + percent} * (place + other_place) <= {100 - percent} * (n + m)",
        )
    )
    inside = members.where("doc_id > lead").select(F.col("lead").alias("a"), F.col("doc_id").alias("b"))
    against = [F.col("first")[c].alias(name) for c, name in (("lead", "other"), ("n", "m"), ("place", "other_place"))]
    outside = postings.select("lead", "n", "place", *against).where("lead <> other").where(fits).select(F.least("lead", "other").alias("a"), F.greatest("lead", "other").alias("b"))
    links = materialize(_verified(inside.union(outside).distinct(), sets, percent), "links")
    parts = materialize(connected_components(links), "components")

    # Groups that meet and are not yet wholly connected are expanded, and their members compared pair by pair.
    placed = materialize(members.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("lead", "doc_id", F.coalesce("component", "doc_id").alias("part")), "members")
    spans = placed.groupBy("lead").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    spanned = postings.drop("first").join(spans, "lead")
    mixed = spanned.groupBy("at").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").select(F.struct("at").alias("k"))
    open_ends = materialize(spanned.join(mixed, F.struct("at") == F.col("k"), "left_semi"), "open")
    # If both stood late in their sets, too much before the meeting would differ: one of each pair stands early.
    early = open_ends.where(f"{100 + percent} * place <= {100 - percent} * n")
    right = open_ends.select("at", F.col("lead").alias("other"), F.col("n").alias("m"), F.col("place").alias("other_place"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    pairs = early.join(right, "at").where("lead <> other and least(low, other_low) < greatest(high, other_high)").where(fits)
    pairs = pairs.select(F.least("lead", "other").alias("lead"), F.greatest("lead", "other").alias("other")).distinct().union(spans.where("low < high").select("lead", F.col("lead").alias("other")))
    others = placed.select(F.col("lead").alias("other"), F.col("doc_id").alias("b"), F.col("part").alias("other_part"))
    rest = pairs.join(placed.withColumnRenamed("doc_id", "a"), "lead").join(others, "other").where("part <> other_part and (lead <> other or a < b)").select("a", "b")
    more = materialize(_verified(rest, sets, percent), "links")
    if not more.isEmpty():
        parts = materialize(connected_components(links.union(more)), "components")

    # Back from one document of each content to all.
    content = summary.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    known = content.join(parts, "node", "left").where("copies > 1 or component is not null")
    by_content = materialize(known.select("content", F.coalesce("component", "node").alias("component_id")), "contents")
    for done in (sets, prefixes, groups, postings, links, placed, open_ends, more, parts):
        drop_materialized(done)
    return summary.join(by_content, "content", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
