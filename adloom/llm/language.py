"""Language identification by logistic regression on character n-grams.

Texts become TF-IDF weights of hashed letter n-grams.  A sparse multinomial
logistic regression learns from them with follow-the-regularised-leader and
elastic-net penalties, and a temperature fitted on examples kept apart makes its
probabilities honest.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.sharing import text_batches

#: Hashed features, and the longest n-gram.
FEATURES, LONGEST = 8192, 3
#: Labelled texts that the classifier is fitted on, spread evenly over the languages; document frequencies cover all texts.
EXAMPLES = 4000
#: Texts whose features are held at once.
TOGETHER = 512
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for code in range(sys.maxunicode + 1):
        if (c := chr(code)).isalpha():
            table[code] = ord(low) if len(low := c.lower()) == 1 else code
    return table


def ngram_counts(texts: list[str | None]) -> np.ndarray:
    """One row for each text with the counts of its hashed n-grams; those without a letter don't count."""
    counts = np.zeros((len(texts), FEATURES), np.float32)
    for at in range(0, len(texts), 64):  # a small table of counts stays in the processor's cache
        part = [text or "" for text in texts[at : at + 64]]
        gap = " " * (LONGEST - 1)  # on both sides, so no n-gram holds letters of two texts
        codes = _letters()[np.frombuffer("".join(gap + text + gap for text in part).encode("utf-32-le", "replace"), np.uint32)].astype(np.uint64)
        row = np.repeat(np.arange(len(part)), [len(text) + 2 * len(gap) for text in part]) * FEATURES
        name, letter = np.zeros(len(codes), np.uint64), np.zeros(len(codes), bool)
        total = np.zeros(len(part) * FEATURES, np.int64)
        for n in range(1, LONGEST + 1):
            own = codes[n - 1 :]
            name = name[: len(own)] * np.uint64(0x100000001B3) + own + np.uint64(n)
            letter = letter[: len(own)] | (own != 32)
            place = ((name * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(51)).astype(np.int64)
            total += np.bincount((row[: len(own)] + place)[letter], minlength=len(total))
        counts[at : at + len(part)] = total.reshape(len(part), FEATURES)
    return counts


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """A fitted classifier; small whatever it was fitted on."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _softmax((features @ self.weights + self.bias) / self.temperature)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts)
    weights *= idf
    weights /= np.maximum(np.sqrt(np.einsum("ij,ij->i", weights, weights)), 1e-9)[:, None]
    return weights


def _sparse_tf_idf(places: bytes, counts: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one text and their weights, as ``tf_idf`` gives them, without the zeros."""
    at = np.frombuffer(places, np.uint16).astype(np.int64)
    weights = np.log1p(np.frombuffer(counts, np.uint16).astype(np.float32)) * idf[at]
    return at, weights / max(float(np.sqrt(weights @ weights)), 1e-9)


def fit_by_leader(examples: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int, width: int = FEATURES, rate=1.0, l1=0.002, l2=0.01, passes=4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases by follow-the-regularised-leader, one sparse example at a time."""
    pull, seen = np.zeros((width + 1, n_classes)), np.zeros((width + 1, n_classes))  # the last row is the bias

    def weights(at):
        own = np.where(np.abs(pull[at]) > l1, pull[at] - np.sign(pull[at]) * l1, 0)
        return -own / ((1 + np.sqrt(seen[at])) / rate + l2)

    rng = np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(examples)):
            at, x = np.append(examples[i][0], width), np.append(examples[i][1], 1.0)
            now = weights(at)
            error = _softmax(x @ now)
            error[classes[i]] -= 1
            slope = np.outer(x, error)
            grown = seen[at] + slope**2
            pull[at] += slope - (np.sqrt(grown) - np.sqrt(seen[at])) / rate * now
            seen[at] = grown
    final = weights(np.arange(width + 1))
    return final[:-1].astype(np.float32), final[-1].astype(np.float32)


def _temperature(model: LanguageModel, examples: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray) -> float:
    """The temperature that makes the right languages of examples kept apart likeliest."""
    scores = np.array([x @ model.weights[at] + model.bias for at, x in examples])
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(classes)), classes] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 5, 60), key=loss)) if len(classes) else 1.0


def fit_language_model(labelled: DataFrame, examples: int = EXAMPLES) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    Document frequencies come from all rows, the weights from about ``examples`` of
    them, which a hash of ``doc_id`` and ``text`` draws; copies of a row count once there.  Without any row the model knows no language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(FEATURES, np.float32), np.zeros((FEATURES, 0), np.float32), np.zeros(0, np.float32))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in text_batches(batches):
            total += np.count_nonzero(ngram_counts(batch["text"].to_pylist()), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), pa.array(total)], names=["feature", "texts"])

    found = labelled.select("text").mapInArrow(frequencies, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas()
    texts = np.zeros(FEATURES)
    texts[found["feature"]] = found["texts"]
    idf = np.log((1 + sum(sizes.values())) / (1 + texts)).astype(np.float32) + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows = np.minimum(ngram_counts(batch["text"].to_pylist()), 65535).astype(np.uint16)
            places = [np.flatnonzero(row).astype(np.uint16) for row in rows]
            columns = ([at.tobytes() for at in places], [row[at].tobytes() for row, at in zip(rows, places)])
            yield pa.RecordBatch.from_arrays([batch["lang"], *(pa.array(c, pa.binary()) for c in columns)], names=["lang", "places", "counts"])

    share = max(1, examples // len(languages))
    part = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, share / sizes[lang]))))[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    drawn = labelled.where(draw < part).dropDuplicates()
    sample = drawn.mapInArrow(counted, "lang string, places binary, counts binary").toPandas().sort_values(["places", "counts", "lang"])
    rows = [_sparse_tf_idf(at, counts, idf) for at, counts in zip(sample["places"], sample["counts"])]
    classes = sample["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy()
    apart = np.arange(len(rows)) % 5 == 4
    weights, bias = fit_by_leader([row for row, other in zip(rows, apart) if not other], classes[~apart], len(languages))
    model = LanguageModel(languages, idf, weights, bias)
    model.temperature = _temperature(model, [row for row, other in zip(rows, apart) if other], classes[apart])
    return model


def predict(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The language and the score of each text."""
    languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    for at in range(0, len(texts) if model.languages else 0, TOGETHER):
        counts = ngram_counts(texts[at : at + TOGETHER])
        known = np.flatnonzero(counts.any(axis=1))
        chances = model.probabilities(tf_idf(counts[known], model.idf))
        languages[at + known] = np.array(model.languages, object)[chances.argmax(1)]
        scores[at + known] = chances.max(1)
    return languages, scores


def with_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages with a score of ``least`` or more, unchanged.

    Texts that are null or have no letter go.  Every column stays as it is.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            languages, scores = predict(batch["text"].to_pylist(), held.value)
            yield batch.filter(pa.array((languages != UNKNOWN) & (scores >= least)))

    return docs.mapInArrow(known, docs.schema)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text; the score is the probability of the language.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if
    the model knows no language.  Rows with equal or null doc_ids each give a row; other
    columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            languages, scores = predict(batch["text"].to_pylist(), held.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
