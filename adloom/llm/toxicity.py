"""Toxicity of documents, learned from document labels and traced to sentences.

This is multiple-instance learning: a label says that a document is toxic, not where.
Each sentence gets a probability from its words, and noisy-or combines them: a document
is clean only if every sentence is.  Fitting the document labels through that
combination teaches the sentence scores, which then locate the offending sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.sharing import text_batches
from adloom.session import materialize

#: Labelled documents that the model is fitted on.
EXAMPLES = 20_000
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[^.!?\n]+")


def _chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


@dataclass
class ToxicityModel:
    """Word weights for sentences, and the chance that a document is labelled toxic without any such sentence."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    rest: float = 0.0

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """``(start, end, chance)`` of each sentence that holds a weighed word."""
        if self.weights.keys().isdisjoint(_WORD.findall(text.lower())):
            return []
        found = []
        for m in _SENTENCE.finditer(text):
            words = self.weights.keys() & set(_WORD.findall(m[0].lower()))
            if words:
                found.append((m.start(), m.end(), float(_chance(np.float64(self.bias + sum(self.weights[w] for w in sorted(words)))))))
        return found

    def score(self, sentences: list[tuple[int, int, float]]) -> float:
        clean = 1 - self.rest
        for _, _, chance in sentences:
            clean *= 1 - chance
        return 1 - clean


def fit_noisy_or(texts: np.ndarray, sentences: np.ndarray, words: np.ndarray, labels: np.ndarray, n_words: int, steps: int = 400) -> tuple[np.ndarray, float, float]:
    """Word weights, bias and rest chance from labels of texts.

    ``sentences[i]`` and ``words[i]`` place word i in a sentence, ``texts`` gives the text of
    each sentence.  Adam on the mean log-loss with a small quadratic penalty.
    """
    x = np.concatenate((np.zeros(n_words), [-1.0, -3.0]))
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        scores = x[-2] + np.bincount(sentences, x[words], len(texts))
        chance, rest = _chance(scores), _chance(x[-1])
        log_clean = np.log1p(-rest) - np.bincount(texts, np.logaddexp(0, scores), len(labels))
        toxic = np.maximum(-np.expm1(log_clean), 1e-9)
        # d loss / d log(chance to be clean), for each text
        pull = np.where(labels == 1, np.exp(log_clean) / toxic, -1.0) / len(labels)
        own = -pull[texts] * chance
        slope = np.concatenate((np.bincount(words, own[sentences], n_words), [own.sum(), -pull.sum() * rest])) + 1e-4 * x
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return x[:-2], float(x[-2]), float(_chance(x[-1]))


def fit_toxicity_model(labelled: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1) of about ``examples`` rows, which a hash
    of ``doc_id`` draws; rows with nulls are left out.

    Words that toxic texts hold more often than chance over the whole vocabulary explains are
    weighed.  Without such words the model gives every text the share of toxic ones.
    """
    labelled = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    part = min(1.0, examples / max(1, labelled.count()))
    sample = materialize(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < part * 1_000_003), "toxicity_examples")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            own = [sorted(set(_WORD.findall(text.lower()))) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(own, pa.list_(pa.string()))], names=["toxic", "words"])

    totals = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not 0 < totals.toxic < totals.n:
        return ToxicityModel(rest=totals.toxic / max(1, totals.n))
    held = sample.mapInArrow(words, "toxic int, words array<string>").select("toxic", F.explode("words").alias("word"))
    counts = materialize(held.groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("t")), "toxicity_words")
    share, observed = totals.toxic / totals.n, F.col("t") / F.col("n")
    clean = F.when(F.col("t") < F.col("n"), (F.col("n") - F.col("t")) * F.log((1 - observed) / (1 - share))).otherwise(0.0)
    gain = 2 * (F.when(F.col("t") > 0, F.col("t") * F.log(observed / share)).otherwise(0.0) + clean)
    chosen = counts.where(observed > share).withColumn("gain", gain).where(F.col("gain") > 2 * np.log(max(2, counts.count())))
    vocabulary = [r.word for r in chosen.orderBy(F.desc("gain"), "word").collect()]
    place = {word: k for k, word in enumerate(vocabulary)}

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ToxicityModel(dict.fromkeys(place, 0.0))
        for batch in text_batches(batches):
            rows = [[sorted(place[w] for w in set(_WORD.findall(text[s:e].lower())) & place.keys()) for s, e, _ in finder.sentences(text)] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(rows, pa.list_(pa.list_(pa.int32())))], names=["toxic", "sentences"])

    rows = sample.mapInArrow(located, "toxic int, sentences array<array<int>>").collect()
    texts = np.array([i for i, r in enumerate(rows) for _ in r.sentences], np.int64)
    flat = [s for r in rows for s in r.sentences]
    sentences = np.repeat(np.arange(len(flat)), [len(s) for s in flat])
    weights, bias, rest = fit_noisy_or(texts, sentences, np.array([w for s in flat for w in s], np.int64), np.array([r.toxic for r in rows]), len(vocabulary))
    return ToxicityModel(dict(zip(vocabulary, weights.tolist())), bias, rest)


def score_toxicity(docs: DataFrame, model: ToxicityModel, report: float = 0.5) -> DataFrame:
    """``doc_id, score, sentences`` for every whole text.

    ``sentences`` lists ``start, end, score`` of sentences with a chance of ``report`` or more.
    A null or empty text has no sentences and gets the model's rest chance.  Rows with equal
    or null doc_ids each give a row; other columns are ignored.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            found = [model.sentences(text or "") for text in batch["text"].to_pylist()]
            worst = [[{"start": s, "end": e, "score": p} for s, e, p in own if p >= report] for own in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([model.score(own) for own in found], pa.float64()), pa.array(worst, spans)], names=["doc_id", "score", "sentences"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double, sentences array<struct<start: long, end: long, score: double>>")
