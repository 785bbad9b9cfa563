"""Encoding texts as SentencePiece ids and back, without loss.

An Aho-Corasick automaton over all pieces reads a text once.  Wherever pieces end, its
output links list them, and each may improve the best segmentation up to that place, so
one pass is both the search for pieces and the Viterbi algorithm.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.sharing import text_batches

_SPACE = "▁"  #: stands for a space in pieces
_NEVER = "￿"  #: no character, so no piece holds it
#: Spaces and what follows them: no piece reaches from one such stretch into the next.
_STRETCH = re.compile(r" *[^ ]+| +")
#: Stretches whose ids a worker remembers.
REMEMBERED = 600_000


class Pieces:
    """The pieces of a model with their scores.

    Scores of a unigram model are log-probabilities and used as they are.  A model
    of merges has only ranks; by Zipf's law a piece of rank r is about 1/r as likely as
    the first, so its score is -log(r), less a constant for each piece used.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ranked = all(model.get_score(i) == round(model.get_score(i)) for i in normal)
        score = (lambda i: -math.log(2 - model.get_score(i)) - 3) if ranked else model.get_score
        self.automaton = ahocorasick.Automaton()
        for i in normal:
            piece = model.id_to_piece(i)
            self.automaton.add_word(piece, (len(piece), score(i), i))
        self.automaton.make_automaton()
        self.whole = any(re.search(f"[^{_SPACE}]{_SPACE}", model.id_to_piece(i)) for i in normal)
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.spelling = [model.id_to_piece(i).replace(_SPACE, " ").encode() for i in ids]
        for byte, i in self.byte_ids.items():
            self.spelling[i] = bytes([byte])
        self.byte_score = min(score(i) for i in normal) - 10
        self.known: dict[str, tuple[int, ...]] = {}

    def _best(self, text: str) -> tuple[int, ...]:
        """The ids of the best segmentation; a character without a piece is spelt in bytes."""
        plain = text.replace(_SPACE, _NEVER).replace(" ", _SPACE)
        best, back, done = [0.0] * (len(text) + 1), [(0, -1)] * (len(text) + 1), 0

        def spell(upto: int, done: int) -> int:
            while done < upto:
                best[done + 1], back[done + 1] = best[done] + self.byte_score * len(text[done].encode()), (1, -1)
                done += 1
            return done

        for last, (length, score, piece) in self.automaton.iter(plain):
            if done <= last:
                done = spell(last + 1, done)
            total = best[done - length] + score
            if total > best[done]:
                best[done], back[done] = total, (length, piece)
        at, ids = spell(len(text), done), []
        while at:
            length, piece = back[at]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[at - 1].encode())]
            at -= length
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        if self.whole:
            return list(self._best(text))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        out = []
        for stretch in _STRETCH.findall(text):
            ids = self.known.get(stretch)
            if ids is None:
                ids = self._best(stretch)
                if len(stretch) < 64:
                    self.known[stretch] = ids
            out.append(ids)
        return list(chain.from_iterable(out))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")


@cache
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def _path(model: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{model}.model")


def encode_pieces(docs: DataFrame, model: str = "piece_bpe_32k", folder: str | None = None) -> DataFrame:
    """``doc_id, ids`` for every whole text.

    Nothing is normalised, so ``decode_pieces`` gives the very text back.  A null text
    has null ids, an empty one none.  Rows with equal or null doc_ids each give a row; other
    columns are ignored.  ``folder`` holds the model and is TOKENIZER_DIR by default.
    """
    path = _path(model, folder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(path)
        for batch in text_batches(batches):
            ids = [pieces.encode(text or "") for text in batch["text"].to_pylist()]
            ends = np.concatenate(([0], np.cumsum([len(own) for own in ids]))).astype(np.int32)
            flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
            lists = pa.ListArray.from_arrays(ends, flat, mask=batch["text"].is_null())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str = "piece_bpe_32k", folder: str | None = None) -> DataFrame:
    """``doc_id, ids, text`` from the ``doc_id, ids`` of ``encode_pieces``; null ids give a null text."""
    path = _path(model, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(path)
        for batch in text_batches(batches):
            ends = batch["ids"].offsets.to_numpy()
            flat, ends = batch["ids"].values[ends[0] : ends[-1]].to_numpy().tolist(), (ends - ends[0]).tolist()
            texts = [pieces.decode(flat[s:e]) if some else None for s, e, some in zip(ends, ends[1:], batch["ids"].is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
