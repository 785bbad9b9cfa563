"""Packing tokenized documents into training sequences of fixed length.

Every document is cut into full sequences and one remainder.  Remainders are packed
first-fit decreasing: longest first, each into the first sequence that has room, which
a tournament tree over the free room finds in a logarithm of steps.  Packing runs
independently in groups of documents that a hash puts together, so it spreads over the
cluster, and a group is small enough for one task.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adloom.llm.sharing import text_batches

#: Documents in a group, on average.
GROUP_DOCUMENTS = 2048
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoders(folder: str, name: str) -> tuple[Tokenizer, tiktoken.Encoding]:
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return Tokenizer.from_file(os.path.join(folder, f"{name}.json")), tiktoken.Encoding(name, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, folder: str, name: str) -> list[int]:
    """The ids that the tokenizer ``name`` gives a text.

    Two encoders share the vocabulary.  The faster one takes ordinary texts; texts
    that may hold a special token go to the other.
    """
    full, fast = _encoders(folder, name)
    if "<|" in text:
        return full.encode(text, add_special_tokens=False).ids
    return fast.encode_ordinary(text)


def first_fit_decreasing(sizes: list[int], room: int) -> tuple[list[int], list[int]]:
    """For each size the bin it goes to and its offset there; no bin gets more than ``room``."""
    width = 1 << max(0, len(sizes) - 1).bit_length()
    free = [room] * (2 * width)  # a node holds the most free room of any bin below it
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, node = sizes[item], 1
        while node < width:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - width, room - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_documents(docs: DataFrame, length: int = 1024, folder: str | None = None, name: str = "byte_bpe_50k", end_id: int = 0) -> DataFrame:
    """Tokenize whole texts and pack them into sequences of at most ``length`` tokens.

    One row for each piece: ``doc_id, start, ids, doc_tokens, sequence_id, offset``.
    ``ids`` are little-endian 32-bit integers; ``start`` counts the document's ids before
    the piece, ``doc_tokens`` all its ids, among them the ``end_id`` that closes each
    document.  Pieces lie in a sequence without gaps.

    A null or empty text is the end id alone.  Rows with equal or null doc_ids are
    packed as documents of their own; an empty table gives no pieces; other columns are
    ignored.  ``folder`` holds the tokenizer's files and is TOKENIZER_DIR by default.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    groups = -(-docs.count() // GROUP_DOCUMENTS) or 1

    def pack(table: pa.Table) -> pa.Table:
        group = table["group"][0].as_py()
        documents = (text or "" for batch in text_batches(table.to_batches()) for text in batch["text"].to_pylist())
        texts = [np.array([*token_ids(text, folder, name), end_id], "<u4").tobytes() for text in documents]
        pieces = [(row, start, ids[4 * start : 4 * (start + length)]) for row, ids in enumerate(texts) for start in range(0, len(ids) // 4, length)]
        bins, offsets = first_fit_decreasing([len(ids) // 4 for _, _, ids in pieces], length)
        rows = pa.array([row for row, _, _ in pieces], pa.int64())
        return pa.table(
            {
                "doc_id": table["doc_id"].take(rows),
                "start": pa.array([start for _, start, _ in pieces], pa.int64()),
                "ids": pa.array([ids for _, _, ids in pieces], pa.binary()),
                "doc_tokens": pa.array([len(texts[row]) // 4 for row, _, _ in pieces], pa.int64()),
                "sequence_id": pa.array([(group << 32) + b for b in bins], pa.int64()),
                "offset": pa.array(offsets, pa.int64()),
            }
        )

    # Texts take less room than their ids, so they are tokenized where they are packed, after the shuffle.
    group = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups)).alias("group")
    rows = docs.select(group, F.col("doc_id").cast("long"), "text")
    return rows.groupBy("group").applyInArrow(pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
