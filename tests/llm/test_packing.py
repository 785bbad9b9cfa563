import os
import random

import numpy as np
from tokenizers import Tokenizer

from adloom.llm.packing import first_fit_decreasing, pack_documents


def test_first_fit_decreasing_matches_plain_search():
    rng = random.Random(2)
    for n in (0, 1, 2, 7, 300):
        sizes = [rng.randrange(1, 101) for _ in range(n)]
        used, want = [], [None] * n
        for i in sorted(range(n), key=lambda i: -sizes[i]):
            b = next((b for b, u in enumerate(used) if u + sizes[i] <= 100), len(used))
            used += [0] * (b == len(used))
            want[i] = (b, used[b])
            used[b] += sizes[i]
        assert list(zip(*first_fit_decreasing(sizes, 100))) == want


def test_pieces_rebuild_every_document_and_fill_sequences(spark):
    rng = random.Random(4)
    texts = [None, "", "a", "it's <|endoftext|> here", "é ñ  \n\n x", "word " * 5000]
    texts += ["".join(rng.choice("ab c.é1\n") for _ in range(rng.randrange(900))) for _ in range(200)]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, group int").repartition(3)
    pieces = pack_documents(rows, length=64).collect()
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    for i, text in enumerate(texts):
        own = sorted(documents[i])
        ids = [x for _, piece, _ in own for x in piece]
        assert ids == full.encode(text or "", add_special_tokens=False).ids + [0]
        assert [start for start, _, _ in own] == list(range(0, len(ids), 64)) and {n for _, _, n in own} == {len(ids)}
    for own in sequences.values():
        ends = [0] + [offset + n for offset, n in sorted(own)]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 64
    assert sum(n for own in sequences.values() for _, n in own) > 0.97 * 64 * len(sequences)
    assert pack_documents(rows.limit(0)).count() == 0


def test_texts_are_shuffled_instead_of_their_longer_ids(spark):
    rows = spark.createDataFrame([(7, "same words"), (7, "same words"), (None, "no id"), (None, None), (8, "")], "doc_id long, text string")
    packed = pack_documents(rows, length=64)
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "MapInArrow" not in plan.replace("FlatMapGroupsInArrow", "")
    # Rows with equal or no doc_ids stay documents of their own, and those without text are the end id alone.
    assert sorted((p.doc_id or 0, p.start, p.doc_tokens) for p in packed.collect()) == [(0, 0, 1), (0, 0, 3), (7, 0, 3), (7, 0, 3), (8, 0, 1)]
