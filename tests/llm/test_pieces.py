import os
import random

from adloom.llm.pieces import Pieces, decode_pieces, encode_pieces


def every_segmentation(pieces, text):
    """The best score over all ways to cut a short text, tried one by one."""
    plain = text.replace("▁", "￿").replace(" ", "▁")
    if not text:
        return 0.0
    options = [pieces.byte_score * len(text[0].encode()) + every_segmentation(pieces, text[1:])]
    for n in range(1, len(text) + 1):
        if plain[:n] in pieces.automaton:
            options.append(pieces.automaton.get(plain[:n])[1] + every_segmentation(pieces, text[n:]))
    return max(options)


def test_segmentation_is_the_best_of_all():
    pieces = Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scores = {i: s for _, s, i in pieces.automaton.values()}
    rng = random.Random(1)
    for text in ["the then", " a  b", "▁x", "naïve 语"] + ["".join(rng.choice("the in\n") for _ in range(11)) for _ in range(40)]:
        got = sum(scores.get(i, pieces.byte_score) for i in pieces.encode(text))
        assert abs(got - every_segmentation(pieces, text)) < 1e-9
        assert pieces.decode(pieces.encode(text)) == text


def test_round_trip_is_exact(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "  two  spaces  ", "a▁b ▁", "\x00\t\r\n", "ﬁ ½ é é", "😀" * 50, "long" * 20000, "word " * 9000]
    texts += ["".join(chr(rng.choice((rng.randrange(32, 127), rng.randrange(160, 0x3000), 32))) for _ in range(80)) for _ in range(100)]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    assert {r.doc_id: r.text for r in decode_pieces(encode_pieces(rows)).collect()} == dict(enumerate(texts))
    assert decode_pieces(encode_pieces(rows.limit(0))).count() == 0
