"""Sampled encoding: exact round trips, reproducible draws, and chances as enumerated."""

import os
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, clashing, documents
from volspark.llm import piece_encoding
from volspark.llm.jobs import piece_model
from volspark.llm.piece_encoding import decode, encode, sampled_pieces

TEXTS = [*ODD_TEXTS, "The cat  sat on\tthe mat.\n", "trailing   ", "▁ the mark itself ▁▁", "漢字 and 🦜🦜 é\u0000",
         "x" * 3000, " " * 100 + "far", "한국어 텍스트"]

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")


def test_round_trip_is_exact_and_repeatable(spark):
    model = piece_model()
    docs = clashing(documents(spark, TEXTS), "pieces")
    encoded = encode(docs, model)
    assert encoded.columns == [c for c in docs.columns if c != "pieces"] + ["pieces", "lossless"]
    found = encoded.withColumn("again", decode("pieces", model)).collect()
    assert all(r.lossless for r in found)
    assert [r.again for r in found] == [r.text for r in found]
    assert {r.text for r in found} == set(TEXTS)
    apart = encode(docs.repartition(5), model).collect()
    assert {r.doc_id: r.pieces for r in apart} == {r.doc_id: r.pieces for r in found}
    other = encode(docs, model, seed=1).collect()
    assert {r.doc_id: r.pieces for r in other} != {r.doc_id: r.pieces for r in found}
    assert encode(documents(spark, []), model).count() == 0


def test_slices_do_not_change_pieces(monkeypatch):
    model, texts = piece_model(), [t for t in TEXTS for _ in range(3)]
    whole = sampled_pieces(model, texts, list(range(len(texts))))
    monkeypatch.setattr(piece_encoding, "SLICE_WORDS", 7)
    for a, b in zip(whole, sampled_pieces(model, texts, list(range(len(texts))))):
        assert (a is None and b is None) or np.array_equal(a, b)


def test_segmentations_are_drawn_by_their_weight():
    model, word = piece_model(), "tion"
    pieces = piece_encoding._pieces(model)
    weights = {text.decode(): 1 / (2.7 - score) for text, score in _scores(model).items()}

    def paths(rest):
        if not rest:
            yield (), 1.0
        for end in range(1, len(rest) + 1):
            if rest[:end] in weights:
                for tail, weight in paths(rest[end:]):
                    yield (rest[:end], *tail), weight * weights[rest[:end]]

    chances = dict(paths(" " + word))
    total, n = sum(chances.values()), 20_000
    drawn = Counter(tuple(pieces.decoded[i].decode() for i in ids)
                    for ids in sampled_pieces(model, [word] * n, list(range(n))))
    assert set(drawn) <= set(chances)
    for path, weight in chances.items():
        expected = n * weight / total
        assert abs(drawn[path] - expected) < 5 * expected**0.5 + 5


def _scores(model):
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_proto=model)
    return {vocabulary.id_to_piece(i).replace("▁", " ").encode(): vocabulary.get_score(i)
            for i in range(259, vocabulary.get_piece_size())}
