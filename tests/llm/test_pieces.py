"""Piece ids against the SentencePiece library, and exact round trips."""

import os
import random

import pytest
import sentencepiece

from tallyflow.llm import pieces
from tallyflow.llm.pieces import MODEL, Encoder, decode, load_pieces, piece_ids


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, MODEL)


def texts():
    rng = random.Random(5)
    bits = ["the", "The", "tion", "aaa", "ing", "é", "漢字", "🙂", " ", "  ", "     ", "\n", "\n\n", "\t", "\0", "\x01", "ß", "Ω", "123", "4", ".", ",", "http://", "_", "<s>",
            "</s>", "<0x41>", "international", "understanding", "ñ", " ", "́", "!!", "==", "x" * 30, " " * 40, "ab" * 9, "zzzz", "ﬁ"]
    return ["".join(rng.choice(bits) for _ in range(rng.randint(0, 30))) for _ in range(3000)]


def test_ids_equal_the_library(model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    encoder, some = Encoder(load_pieces(model_file)), texts()
    for at in range(0, len(some), 500):
        part = some[at:at + 500]
        ids, sizes = encoder.encode(part)
        ids, ends = ids.tolist(), sizes.cumsum().tolist()
        for text, a, b in zip(part, [0, *ends], ends):
            assert ids[a:b] == library.encode(text), text


def test_remembered_words_stay_within_their_bytes(model_file, monkeypatch):
    monkeypatch.setattr(pieces, "_WORD_BYTES", 50_000)
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=model_file), Encoder(load_pieces(model_file))
    for i in range(40):
        text = " ".join(f"{'long' * 50}{i}x{j}" for j in range(20))
        assert encoder.encode([text])[0].tolist() == library.encode(text)
        assert sum(map(len, encoder.numbers)) < 60_000


def test_round_trip(spark, model_file):
    rows = [(i, t) for i, t in enumerate(texts()[:400])] + [(1, None), (None, "a b"), (2, ""), (3, "long " * 40_000), (4, "y" * 100_000)]
    got = piece_ids(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, ids int"), model_file).collect()
    assert len(got) == len(rows) and all(r.restored for r in got)
    assert [r.n_tokens for r in got if len(r.ids) == 0] == [0] * sum(not t for _, t in rows)
    back = decode(spark.createDataFrame([(i, r.ids) for i, r in enumerate(got)], "doc_id long, ids array<int>"), model_file)
    assert sorted(r.text for r in back.collect()) == sorted(t or "" for _, t in rows)
    assert piece_ids(spark.createDataFrame([], "doc_id long, text string"), model_file).count() == 0
