"""Byte-pair ids and decoded texts against the tokenizers library."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyflow.llm.byte_pairs import TOKENIZER, Encoder, byte_pair_digests, decode, encode, load_pairs


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, TOKENIZER)


def texts(n=3000):
    """Made-up texts of letters, marks, spaces and token names in any order."""
    rng = random.Random(3)
    bits = ["the", "The", "tion", "aaaa", "ing", "é", "é", "漢字", "🙂", " ", "  ", "\n", "\t", "\r\n", "\0", "　", " ", "ΑΣ", "Σ", "İ",
            "ß", "123", "4", ".", ",", "!!", "'s", "'ll", "qx", "jq", "http://", "<|endoftext|>", "<|startoftext|>", "<|", "international",
            "́", "�", "x" * 30, "ab" * 9, "…", "ǆ", "ﬁ", "</w>", "Ġ", "가", "가"]
    return ["".join(rng.choice(bits) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_ids_equal_the_library(tokenizer_file):
    library, encoder, some = Tokenizer.from_file(tokenizer_file), Encoder(load_pairs(tokenizer_file)), texts()
    for at in range(0, len(some), 500):
        part = some[at:at + 500]
        ids, sizes = encoder.encode(pa.array(part))
        ids, ends = ids.tolist(), sizes.cumsum().tolist()
        for text, a, b in zip(part, [0, *ends], ends):
            assert ids[a:b] == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_word_falls_into_independent_fragments(tokenizer_file):
    pairs = load_pairs(tokenizer_file)
    assert not any("qz" in token for token in pairs.tokens.to_pylist())
    whole, left = (pairs.merge([word])[0].tolist() for word in ("international" * 3 + "qzebra", "international" * 3 + "q"))
    zebra = pairs.merge(["zebra"])[0].tolist()
    assert whole[-len(zebra):] == zebra and whole[:len(left) - 1] == left[:-1]


def test_encode_and_decode(spark, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    some = [*texts(300), None, "", "long word " * 40_000, "y" * 100_000, "same", "same"]
    rows = [(i if i % 50 else None, t, "x") for i, t in enumerate(some)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = decode(encode(docs, tokenizer_file), tokenizer_file).collect()
    wanted = [library.encode(t or "", add_special_tokens=False).ids for t in some]
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    assert [r.ids for r in got] == wanted
    assert [r.text for r in got] == [library.decode(ids, skip_special_tokens=False) for ids in wanted]
    assert encode(docs.limit(0), tokenizer_file).count() == 0


def test_digests(spark, small_dir, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    documents = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = byte_pair_digests(spark, small_dir, tokenizer_file).collect()
    assert sorted(r.doc_id for r in got) == sorted(documents)
    for row in got:
        ids = library.encode(documents[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
