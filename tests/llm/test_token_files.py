"""Token files against the tokenizer itself, and keyed access."""

import os
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyflow.llm.token_files import TOKENIZER, KeyIndex, WordEncoder, find_documents, read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, TOKENIZER)


def test_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(-1 << 60, 1 << 60, 5000)
    assert sorted(KeyIndex.build(keys).slots(keys)) == list(range(5000))
    assert len(KeyIndex.build(keys[:0]).slots(keys)) == 5000


def test_round_trip(spark, tokenizer_file, tmp_path):
    rng = random.Random(7)
    bits = ["the", "Don't", "É", "é", "漢字", "🙂", " ", "  ", "\n", "\t", "\x1c", " ", "\r\n", "́", "<|endoftext|>", "<|startoftext|>",
            "x1y22", "...", "A-b", "\0", "İ", "ﬁ", "_", "'s", "word's", "​", "\x85", "ǅ"]
    rows = [(rng.randrange(-50, 400), "".join(rng.choice(bits) for _ in range(rng.randint(0, 25)))) for _ in range(300)]
    rows += [(500, None), (None, "no key"), (None, "nor here"), (501, ""), (502, "long " * 30_000), (503, "same"), (503, "same"), (503, "other")]
    folder = str(tmp_path / "files")
    write_token_files(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int").repartition(3), tokenizer_file, folder)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(tokenizer_file)
    ids = lambda t: library.encode(t or "", add_special_tokens=False).ids + [1]
    crc = lambda x: zlib.crc32(struct.pack(f"<{len(x)}I", *x))
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in got), key=str) == \
        sorted(((i, len(ids(t)), crc(ids(t))) for i, t in rows), key=str)
    keys = [-10**9 if r.doc_id is None else r.doc_id for r in got]
    assert keys == sorted(keys)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    asked = [rows[0][0], 503, 99_999, 501]
    found = sorted((r.doc_id, r.ids) for r in find_documents(spark, folder, asked).collect())
    assert found == sorted((i, ids(t)) for i, t in rows if i in asked)


def test_empty_table(spark, tokenizer_file, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_remembered_words_are_bounded_by_their_size(tokenizer_file, monkeypatch):
    monkeypatch.setattr("tallyflow.llm.token_files._WORD_BYTES", 50_000)
    encoder, library = WordEncoder(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    for i in range(30):
        texts = ["the same words", f"{i}x" * 3000, " ".join(f"w{i}y{j}" for j in range(20)), ""]
        ids, sizes = encoder.encode(pa.array(texts))
        want = [library.encode(t, add_special_tokens=False).ids + [1] for t in texts]
        assert ids.tolist() == sum(want, []) and sizes.tolist() == list(map(len, want))
        assert sum(map(len, filter(None, encoder.numbers))) < 50_000
