"""Token ids in binary files with constant-time access by document key.

A file is a row of blocks. Each block holds the ids of consecutive documents,
in ascending ``doc_id`` order, and an index of their keys:

* ``payload``: the raw ids, little-endian, in 2 or 4 bytes by vocabulary size;
* ``offsets``: where each document starts in the payload, and the end;
* a minimal perfect hash from each distinct key to a slot of its own. On each
  level a key hashes to one bit; keys that share a bit move to the next level,
  and a key's slot is the number of set bits before its own;
* ``prints`` and ``rows``: for each slot a fingerprint of its key, which turns
  foreign keys away, and the first document with that key. Documents that
  repeat a key follow each other.

Every document ends with one end id. A NULL text is empty. Documents without
an id come first and have no key.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyflow.llm.binary_files import read_files, write_parts
from tallyflow.llm.ragged import Pool
from tallyflow.llm.texts import mix, text_slices
from tallyflow.session import scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
BLOCK_TEXT = 4 << 20        # bytes of text whose ids make one block
BLOCK_END = b"TOKENIDS"     # closes every block
_HEADER = struct.Struct("<8Q")
_WORD_BYTES = 96 << 20      # what the words and ids that a worker remembers may take
_MAX_LEVELS = 64


class KeyIndex:
    """A minimal perfect hash over distinct 64-bit keys, in two flat arrays."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.starts = np.cumsum(sizes) - sizes
        self.before = np.cumsum(bits) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        sizes, levels, left = [], [], keys
        while len(left):
            if len(sizes) == _MAX_LEVELS:
                raise ValueError("keys are not distinct")
            size = 2 * len(left) + 1
            at = cls._at(left, len(sizes), size)
            count = np.bincount(at, minlength=size)
            sizes.append(size)
            levels.append(count == 1)
            left = left[count[at] > 1]
        return cls(np.array(sizes, np.int64), np.concatenate([*levels, np.zeros(0, bool)]).astype(np.int64))

    @staticmethod
    def _at(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1, or any slot, for a key that was not indexed."""
        out = np.full(len(keys), -1, np.int64)
        for level, (start, size) in enumerate(zip(self.starts, self.sizes)):
            at = start + self._at(keys, level, int(size))
            here = (out < 0) & (self.bits[at] == 1)
            out[here] = self.before[at[here]]
        return out


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64)) >> np.uint64(32)).astype(np.uint32)


class Block:
    """The ids and the key index of consecutive documents."""

    def __init__(self, number: int, unkeyed: int, payload: np.ndarray, offsets: np.ndarray, index: KeyIndex,
                 prints: np.ndarray, rows: np.ndarray, keys: np.ndarray):
        self.number, self.unkeyed, self.payload, self.offsets = number, unkeyed, payload, offsets
        self.index, self.prints, self.rows, self.keys = index, prints, rows, keys

    @classmethod
    def build(cls, number: int, doc_ids: np.ndarray, unkeyed: int, ids: np.ndarray, sizes: np.ndarray) -> Block:
        """``doc_ids`` are sorted; the first ``unkeyed`` documents have none."""
        keys, rows = np.unique(doc_ids[unkeyed:], return_index=True)
        index = KeyIndex.build(keys)
        slots = index.slots(keys)
        prints, first = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.uint32)
        prints[slots], first[slots] = _prints(keys), rows + unkeyed
        return cls(number, unkeyed, ids, np.concatenate(([0], np.cumsum(sizes))).astype(np.uint64), index, prints, first, keys)

    def to_bytes(self) -> bytes:
        parts = [self.payload, self.offsets, self.index.sizes, np.packbits(self.index.bits.astype(bool)), self.prints,
                 self.rows, self.keys]
        return _HEADER.pack(self.number, self.unkeyed, self.payload.itemsize, len(self.payload), len(self.offsets),
                            len(self.index.sizes), len(self.index.bits), len(self.keys)) + b"".join(x.tobytes() for x in parts)

    @classmethod
    def read(cls, data: bytes, at: int) -> tuple[Block, int]:
        """The block that starts at ``at``, and where the next one starts."""
        number, unkeyed, width, ids, offsets, levels, bits, keys = _HEADER.unpack_from(data, at)
        at += _HEADER.size
        arrays = []
        for kind, n in ((f"<u{width}", ids), ("<u8", offsets), ("<i8", levels), ("u1", -(-bits // 8)), ("<u4", keys),
                        ("<u4", keys), ("<i8", keys)):
            arrays.append(np.frombuffer(data, kind, n, at))
            at += arrays[-1].nbytes
        payload, starts, sizes, packed, prints, rows, names = arrays
        if data[at:at + len(BLOCK_END)] != BLOCK_END:
            raise ValueError("not a token file, or a damaged one")
        index = KeyIndex(sizes, np.unpackbits(packed, count=bits).astype(np.int64))
        return cls(number, unkeyed, payload, starts, index, prints, rows, names), at + len(BLOCK_END)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """First document with each key; -1 for a key that is not here."""
        out, slot = np.full(len(keys), -1, np.int64), self.index.slots(keys)
        known = np.flatnonzero(slot >= 0)
        known = known[self.prints[slot[known]] == _prints(keys[known])]
        out[known] = self.rows[slot[known]]
        return out


class WordEncoder:
    """Token ids of whole texts. Spaces and newlines end a word for the tokenizer, so each distinct word is encoded once."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._start()

    def _start(self) -> None:
        self.numbers, self.pool, self.held = {None: 0}, Pool(self.dtype), 0
        self.pool.add([[END_ID]])  # what ends a document

    def _remember(self, words: list[str], ids: list) -> None:
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.pool.add(ids)
        self.held += 200 * len(words) + 3 * sum(map(len, words))  # a word's entry and number, its characters and ids

    def _forget_others(self, words: list[str]) -> None:
        known = [w for w in words if w in self.numbers]
        ids, sizes = self.pool.take(np.fromiter(map(self.numbers.__getitem__, known), np.int64, len(known)))
        self._start()
        self._remember(known, np.split(ids, np.cumsum(sizes)[:-1]) if known else [])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with their end ids, joined, and how many each has."""
        parts = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = parts.flatten().dictionary_encode()  # each distinct word becomes a Python string once
        distinct = words.dictionary.to_pylist()
        if self.held > _WORD_BYTES:
            self._forget_others(distinct)
        new = [w for w in distinct if w not in self.numbers]
        self._remember(new, [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)])
        ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        numbers, word = np.zeros(ends[-1] if len(ends) else 0, np.int64), np.ones(ends[-1] if len(ends) else 0, bool)
        word[ends - 1] = False
        numbers[word] = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        ids, sizes = self.pool.take(numbers)
        total = np.concatenate(([0], np.cumsum(sizes)))
        return ids, np.diff(total[np.concatenate(([0], ends))])


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def _block_writer(tokenizer_file: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _encoder(tokenizer_file), TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, limit=BLOCK_TEXT):
            ids, sizes = encoder.encode(batch.column("text"))
            keys = batch.column("doc_id")
            block = Block.build(number, keys.fill_null(0).to_numpy(), keys.null_count, ids, sizes)
            number += 1
            yield pa.record_batch([pa.array([block.to_bytes()], pa.binary())], names=["part"])
    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str) -> None:
    """Encode each text of ``docs (doc_id, text)`` and write the ids in ascending ``doc_id`` order."""
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(*order).sortWithinPartitions(*order))
    write_parts(ordered.mapInArrow(_block_writer(tokenizer_file), "part binary"), folder, BLOCK_END)


def _blocks(data: bytes) -> Iterator[Block]:
    at = 0
    while at < len(data):
        block, at = Block.read(data, at)
        yield block


def _document_reader(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            for block in _blocks(content.as_py()):
                n = len(block.offsets) - 1
                first = np.sort(block.find(block.keys))
                key = np.concatenate((np.full(block.unkeyed, -1), np.searchsorted(first, np.arange(block.unkeyed, n), side="right") - 1))
                offsets = block.offsets.astype(np.int64)
                wide = block.payload.astype("<u4")
                sums = [zlib.crc32(wide[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.record_batch([
                    pa.array(np.append(block.keys, 0)[key], pa.int64(), mask=key < 0), pa.array(np.full(n, block.number)),
                    pa.array(offsets[:-1]), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                    names=["doc_id", "block", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document in the files.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` sums
    the ids as little-endian 32-bit numbers.
    """
    docs = read_files(spark, folder).mapInArrow(
        _document_reader, "doc_id long, block long, start long, n_tokens long, ids_crc32 long").checkpoint()
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each block
    blocks = (docs.groupBy("block").agg(F.sum("n_tokens").alias("size"))
              .select("block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base")))
    return docs.join(blocks, "block").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def find_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """``(doc_id, ids)`` of the documents with these few keys, found through the index of each block."""
    keys = np.array(sorted(set(doc_ids)), np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for block in _blocks(content.as_py()):
                    starts, found = np.append(np.sort(block.rows), len(block.offsets) - 1), block.find(keys)
                    rows = [(k, r) for k, f in zip(keys[found >= 0].tolist(), found[found >= 0])
                            for r in range(f, starts[np.searchsorted(starts, f, side="right")])]
                    yield pa.record_batch([pa.array([k for k, _ in rows], pa.int64()), pa.array(
                        [block.payload[int(block.offsets[r]):int(block.offsets[r + 1])].tolist() for _, r in rows], pa.list_(pa.int64()))],
                        names=["doc_id", "ids"])
    return read_files(spark, folder).mapInArrow(run, "doc_id long, ids array<long>")


def token_file_documents(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All ``documents`` written as token files and read back; the tokenizer defaults to the one in ``$TOKENIZER_DIR``."""
    folder = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), folder)
    return read_token_files(spark, folder)
