"""Encoding and decoding texts with a byte-pair vocabulary, split first where no merge can reach.

The results are those of the tokenizers library for a BPE model over bytes with
a word-end mark. Two neighbouring bytes that stand together in no token of the
vocabulary mark a certain cut: no merge ever crosses it. A word therefore falls
into fragments that are encoded independently and then put side by side, and
the fragments of many words are merged at the same time, as flat arrays:

1. each distinct word of a slice of texts is normalized and split once, by the
   tokenizer's own rules; words met before are remembered;
2. the bytes of all new words are cut into fragments;
3. in each round, every fragment merges its lowest-ranked pair wherever it
   occurs, from the left. A token's parts always rank below the token, so no
   merge of a later round could have come first.

A NULL or empty text has no ids. Texts that hold the name of a special token
give its id, as the library does. Decoding joins the tokens by single spaces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyflow.llm.ragged import Pool
from tallyflow.llm.texts import text_slices

TOKENIZER = "word_bpe_49k.json"
_SLICE = 4 << 20          # bytes of text encoded at once
_REMEMBERED = 100 << 20   # bytes of words that a worker remembers
_BETWEEN = "\0"           # stands between words while they are normalized together
_NEVER = np.iinfo(np.int32).max
_DECODED_ROWS = 256       # documents decoded at once


class BytePairs:
    """Merges of a vocabulary, and the pairs of bytes that some token holds side by side.

    A *symbol* is what merging starts from: a byte inside a word, or the last byte of one.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.end, vocab = model["end_of_word_suffix"], model["vocab"]
        if not self.end or model["byte_fallback"] or model["continuing_subword_prefix"]:
            raise ValueError(f"{tokenizer_file} is not a byte-pair model with a word-end mark")
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = special
        self.special_names = re.compile("|".join(f"({re.escape(t)})" for t in special) or r"(?!)")

        names = vocab | special
        self.tokens = pa.array([t for t, _ in sorted(names.items(), key=lambda item: item[1])])
        if sorted(names.values()) != list(range(len(names))):
            raise ValueError(f"{tokenizer_file} has gaps between its ids")

        merged = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        left, right = (np.array([vocab[m[side]] for m in merged], np.int64) for side in (0, 1))
        made = np.array([vocab[a + b] for a, b in merged], np.int64)
        rank_of = np.full(len(names), -1)
        rank_of[made] = np.arange(len(merged))
        if len(set(made.tolist())) < len(made) or (np.maximum(rank_of[left], rank_of[right]) >= rank_of[made]).any():
            raise ValueError(f"{tokenizer_file} has merges that come before their parts")
        self.width = len(names)
        order = np.argsort(left * self.width + right)
        self.pairs, self.ranks, self.made = (left * self.width + right)[order], order.astype(np.int32), made.astype(np.int32)

        # symbols by character: of a byte inside a word, and of a last byte
        alphabet = sorted(t for t in vocab if len(t) == 1)
        self.inner, self.last = np.full(0x200, -1, np.int32), np.full(0x200, -1, np.int32)
        for number, c in enumerate(alphabet):
            self.inner[ord(c)], self.last[ord(c)] = number, number + len(alphabet)
        self.first_ids = np.array([vocab[c] for c in alphabet] + [vocab[c + self.end] for c in alphabet], np.int32)
        self.together = np.zeros((len(self.first_ids),) * 2, bool)
        for token in vocab:
            symbols = self._symbols([token.removesuffix(self.end)], token.endswith(self.end))[0]
            self.together[symbols[:-1], symbols[1:]] = True

    def _symbols(self, pieces: list[str], closed: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all pieces, joined, and where each piece ends."""
        codes = np.frombuffer("".join(pieces).encode("utf-16-le"), np.uint16)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        symbols = self.inner[codes]
        if closed:
            symbols[ends - 1] = self.last[codes[ends - 1]]
        return symbols, ends

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], _NEVER)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces (words of byte characters, none empty), joined, and how many each has."""
        symbols, ends = self._symbols(pieces)
        cut = np.ones(len(symbols), bool)  # whether a fragment starts here
        cut[1:] = ~self.together[symbols[:-1], symbols[1:]]
        cut[ends[:-1]] = True
        ids, place = self.first_ids[symbols], np.arange(len(symbols))  # tokens, and where each starts
        done_ids, done_places = [], []
        rank = np.full(len(ids), _NEVER, np.int32)  # of the merge with the next token
        inside = np.flatnonzero(~cut[1:])
        rank[inside] = self._ranks(ids[inside], ids[inside + 1])
        while len(ids):
            starts = np.flatnonzero(cut)
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(ids)))
            open_ = np.repeat(lowest < _NEVER, sizes)
            done_ids.append(ids[~open_])
            done_places.append(place[~open_])
            best = np.repeat(lowest, sizes)[open_]
            ids, place, rank, cut = ids[open_], place[open_], rank[open_], cut[open_]
            at = np.flatnonzero(rank == best)
            if not len(at):
                break
            # in a run such as "aaaa" every other place merges, from the left
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            ids[at] = self.made[rank[at]]
            rank[at] = rank[at + 1]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # places once the merged tokens are gone
            ids, place, rank, cut = ids[keep], place[keep], rank[keep], cut[keep]
            touched = np.zeros(len(ids), bool)  # tokens with a new neighbour to the right
            touched[at] = touched[at[at > 0] - 1] = True
            changed = np.flatnonzero(touched[:-1] & ~cut[1:])
            rank[at] = _NEVER
            rank[changed] = self._ranks(ids[changed], ids[changed + 1])
        ids, place = np.concatenate([np.zeros(0, np.int32), *done_ids]), np.concatenate([np.zeros(0, np.int64), *done_places])
        ids = ids[np.argsort(place)]
        return ids, np.diff(np.searchsorted(np.sort(place), ends), prepend=0)

    def _pieces(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """What the tokenizer splits the normalized words into, and the number of the word each piece is from."""
        text = self.tokenizer.normalizer.normalize_str(_BETWEEN.join(words))
        borders = np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) == ord(_BETWEEN))
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(text.replace(_BETWEEN, " "))
        starts = np.fromiter((span[0] for _, span in found), np.int64, len(found))
        return [piece for piece, _ in found], np.searchsorted(borders, starts)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; a word may hold anything but U+0000."""
        pieces, word = self._pieces(words)
        if not pieces:
            return [[] for _ in words]
        ids, sizes = self.merge(pieces)
        ends = np.cumsum(np.bincount(word, sizes, len(words)).astype(np.int64)).tolist()
        ids = ids.tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode_odd_word(self, word: str) -> list[int]:
        """Ids of a word that may hold special tokens or U+0000."""
        out: list[int] = []
        for part in filter(None, self.special_names.split(word)):
            if part in self.special:
                out.append(self.special[part])
            else:
                text = self.tokenizer.normalizer.normalize_str(part)
                pieces = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
                out += self.merge(pieces)[0].tolist() if pieces else []
        return out


class Encoder:
    """Encodes texts slice by slice and remembers the words it has met.

    Spaces and newlines end a word for the tokenizer, so each distinct word is encoded once.
    """

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.pool, self.room = Pool(np.int32), 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, joined, and how many each has."""
        if self.room > _REMEMBERED:
            self._forget()
        parts = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = parts.flatten().dictionary_encode()  # each distinct word becomes a Python string once
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.numbers]
        odd = {w for w in new if _BETWEEN in w or self.pairs.special_names.search(w)}
        new = [w for w in new if w not in odd]
        ids = self.pairs.encode_words(new) if new else []
        new += odd
        ids += map(self.pairs.encode_odd_word, new[len(ids):])
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        self.pool.add(ids)
        self.room += sum(map(len, new)) + 100 * len(new)  # what Python adds to each word
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        flat, sizes = self.pool.take(numbers)
        total = np.concatenate(([0], np.cumsum(sizes)))
        ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64))
        return flat, np.diff(total[np.concatenate(([0], ends))])


@lru_cache(maxsize=2)
def load_pairs(tokenizer_file: str) -> BytePairs:
    """The merges of a tokenizer file, loaded once in each process."""
    return BytePairs(tokenizer_file)


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder for all tasks of a worker process, so that they share its words."""
    return Encoder(load_pairs(tokenizer_file))


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of each text of ``docs (doc_id, text)``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in text_slices(batches, limit=_SLICE):
            ids, sizes = encoder.encode(batch.column("text"))
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids))], names=["doc_id", "ids"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids, text)``: what the ids of each row stand for; NULL ids give an empty text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_pairs(tokenizer_file).tokens
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODED_ROWS):
                part = batch.slice(start, _DECODED_ROWS)
                ids = part.column("ids")
                sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
                text = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(ids.flatten())), " ")
                yield pa.record_batch([part.column("doc_id"), ids, text], names=["doc_id", "ids", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def byte_pair_digests(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number and digest of each document's ids, and the digest of what they decode to.

    The tokenizer defaults to the one in ``$TOKENIZER_DIR``.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    decoded = decode(encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), file), file)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
