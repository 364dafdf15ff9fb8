"""Encoding and decoding texts with the pieces of a SentencePiece BPE model.

The results are the ids that the SentencePiece library gives. No piece joins
two words, so the distinct words of a batch are encoded once each:

1. the new words are joined to one text, and its suffixes are sorted;
2. a binary search for every piece finds all places where it occurs;
3. these occurrences are edges from their first to their last character.
   Sorted by position, they are relaxed from left to right. A step is allowed
   if merging by rank would not have joined anything across its start, which
   leaves exactly one path: the one that merging finds.

The model must be a BPE model with byte fallback, an identity normalizer and a
leading space. A NULL or empty text has no ids. Decoding restores a text
exactly, but for the character U+2581, which the format uses for spaces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.ragged import Pool
from tallyflow.llm.texts import text_slices

MODEL = "piece_bpe_32k.model"
_SPACE = "▁"
_PARTS = re.compile(f"{_SPACE}?[^{_SPACE}\n]+|{_SPACE}+(?={_SPACE}[^{_SPACE}\n])|{_SPACE}+|\n+")
_WORD_BYTES = 96 << 20  # what the words and ids that a worker remembers may take
_PAIRS = 1 << 18        # neighbouring pieces that a worker remembers, about 100 bytes each
_INDEXED = 1 << 17      # characters of new words whose suffixes are sorted at once


class Pieces:
    """Pieces of a model, how each was merged, and which can stand side by side."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.vocab_size())
        usable = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        names = {i: model.id_to_piece(i) for i in every}
        self.bytes = {int(names[i][3:5], 16): i for i in every if model.is_byte(i)}
        if len(self.bytes) < 256 or model.normalize(" ﬁ") != f"{_SPACE}{_SPACE}ﬁ":
            raise ValueError(f"{model_file} is not a model with byte fallback and an identity normalizer")
        self.spaces = {len(names[i]): i for i in usable if not names[i].strip(_SPACE)}
        usable = [i for i in usable if not (names[i].strip(_SPACE) == "" and len(names[i]) > 1)]
        if any(_SPACE in names[i][1:] or "\n" in names[i] for i in usable):
            raise ValueError(f"{model_file} has pieces across words or lines")
        self.ids = {names[i]: i for i in usable}
        self.names = names
        self.rank = {i: 0 if len(names[i]) == 1 else r for r, i in enumerate(sorted(usable, key=lambda i: (-model.get_score(i), i)), 1)}
        self.made = {}
        for i in sorted(usable, key=self.rank.get):
            if len(names[i]) > 1:
                parts = self._merge(names[i])
                if len(parts) == 2:
                    self.made[i] = tuple(parts)
                else:  # merging never reaches it
                    del self.ids[names[i]], self.rank[i]
        self.sorted = np.array(sorted(self.ids), dtype=f"U{max(map(len, self.ids)) + 1}")
        self.after = np.char.add(self.sorted, "\U0010ffff").astype(self.sorted.dtype)
        self.numbers = np.array([self.ids[p] for p in self.sorted.tolist()])
        self.lengths = np.char.str_len(self.sorted)
        self.text = [b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(names[i][3:5], 16)]) if model.is_byte(i)
                     else names[i].replace(_SPACE, " ").encode() for i in every]
        self.fits: dict[int, bool] = {}

    def _merge(self, name: str) -> list[int]:
        """Parts of a piece just before the merge that makes it."""
        parts = [self.ids.get(c, -1) for c in name]
        while len(parts) > 2:
            joined = [self.ids.get(self.names[a] + self.names[b], -1) if min(a, b) >= 0 else -1 for a, b in zip(parts, parts[1:])]
            ranked = [(self.rank[c], at) for at, c in enumerate(joined) if c in self.made]
            if not ranked:
                break
            at = min(ranked)[1]
            parts[at:at + 2] = [joined[at]]
        return parts if min(parts) >= 0 else []

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two pieces alone.

        The merges of both are undone from the last to the first. At each
        state, a merge across the border must not have come before the merge
        that ended the state; of equal merges the left one comes first.
        """
        key = left * len(self.names) + right
        known = self.fits.get(key)
        if known is None:
            known, before = True, len(self.names) + 1
            while True:
                across = self.rank.get(self.ids.get(self.names[left] + self.names[right]))
                if across is not None and across < before:
                    known = False
                    break
                if self.rank[left] == self.rank[right] == 0:
                    break
                if self.rank[left] > self.rank[right]:
                    before, left = self.rank[left], self.made[left][1]
                else:
                    before, right = self.rank[right] + 1, self.made[right][0]
            self.fits[key] = known
        return known

    def space_run(self, length: int) -> list[int]:
        """Pieces of a run of spaces, merged from the left as far as pieces exist."""
        out: list[int] = []
        for _ in range(length):
            out.append(1)
            while len(out) > 1 and out[-2] + out[-1] in self.spaces:
                out[-2:] = [out[-2] + out[-1]]
        return [self.spaces[n] for n in out]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; a word has a space at most at its start."""
        out, start, size = [], 0, 0
        for stop, word in enumerate(words, 1):
            size += len(word)
            if size > _INDEXED or stop == len(words):
                out += self._encode_some(words[start:stop])
                start, size = stop, 0
        return out

    def _encode_some(self, words: list[str]) -> list[list[int]]:
        text = "\0".join([*words, ""])  # a character of no piece
        width = self.sorted.dtype.itemsize // 4
        codes = np.frombuffer((text + "\0" * width).encode("utf-32-le", "surrogatepass"), np.uint32)
        suffixes = np.lib.stride_tricks.sliding_window_view(codes, width)[:len(text)].copy().view(f"U{width}").ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.sorted), np.searchsorted(suffixes, self.after)
        size = high - low
        piece = np.repeat(np.arange(len(self.sorted)), size)
        start = order[np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())]
        numbers, end = self.numbers[piece], start + self.lengths[piece]
        by_end = np.lexsort((start, end))
        return self._relax(words, start[by_end].tolist(), end[by_end].tolist(), numbers[by_end].tolist())

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts that the joined ids stand for, without the space before the first word."""
        out, at = [], 0
        for size in sizes.tolist():
            parts = map(self.text.__getitem__, ids[at:at + size].tolist())
            out.append(b"".join(parts)[1:].decode("utf-8", "replace"))
            at += size
        return out

    def _relax(self, words: list[str], start: list[int], end: list[int], number: list[int]) -> list[list[int]]:
        out, at, e, edges, count = [], 0, 0, len(end), len(self.names)
        if len(self.fits) > _PAIRS:
            self.fits.clear()
        fits, check = self.fits, self.side_by_side
        for word in words:
            last = [(-1, 0)] + [None] * len(word)  # the piece that ends here on the only path, and where it starts
            for i in range(1, len(word) + 1):
                stop = at + i
                while e < edges and end[e] == stop:
                    if last[i] is None:
                        s = start[e] - at
                        before, piece = last[s][0], number[e]
                        if before >= 0:
                            known = fits.get(before * count + piece)
                            if known is None:
                                known = check(before, piece)
                        if before < 0 or known:
                            last[i] = (piece, s)
                    e += 1
                if last[i] is None:
                    last[i] = (-2, i - 1)  # in no piece: its bytes
            ids, i = [], len(word)
            while i:
                piece, s = last[i]
                if piece >= 0:
                    ids.append(piece)
                else:
                    ids.extend(self.bytes[b] for b in reversed(word[s:i].encode("utf-8", "surrogatepass")))
                i = s
            out.append(ids[::-1])
            at += len(word) + 1
        return out


@lru_cache(maxsize=2)
def load_pieces(model_file: str) -> Pieces:
    """The pieces of a model file, loaded once in each process."""
    return Pieces(model_file)


class Encoder:
    """Encodes texts batch by batch and remembers the words it has met."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.pool, self.held = Pool(np.int32), 0

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, joined, and how many each has."""
        if self.held > _WORD_BYTES:
            self._forget()
        parts = [self._parts(t) if t else [] for t in texts]
        new = list(dict.fromkeys(w for own in parts for w in own if w not in self.numbers))
        if new:
            words = [w for w in new if w[0] != " "]
            found = dict(zip(words, self.pieces.encode_words(words))) if words else {}
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.pool.add([found[w] if w in found else self.pieces.space_run(len(w)) for w in new])
            self.held += sum(map(getsizeof, new)) + 150 * len(new)  # a word's entry, number and ids
        number = self.numbers.__getitem__
        ids, sizes = self.pool.take(np.fromiter((number(w) for own in parts for w in own), np.int64, sum(map(len, parts))))
        total = np.concatenate(([0], np.cumsum(sizes)))
        return ids, np.diff(total[np.cumsum([0, *map(len, parts)])])

    def _parts(self, text: str) -> list[str]:
        """Words of a text with the space before each, and runs of other spaces."""
        marked = _SPACE + text.replace(" ", _SPACE)
        parts = _PARTS.findall(marked)
        if f"{_SPACE}{_SPACE}" not in marked and marked[-1] != _SPACE and f"{_SPACE}\n" not in marked:
            return parts
        out: list[str] = []
        for part in parts:
            if not part.strip(_SPACE):
                out.append(" " * len(part))
            elif out and out[-1][0] == " " and part[0] == _SPACE and self._loose(part):
                out[-1] += " "
                out.append(part[1:])
            else:
                out.append(part)
        return out

    @lru_cache(maxsize=10_000)
    def _loose(self, word: str) -> bool:
        """Whether the space before a word stays a piece of its own."""
        return self.pieces.encode_words([word])[0][0] == self.pieces.spaces[1]


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> Encoder:
    """One encoder for all tasks of a worker process, so that they share its words."""
    return Encoder(load_pieces(model_file))


def piece_ids(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, restored)``: ids of each text, and whether decoding them gives it back."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            ids, sizes = encoder.encode(texts)
            restored = [a == (b or "") for a, b in zip(encoder.pieces.decode(ids, sizes), texts)]
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(offsets, pa.array(ids)),
                                   pa.array(restored)], names=["doc_id", "n_tokens", "ids", "restored"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids array<int>, restored boolean")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, text)``: the text that the ``ids`` of each row stand for."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            texts = load_pieces(model_file).decode(ids.flatten().to_numpy(zero_copy_only=False), sizes)
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def encoded_documents(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """All ``documents`` as piece ids; the model defaults to the one in ``$TOKENIZER_DIR``."""
    return piece_ids(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_file or default_model())


def default_model() -> str:
    """Path of the 32k-piece model in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
