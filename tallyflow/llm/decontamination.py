"""Finding benchmark passages in documents: q-gram lemma filter, then banded alignment.

An item is found where some stretch of a document can be turned into it with
at most ``max_edit_share`` of its length in single-character edits. Letters
compare in lower case and every white-space character as a space.

An item of ``m`` characters with ``e`` edits shares at least
``m + 1 - q * (e + 1)`` q-grams with its place in the text, all within ``e``
diagonals of each other (position in the text minus position in the item):

1. positions whose q-gram is in no item are struck out, and so are regions too
   thin in the others for any item;
2. shared q-grams are counted for each item in overlapping bands of
   diagonals, and bands below the item's bound are dropped;
3. the remaining regions are aligned with the item inside the band.

Items are read in blocks of bounded size, one pass over the documents for each
block, so a benchmark of any size works. Items with fewer characters than a
q-gram, and NULL ones, are not searched for. NULL texts contain nothing.
Each row of ``docs`` is searched on its own, whatever its ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.texts import mix, text_slices

Q = 8                       # characters in a q-gram; the hash below doubles up to this length
MAX_EDIT_SHARE = 0.05
BLOCK_CHARS = 4 << 20       # of benchmark text sent to the executors at once
_FOLD = np.array([32 if chr(c).isspace() else ord(chr(c).lower()) if len(chr(c).lower()) == 1 else c
                  for c in range(0x2000)], dtype=np.uint32)
_BREAK = np.uint32(0x110000)  # after each text; no character has this code
_FILTER_BITS = 22


def _codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Folded character codes of all texts, each followed by a break, and where each text starts."""
    sizes = np.array([len(t or "") + 1 for t in texts], dtype=np.int64)
    raw = np.frombuffer("\0".join([*(t or "" for t in texts), ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(raw < len(_FOLD), _FOLD[np.minimum(raw, len(_FOLD) - 1)], raw)
    ends = np.cumsum(sizes)
    codes[ends - 1] = _BREAK
    return codes, ends - sizes


def _grams(codes: np.ndarray) -> np.ndarray:
    """64-bit hash of the q-gram at each position (``len(codes) - Q + 1`` of them)."""
    h, factor, width = codes.astype(np.uint64), 0x9E3779B97F4A7C15, 1
    while width < Q:
        h = h[:-width] * np.uint64(factor) + h[width:]
        factor, width = factor * factor % (1 << 64), width * 2
    return h * np.uint64(0xD1342543DE82EF95)


class Items:
    """One block of benchmark items with their q-grams, sorted by hash."""

    def __init__(self, ids: list, texts: list[str], max_edit_share: float):
        self.ids = ids
        self.codes, self.starts = _codes(texts)
        self.sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.edits = np.floor(self.sizes * max_edit_share).astype(np.int64)
        self.least = np.maximum(1, self.sizes + 1 - Q * (self.edits + 1))
        self.half = int(self.edits.max()) + 1
        grams = _grams(self.codes)
        item = np.repeat(np.arange(len(ids)), self.sizes + 1)[:len(grams)]
        offset = np.arange(len(grams)) - self.starts[item]
        whole = offset <= self.sizes[item] - Q
        order = np.argsort(grams[whole], kind="stable")
        self.grams, self.item, self.offset = grams[whole][order], item[whole][order], offset[whole][order]
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.grams >> np.uint64(64 - _FILTER_BITS)] = True
        reach = self.sizes + self.edits
        self.reach, self.span = int(reach.max()), int(reach.min())
        self.dense = int((-(-self.least // -(-reach // self.span))).min())

    def _regions(self, grams: np.ndarray) -> np.ndarray:
        """Positions with a q-gram of some item, in regions that hold enough of them."""
        hit = self.maybe[grams >> np.uint64(64 - _FILTER_BITS)]
        total = np.concatenate(([0], np.cumsum(hit, dtype=np.int32)))
        at = np.arange(len(hit))
        rich = np.flatnonzero(total[np.minimum(at + self.span, len(hit))] - total[:-1] >= self.dense)
        near = np.zeros(len(hit) + 1, dtype=np.int32)
        np.add.at(near, np.maximum(rich - self.reach, 0), 1)
        np.add.at(near, np.minimum(rich + self.span + self.reach, len(hit)), -1)
        return np.flatnonzero(hit & (np.cumsum(near)[:-1] > 0))

    def candidates(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and the first diagonal of each band that reaches the item's bound."""
        grams = _grams(codes)
        at = self._regions(grams)
        low = np.searchsorted(self.grams, grams[at])
        count = np.searchsorted(self.grams, grams[at], side="right") - low
        some = count > 0
        at, low, count = at[some], low[some], count[some]
        pick = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, diagonal = self.item[pick], np.repeat(at, count) - self.offset[pick]
        # half-overlapping bands: any run of ``half`` diagonals lies in one of them
        band = (diagonal + self.reach) // self.half
        key = np.concatenate((item * (1 << 40) + band, item * (1 << 40) + band - 1))
        key, shared = np.unique(key, return_counts=True)
        item = key >> 40
        good = shared >= self.least[item]
        return item[good], (key[good] & ((1 << 40) - 1)) * self.half - self.reach

    def align(self, codes: np.ndarray, item: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits inside each band, and the position in ``codes`` where that match ends."""
        width, count = 4 * self.half, len(item)
        first, step = diagonal - self.half, np.arange(width)
        padded = np.concatenate((codes, [_BREAK]))
        cost = np.zeros((count, width), dtype=np.int32)
        best, end = np.full(count, 1 << 30), np.zeros(count, dtype=np.int64)
        for i in range(int(self.sizes[item].max()) if count else 0):
            row = first[:, None] + i + step
            row = padded[np.where((row >= 0) & (row < len(codes)), row, len(codes))]
            own = self.codes[np.minimum(self.starts[item] + i, len(self.codes) - 1)]
            new = cost + np.where(row == _BREAK, 1 << 16, row != own[:, None])
            new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(new - step, axis=1) + step
            over = np.flatnonzero(self.sizes[item] == i + 1)
            best[over] = cost[over].min(axis=1)
            end[over] = first[over] + i + 1 + cost[over].argmin(axis=1)
        return best, end


    def matches(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """Rows, items, edits and ends, in that row's characters, of all matches."""
        codes, starts = _codes(texts)
        if len(codes) < Q:
            return (np.zeros(0, np.int64),) * 4
        item, diagonal = self.candidates(codes)
        edits, end = self.align(codes, item, diagonal)
        good = edits <= self.edits[item]
        item, edits, end = item[good], edits[good], end[good]
        row = np.searchsorted(starts, end - 1, side="right") - 1
        order = np.lexsort((end, edits, item, row))
        return row[order], item[order], edits[order], end[order] - starts[row[order]]


def _searcher(items: Items) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            row, item, edits, end = items.matches(batch.column("text").to_pylist())
            new = np.ones(len(row), dtype=bool)
            new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1])
            row, item, edits, end = row[new], item[new], edits[new], end[new]
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row)),
                                   pa.array([items.ids[i] for i in item], pa.int64()),
                                   pa.array(edits.astype(np.int64)), pa.array(end)],
                                  names=["doc_id", "item_id", "edits", "end"])
    return run


def _blocks(benchmark: DataFrame, max_edit_share: float, block_chars: int) -> Iterator[Items]:
    ids, texts, size = [], [], 0
    for item in benchmark.where(F.length("text") >= Q).select("item_id", "text").toLocalIterator():
        if texts and size + len(item.text) > block_chars:
            yield Items(ids, texts, max_edit_share)
            ids, texts, size = [], [], 0
        ids.append(item.item_id)
        texts.append(item.text)
        size += len(item.text)
    if texts:
        yield Items(ids, texts, max_edit_share)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, max_edit_share: float = MAX_EDIT_SHARE,
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(doc_id, item_id, edits, end)``: each item found in each row of ``docs``.

    One row for each document row and item, with the fewest edits and the
    character position where that match ends.
    """
    schema = "doc_id long, item_id long, edits long, end long"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [rows.mapInArrow(_searcher(items), schema) for items in _blocks(benchmark, max_edit_share, block_chars)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def _remover(items: Items) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            clean = np.ones(batch.num_rows, dtype=bool)
            clean[items.matches(batch.column("text").to_pylist())[0]] = False
            yield batch.filter(pa.array(clean))
    return run


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, max_edit_share: float = MAX_EDIT_SHARE,
                            block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` that contain no item of the benchmark."""
    for items in _blocks(benchmark, max_edit_share, block_chars):
        docs = docs.mapInArrow(_remover(items), docs.schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each ``benchmark`` item that one of the ``documents`` contains, exactly or nearly."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                             spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
