"""Removing passages that an earlier document already has.

A window is ``length`` consecutive words of one document. Every word covered
by a window whose word sequence also starts in a document with a smaller
``doc_id`` is removed; windows are judged on the input, not on what is left.

Repeats are found level by level, each level at most twice as long as the one
before and the last one ``length`` itself (7 and 13 words for windows of 13).
Only windows repeated at one length are extended to the next:

* the first level compares *anchors*: of the short windows inside each window
  of the next level, the one with the smallest hash. Equal windows choose
  equal anchors, so a window whose anchor occurs in one document alone cannot
  repeat. About a quarter of all positions are anchors;
* every further level compares a window only if the shorter windows at its
  start and its end both repeated.

Hashes travel in packed blocks, one for each slice of documents and bucket of
hashes. Inside a slice only the smallest document with a hash asks about it:
the others already know an earlier one. A passage shared by a third of all
documents so reaches its bucket once for each slice, not for each document.

Documents without an id are neither searched nor changed. Rows that repeat a
``doc_id`` count as one document. A NULL text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.texts import Words, mix, text_slices, windows

WINDOW_WORDS = 13
SLICE_BYTES = 4 << 20
_ASK, _ASK_SHARED, _ANSWERED = 0, 1, 2
_BLOCKS = "bucket int, hashes binary, docs binary, kinds binary"
_ANSWERS = "part int, hashes binary, docs binary"
_KNOWN = "doc_id long, known array<bigint>"


def level_lengths(length: int) -> list[int]:
    """Window lengths to search: halved from ``length`` down to eight words or fewer."""
    levels = [length]
    while levels[0] > 8:
        levels.insert(0, (levels[0] + 1) // 2)
    return levels


def _complete(words: Words, length: int) -> np.ndarray:
    """Word positions from which ``length`` words lie in one row."""
    at = np.arange(max(0, len(words.starts) - length + 1))
    return at[at + length <= words.first[1:][words.rows()[at]]]


def _anchor(small: np.ndarray, at: np.ndarray, span: int) -> np.ndarray:
    """Position of the smallest of the ``span`` hashes from each position on."""
    best, where = small[at], at.copy()
    for i in range(1, span):
        other = small[at + i]
        lower = other < best
        best[lower], where[lower] = other[lower], at[lower] + i
    return where


def _is_known(known: pa.Array, rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash stands in the list of its own row."""
    sizes = known.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = known.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    tag = mix(np.arange(1, len(sizes) + 1, dtype=np.uint64))
    return np.isin(hashes ^ tag[rows], values ^ np.repeat(tag, sizes))


def _candidates(batch: pa.RecordBatch, levels: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows to compare at level ``k`` and the rows they stand in."""
    words = Words(batch.column("text"))
    hashes, rows, length = words.hashes(), words.rows(), levels[k]
    if k == 0:
        at = _complete(words, levels[min(1, len(levels) - 1)])
        small = windows(hashes, length)
        if len(levels) > 1:
            at = np.unique(_anchor(small, at, levels[1] - length + 1))
        return small[at], rows[at]
    at, short = _complete(words, length), levels[k - 1]
    small = windows(hashes, short)
    inner = [_anchor(small, at, length - short + 1)] if k == 1 else [at, at + length - short]
    good = np.ones(len(at), dtype=bool)
    for where in inner:
        good &= _is_known(batch.column("known"), rows[where], small[where])
    at = at[good]
    return windows(hashes, length)[at], rows[at]


def _asker(levels: list[int], k: int, buckets: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            if k:
                batch = batch.filter(batch.column("known").is_valid())
            hashes, rows = _candidates(batch, levels, k)
            if not len(hashes):
                continue
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[rows]
            order = np.lexsort((docs, hashes))
            hashes, docs = hashes[order], docs[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
            hashes, docs = hashes[new], docs[new]
            first = np.ones(len(hashes), dtype=bool)
            first[1:] = hashes[1:] != hashes[:-1]
            shared = np.append(~first[1:], False)
            kinds = np.where(first, np.where(shared, _ASK_SHARED, _ASK), _ANSWERED).astype(np.uint8)
            spread = np.where(first, hashes, mix(hashes + docs.view(np.uint64)))
            bucket = (spread % np.uint64(buckets)).astype(np.int32)
            yield from _blocks("bucket", bucket, docs, {"hashes": hashes, "docs": docs, "kinds": kinds}).to_batches()
    return run


def _blocks(key: str, keys: np.ndarray, docs: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each key, with the packed values of its entries in order of their documents."""
    order = np.lexsort((docs, keys))
    cuts = np.flatnonzero(np.diff(keys[order], prepend=-1, append=-1))
    return pa.table({key: pa.array(keys[order][cuts[:-1]], pa.int32())} | {
        name: pa.array([x[order][a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
        for name, x in columns.items()})


def _unpacked(table: pa.Table, **types: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=t) for c, t in types.items()]


def _answerer(last: bool, parts: int) -> Callable[[pa.Table], pa.Table]:
    """For one bucket: the hashes each document should know.

    Below the last level, those that another document has too; at the last
    level, those that a document with a smaller id has.
    """
    def run(table: pa.Table) -> pa.Table:
        hashes, docs, kinds = _unpacked(table, hashes=np.uint64, docs=np.int64, kinds=np.uint8)
        ask = kinds != _ANSWERED
        told = ~ask
        order = np.flatnonzero(ask)
        order = order[np.lexsort((docs[order], hashes[order]))]
        h, d = hashes[order], docs[order]
        start = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1]))) if len(h) else np.zeros(0, np.int64)
        size = np.diff(np.append(start, len(h)))
        low = np.repeat(d[start], size)
        if last:
            told[order] = d > low
        elif len(h):
            shared = np.maximum.reduceat(kinds[order], start) == _ASK_SHARED
            told[order] = np.repeat(shared | (d[start] < d[start + size - 1]), size)
        h, d = hashes[told], docs[told]
        part = (mix(d.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        return _blocks("part", part, d, {"hashes": h, "docs": d})
    return run


def _by_document(table: pa.Table) -> pa.Table:
    """The answers for one part of the documents, one row for each document."""
    hashes, docs = _unpacked(table, hashes=np.int64, docs=np.int64)
    order = np.argsort(docs, kind="stable")
    hashes, docs = hashes[order], docs[order]
    start = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1])))
    lists = pa.ListArray.from_arrays(pa.array(np.append(start, len(docs)).astype(np.int32)), pa.array(hashes))
    return pa.table({"doc_id": pa.array(docs[start]), "known": lists})


def _cutter(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            words = Words(batch.column("text"))
            counts = np.diff(words.first)
            cover = np.zeros(len(words.starts) + 1, dtype=np.int32)
            if batch.column("known").null_count < batch.num_rows:
                at = _complete(words, length)
                at = at[_is_known(batch.column("known"), words.rows()[at], windows(words.hashes(), length)[at])]
                np.add.at(cover, at, 1)
                np.add.at(cover, at + length, -1)
            keep = np.cumsum(cover)[:-1] == 0
            kept = np.diff(np.concatenate(([0], np.cumsum(keep)))[words.first])
            raw, texts = words.data.tobytes(), []
            for i, n in enumerate(counts):
                own = raw[words.offsets[i]:words.offsets[i + 1]].split()
                if kept[i] < n:
                    own = compress(own, keep[words.first[i]:words.first[i + 1]].tolist())
                texts.append(b" ".join(own))
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts.astype(np.int64)),
                                   pa.array((counts - kept).astype(np.int64)),
                                   pa.array(texts, pa.binary()).cast(pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "text"])
    return run


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``, one row for each row of ``docs (doc_id, text, ...)``.

    ``text`` holds the kept words joined by single spaces.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels, rows = level_lengths(length), docs.where("doc_id IS NOT NULL")
    for k in range(len(levels)):
        asked = rows.mapInArrow(_asker(levels, k, buckets), _BLOCKS)
        answers = asked.groupBy("bucket").applyInArrow(_answerer(k == len(levels) - 1, buckets), _ANSWERS)
        # the same left join at each level, so that Spark shuffles the texts once
        rows = docs.join(answers.groupBy("part").applyInArrow(_by_document, _KNOWN), "doc_id", "left")
    return rows.mapInArrow(_cutter(length), "doc_id long, n_words long, n_removed long, text string")


def repeated_passage_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` without repeated passages of 13 words: counts and a digest of the kept words."""
    cut = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
