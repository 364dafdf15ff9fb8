"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits. Bit ``i`` is 1 if it is set in over half of the
XXH64 hashes (seed 42) of the document's word shingles, repeats included.
``A-Z`` is lower-cased, words are runs of anything but ASCII white space, and
shingles join their words by one space. A document with fewer words than a
shingle has one shingle of all its words; one without words, or with a NULL
text, has fingerprint zero and is linked like any other.

Fingerprints link at ``max_bits`` or fewer differing bits. Copies share a
fingerprint, so each fingerprint is searched once, whatever its group's size.
Cut into ``max_bits + 2`` blocks of bits, two linked fingerprints agree in at
least two blocks; so each fingerprint goes to one shard key for every pair of
blocks and no link is lost. The fingerprints of a key form a BK-tree:
children are keyed by their Hamming distance to the parent, and a search
follows only edges whose key is within the radius of the distance it measured.
A key passes on a spanning set of its links, never all its pairs.

Rows that repeat a ``doc_id`` keep their own fingerprints; a NULL ``doc_id``
takes part in linking but cannot name a component, unless no member has an id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.components import component_ids
from tallyflow.llm.texts import text_slices

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_SEARCH_BLOCK = 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as an unsigned 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - k + 1].tolist()
    hashed = xxhash.xxh64_intdigest
    h = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, ends[k - 1:].tolist())], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(h), 1 << 16):
        ones += np.unpackbits(h[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(h)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` for each row, the 64 bits as a signed long."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                  names=["doc_id", "fingerprint"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, fingerprint long"))


class BKTrees:
    """One BK-tree for each key, all stored in flat arrays and searched together.

    Node ``i`` holds ``prints[i]``. The edges of all nodes are sorted by
    (parent, distance); those of one parent within a range of distances are
    a slice of them.
    """

    def __init__(self, keys: np.ndarray, prints: np.ndarray):
        n = len(prints)
        parent, distance = np.full(n, -1, np.int64), np.zeros(n, np.int64)
        left, group = np.arange(n), np.unique(keys, return_inverse=True)[1].astype(np.int64)
        self.root = np.zeros(group.max() + 1 if n else 0, np.int64)
        self.tree = group.copy()
        level = 0
        while len(left):
            order = np.argsort(group, kind="stable")
            left, group = left[order], group[order]
            first = np.concatenate(([True], group[1:] != group[:-1]))
            node = np.repeat(left[first], np.diff(np.append(np.flatnonzero(first), len(left))))
            if level == 0:
                self.root = left[first]
            rest = ~first
            left, node = left[rest], node[rest]
            away = np.bitwise_count(prints[left] ^ prints[node]).astype(np.int64)
            parent[left], distance[left] = node, away
            group = node * 65 + away
            level += 1
        self.prints = prints
        # a node's parent is the last one it was compared with, at the distance measured there
        edge = np.where(parent >= 0, parent * 65 + distance, -1)
        self.children = np.argsort(edge, kind="stable")
        self.edges = edge[self.children]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, other) of nodes of one tree at ``radius`` or fewer bits, other than themselves."""
        found, query, node = [], queries, self.root[self.tree[queries]]
        while len(query):
            away = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
            hit = (away <= radius) & (query != node)
            found.append((query[hit], node[hit]))
            low = np.searchsorted(self.edges, node * 65 + np.maximum(away - radius, 0))
            size = np.searchsorted(self.edges, node * 65 + np.minimum(away + radius, 64), side="right") - low
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            query, node = np.repeat(query, size), self.children[np.repeat(low, size) + step]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (queries[:0], queries[:0])


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked nodes, and all that share their labels, the smallest label among them."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        high, low = np.maximum(x, y)[apart], np.minimum(x, y)[apart]
        np.minimum.at(label, high, low)
        while True:
            further = label[label]
            if np.array_equal(further, label):
                break
            label[:] = further


def _linker(max_bits: int) -> Callable[[pa.Table], pa.Table]:
    """Spanning links of the fingerprints of one shard of keys."""
    def run(table: pa.Table) -> pa.Table:
        keys, prints = (table.column(c).to_numpy().astype(np.int64) for c in ("key", "fingerprint"))
        trees = BKTrees(keys, prints.view(np.uint64))
        label = np.arange(len(prints))
        several = np.flatnonzero(np.bincount(trees.tree, minlength=len(trees.root))[trees.tree] > 1)
        for at in range(0, len(several), _SEARCH_BLOCK * 16):
            _join_labels(label, *trees.within(several[at:at + _SEARCH_BLOCK * 16], max_bits))
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": pa.array(prints[label[linked]]), "b": pa.array(prints[linked])})
    return run


def _shard_keys(max_bits: int) -> list:
    """For each pair of the ``max_bits + 2`` blocks, a hash of the bits in both."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts[:-1], cuts[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(x | y)).cast("long")))
            for i, (x, y) in enumerate(combinations(masks, 2))]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)``: links that connect all fingerprints at ``max_bits`` or fewer bits."""
    shards = 4 * int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = prints.select("fingerprint", F.explode(F.array(*_shard_keys(max_bits))).alias("key"))
    return (keyed.groupBy(F.pmod("key", F.lit(shards)).alias("shard"))
            .applyInArrow(_linker(max_bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: each row with the smallest ``doc_id`` it is linked to."""
    prints = fingerprints(docs, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = component_ids(fingerprint_links(classes, max_bits))
    rooted = (classes.join(groups, classes.fingerprint == groups.id, "left")
              .select("fingerprint", "first_id", F.coalesce("component_id", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each of the ``documents``."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
