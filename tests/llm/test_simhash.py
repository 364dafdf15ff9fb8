"""SimHash fingerprints and groups against a direct computation."""

import random
import re

import numpy as np
import xxhash

from tallyflow.llm.simhash import BKTrees, fingerprint, fingerprint_links, near_duplicates
from tallyflow.llm.components import component_ids


def plain(text, k=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(prints, ids, bits=3):
    root = list(range(len(prints)))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= bits:
                root[find(i)] = find(j)
    low = {}
    for i, d in enumerate(ids):
        low[find(i)] = min(low.get(find(i), d), d)
    return [low[find(i)] for i in range(len(prints))]


TEXTS = [None, "", " \n", "One", "two Words", "ÉA b\tc\x0bd e", "a b c a b c a b c", "x " * 4000]


def test_fingerprint():
    assert [fingerprint(t, 3) for t in TEXTS] == [plain(t) for t in TEXTS]


def test_trees_find_all_within_the_radius():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique(base[rng.integers(0, 40, 600)] ^ (np.uint64(1) << rng.integers(0, 64, 600, dtype=np.uint64)))
    keys = (prints % np.uint64(3)).astype(np.int64)
    a, b = BKTrees(keys, prints).within(np.arange(len(prints)), 3)
    near = (np.bitwise_count(prints[:, None] ^ prints) <= 3) & (keys[:, None] == keys) & ~np.eye(len(prints), dtype=bool)
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_links_connect_the_same_groups(spark):
    rng = random.Random(4)
    prints = {0}
    for _ in range(60):
        p = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            prints.add(p)
            for _ in range(rng.randint(1, 5)):
                p ^= 1 << rng.randrange(64)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {r.id: r.component_id for r in component_ids(fingerprint_links(df)).collect()}
    assert [got.get(p, p) for p in signed] == groups([p & (1 << 64) - 1 for p in signed], signed)


def test_documents(spark):
    rng = random.Random(2)
    long = [rng.choice("abcdefgh") * rng.randint(1, 6) for _ in range(900)]
    texts = TEXTS + [" ".join(long), " ".join(long[:450] + ["new"] + long[451:]), " ".join(long[::-1]), "one"] * 2
    rows = [(100 - i, t, i) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")).collect()
    prints = [plain(t) for t in texts]
    want = {(i, p - (1 << 64) if p >> 63 else p, c) for (i, _, _), p, c in
            zip(rows, prints, groups(prints, [r[0] for r in rows]))}
    assert {tuple(r) for r in got} == want
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
