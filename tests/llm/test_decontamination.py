"""Benchmark matches against a full edit-distance table."""

import random

import pytest

from tallyflow.llm.decontamination import benchmark_matches, without_benchmark_items


def fewest_edits(item, text):
    """Edits that turn the closest stretch of ``text`` into ``item``."""
    item, text = ("".join(" " if c.isspace() else c.lower() for c in t) for t in (item, text))
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@pytest.mark.parametrize("block_chars", [1 << 20, 150])
def test_matches_edit_distance(spark, block_chars):
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choice(["the ", "tion", "ing ", "é", "an", "er ", "on\n", "st"]) for _ in range(n))
    items = [(i, prose(rng.choice([12, 30, 60]))) for i in range(8)] + [(8, "short"), (9, None), (10, "")]
    docs = [(100, None), (101, ""), (102, items[0][1]), (103, items[1][1].upper())]
    for d in range(40):
        text = list(items[rng.randrange(8)][1])
        for _ in range(rng.choice([0, 1, 2, 3, 6, 12])):
            at = rng.randrange(len(text))
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "zz"])
        docs.append((d, prose(rng.randint(0, 40)) + "".join(text) + prose(rng.randint(0, 40))))
    docs.append((3, docs[10][1]))
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_matches(df, benchmark, 0.05, block_chars)
    want, leaked = [], set()
    for d, text in docs:
        for i, item in items:
            if item and len(item) >= 8 and (e := fewest_edits(item, text or "")) <= int(len(item) * 0.05):
                want.append((d, i, e))
                leaked.add(text)
    assert len(want) > 20
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got.collect()) == sorted(want)
    clean = without_benchmark_items(df, benchmark, 0.05, block_chars)
    assert sorted(r.doc_id for r in clean.collect()) == sorted(d for d, text in docs if text not in leaked)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a long enough text")], "doc_id long, item_id long, text string")
    assert benchmark_matches(none, some).count() == benchmark_matches(some, none).count() == 0
