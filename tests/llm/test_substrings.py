"""Repeated passages against a dictionary of all windows."""

import random
import re

import pytest

from tallyflow.llm.substrings import level_lengths, remove_repeated_passages


def expected(rows, length):
    first = {}
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, words in split:
        for a in range(len(words) - length + 1):
            if i is not None:
                key = tuple(words[a:a + length])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for a in range(len(words) - length + 1):
            if i is not None and first[tuple(words[a:a + length])] < i:
                gone.update(range(a, a + length))
        out.append((i, len(words), len(gone), " ".join(w for a, w in enumerate(words) if a not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [3, 13, 20])
def test_matches_all_windows(spark, length):
    rng = random.Random(length)
    passages = [[rng.choice("abcdeé") * rng.randint(1, 3) for _ in range(rng.randint(5, 40))] for _ in range(12)]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(w for p in rng.choices(passages, k=rng.randint(1, 4))
                                                     for w in p[rng.randint(0, 4):])) for i in range(60)]
    rows += [(5, rows[5][1]), (None, rows[3][1]), (70, None), (71, ""), (72, "  \n"), (73, "x"),
             (74, " ".join(["same"] * 500)), (75, " ".join(["same"] * 300)), (76, "no break here " * 9)]
    df = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, known string")
    got = remove_repeated_passages(df.repartition(5), length).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows, length)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_levels_at_most_double():
    assert level_lengths(13) == [7, 13]
    assert level_lengths(50) == [7, 13, 25, 50]
