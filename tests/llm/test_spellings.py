"""Spelling forms against a comparison of all words with each other."""

import random
from collections import Counter

import pytest

from tallyflow.llm import spellings
from tallyflow.llm.spellings import near_words, spelling_forms, text_words


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def model(counts):
    """``{word: (form, root, n, n_near, form_n)}``"""
    form, found = {}, {}
    for w, n in counts.items():
        others = sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v))
        if others and counts[others[0]] >= 10 * n:
            form[w] = others[0]
        found[w] = len(others)
    out = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, found[w], counts.get(form.get(w)))
    return out


def made_up_words():
    """Words with few letters, so that many have equal letter counts, and their misspellings."""
    rng = random.Random(7)
    counts = Counter()
    for _ in range(160):
        word = "".join(rng.choice("abcéÿ" if rng.random() < .3 else "abct") for _ in range(rng.randint(7, 9)))
        counts[word] += rng.choice((1, 2, 3, 30, 400))
        for _ in range(5):
            at, c = rng.randrange(len(word)), rng.choice("abtéz")
            counts[rng.choice((word[:at] + word[at + 1:], word[:at] + c + word[at:], word[:at] + c + word[at + 1:]))] += rng.choice((1, 2, 20))
    return counts


@pytest.mark.parametrize("cell_words", [40, spellings.CELL_WORDS])
def test_forms_equal_a_comparison_of_all_words(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spellings, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spellings, "_LEAF", 8)
    monkeypatch.setattr(spellings, "SAMPLE_WORDS", 300)
    counts = made_up_words()
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int")
    words = rows.selectExpr("word", "explode(sequence(1, n)) AS n")
    got = spelling_forms(words).collect()
    wanted = model({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    assert len(got) == len(wanted) and {r.word: tuple(r)[1:] for r in got} == wanted
    assert sum(r.form is not None for r in got) > 50


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Éa-B2c\nÀ×ß", 0), (1, None, 0), (None, "", 0), (2, "don't Ωx", 0)], "doc_id long, text string, word int")
    assert sorted(r.word for r in text_words(docs).collect()) == sorted(["Éa", "b", "c", "À×ß", "don", "t", "x"])
    assert spelling_forms(text_words(docs)).count() == 0


def test_very_long_and_very_short_words(spark):
    counts = {"a" * 50_000: 3, "a" * 50_001: 5, "b": 2, "bc": 2, "c": 9}
    got = {r.word: (r.n_near, r.near_n) for r in near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert got == {"a" * 50_000: (1, 5), "a" * 50_001: (1, 3), "b": (2, 9), "bc": (2, 9), "c": (2, 2)}
