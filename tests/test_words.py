"""Word frequency: Java split rules, counts, top-k, sketches and the report."""

from __future__ import annotations

import os

import pytest

from tallyflow.operators import words as ops
from tallyflow.plans import words as plans
from tests.oracle import assert_same, duck_rows

ORACLE_CASES = [
    ("tokenize", plans.TOKENIZE_SQL),
    ("word_counts_by_source", plans.WORD_COUNTS_BY_SOURCE_SQL),
    ("merge_word_counts", plans.WORD_COUNTS_SQL),
    ("distinctive_words", plans.DISTINCTIVE_WORDS_SQL),
    ("top_words", plans.TOP_WORDS_SQL),
    ("write_word_report", plans.WORD_REPORT_SQL),
    ("word_frequency_table_job", plans.TOP_WORDS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(plans, name)(spark, data_dir), data_dir, sql, ["word_lines"])


def _split(spark, lines):
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "file string, line_no bigint, line string")
    out = {}
    for r in ops.tokenize(df).collect():
        out.setdefault(r.line_no, []).append((r.pos, r.word))
    return [[w for _, w in sorted(out.get(i, []))] for i in range(len(lines))]


def test_java_split_rules(spark):
    got = _split(spark, ["a,b,,", ",a", "", ",,", "a,,b", "a, A", "x,\t"])
    assert got == [["a", "b"], ["", "a"], [""], [], ["a", "", "b"], ["a", " A"], ["x", "\t"]]


def test_sample_corpus_top_words(spark):
    # The five small sample files of the original word-count exercise.
    lines = ["Hello,World", "Ali,World,nihao,zhongguo,alibaba,ba,alibaba", "Hello,World", "Ali,World",
             "Hello,World", "Ali,World", "Hello,World", "Ali,World,Ali,World", "Hello,World", "Ali,World,Ali,World"]
    df = spark.createDataFrame([(f"f{i // 2}", i % 2 + 1, l) for i, l in enumerate(lines)],
                               "file string, line_no bigint, line string")
    top = [(r.word, r["count"]) for r in ops.top_words(ops.word_counts(ops.tokenize(df))).orderBy("rank").collect()]
    assert top == [("World", 12), ("Ali", 7), ("Hello", 5), ("alibaba", 2), ("ba", 1), ("nihao", 1), ("zhongguo", 1)]


def test_cut_is_not_extended_for_ties(spark):
    df = spark.createDataFrame([("f", 1, ",".join(f"w{i:03d}" for i in range(101)))],
                               "file string, line_no bigint, line string")
    top = ops.top_words(ops.word_counts(ops.tokenize(df)), 100).collect()
    assert len(top) == 100 and max(r.word for r in top) == "w099"


def test_approx_top_words_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    _, exact = duck_rows(data_dir, plans.WORD_COUNTS_SQL, ["word_lines"])
    counts = dict(exact)
    n = sum(counts.values())
    c100 = sorted(counts.values(), reverse=True)[99]
    got = {r.word: r.est for r in plans.approx_top_words(spark, data_dir).collect()}
    assert len(got) <= 100
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.001 * n
        assert counts[word] >= c100 - 0.002 * n
    for word, c in counts.items():
        if c >= c100 + 0.002 * n:
            assert word in got


def test_approx_distinct_words(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    _, exact = duck_rows(data_dir, plans.WORD_COUNTS_SQL, ["word_lines"])
    est = plans.approx_distinct_words(spark, data_dir).collect()[0].words
    assert abs(est - len(exact)) <= 0.05 * len(exact)


def test_report_job_over_files_skips_missing(spark, tmp_out):
    src = os.path.join(tmp_out, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write("x,y\nx")  # no final newline: the last line must not fuse with the next file
    with open(os.path.join(src, "b.txt"), "w") as fh:
        fh.write("x,z\n")
    top = plans.word_frequency_job(spark, [os.path.join(src, n) for n in ("a.txt", "missing.txt", "b.txt")],
                                   os.path.join(tmp_out, "report"))
    assert [(r.rank, r.word, r["count"]) for r in top.orderBy("rank").collect()] == [
        (1, "x", 3), (2, "y", 1), (3, "z", 1)]
    report = [f for f in os.listdir(os.path.join(tmp_out, "report")) if f.startswith("part-")]
    assert len(report) == 1
    assert open(os.path.join(tmp_out, "report", report[0])).read() == "x:3\ny:1\nz:1\n"
