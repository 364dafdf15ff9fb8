"""Trade counts: parsing rules, full outer match, two-stage counts, sinks."""

from __future__ import annotations

import os
import pathlib

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import trades as ops
from tallyflow.plans import trades as plans
from tallyflow.sources import records, sinks
from tests.oracle import assert_same

LINE_TABLES = ["user_lines", "trade_lines"]

ORACLE_CASES = [
    ("read_users", plans.READ_USERS_SQL),
    ("read_trades", plans.READ_TRADES_SQL),
    ("clean_lines", plans.CLEAN_LINES_SQL),
    ("malformed_line_quarantine", plans.MALFORMED_LINES_SQL),
    ("tagged_union", plans.TAGGED_UNION_SQL),
    ("with_salt", plans.WITH_SALT_SQL),
    ("user_trade_counts", plans.USER_TRADE_COUNTS_SQL),
    ("partial_trade_counts", plans.PARTIAL_TRADE_COUNTS_SQL),
    ("merge_trade_counts", plans.USER_TRADE_COUNTS_SQL),
    ("salted_trade_counts", plans.USER_TRADE_COUNTS_SQL),
    ("bucket_histogram", plans.BUCKET_HISTOGRAM_SQL),
    ("unmatched_trade_users", plans.UNMATCHED_TRADE_USERS_SQL),
    ("top_trading_users", plans.TOP_TRADING_USERS_SQL),
    ("cohort_trade_job", plans.COHORT_TRADES_SQL),
    ("trade_statement_job", plans.TRADE_STATEMENTS_SQL),
    ("trade_count_job", plans.USER_TRADE_COUNTS_SQL),
    ("salted_trade_count_job", plans.USER_TRADE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(plans, name)(spark, data_dir), data_dir, sql, LINE_TABLES)


def _lines(spark, rows):
    return spark.createDataFrame([("f", i + 1, r) for i, r in enumerate(rows)],
                                 "file string, line_no bigint, line string")


def _counts(spark, users, trades):
    u = records.read_users(_lines(spark, users), "drop")
    t = records.read_trades(_lines(spark, trades), "drop")
    return {r.user_id: (r.reg_date, r.trans_count) for r in ops.user_trade_counts(u, t).collect()}


def test_full_outer_match(spark):
    assert _counts(spark, ["a,2020-01-01"], ["1,b"]) == {"a": ("2020-01-01", 0), "b": (None, 1)}


def test_repeated_user_lines_keep_greatest_date(spark):
    got = _counts(spark, ["a,2020-01-01", "a,2021-01-01", "a,null"], ["1,a"])
    assert got == {"a": ("2021-01-01", 1)}


def test_every_trade_line_counts(spark):
    assert _counts(spark, [], ["1,a", "1,a"]) == {"a": (None, 2)}


def test_id_trimmed_date_not(spark):
    got = records.read_users(_lines(spark, ["\ta , 2020-01-01\r", "b,,x", "c,null", "d,2018-01-02 10:01:00"]),
                             "drop").collect()
    assert [(r.user_id, r.reg_date) for r in got] == [
        ("a", " 2020-01-01"), ("b", None), ("c", None), ("d", "2018-01-02 10:01:00")]


def test_malformed_lines_fail_or_drop(spark):
    bad = _lines(spark, ["a", "a,", "ok,2020-01-01", "  "])
    assert [r.user_id for r in records.read_users(bad, "drop").collect()] == ["ok"]
    with pytest.raises(Exception, match="malformed user line"):
        records.read_users(bad, "fail").select("user_id").collect()
    trades = _lines(spark, ["1,,5.00", "2", "3,x,n/a,2024-02-31", "4,y,30,2024-02-01,extra"])
    rows = records.read_trades(trades, "drop").collect()
    assert [(r.trans_id, r.user_id, r.amount, r.trans_date) for r in rows] == [
        ("3", "x", None, None), ("4", "y", __import__("decimal").Decimal("30.00"),
                                 __import__("datetime").date(2024, 2, 1))]


def test_quarantine_reasons(spark):
    users = _lines(spark, ["a", ",2020-01-01", "", "x,1"])
    trades = _lines(spark, ["1", "2,  ,3", "3,u"])
    got = sorted((r.kind, r.line_no, r.reason) for r in records.malformed_lines(users, trades).collect())
    assert got == [("trade", 1, "too_few_fields"), ("trade", 2, "empty_user_id"),
                   ("user", 1, "too_few_fields"), ("user", 2, "empty_user_id")]


@pytest.mark.parametrize("buckets", [1, 3, 10, 64])
def test_salted_equals_direct_for_any_bucket_count(spark, small_dir, buckets):
    users = plans.read_users(spark, small_dir)
    trades = plans.read_trades(spark, small_dir)
    direct = sorted(ops.user_trade_counts(users, trades).collect())
    salted = sorted(ops.salted_trade_counts(users, trades, buckets).collect())
    assert direct == salted


def test_digit_salt(spark):
    df = spark.createDataFrame([("0000000000017",), ("12a",), ("",), ("9" * 45,)], "trans_id string")
    got = [r.salt for r in ops.with_salt(df, 10).collect()]
    assert got == [7, 0, 0, 9]


def test_hashed_salt_is_even_when_all_trades_share_one_id(spark):
    trades = spark.range(10000).selectExpr("'f' AS file", "id AS line_no", "'u' AS user_id", "'same' AS trans_id")
    sizes = [r["count"] for r in ops.with_hashed_salt(trades, 10).groupBy("salt").count().collect()]
    assert len(sizes) == 10 and all(abs(n - 1000) <= 300 for n in sizes)


def test_counts_round_trip_with_blank_lines(spark, tmp_out):
    counts = spark.createDataFrame([("b", None, 3), ("a", "2020-01-01", 0)],
                                   "user_id string, reg_date string, trans_count bigint")
    sinks.write_counts(counts, tmp_out + "/c", num_files=1)
    text = open([os.path.join(tmp_out, "c", f) for f in os.listdir(tmp_out + "/c")
                 if f.startswith("part-")][0]).read()
    assert text == "a\t2020-01-01\t0\nb\tnull\t3\n"
    with open(tmp_out + "/part-blank", "w") as fh:
        fh.write("a\t2020-01-01\t0\n\nb\tnull\t3\n\n")
    back = sorted(sinks.read_counts(spark, tmp_out + "/part-blank").collect())
    assert [tuple(r) for r in back] == [("a", "2020-01-01", 0), ("b", None, 3)]


def test_written_files_sorted_within(spark, small_dir, tmp_out):
    rows = plans.write_counts(spark, small_dir, dest=tmp_out + "/w")
    per_file = {}
    for r in rows.withColumn("_i", F.monotonically_increasing_id()).orderBy("_i").collect():
        per_file.setdefault(r.file, []).append(r.user_id)
    for ids in per_file.values():
        assert ids == sorted(ids, key=lambda s: s.encode("utf-8"))


def test_salted_job_reuses_stored_partials(spark, small_dir, tmp_out):
    first = sorted(plans.salted_trade_count_job(spark, small_dir, work=tmp_out + "/job").collect())
    markers = lambda: {p: p.stat().st_mtime for p in pathlib.Path(tmp_out, "job").glob("partials-*/_SUCCESS")}
    before = markers()
    again = sorted(plans.salted_trade_count_job(spark, small_dir, work=tmp_out + "/job").collect())
    assert markers() == before and len(before) == 1
    assert first == again
    plans.salted_trade_count_job(spark, small_dir, work=tmp_out + "/job", buckets=3)
    assert len(markers()) == 2  # other buckets need partials of their own


def test_failed_write_keeps_earlier_output(spark, tmp_out):
    counts = spark.createDataFrame([("a", None, 1)], "user_id string, reg_date string, trans_count bigint")
    sinks.write_counts(counts, tmp_out + "/c")
    broken = counts.withColumn("user_id", F.raise_error(F.lit("broken on purpose for this test")).cast("string"))
    with pytest.raises(Exception, match="broken on purpose"):
        sinks.write_counts(broken, tmp_out + "/c")
    assert [r.trans_count for r in sinks.read_counts(spark, tmp_out + "/c/part-*").collect()] == [1]
    sinks.write_counts(counts.withColumn("trans_count", F.lit(2)), tmp_out + "/c")
    assert [r.trans_count for r in sinks.read_counts(spark, tmp_out + "/c/part-*").collect()] == [2]


def test_ids_with_inner_tab_round_trip(spark, tmp_out):
    counts = spark.createDataFrame([("ça\tmo", "2016-06-04", 2), ("b", None, 0)],
                                   "user_id string, reg_date string, trans_count bigint")
    sinks.write_counts(counts, tmp_out + "/c")
    back = sorted(tuple(r) for r in sinks.read_counts(spark, tmp_out + "/c/part-*").collect())
    assert back == [("b", None, 0), ("ça\tmo", "2016-06-04", 2)]
    partials = spark.createDataFrame([("ça\tmo", 3, None, 5)],
                                     "user_id string, salt int, reg_date string, trans_count bigint")
    sinks.write_partials(partials, tmp_out + "/p")
    assert [tuple(r) for r in sinks.read_partials(spark, tmp_out + "/p").collect()] == [("ça\tmo", 3, None, 5)]
