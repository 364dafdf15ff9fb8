"""Text files: line numbers across blocks, merged files byte for byte, and the count job over folders."""

from __future__ import annotations

import os
import pathlib

import pytest

from tallyflow.plans import trades as plans
from tallyflow.sources import sinks
from tallyflow.sources.lines import read_lines


def _write(folder: str, files: dict[str, bytes]) -> list[str]:
    os.makedirs(folder)
    for name, content in files.items():
        pathlib.Path(folder, name).write_bytes(content)
    return [f"{folder}/{name}" for name in files]


def test_line_numbers_across_blocks(spark, tmp_out):
    lines = [f"line {i} " + "x" * (i % 40) for i in range(3000)]
    paths = _write(f"{tmp_out}/in", {"a.txt": "\n".join(lines).encode()})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = read_lines(spark, paths)
        assert got.rdd.getNumPartitions() >= 1 and os.path.getsize(paths[0]) > 5 * 8192
        assert [r.line for r in got.orderBy("line_no").collect()] == lines
        assert sorted(r.line_no for r in got.collect()) == list(range(1, 3001))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_merged_files_hold_every_byte_in_order(spark, tmp_out):
    contents = {f"f{i:02d}.txt": b"\n".join(b"%d,%d \r" % (i, j) if j % 3 else "é,\t".encode() for j in range(i % 7 + 1)) for i in range(40)}
    paths = _write(f"{tmp_out}/in", contents)
    rows = sinks.compact_files(spark, paths[::-1], f"{tmp_out}/out", num_files=4)
    files = sorted(pathlib.Path(f"{tmp_out}/out").glob("part-*"))
    assert len(files) == 4 and all(f.stat().st_size for f in files)
    assert b"".join(f.read_bytes() for f in files) == b"".join(contents[name] + b"\n" for name in sorted(contents))
    assert [r.seq for r in rows.orderBy("file", "line_no").collect()] == list(range(1, rows.count() + 1))


def test_trade_files_job(spark, tmp_out):
    users = _write(f"{tmp_out}/users", {"u1": b"ann,2020-01-01\r\nbob,null\nbad", "u2": b"ann,2021-01-01"})
    _write(f"{tmp_out}/trades", {"t1": b"1,ann,2.00,2024-01-01\n2,cat,1,x", "t2": b"3,ann\rx", "t3": b"\n 4, bob ,1"})
    for _ in range(2):
        got = plans.trade_files_job(spark, f"{tmp_out}/users", f"{tmp_out}/trades", f"{tmp_out}/out", num_files=2)
        assert {r.user_id: (r.reg_date, r.trans_count) for r in got.collect()} == {"ann": ("2021-01-01", 2), "bob": (None, 1), "cat": (None, 1)}
    bad = {(r.kind, r.file, r.line_no, r.reason) for r in spark.read.parquet(f"{tmp_out}/out/malformed").collect()}
    assert bad == {("user", "u1", 3, "too_few_fields"), ("trade", "t2", 2, "too_few_fields")}
    assert len(list(pathlib.Path(f"{tmp_out}/out/trades").glob("part-*"))) == 2 and len(users) == 2
    with pytest.raises(FileNotFoundError):
        plans.trade_files_job(spark, f"{tmp_out}/users", f"{tmp_out}/nowhere", f"{tmp_out}/other")
    assert not os.path.exists(f"{tmp_out}/other")
