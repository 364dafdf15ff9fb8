"""Streams equal their batch forms, across several micro-batches and a restart."""

from __future__ import annotations

import os
import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq

from tallyflow.operators import feed as feed_ops
from tallyflow.operators import paths as path_ops
from tallyflow.plans import feed as feed_plans
from tallyflow.plans import paths as path_plans
from tallyflow.plans import streams
from tallyflow.plans import trades as trade_plans
from tallyflow.plans import words as word_plans
from tallyflow.streaming import counts, feed, paths
from tallyflow.streaming.runner import stream_table
from tests.oracle import spark_rows


def _split(src: str, folder: str, order: str, parts: int) -> list[str]:
    """Write a table as ``parts`` parquet files, in ``order``; returns the paths."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    out = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        out.append(path)
    return out


def _staged(tmp_out, src, order, parts=4):
    """All parts split into a holding folder; the stream folder starts with half of them.

    The file source takes new files in modification-time order, so each
    copy gets a later time than the one before, modelling arrival order.
    """
    holding = _split(src, os.path.join(tmp_out, "all"), order, parts)
    live = os.path.join(tmp_out, "live")
    os.makedirs(live)
    clock = [time.time() - 3600]

    def arrive(path):
        target = shutil.copy(path, live)
        clock[0] += 10
        os.utime(target, (clock[0], clock[0]))

    for path in holding[: parts // 2]:
        arrive(path)

    def release(extra=()):
        for path in [*holding[parts // 2:], *extra]:
            arrive(path)

    return live, release


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_trade_counts_survive_restart(spark, small_dir, tmp_out):
    live, release = _staged(tmp_out, f"{small_dir}/trade_lines.parquet", "line_no")
    out, ckpt = f"{tmp_out}/counts", f"{tmp_out}/ckpt"
    run = lambda: counts.maintain_table(
        spark, counts.trade_counts_stream(stream_table(spark, live, max_files_per_trigger=1)), out, ckpt)
    run()
    release()
    got = run()
    want = trade_plans.count_lines_by_user(trade_plans.read_trades(spark, small_dir))
    _same(got.select("user_id", "trans_count"), want)


def test_word_counts_and_top_words_survive_restart(spark, small_dir, tmp_out):
    live, release = _staged(tmp_out, f"{small_dir}/word_lines.parquet", "line_no")
    ckpt, top_ckpt = f"{tmp_out}/ckpt", f"{tmp_out}/top_ckpt"

    def run():
        got = counts.maintain_table(spark, counts.word_counts_stream(
            stream_table(spark, live, max_files_per_trigger=1)), f"{tmp_out}/counts", ckpt)
        top = counts.maintain_top_words(spark, stream_table(spark, live, max_files_per_trigger=1),
                                        f"{tmp_out}/top", top_ckpt)
        return got, top

    run()
    release()
    got, top = run()
    _same(got, word_plans.merge_word_counts(spark, small_dir))
    _same(top, word_plans.top_words(spark, small_dir))


def test_path_watch_survives_restart_and_drops_replays(spark, small_dir, tmp_out):
    live, release = _staged(tmp_out, f"{small_dir}/path_log.parquet", "seq")
    # A replayed write: the first log row again, arriving last.
    replay = os.path.join(tmp_out, "part-999.parquet")
    pq.write_table(pq.read_table(f"{small_dir}/path_log.parquet").sort_by("seq").slice(0, 1), replay)
    out, ckpt = f"{tmp_out}/out", f"{tmp_out}/ckpt"
    run = lambda: paths.run_path_watch(spark, stream_table(spark, live, max_files_per_trigger=1), out, ckpt)
    run()
    release([replay])
    run()
    _same(paths.read_events(spark, out, "value_changes"), path_plans.value_changes(spark, small_dir))
    _same(paths.read_events(spark, out, "child_events"), path_plans.child_events(spark, small_dir))
    _same(paths.snapshot(spark, out), path_plans.path_state(spark, small_dir))


def test_feeds_survive_restart(spark, small_dir, tmp_out):
    # Messages arrive out of time order: files are cut by message id, not time.
    live, release = _staged(tmp_out, f"{small_dir}/messages.parquet", "message_id")
    sources = feed_ops.feed_sources(spark.read.parquet(f"{small_dir}/accounts.parquet"),
                                    spark.read.parquet(f"{small_dir}/follows.parquet"))
    out, ckpt = f"{tmp_out}/out", f"{tmp_out}/ckpt"
    run = lambda: feed.maintain_feeds(spark, stream_table(spark, live, max_files_per_trigger=1), sources, out, ckpt)
    run()
    release()
    got = run()
    _same(got, feed_plans.recent_feeds(spark, small_dir))


def test_path_watch_counts_a_write_repeated_in_one_batch_once(spark, small_dir, tmp_out):
    log = pq.read_table(f"{small_dir}/path_log.parquet").sort_by("seq").slice(0, 60)
    live = os.path.join(tmp_out, "live")
    os.makedirs(live)
    put = log.column("op").to_pylist().index("put")
    # The same put twice in one file, as a redelivered commit would arrive.
    pq.write_table(pa.concat_tables([log, log.slice(put, 1)]), os.path.join(live, "part-000.parquet"))
    out = f"{tmp_out}/out"
    paths.run_path_watch(spark, stream_table(spark, live), out, f"{tmp_out}/ckpt")
    want = spark.createDataFrame(log.to_pandas())
    _same(paths.read_events(spark, out, "value_changes"), path_ops.value_changes(want))
    _same(paths.read_events(spark, out, "child_events"), path_ops.child_events(want))
    _same(paths.snapshot(spark, out), path_ops.path_state(want))


def test_path_watch_restarts_after_an_interrupted_first_batch(spark, small_dir, tmp_out):
    live = os.path.join(tmp_out, "live")
    os.makedirs(live)
    pq.write_table(pq.read_table(f"{small_dir}/path_log.parquet").sort_by("seq").slice(0, 80),
                   os.path.join(live, "part-000.parquet"))
    out = f"{tmp_out}/out"
    # What a task attempt leaves behind when the first micro-batch dies mid-write.
    os.makedirs(f"{out}/path_changes/batch_id=0/_temporary/0")
    paths.run_path_watch(spark, stream_table(spark, live), out, f"{tmp_out}/ckpt")
    want = spark.read.parquet(live)
    _same(paths.snapshot(spark, out), path_ops.path_state(want))


def test_stream_reads_a_table_of_part_files(spark, small_dir, tmp_out):
    lines = spark.read.parquet(f"{small_dir}/trade_lines.parquet")
    lines.repartition(5).write.parquet(f"{tmp_out}/tables/trade_lines.parquet")
    rows = lambda folder: sorted(map(tuple, streams.streaming_trade_counts(spark, folder).collect()), key=str)
    assert rows(f"{tmp_out}/tables") == rows(small_dir)
