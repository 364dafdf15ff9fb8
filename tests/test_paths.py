"""Path-log change feeds against reference SQL and the sample log."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tallyflow.operators import paths as ops
from tallyflow.plans import incremental
from tallyflow.plans import paths as plans
from tests.oracle import assert_same

ORACLE_CASES = [
    ("value_changes", plans.VALUE_CHANGES_SQL),
    ("child_events", plans.CHILD_EVENTS_SQL),
    ("path_state", plans.PATH_STATE_SQL),
    ("path_usage", plans.PATH_USAGE_SQL),
    ("current_children", plans.CURRENT_CHILDREN_SQL),
    ("path_history_job", plans.PATH_HISTORY_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(plans, name)(spark, data_dir), data_dir, sql, ["path_log"])


def sample_log(spark):
    """The sample log on one path: two puts, a repeat, two deletes and a put."""
    rows = [(1, "put", "hello"), (2, "put", "world"), (3, "put", "world"), (4, "delete", None),
            (5, "delete", None), (6, "put", "again")]
    base = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(s, "/zk-huey/cnode", op, d, base + dt.timedelta(seconds=s)) for s, op, d in rows],
                                 "seq long, path string, op string, data string, ts timestamp")


def test_sample_value_changes(spark):
    got = [(r.seq, r.data) for r in ops.value_changes(sample_log(spark), after_seq=1).orderBy("seq").collect()]
    assert got == [(2, "world"), (3, "world"), (4, None), (6, "again")]


def test_sample_child_events(spark):
    got = [(r.seq, r.parent, r.event, r.data) for r in ops.child_events(sample_log(spark)).orderBy("seq").collect()]
    assert got == [(1, "/zk-huey", "CHILD_ADDED", "hello"), (2, "/zk-huey", "CHILD_UPDATED", "world"),
                   (3, "/zk-huey", "CHILD_UPDATED", "world"), (4, "/zk-huey", "CHILD_REMOVED", "world"),
                   (6, "/zk-huey", "CHILD_ADDED", "again")]


def test_sample_state(spark):
    (row,) = ops.path_state(sample_log(spark)).collect()
    assert (row.data, row.created_seq, row.modified_seq, row.version) == ("again", 6, 6, 0)


def test_with_ancestors(spark):
    df = spark.createDataFrame([("/a/b/c",), ("/a",), ("/x/y",)], "path string")
    got = sorted(tuple(r) for r in ops.with_ancestors(df).collect())
    assert got == [("/a", 1, None, True), ("/a/b", 2, "/a", False), ("/a/b/c", 3, "/a/b", True),
                   ("/x", 1, None, False), ("/x/y", 2, "/x", True)]


def test_ancestors_of_paths_without_a_leading_slash(spark):
    df = spark.createDataFrame([("a/b",), ("/",), ("",), ("c",), (None,)], "path string")
    assert sorted(tuple(r) for r in ops.with_ancestors(df).collect()) == [
        ("", 0, None, True), ("/", 0, None, True), ("a", 1, None, False), ("a/b", 2, "a", True), ("c", 1, None, True)]


def test_history_restores_earlier_trees_however_the_log_is_cut(spark, tmp_out):
    log = sample_log(spark)
    periods = {(1, 2, "hello", 1), (2, 4, "world", 2), (6, None, "again", 1)}
    for cuts in ([6], [1, 2, 3, 4, 5, 6], [3, 3, 2, 6, 6]):
        root = f"{tmp_out}/{len(cuts)}"
        for seq in cuts:
            history = incremental.apply_path_batch(spark, root, log.where(f"seq <= {seq}"))
        assert {tuple(r)[1:] for r in history.collect()} == periods
    for seq, data in enumerate(["hello", "world", "world", None, None, "again"], 1):
        held = history.where(f"from_seq <= {seq} AND (to_seq IS NULL OR to_seq > {seq})").collect()
        assert [r.data for r in held] == ([data] if data else [])
