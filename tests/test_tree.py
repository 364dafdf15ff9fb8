"""Tree paths, traversal numbers and link validation against a recursive model."""

from __future__ import annotations

import os

import pytest

from tallyflow.operators import tree as ops
from tallyflow.plans import tree as plans


def _model(rows):
    kids = {r[0]: (r[2], r[3]) for r in rows}
    named = {c for l, r in kids.values() for c in (l, r) if c is not None}
    out = {}
    for root in sorted(set(kids) - named):
        orders = {"pre": [], "ino": [], "post": []}

        def walk(n, path):
            out[n] = [root, len(path), path]
            orders["pre"].append(n)
            left, right = kids[n]
            if left is not None:
                walk(left, path + "0")
            orders["ino"].append(n)
            if right is not None:
                walk(right, path + "2")
            orders["post"].append(n)

        walk(root, "")
        for kind in ("pre", "ino", "post"):
            for i, n in enumerate(orders[kind]):
                out[n].append(i + 1)
    return {k: tuple(v) for k, v in out.items()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/tree_nodes.parquet").collect()]
    return data_dir, rows, _model(rows)


def test_job_matches_model(spark, case):
    data_dir, _, want = case
    got = {r.node_id: (r.root_id, r.depth, r.path, r.pre, r.ino, r.post)
           for r in plans.tree_traversal_job(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("name,index", [("preorder", 3), ("inorder", 4), ("postorder", 5)])
def test_single_orders(spark, case, name, index):
    data_dir, rows, want = case
    values = {r[0]: r[1] for r in rows}
    got = {r.node_id: (r.root_id, r.value, r.visit_order) for r in getattr(plans, name)(spark, data_dir).collect()}
    assert got == {n: (w[0], values[n], w[index]) for n, w in want.items()}


def test_valid_forest_has_no_bad_links(spark, case):
    data_dir, _, _ = case
    assert plans.invalid_tree_links(spark, data_dir).count() == 0


def _nodes(spark, rows):
    return spark.createDataFrame(rows, "node_id bigint, value int, left_id bigint, right_id bigint")


def test_sample_tree_orders(spark):
    # The nine-node sample tree: each node's value is its id.
    rows = [(6, 6, 3, 9), (3, 3, 1, 5), (9, 9, 7, None), (1, 1, None, 2), (5, 5, 4, None),
            (7, 7, None, 8), (2, 2, None, None), (4, 4, None, None), (8, 8, None, None)]
    table = {r.node_id: r for r in ops.traversal_table(ops.tree_paths(_nodes(spark, rows))).collect()}
    by = lambda k: [n for n, _ in sorted(((n, getattr(r, k)) for n, r in table.items()), key=lambda x: x[1])]
    assert by("pre") == [6, 3, 1, 2, 5, 4, 9, 7, 8]
    assert by("ino") == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert by("post") == [2, 1, 4, 5, 3, 8, 7, 9, 6]
    assert table[4].path == "020" and table[6].path == "" and table[8].depth == 3


def test_bad_links_reported_and_rejected(spark):
    rows = [(1, 0, 2, 9), (2, 0, None, None), (3, 0, 2, None), (4, 0, 5, None), (5, 0, 4, None)]
    nodes = _nodes(spark, rows)
    got = sorted((r.problem, r.node_id, r.other_id if r.other_id is not None else -1)
                 for r in ops.invalid_tree_links(nodes).collect())
    assert got == [("cycle", 4, -1), ("cycle", 5, -1), ("missing_child", 1, 9),
                   ("two_parents", 2, 1), ("two_parents", 2, 3)]
    with pytest.raises(ops.InvalidForestError):
        ops.tree_paths(nodes)
    with pytest.raises(ops.InvalidForestError, match="cycle"):
        ops.tree_paths(_nodes(spark, [(1, 0, None, None), (4, 0, 5, None), (5, 0, 4, None)]))


def test_double_links_and_deep_trees_are_judged(spark):
    # 1 and 2 name each other twice, with a chain below them; 100 to 160 is a chain with a junction at 130
    rows = [(1, 0, 2, 2), (2, 0, 1, 1)] + [(i, 0, i + 1, None) for i in range(10, 20)] + [(20, 0, None, None), (3, 0, 10, 77), (4, 0, None, 77)]
    rows[1] = (2, 0, 1, 3)
    rows += [(i, 0, i + 1, 130 if i == 120 else None) for i in range(100, 160)] + [(160, 0, None, None)]
    got = sorted((r.problem, r.node_id, r.other_id) for r in ops.invalid_tree_links(_nodes(spark, rows)).collect() if r.problem != "cycle")
    cycles = {r.node_id for r in ops.invalid_tree_links(_nodes(spark, rows)).where("problem = 'cycle'").collect()}
    assert got == [("missing_child", 3, 77), ("missing_child", 4, 77), ("two_parents", 2, 1), ("two_parents", 130, 120), ("two_parents", 130, 129)]
    assert cycles == {1, 2, 3, *range(10, 21)}


def test_empty_input(spark):
    assert ops.tree_paths(_nodes(spark, [])).count() == 0
