"""Grouped path operations against applying them one by one."""

from __future__ import annotations

import os
import random

import pytest

from tallyflow.operators import transactions as ops
from tallyflow.operators.graph import IterationLimitError
from tallyflow.plans import paths as plans

TXNS = "txn_id long, step long, kind string, path string, expected_version long, data string"


def replay(state, txns):
    """``state`` and ``txns`` as plain rows; the tree and the outcomes after all groups."""
    tree, outcomes, groups = {p: (d, v, None) for p, d, v in state}, {}, {}
    for row in sorted(set(txns), key=lambda r: r[:2]):
        groups.setdefault(row[0], []).append(row)
    for txn, rows in groups.items():
        trial, outcomes[txn] = dict(tree), (True, None, None)
        for _, step, kind, path, expected, data in rows:
            held = trial.get(path)
            if kind == "create" and held is None:
                trial[path] = (data, 0, txn)
            elif kind in ("check", "set", "delete") and held and expected in (None, held[1]):
                if kind == "set":
                    trial[path] = (data, held[1] + 1, txn)
                elif kind == "delete":
                    del trial[path]
            else:
                outcomes[txn] = (False, step, path)
                break
        else:
            tree = trial
    return tree, outcomes


def check(spark, state, txns):
    tree, outcomes = replay(state, txns)
    before = spark.createDataFrame(state, "path string, data string, version long")
    rows = spark.createDataFrame(txns, TXNS)
    got = ops.transaction_outcomes(before, rows)
    assert {r.txn_id: tuple(r)[1:] for r in got.collect()} == outcomes
    assert {r.path: tuple(r)[1:] for r in ops.apply_transactions(before, rows, got).collect()} == tree


@pytest.mark.parametrize("seed", [1, 2])
def test_random_groups(spark, seed):
    rng = random.Random(seed)
    names = [f"/p{i}" for i in range(6)]
    txns = []
    for txn in range(150):
        for step in range(1, rng.randint(2, 6)):
            kind = rng.choice(("check", "set", "set", "create", "delete", "touch" if rng.random() < .1 else "set"))
            version = rng.choice((None, None, 0, 1, 2)) if kind != "create" else None
            txns.append((txn, step, kind, "/hot" if rng.random() < .3 else rng.choice(names), version, rng.choice((None, "", "x", f"{txn}"))))
    check(spark, [("/hot", "h", 3), ("/p0", None, 0), ("/alone", "a", 7)], txns + txns[:9])


def test_a_chain_of_groups_that_depend_on_each_other(spark):
    # each group sets the path if it has the version that the last one but one left; every other one fails
    txns = [(i, 1, "set", "/a", i // 2, str(i)) for i in range(24)]
    check(spark, [("/a", "", 0)], txns)
    rows = spark.createDataFrame(txns, TXNS)
    state = spark.createDataFrame([("/a", "", 0)], "path string, data string, version long")
    with pytest.raises(IterationLimitError):
        ops.transaction_outcomes(state, rows, max_rounds=2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_logged_tree(spark, data_root, folder, tmp_out):
    data_dir = os.path.join(data_root, folder)
    state = [(r.path, r.data, r.version) for r in plans.path_state(spark, data_dir).collect()]
    txns = [tuple(r) for r in spark.read.parquet(f"{data_dir}/path_txns.parquet").select(*[c.split()[0] for c in TXNS.split(", ")]).collect()]
    tree, outcomes = replay(state, txns)
    out = f"{tmp_out}/applied"
    assert {r.path: (r.data, r.version, r.txn_id) for r in plans.path_transactions(spark, data_dir, out).collect()} == tree
    assert {r.txn_id: tuple(r)[1:] for r in spark.read.parquet(f"{out}/outcomes").collect()} == outcomes
