"""Order reports against counting each level for itself."""

from __future__ import annotations

import os

import pytest

from tallyflow.plans import orders as plans
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_subtotals(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(plans.order_subtotals(spark, data_dir), data_dir, plans.ORDER_SUBTOTALS_SQL, ["orders", "customer", "nation"])


def test_missing_nation_is_no_subtotal(spark, tmp_out):
    tables = {"orders": ([(1, 5, 2.0), (2, 5, None), (3, None, 4.0), (4, 77, 1.0)], "o_orderkey long, o_custkey long, o_totalprice double"),
              "customer": ([(5, 1, None)], "c_custkey long, c_nationkey long, c_mktsegment string"),
              "nation": ([(1, "X")], "n_nationkey long, n_name string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_out}/{name}.parquet")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in plans.order_subtotals(spark, tmp_out).collect()}
    assert got == {("nation_segment", "X", None): (2, 1, 2.0), ("nation_segment", None, None): (2, 1, 5.0), ("nation", "X", None): (2, 1, 2.0),
                   ("nation", None, None): (2, 1, 5.0), ("segment", None, None): (4, 2, 7.0), ("total", None, None): (4, 2, 7.0)}
