"""Tree queries and the traversal job over ``tree_nodes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import tree as ops
from tallyflow.plans.tables import table
from tallyflow.session import scratch_path


def _paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tree_paths(table(spark, data_dir, "tree_nodes")).checkpoint(eager=True)


def tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's root, depth and left/right path."""
    return _paths(spark, data_dir)


def _numbered(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    nodes = table(spark, data_dir, "tree_nodes")
    order = ops.traversal_order(_paths(spark, data_dir), kind)
    return order.join(nodes.select("node_id", "value"), "node_id").select(
        "node_id", "root_id", "value", "visit_order")


def preorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-order numbers within each tree."""
    return _numbered(spark, data_dir, "pre")


def inorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-order numbers within each tree."""
    return _numbered(spark, data_dir, "ino")


def postorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-order numbers within each tree."""
    return _numbered(spark, data_dir, "post")


def invalid_tree_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that break the forest."""
    return ops.invalid_tree_links(table(spark, data_dir, "tree_nodes"))


def tree_traversal_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Whole job: validate the links, number every tree three ways, write the table.

    Fails on a missing child, a shared child or a cycle; writes
    ``(node_id, root_id, depth, path, pre, ino, post)`` as parquet to ``dest``
    and returns it.
    """
    dest = dest or scratch_path(spark, "tree-job")
    ops.traversal_table(_paths(spark, data_dir)).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)
