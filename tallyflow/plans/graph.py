"""Graph queries and the traversal job over ``vertices`` and ``edges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import graph as ops
from tallyflow.plans.tables import table
from tallyflow.session import scratch_path

BFS_SOURCE = "hub"


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vertex_positions(table(spark, data_dir, "vertices"))


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    positions = _positions(spark, data_dir).checkpoint(eager=True)
    graph = ops.undirected_edges(positions, table(spark, data_dir, "edges")).checkpoint(eager=True)
    return positions, graph


def vertex_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's declaration position and number of declarations."""
    return _positions(spark, data_dir)


def undirected_edges(spark: SparkSession, data_dir: str, invalid: str | None = None) -> DataFrame:
    """The symmetric edge table with resolved positions.

    Edges that name an undeclared vertex are left out and written as a
    parquet table to the new folder ``invalid``.
    """
    positions, edges = _positions(spark, data_dir).checkpoint(), table(spark, data_dir, "edges")
    ops.invalid_edges(positions, edges).write.parquet(invalid or scratch_path(spark, "invalid-edges"))
    return ops.undirected_edges(positions, edges)


def invalid_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges naming an undeclared vertex."""
    return ops.invalid_edges(_positions(spark, data_dir), table(spark, data_dir, "edges"))


def ordered_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours by position with rank and next neighbour."""
    return ops.ordered_neighbors(_graph(spark, data_dir)[1])


def adjacency_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse adjacency row per label."""
    positions, graph = _graph(spark, data_dir)
    return ops.adjacency_rows(positions, graph)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label with its component root."""
    positions, graph = _graph(spark, data_dir)
    return ops.connected_components(positions, graph)


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices and edges per component."""
    positions, graph = _graph(spark, data_dir)
    return ops.component_sizes(ops.connected_components(positions, graph), graph)


def bfs_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breadth-first visiting order over all components."""
    positions, graph = _graph(spark, data_dir)
    return ops.bfs_order(positions, ops.bfs_levels_from_first(positions, graph))


def dfs_order_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-first numbers of every component, over the tree of its breadth-first parents.

    A vertex's descendants in that tree are those numbered from its own
    ``visit_order`` to its ``last_order``.
    """
    positions, graph = _graph(spark, data_dir)
    levels = ops.bfs_levels_from_first(positions, graph).select("pos", "root_pos", "parent_pos").checkpoint(eager=True)
    labels = positions.select("label", "pos")
    return (levels.join(ops.depth_first_numbers(levels), "pos").join(labels, "pos")
            .join(labels.select(F.col("label").alias("root"), F.col("pos").alias("root_pos")), "root_pos")
            .join(labels.select(F.col("label").alias("parent"), F.col("pos").alias("parent_pos")), "parent_pos", "left")
            .select("label", "root", "parent", "visit_order", "last_order"))


def critical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose loss would split a component, and how many vertices each would cut off."""
    positions, graph = _graph(spark, data_dir)
    found = ops.critical_links(graph, ops.bfs_levels_from_first(positions, graph))
    ends = found.select(F.least("pos", "parent_pos").alias("src_pos"), F.greatest("pos", "parent_pos").alias("dst_pos"), "root_pos", "cut_off")
    for name in ("src", "dst", "root"):
        ends = ends.join(positions.select(F.col("label").alias(name), F.col("pos").alias(f"{name}_pos")), f"{name}_pos")
    return ends.select("src", "dst", "root", "cut_off")


def bfs_from_vertex(spark: SparkSession, data_dir: str, source: str = BFS_SOURCE) -> DataFrame:
    """Breadth-first search from one labelled vertex."""
    positions, graph = _graph(spark, data_dir)
    root = positions.where(F.col("label") == F.lit(source)).select("pos")
    return ops.bfs_order(positions, ops.bfs_levels(graph, root)).select(
        "label", "depth", "parent", "visit_order")


def graph_traversal_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: report bad edges, build the graph, write adjacency, BFS order and components.

    Each vertex's component is labelled by the root its breadth-first search
    started from, so the components come from the same rounds as the order.

    Writes parquet tables ``invalid_edges``, ``adjacency``, ``components`` and
    ``bfs_order`` under ``out`` and returns
    ``(label, pos, root, depth, parent, visit_order)``.
    """
    out = (out or scratch_path(spark, "graph-job")).rstrip("/")
    edges = table(spark, data_dir, "edges")
    positions, graph = _graph(spark, data_dir)
    ops.invalid_edges(positions, edges).write.mode("overwrite").parquet(f"{out}/invalid_edges")
    ops.adjacency_rows(positions, graph).write.mode("overwrite").parquet(f"{out}/adjacency")
    order = ops.bfs_order(positions, ops.bfs_levels_from_first(positions, graph))
    order.write.mode("overwrite").parquet(f"{out}/bfs_order")
    labels = positions.select("label", "pos")
    written = spark.read.parquet(f"{out}/bfs_order")
    (written.join(labels.select(F.col("label").alias("root"), F.col("pos").alias("root_pos")), "root")
     .select("label", "root", "root_pos")
     .write.mode("overwrite").parquet(f"{out}/components"))
    return (spark.read.parquet(f"{out}/bfs_order").join(labels, "label")
            .select("label", "pos", "root", "depth", "parent", "visit_order"))
