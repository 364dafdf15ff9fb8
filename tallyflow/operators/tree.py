"""Binary-tree forests stored as node rows ``(node_id, value, left_id, right_id)``.

A root is a node that no row names as a child. Each node's root, depth and
path (``0`` for a left step, ``2`` for a right step) are found by pointer
jumping: every round a node adopts its ancestor's ancestor and prepends the
ancestor's path, so a tree of depth ``d`` resolves in about ``log2(d)``
rounds of one join on a unique key each, with a reliable checkpoint between
rounds.

Traversal numbers come from sorting by path within each tree: pre-order is
the path itself, in-order the path followed by ``1`` and post-order the path
followed by ``3`` (``0 < 1 < 2 < 3``). The numbering is done with the
distributed ordinals of :mod:`tallyflow.operators.ordering`, so a tree that
holds a large share of all nodes is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyflow.operators.ordering import global_ordinal, ordinal_within
from tallyflow.session import checkpoint_root, scratch_path


class InvalidForestError(ValueError):
    """The node table is not a forest: a missing child, a shared child or a cycle."""


class IterationLimitError(RuntimeError):
    """Pointer jumping did not finish within its round limit."""


def child_links(nodes: DataFrame) -> DataFrame:
    """``(child_id, parent_id, step)``: one row per non-NULL child slot."""
    left = nodes.where(F.col("left_id").isNotNull()).select(
        F.col("left_id").alias("child_id"), F.col("node_id").alias("parent_id"), F.lit("0").alias("step"))
    right = nodes.where(F.col("right_id").isNotNull()).select(
        F.col("right_id").alias("child_id"), F.col("node_id").alias("parent_id"), F.lit("2").alias("step"))
    return left.unionByName(right)


def _missing_children(nodes: DataFrame, links: DataFrame) -> DataFrame:
    return (links.join(nodes.select(F.col("node_id").alias("child_id")), "child_id", "left_anti")
            .select(F.col("parent_id").alias("node_id"), F.col("child_id").alias("other_id")).distinct())


def _shared_children(links: DataFrame) -> DataFrame:
    named = links.groupBy("child_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (links.join(named.select("child_id"), "child_id")
            .select(F.col("child_id").alias("node_id"), F.col("parent_id").alias("other_id")).distinct())


def _unreachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node_id`` of every node that no root leads down to.

    A node with one parent follows it, by pointer jumping, up to the next
    node with none (a root) or several (a junction). That takes one row per
    node and logarithmic rounds. When a round settles nobody, the rest hang on
    a cycle. Junctions are then reached from the roots, level by level, over
    the links between them.
    """
    ids = nodes.select("node_id").distinct()
    real = (links.select("child_id", "parent_id").distinct()
            .join(ids.withColumnRenamed("node_id", "child_id"), "child_id", "left_semi").checkpoint())
    parents = real.groupBy("child_id").agg(F.count(F.lit(1)).alias("_n"), F.min("parent_id").alias("stop")).checkpoint()
    single = parents.where("_n = 1").select(F.col("child_id").alias("node_id"), "stop")
    ends = (ids.join(single, "node_id", "left_anti").select("node_id").checkpoint())
    state = single.join(ends.select(F.col("node_id").alias("stop"), F.lit(True).alias("_end")), "stop", "left") \
        .select("node_id", "stop", F.coalesce("_end", F.lit(False)).alias("settled")).checkpoint()
    open_nodes, before = state.where("NOT settled").count(), None
    while open_nodes and open_nodes != before:
        up = state.select(F.col("node_id").alias("stop"), F.col("stop").alias("_next"), F.col("settled").alias("_settled"))
        moved = state.where("NOT settled").join(up, "stop").select("node_id", F.col("_next").alias("stop"),
                                                                   F.col("_settled").alias("settled"))
        state = state.where("settled").unionByName(moved).checkpoint()
        before, open_nodes = open_nodes, state.where("NOT settled").count()
    stops = state.where("settled").select("node_id", "stop").unionByName(ends.select("node_id", F.col("node_id").alias("stop")))
    junctions = parents.where("_n > 1").select("child_id")
    hops = (real.join(junctions, "child_id").join(stops.select(F.col("node_id").alias("parent_id"), "stop"), "parent_id")
            .select("child_id", "stop").distinct().checkpoint())
    reached = ends.join(junctions.withColumnRenamed("child_id", "node_id"), "node_id", "left_anti").checkpoint()
    newest = reached
    while not newest.isEmpty():
        newest = (hops.join(newest.withColumnRenamed("node_id", "stop"), "stop").select(F.col("child_id").alias("node_id"))
                  .distinct().join(reached, "node_id", "left_anti").checkpoint())
        reached = reached.unionByName(newest).checkpoint()
    good = stops.join(reached.withColumnRenamed("node_id", "stop"), "stop", "left_semi").select("node_id")
    return ids.join(good, "node_id", "left_anti")


def invalid_tree_links(nodes: DataFrame) -> DataFrame:
    """Every link that breaks the forest: ``(problem, node_id, other_id)``.

    ``missing_child``: a row naming a child id that is not a node;
    ``two_parents``: a node named as a child more than once, once per naming
    row; ``cycle``: a node not reachable downward from any root.
    """
    checkpoint_root(nodes.sparkSession)
    links = child_links(nodes)
    missing = _missing_children(nodes, links).select(F.lit("missing_child").alias("problem"), "*")
    real = links.join(nodes.select(F.col("node_id").alias("child_id")), "child_id", "left_semi")
    shared = _shared_children(real).select(F.lit("two_parents").alias("problem"), "*")
    cycles = _unreachable(nodes, links).select(F.lit("cycle").alias("problem"), "node_id", F.lit(None).cast("long").alias("other_id"))
    return missing.unionByName(shared).unionByName(cycles)


def _resolve_forest(nodes: DataFrame, links: DataFrame, work: str, max_rounds: int) -> DataFrame:
    """Pointer jumping over a forest where every node has at most one parent.

    Each node keeps its current ancestor ``anc``, the path ``seg`` from that
    ancestor down to itself and, once resolved, its ``root_id``. A round
    joins every unresolved node with its ancestor's row, once, on the
    ancestor's unique id, and is written to ``work`` with the number of nodes
    still unresolved measured during the write. In a forest every round
    resolves at least one more node, so a round that resolves none proves a
    cycle and raises :class:`InvalidForestError`.
    """
    spark = nodes.sparkSession
    up = links.select(F.col("child_id").alias("node_id"), F.col("parent_id").alias("anc"), F.col("step").alias("seg"))
    state = (nodes.select("node_id").join(up, "node_id", "left")
             .select("node_id", "anc", F.coalesce("seg", F.lit("")).alias("seg"),
                     F.when(F.col("anc").isNull(), F.col("node_id")).alias("root_id")))
    rounds = 0

    def write(df: DataFrame) -> int:
        seen = Observation()
        (df.observe(seen, F.sum(F.col("anc").isNotNull().cast("long")).alias("open"))
         .write.mode("overwrite").parquet(f"{work}/round={rounds}"))
        return seen.get["open"] or 0

    left = write(state)
    schema = spark.read.parquet(f"{work}/round=0").schema
    while left:
        if rounds >= max_rounds:
            raise IterationLimitError(f"tree paths did not resolve in {max_rounds} rounds")
        state = spark.read.schema(schema).parquet(f"{work}/round={rounds}")
        target = state.select(F.col("node_id").alias("anc"), F.col("anc").alias("_anc"),
                              F.col("seg").alias("_seg"), F.col("root_id").alias("_root"))
        jumped = (state.where(F.col("anc").isNotNull()).join(target, "anc")
                  .select("node_id", F.col("_anc").alias("anc"), F.concat("_seg", "seg").alias("seg"),
                          F.col("_root").alias("root_id")))
        rounds += 1
        now = write(state.where(F.col("anc").isNull()).unionByName(jumped))
        if now == left:
            raise InvalidForestError("links form a cycle")
        left = now
    return spark.read.schema(schema).parquet(f"{work}/round={rounds}").select("node_id", "root_id", "seg")


def tree_paths(nodes: DataFrame, max_rounds: int = 64, work: str | None = None) -> DataFrame:
    """``(node_id, root_id, depth, path)`` for every node of a valid forest.

    Raises :class:`InvalidForestError` on a child id that names no node, a
    node with two parents, or a cycle. Rounds are written under ``work``
    (a fresh folder under the shared checkpoint folder by default).
    """
    links = child_links(nodes).checkpoint(eager=True)
    if not _missing_children(nodes, links).isEmpty():
        raise InvalidForestError("a child id names no node")
    if not _shared_children(links).isEmpty():
        raise InvalidForestError("a node has two parents")
    work = (work or scratch_path(nodes.sparkSession, "tree-paths")).rstrip("/")
    done = _resolve_forest(nodes, links, work, max_rounds)
    return done.select("node_id", "root_id", F.length("seg").cast("int").alias("depth"), F.col("seg").alias("path"))


TRAVERSAL_SUFFIX = {"pre": "", "ino": "1", "post": "3"}


def traversal_order(paths: DataFrame, kind: str, name: str = "visit_order") -> DataFrame:
    """Number nodes within each tree in ``pre``, ``ino`` (in-order) or ``post`` order."""
    suffix = TRAVERSAL_SUFFIX[kind]
    keyed = paths.withColumn("_key", F.concat(F.col("path"), F.lit(suffix)))
    return ordinal_within(keyed, ["root_id"], ["_key"], name).drop("_key")


def traversal_table(paths: DataFrame) -> DataFrame:
    """``(node_id, root_id, depth, path, pre, ino, post)`` for every node.

    Each order sorts by tree first, so a tree holds the same block of
    ordinals in all three; one first ordinal per tree serves every order.
    """
    base = paths.select("node_id", "root_id", "path")
    out, first = paths, None
    for kind in ("pre", "ino", "post"):
        keyed = base.withColumn("_key", F.concat(F.col("path"), F.lit(TRAVERSAL_SUFFIX[kind])))
        ordered = global_ordinal(keyed, ["root_id", "_key"], f"_{kind}")
        if first is None:
            first = ordered.groupBy("root_id").agg(F.min(f"_{kind}").alias("_first"))
        out = out.join(ordered.select("node_id", f"_{kind}"), "node_id")
    out = out.join(first, "root_id")
    return out.select("node_id", "root_id", "depth", "path",
                      *[(F.col(f"_{k}") - F.col("_first") + 1).alias(k) for k in ("pre", "ino", "post")])
