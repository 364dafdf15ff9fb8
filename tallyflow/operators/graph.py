"""Undirected graphs given as declared vertex labels and labelled edges.

A label's position is the smallest ``pos`` declared for it; an edge is valid
when both endpoints are declared. Positions are unique per label, so every
algorithm runs on positions (longs) and maps back to labels at the end.

Traversals run in synchronous rounds and are fully distributed:

* components use the alternating large-star / small-star rounds of Kiveris
  et al. (*Connected Components in MapReduce and Beyond*, 2014), which
  converge in O(log^2 n) rounds even on long chains, with every per-vertex
  minimum computed as a partially aggregated ``groupBy`` so a hub vertex
  never lands in one task whole;
* breadth-first order is the smallest array of positions over all
  shortest paths from the root (the first-in-first-out queue visits a
  level in its parents' order, each parent's new neighbours by position).
  Runs of degree-two vertices are walked end to end by pointer jumping, and
  the search then relaxes weighted hops between the other vertices, so a
  long chain costs logarithmic rounds instead of one round per level. With
  candidates compared by root first, the whole-graph search finds each
  component's first-declared root in the same rounds. Every round is
  written to the shared checkpoint folder, which also cuts the lineage.

Iterative operators raise at their round limit instead of returning a
partial answer.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.ordering import SortedGroups, global_ordinal, ordinal_within, with_adjacent
from tallyflow.session import scratch_path


class IterationLimitError(RuntimeError):
    """An iterative operator did not converge within its round limit."""


def vertex_positions(vertices: DataFrame) -> DataFrame:
    """``(label, pos, declarations)``: one row per distinct label, smallest ``pos``."""
    return vertices.groupBy("label").agg(F.min("pos").alias("pos"),
                                         F.count(F.lit(1)).alias("declarations"))


def undirected_edges(positions: DataFrame, edges: DataFrame) -> DataFrame:
    """``(src, dst, src_pos, dst_pos)``: both directions of every valid edge, once.

    Repeats and reversed repeats collapse before the endpoints are resolved;
    a self-loop appears once. Edges with an undeclared endpoint are left out
    (see :func:`invalid_edges`).
    """
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct())
    p = positions.select("label", "pos")
    return (both.join(p.withColumnRenamed("label", "src").withColumnRenamed("pos", "src_pos"), "src")
            .join(p.withColumnRenamed("label", "dst").withColumnRenamed("pos", "dst_pos"), "dst")
            .select("src", "dst", "src_pos", "dst_pos"))


def invalid_edges(positions: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges naming an undeclared vertex, as written:
    ``(src, dst, src_declared, dst_declared, rows)``."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("rows"))
    labels = positions.select("label", F.lit(True).alias("_declared"))
    marked = (pairs.join(labels.withColumnRenamed("label", "src").withColumnRenamed("_declared", "src_declared"),
                         "src", "left")
              .join(labels.withColumnRenamed("label", "dst").withColumnRenamed("_declared", "dst_declared"),
                    "dst", "left")
              .select("src", "dst", F.coalesce("src_declared", F.lit(False)).alias("src_declared"),
                      F.coalesce("dst_declared", F.lit(False)).alias("dst_declared"), "rows"))
    return marked.where(~(F.col("src_declared") & F.col("dst_declared")))


def ordered_neighbors(graph: DataFrame) -> DataFrame:
    """Each vertex's neighbours by ascending position, with rank and the next one.

    ``(label, neighbor, neighbor_pos, rank, next_neighbor)``. Numbering uses
    the distributed ordinals of :mod:`tallyflow.operators.ordering`, so a hub
    with a large share of all edges is spread over many tasks.
    """
    ranked = ordinal_within(graph, ["src_pos"], ["dst_pos"], "rank", keep_global="_g")
    nxt = with_adjacent(ranked, ["src_pos"], "_g", ["dst"], step=1, prefix="next_")
    return nxt.select(F.col("src").alias("label"), F.col("dst").alias("neighbor"),
                      F.col("dst_pos").alias("neighbor_pos"), F.col("rank").cast("int").alias("rank"),
                      F.col("next_dst").alias("next_neighbor"))


def adjacency_rows(positions: DataFrame, graph: DataFrame) -> DataFrame:
    """One sparse matrix row per label: ``(label, pos, neighbors, degree)``."""
    rows = graph.groupBy("src").agg(F.array_sort(F.collect_set("dst_pos")).alias("neighbors"))
    return (positions.select("label", "pos")
            .join(rows.withColumnRenamed("src", "label"), "label", "left")
            .select("label", "pos",
                    F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors"))
            .withColumn("degree", F.size("neighbors")))


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(a, b)`` with ``a < b``, self-loops dropped, once each."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex next to it.

    Repeated pairs are left in: the small-star step that always follows
    reads both directions and removes repeats, which saves a shuffle a round.
    """
    d = _both_ways(edges)
    low = d.groupBy("u").agg(F.min("v").alias("_m"))
    return (d.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.least("u", "_m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = d.groupBy("u").agg(F.min("v").alias("_m"))
    out = (d.join(low, "u").select(F.col("v").alias("a"), F.col("_m").alias("b"))
           .unionByName(low.select(F.col("u").alias("a"), F.col("_m").alias("b"))))
    return _canonical(out)


def _is_star_forest(edges: DataFrame) -> bool:
    """Every vertex is a centre (only the smaller end) or a leaf of exactly one edge."""
    ends = (edges.select(F.col("a").alias("x"), F.lit(0).alias("_leaf"))
            .unionByName(edges.select(F.col("b").alias("x"), F.lit(1).alias("_leaf"))))
    per = ends.groupBy("x").agg(F.sum("_leaf").alias("_as_leaf"), F.count(F.lit(1)).alias("_n"))
    bad = per.where((F.col("_as_leaf") > 1) | ((F.col("_as_leaf") >= 1) & (F.col("_n") > F.col("_as_leaf"))))
    return bad.limit(1).count() == 0


def component_roots(positions: DataFrame, graph: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(pos, root_pos)`` for every declared vertex: the smallest position
    connected to it. Raises :class:`IterationLimitError` after ``max_rounds``."""
    edges = _canonical(graph.select(F.col("src_pos").alias("a"), F.col("dst_pos").alias("b")))
    edges = edges.checkpoint(eager=True)
    rounds = 0
    while not _is_star_forest(edges):
        if rounds >= max_rounds:
            raise IterationLimitError(f"components did not converge in {max_rounds} rounds")
        edges = _small_star(_large_star(edges)).checkpoint(eager=True)
        rounds += 1
    leaf_root = edges.select(F.col("b").alias("pos"), F.col("a").alias("root_pos"))
    return (positions.select("pos").join(leaf_root, "pos", "left")
            .select("pos", F.coalesce("root_pos", "pos").alias("root_pos")))


def connected_components(positions: DataFrame, graph: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(label, root, root_pos)``: each label with its component's first-declared vertex."""
    roots = component_roots(positions, graph, max_rounds)
    labels = positions.select("label", "pos")
    return (labels.join(roots, "pos")
            .join(labels.select(F.col("label").alias("root"), F.col("pos").alias("root_pos")), "root_pos")
            .select("label", "root", "root_pos"))


def component_sizes(components: DataFrame, graph: DataFrame) -> DataFrame:
    """``(root, vertices, edges)``: distinct labels and distinct undirected
    valid edges (a self-loop once) of every component."""
    verts = components.groupBy("root").agg(F.count(F.lit(1)).alias("vertices"))
    undirected = graph.where(F.col("src_pos") <= F.col("dst_pos")).select(F.col("src").alias("label"))
    per_edge = undirected.join(components.select("label", "root"), "label")
    counts = per_edge.groupBy("root").agg(F.count(F.lit(1)).alias("edges"))
    return (verts.join(counts, "root", "left")
            .select("root", "vertices", F.coalesce("edges", F.lit(0)).cast("long").alias("edges")))


def observed_write(df: DataFrame, path: str, *metrics) -> dict:
    """Write ``df`` as parquet and return ``metrics`` computed during the write."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows"), *metrics).write.mode("overwrite").parquet(path)
    return seen.get


def bfs_walks(graph: DataFrame, roots: DataFrame | None, work: str, max_rounds: int = 64) -> DataFrame:
    """Walk every directed edge through degree-two vertices to the next stop.

    A *stop* is a root or a vertex whose number of neighbours (self-loops
    aside) is not two; every other vertex passes straight through. For each
    directed edge ``(u, v)`` the walk leaves ``u``, enters ``v`` and goes on
    through pass-through vertices until it reaches a stop. Returns
    ``(u, v, from_stop, stop, ring, length, seq)``: whether ``u`` is a stop,
    the stop reached, the number of edges walked and the vertices after
    ``u`` up to and including the stop.

    A cycle made only of pass-through vertices has no stop. Its walks end
    once they come back to their first vertex: ``ring`` is set, ``stop`` is
    NULL and ``seq`` goes once round the cycle, ending with ``u``.

    Pointer jumping doubles the length a walk covers each round, so a run of
    ``L`` pass-through vertices takes about ``log2(L)`` rounds; every round
    is a join on the unique edge key. Each round writes under ``work`` only
    the walks it moved, so a walk that has ended is written once.
    """
    spark = graph.sparkSession
    arcs = (graph.where(F.col("src_pos") != F.col("dst_pos"))
            .select(F.col("src_pos").alias("u"), F.col("dst_pos").alias("v")))
    through = (arcs.groupBy("u").agg(F.count(F.lit(1)).alias("_deg"), F.min("v").alias("_lo"),
                                     F.max("v").alias("_hi"))
               .where(F.col("_deg") == 2))
    if roots is not None:
        through = through.join(roots.select(F.col("pos").alias("u")), "u", "left_anti")
    through = through.select("u", "_lo", "_hi")
    passing = through.select(F.col("u").alias("v"), "_lo", "_hi")
    first = (arcs.join(passing, "v", "left")
             .join(through.select("u", F.lit(False).alias("_from_stop")), "u", "left")
             .select("u", "v", F.coalesce("_from_stop", F.lit(True)).alias("from_stop"),
                     F.when(F.col("_lo").isNull(), F.col("v")).alias("stop"), F.lit(False).alias("ring"),
                     F.lit(1).cast("long").alias("length"), F.array("v").alias("seq"),
                     F.when(F.col("_lo").isNotNull(), F.col("v")).alias("next_u"),
                     F.when(F.col("_lo").isNotNull(),
                            F.when(F.col("u") == F.col("_lo"), F.col("_hi")).otherwise(F.col("_lo")))
                     .alias("next_v")))
    open_walks = F.sum(F.col("next_u").isNotNull().cast("long")).alias("open")
    state = observed_write(first, f"{work}/round=0", open_walks)
    schema = spark.read.parquet(f"{work}/round=0").schema
    rounds = 0
    while state["open"]:
        if rounds >= max_rounds:
            raise IterationLimitError(f"run walks did not end in {max_rounds} rounds")
        # A round writes only the walks that jumped: the state after round r
        # is every walk that ended in an earlier round plus round r's open ones.
        written = spark.read.schema(schema).parquet(work)
        moving = (F.col("round") == F.lit(rounds)) & F.col("next_u").isNotNull()
        walks = written.where(F.col("next_u").isNull() | moving)
        ahead = walks.select(F.col("u").alias("next_u"), F.col("v").alias("next_v"),
                             F.col("stop").alias("_stop"), F.col("length").alias("_length"),
                             F.col("seq").alias("_seq"), F.col("next_u").alias("_nu"),
                             F.col("next_v").alias("_nv"))
        jumped = (written.where(moving).join(ahead, ["next_u", "next_v"])
                  .select("u", "v", "from_stop", F.col("_stop").alias("stop"),
                          (F.col("length") + F.col("_length")).alias("length"),
                          F.concat("seq", "_seq").alias("seq"),
                          F.col("_nu").alias("next_u"), F.col("_nv").alias("next_v")))
        back = F.col("stop").isNull() & F.array_contains("seq", F.col("u"))
        once_round = F.array_position("seq", F.col("u")).cast("int")
        jumped = jumped.select(
            "u", "v", "from_stop", "stop", back.alias("ring"),
            F.when(back, once_round.cast("long")).otherwise(F.col("length")).alias("length"),
            F.when(back, F.slice("seq", 1, once_round)).otherwise(F.col("seq")).alias("seq"),
            F.when(~back, F.col("next_u")).alias("next_u"), F.when(~back, F.col("next_v")).alias("next_v"))
        rounds += 1
        state = observed_write(jumped, f"{work}/round={rounds}", open_walks)
    return (spark.read.schema(schema).parquet(work).where(F.col("next_u").isNull())
            .select("u", "v", "from_stop", "stop", "ring", "length", "seq"))


def _offer(root: Column, depth: Column, path: Column) -> Column:
    return F.struct(root.alias("root"), depth.cast("long").alias("depth"), path.alias("path")).alias("best")


def _stop_search(hops: DataFrame, start: DataFrame, work: str, max_rounds: int) -> DataFrame:
    """Relax ``hops`` from ``start`` until no stop improves; ``(pos, best)`` per reached stop.

    ``best`` is ``(root, depth, path)`` and smaller is better. Only the stops
    improved in the previous round offer anything; a stop takes an offer
    that beats everything it held before. Each round is written under
    ``work``.
    """
    spark = hops.sparkSession
    state = observed_write(start.groupBy("pos").agg(F.min("best").alias("best")), f"{work}/round=0")
    schema = spark.read.parquet(f"{work}/round=0").schema
    kind = schema["best"].dataType
    rounds = 0
    while state["rows"]:
        if rounds >= max_rounds:
            raise IterationLimitError(f"breadth-first search exceeded {max_rounds} rounds")
        improved = spark.read.schema(schema).parquet(f"{work}/round={rounds}")
        offers = (hops.join(improved, "pos")
                  .select(F.col("stop").alias("pos"),
                          _offer(F.col("best.root"), F.col("best.depth") + F.col("length"),
                                 F.concat("best.path", "seq")).alias("_offer"),
                          F.lit(None).cast(kind).alias("_held")))
        held = (spark.read.schema(schema).parquet(work)
                .select("pos", F.lit(None).cast(kind).alias("_offer"), F.col("best").alias("_held")))
        better = (offers.unionByName(held).groupBy("pos")
                  .agg(F.min("_offer").alias("_offer"), F.min("_held").alias("_held"))
                  .where(F.col("_offer").isNotNull()
                         & (F.col("_held").isNull() | (F.col("_offer") < F.col("_held"))))
                  .select("pos", F.col("_offer").alias("best")))
        rounds += 1
        state = observed_write(better, f"{work}/round={rounds}")
    return spark.read.schema(schema).parquet(work).groupBy("pos").agg(F.min("best").alias("best"))


def _via_run_ends(walks: DataFrame, stops: DataFrame) -> DataFrame:
    """Offers to pass-through vertices from the stop at the far end of each of their walks."""
    return (walks.where(~F.col("from_stop") & F.col("stop").isNotNull())
            .join(stops.select(F.col("pos").alias("stop"), F.col("best").alias("_end")), "stop")
            .select(F.col("u").alias("pos"),
                    _offer(F.col("_end.root"), F.col("_end.depth") + F.col("length"),
                           F.concat("_end.path", F.slice(F.reverse("seq"), 2, F.size("seq") - 1),
                                    F.array("u")))))


def _from_run_minimum(walks: DataFrame, target: Column) -> DataFrame:
    """Offers from the smallest pass-through vertex on each walk, back along the walk to ``target``.

    The pass-through part of a walk is its sequence without its last vertex
    (a stop, or the walk's own start on a ring).
    """
    inner = F.slice("seq", 1, F.size("seq") - 1)
    low = F.array_min(inner)
    at = F.array_position("seq", low).cast("int")
    return (walks.where(F.size("seq") > 1)
                 .select(target.alias("pos"),
                         _offer(low, at, F.concat(F.reverse(F.slice("seq", 1, at)), F.array(target)))))


def _as_levels(best: DataFrame) -> DataFrame:
    path = F.col("best.path")
    return best.select("pos", F.col("best.root").alias("root_pos"), F.col("best.depth").cast("int").alias("depth"),
                       F.when(F.size(path) > 1, F.get(path, F.size(path) - 2)).alias("parent_pos"),
                       path.alias("path"))


def _fresh_folder(spark: SparkSession, work: str | None) -> str:
    """A folder of this search alone, so that it never reads rounds of an earlier one."""
    return f"{work.rstrip('/')}/{uuid4().hex}" if work else scratch_path(spark, "bfs")


def bfs_levels(graph: DataFrame, roots: DataFrame, max_rounds: int = 100000,
               work: str | None = None) -> DataFrame:
    """Breadth-first depth, parent and queue key of every vertex reached from ``roots``.

    ``roots`` has one column ``pos``; each root starts its own search and
    searches are assumed disjoint (roots of different components, or one
    root). Returns ``(pos, root_pos, depth, parent_pos, path)`` for every
    reached vertex. ``path`` is the smallest array of positions, compared
    element by element, over all shortest paths from the root: the queue
    visits a level in the order of its parents, and each parent's new
    neighbours by position, so sorting by ``(root_pos, depth, path)`` gives
    the first-in-first-out visiting order.

    A level-by-level search needs one round per level, and a long chain
    makes that hundreds of rounds. Runs of pass-through vertices are
    therefore first walked end to end (:func:`bfs_walks`, logarithmic
    rounds), the search then runs over stops only, with a walked run as one
    weighted hop, and each pass-through vertex finally takes the better of
    its two run ends. The stop search relaxes only the stops improved in the
    previous round; a smallest ``(depth, path)`` has smallest prefixes, so
    it converges in as many rounds as the most hops on a best path. Rounds
    are written to ``work``, which cuts the lineage.
    """
    spark = graph.sparkSession
    work = _fresh_folder(spark, work)
    walks = bfs_walks(graph, roots, f"{work}/walks")
    hops = (walks.where("from_stop").select(F.col("u").alias("pos"), "stop", "length", "seq")
            .checkpoint(eager=True))
    start = roots.select("pos", _offer(F.col("pos"), F.lit(0), F.array("pos")))
    stops = _stop_search(hops, start, f"{work}/stops", max_rounds)
    inner = _via_run_ends(walks, stops).groupBy("pos").agg(F.min("best").alias("best"))
    return _as_levels(stops.unionByName(inner))


def bfs_levels_from_first(positions: DataFrame, graph: DataFrame, max_rounds: int = 100000,
                          work: str | None = None) -> DataFrame:
    """:func:`bfs_levels` with every component searched from its smallest position.

    The roots need not be known in advance. Every vertex is a candidate root
    of itself and candidates compare by ``(root, depth, path)``, so the
    smallest position of a component wins everywhere in it. Its offers reach
    each vertex in as many rounds as a search from that root alone, and the
    components come out of the same rounds.

    Stops are the vertices whose number of neighbours is not two. A root
    inside a run is the smallest pass-through vertex of its run, and offers
    itself to both run ends along the run. A cycle with no stop gets its
    answer from its walks directly, as does any vertex whose root lies in
    its own run.
    """
    spark = graph.sparkSession
    work = _fresh_folder(spark, work)
    walks = bfs_walks(graph, None, f"{work}/walks")
    hops = (walks.where("from_stop").select(F.col("u").alias("pos"), "stop", "length", "seq")
            .checkpoint(eager=True))
    passing = walks.where(~F.col("from_stop")).select(F.col("u").alias("pos")).distinct()
    vertices = positions.select("pos").join(passing, "pos", "left_anti")
    start = (vertices.select("pos", _offer(F.col("pos"), F.lit(0), F.array("pos")))
             .unionByName(_from_run_minimum(walks.where("from_stop"), F.col("u"))))
    stops = _stop_search(hops, start, f"{work}/stops", max_rounds)
    inner = (_via_run_ends(walks, stops)
             .unionByName(_from_run_minimum(walks.where(~F.col("from_stop")), F.col("u")))
             .unionByName(passing.select("pos", _offer(F.col("pos"), F.lit(0), F.array("pos"))))
             .groupBy("pos").agg(F.min("best").alias("best")))
    return _as_levels(stops.unionByName(inner))


def bfs_order(positions: DataFrame, levels: DataFrame) -> DataFrame:
    """Label the levels and number the overall visiting sequence:
    ``(label, root, depth, parent, visit_order)``."""
    ordered = global_ordinal(levels, ["root_pos", "depth", "path"], "visit_order")
    labels = positions.select("label", "pos")
    return (ordered.join(labels, "pos")
            .join(labels.select(F.col("label").alias("root"), F.col("pos").alias("root_pos")), "root_pos")
            .join(labels.select(F.col("label").alias("parent"), F.col("pos").alias("parent_pos")),
                  "parent_pos", "left")
            .select("label", "root", "depth", "parent", "visit_order"))


def _jump_back(arcs: DataFrame, max_rounds: int) -> DataFrame:
    """``(arc, opened)`` for linked ``arcs (arc, before, opened)``: ``opened`` summed from the first arc up to each.

    Pointer jumping: each round, every open arc adds what the arc it points to
    has gathered, and points where that one pointed. A list of ``n`` arcs takes
    ``log2(n)`` rounds, and both join keys are unique. Rounds are written and read
    again, because a checkpoint keeps the planner's size estimate: each join
    squares it, and after 20 rounds the number itself takes megabytes.
    """
    spark, work, rounds = arcs.sparkSession, scratch_path(arcs.sparkSession, "numbers"), 0
    open_arcs = F.count("before").alias("open")
    state = observed_write(arcs.select("arc", "before", "opened"), f"{work}/round=0", open_arcs)
    while state["open"]:
        if rounds >= max_rounds:
            raise IterationLimitError(f"numbering did not end in {max_rounds} rounds")
        arcs = spark.read.parquet(f"{work}/round={rounds}")
        ahead = arcs.select(F.col("arc").alias("before"), F.col("before").alias("_before"), F.col("opened").alias("_opened"))
        rounds += 1
        state = observed_write(arcs.join(ahead, "before", "left")
                               .select("arc", F.col("_before").alias("before"), (F.col("opened") + F.coalesce("_opened", F.lit(0))).alias("opened")),
                               f"{work}/round={rounds}", open_arcs)
    return spark.read.parquet(f"{work}/round={rounds}").select("arc", "opened")


def depth_first_numbers(parents: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(pos, visit_order, last_order)``: depth-first numbers of a forest ``(pos, parent_pos)``.

    Each tree is numbered from 1 at its root; a vertex comes before its
    descendants, and children go by position, each with its whole subtree.
    ``last_order`` is the greatest number in the vertex's subtree.

    The walk round a tree enters and leaves each vertex but the root once.
    Every entry and exit knows the one before it from the vertex's parent, its
    previous sibling or its last child alone, and a vertex's number is one
    more than the entries up to its own. They are summed by pointer jumping,
    so neither deep trees nor a parent with very many children need a task of
    their own. Positions are below 2^62.
    """
    below = parents.where("parent_pos IS NOT NULL").select("pos", "parent_pos")
    beside = with_adjacent(global_ordinal(below, ["parent_pos", "pos"], "_o"), ["parent_pos"], "_o", ["pos"])
    inner = below.select(F.col("pos").alias("parent_pos"), F.lit(True).alias("_inner"))
    last = below.groupBy(F.col("parent_pos").alias("pos")).agg(F.max("pos").alias("_child"))
    linked = beside.join(inner, "parent_pos", "left").join(last, "pos", "left")

    def entry(c: str) -> Column:
        return 2 * F.col(c)

    def leaving(c: str) -> Column:
        return 2 * F.col(c) + 1

    enter = F.struct(entry("pos").alias("arc"), F.lit(1).cast("long").alias("opened"),
                     F.coalesce(leaving("prev_pos"), F.when(F.col("_inner"), entry("parent_pos"))).alias("before"))
    leave = F.struct(leaving("pos").alias("arc"), F.lit(0).cast("long").alias("opened"), F.coalesce(leaving("_child"), entry("pos")).alias("before"))
    counted = _jump_back(linked.select(F.explode(F.array(enter, leave)).alias("_a")).select("_a.*"), max_rounds)
    numbers = counted.groupBy(F.shiftright("arc", 1).alias("pos")).agg(
        (F.min("opened") + 1).alias("visit_order"), (F.max("opened") + 1).alias("last_order"))
    sizes = numbers.join(below.join(inner, "parent_pos", "left_anti"), "pos").groupBy(F.col("parent_pos").alias("pos")).agg(F.max("last_order").alias("last_order"))
    roots = (parents.where("parent_pos IS NULL").select("pos").join(sizes, "pos", "left")
             .select("pos", F.lit(1).cast("long").alias("visit_order"), F.coalesce("last_order", F.lit(1)).cast("long").alias("last_order")))
    return numbers.unionByName(roots)


def critical_links(graph: DataFrame, levels: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(pos, parent_pos, root_pos, cut_off)``: the links without which a component falls apart.

    ``levels`` is the breadth-first forest of :func:`bfs_levels_from_first`. Only
    its links can be critical: the one above a vertex is, if no other link
    leads out of the vertex's subtree. The ends of all other links inside a
    subtree are counted, less two for each link that has both ends there. Such
    a link is noted at the last vertex that the paths to its ends share, so
    both counts are sums over the subtree. In depth-first order a subtree is a
    stretch of vertices, and its sum is the difference of two running sums.
    ``cut_off`` is the size of the smaller side.
    """
    levels = levels.select("pos", "root_pos", "parent_pos", "path").checkpoint(eager=True)
    numbered = levels.select("pos", "root_pos", "parent_pos").join(depth_first_numbers(levels, max_rounds), "pos")
    ends = levels.select("pos", "parent_pos", "path")
    links = (graph.where("src_pos < dst_pos").select(F.col("src_pos").alias("a"), F.col("dst_pos").alias("b"))
             .join(ends.toDF("a", "_up_a", "x"), "a").join(ends.toDF("b", "_up_b", "y"), "b")
             .where("NOT (a <=> _up_b OR b <=> _up_a)"))
    shared = F.size(F.filter(F.arrays_zip(F.col("x"), F.col("y")), lambda p: p.x == p.y))  # paths part once, for good
    weights = (links.select(F.explode(F.array(F.struct(F.col("a").alias("pos"), F.lit(1).alias("w")), F.struct(F.col("b").alias("pos"), F.lit(1).alias("w")),
                                              F.struct(F.element_at("x", shared).alias("pos"), F.lit(-2).alias("w")))).alias("_e"))
               .groupBy("_e.pos").agg(F.sum("_e.w").alias("w")))
    groups = SortedGroups(numbered.join(weights, "pos", "left").withColumn("w", F.coalesce("w", F.lit(0))), ["root_pos"], ["visit_order"])
    summed = groups.before(groups.rows, "w", "_before", total=True).drop("_pid", "_local").checkpoint(eager=True)
    until = summed.select("root_pos", F.col("visit_order").alias("last_order"), (F.col("_before") + F.col("w")).alias("_until"))
    sizes = summed.where("parent_pos IS NULL").select("root_pos", F.col("last_order").alias("_all"))
    own = F.col("last_order") - F.col("visit_order") + 1
    return (summed.where("parent_pos IS NOT NULL").join(until, ["root_pos", "last_order"]).where("_until = _before").join(sizes, "root_pos")
            .select("pos", "parent_pos", "root_pos", F.least(own, F.col("_all") - own).alias("cut_off")))
