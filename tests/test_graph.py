"""Graph operators against an in-memory model of the same rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import graph as ops
from tallyflow.plans import graph as plans
from tests import graph_model as model


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    verts = [(r.label, r.pos) for r in spark.read.parquet(f"{data_dir}/vertices.parquet").collect()]
    edges = [(r.src, r.dst) for r in spark.read.parquet(f"{data_dir}/edges.parquet").collect()]
    pos, by_pos, nbrs = model.build(verts, edges)
    return data_dir, verts, edges, pos, nbrs


def test_positions_and_edges(spark, case):
    data_dir, verts, edges, pos, nbrs = case
    got = {r.label: r.pos for r in plans.vertex_positions(spark, data_dir).collect()}
    assert got == pos
    und = {(r.src, r.dst) for r in plans.undirected_edges(spark, data_dir).collect()}
    assert und == {(a, b) for a in nbrs for b in nbrs[a]}
    bad = {(r.src, r.dst): r.rows for r in plans.invalid_edges(spark, data_dir).collect()}
    want = {}
    for s, d in edges:
        if s not in pos or d not in pos:
            want[(s, d)] = want.get((s, d), 0) + 1
    assert bad == want


def test_ordered_neighbors_and_adjacency(spark, case):
    data_dir, _, _, pos, nbrs = case
    got = {(r.label, r.neighbor): (r.rank, r.next_neighbor) for r in plans.ordered_neighbors(spark, data_dir).collect()}
    want = {}
    for v, ns in nbrs.items():
        for i, w in enumerate(ns):
            want[(v, w)] = (i + 1, ns[i + 1] if i + 1 < len(ns) else None)
    assert got == want
    rows = {r.label: (list(r.neighbors), r.degree) for r in plans.adjacency_rows(spark, data_dir).collect()}
    assert rows == {v: ([pos[w] for w in ns], len(ns)) for v, ns in nbrs.items()}


def test_components(spark, case):
    data_dir, _, _, pos, nbrs = case
    want = model.components(pos, nbrs)
    got = {r.label: r.root for r in plans.connected_components(spark, data_dir).collect()}
    assert got == want
    sizes = {r.root: (r.vertices, r.edges) for r in plans.component_sizes(spark, data_dir).collect()}
    expect = {}
    for v, root in want.items():
        n, e = expect.get(root, (0, 0))
        e += sum(1 for w in nbrs[v] if pos[w] >= pos[v])
        expect[root] = (n + 1, e)
    assert sizes == expect


def test_bfs_order(spark, case):
    data_dir, _, _, pos, nbrs = case
    want = model.bfs(pos, nbrs, sorted(pos, key=pos.get))
    got = {r.label: (r.root, r.depth, r.parent, r.visit_order) for r in plans.bfs_order(spark, data_dir).collect()}
    assert got == want


def test_depth_first_order_by_component(spark, case):
    data_dir, _, _, pos, nbrs = case
    want = model.depth_first(pos, model.bfs(pos, nbrs, sorted(pos, key=pos.get)))
    got = {r.label: (r.root, r.parent, r.visit_order, r.last_order) for r in plans.dfs_order_by_component(spark, data_dir).collect()}
    assert got == want


def test_critical_links(spark, case):
    data_dir, _, _, pos, nbrs = case
    got = {(r.src, r.dst): (r.root, r.cut_off) for r in plans.critical_links(spark, data_dir).collect()}
    assert got == model.bridges(pos, nbrs)


def _numbered(spark, parents, **limits):
    rows = ops.depth_first_numbers(spark.createDataFrame(parents, "pos long, parent_pos long"), **limits).collect()
    return {r.pos: (r.visit_order, r.last_order) for r in rows}


def test_depth_first_numbers_of_a_chain_a_star_and_a_lone_vertex(spark):
    chain = [(i, i - 1 if i else None) for i in range(500)]
    star = [(1000, None)] + [(1001 + i, 1000) for i in range(2000)]
    got = _numbered(spark, chain + star + [(9999, None)])
    assert got == ({i: (i + 1, 500) for i in range(500)} | {1000: (1, 2001)} | {1001 + i: (i + 2, i + 2) for i in range(2000)} | {9999: (1, 1)})


def test_size_estimates_stay_small_over_many_rounds(spark):
    chain = spark.range(300).selectExpr("id AS pos", "IF(id = 0, NULL, id - 1) AS parent_pos")
    plan = ops.depth_first_numbers(chain)._jdf.queryExecution().optimizedPlan()
    assert plan.stats().sizeInBytes() < 1 << 400


def test_depth_first_numbers_stop_at_the_limit(spark):
    with pytest.raises(ops.IterationLimitError):
        _numbered(spark, [(i, i - 1 if i else None) for i in range(100)], max_rounds=3)
    assert _numbered(spark, []) == {}


def test_bfs_from_hub(spark, case):
    data_dir, _, _, pos, nbrs = case
    want = {v: (d, p, o) for v, (_, d, p, o) in model.bfs(pos, nbrs, ["hub"]).items()}
    got = {r.label: (r.depth, r.parent, r.visit_order) for r in plans.bfs_from_vertex(spark, data_dir).collect()}
    assert got == want


def _tiny(spark, labels, edges):
    v = spark.createDataFrame([(l, i) for i, l in enumerate(labels)], "label string, pos long")
    e = spark.createDataFrame(edges, "src string, dst string")
    positions = ops.vertex_positions(v)
    return positions, ops.undirected_edges(positions, e)


def _bfs(spark, labels, edges):
    positions, graph = _tiny(spark, labels, edges)
    roots = ops.component_roots(positions, graph).where("pos = root_pos").select("pos")
    rows = ops.bfs_order(positions, ops.bfs_levels(graph, roots)).orderBy("visit_order").collect()
    return [r.label for r in rows]


def test_queue_order_beats_position_order(spark):
    # Sorting by depth and position would give A B C D E; the queue gives A B C E D.
    assert _bfs(spark, list("ABCDE"), [("A", "B"), ("A", "C"), ("B", "E"), ("C", "D")]) == list("ABCED")


def test_declaration_order_governs(spark):
    assert _bfs(spark, list("CAB"), [("B", "C")]) == ["C", "B", "A"]


def test_repeats_collapse_and_self_loops_stay(spark):
    _, graph = _tiny(spark, list("AB"), [("A", "B"), ("B", "A"), ("A", "A")])
    assert graph.count() == 3


def test_long_chain_components(spark):
    labels = [f"v{i}" for i in range(300)]
    edges = [(labels[i], labels[i + 1]) for i in range(299)]
    positions, graph = _tiny(spark, labels[::-1], edges)
    roots = {r.pos: r.root_pos for r in ops.component_roots(positions, graph).collect()}
    assert set(roots.values()) == {0}


def test_iteration_limit_raises(spark):
    labels = [f"v{i}" for i in range(64)]
    positions, graph = _tiny(spark, labels[::-1], [(labels[i], labels[i + 1]) for i in range(63)])
    with pytest.raises(ops.IterationLimitError):
        ops.component_roots(positions, graph, max_rounds=1)


def _run_heavy_graph(seed: int):
    """Components built to stress the run contraction: long chains with the
    root inside, cycles through the root, cycles hanging off one vertex,
    parallel runs between two hubs (their waves meet inside the runs), plain
    cycles, self-loops and isolated vertices."""
    import random
    rng = random.Random(seed)
    labels, edges = [], []

    def new(n):
        start = len(labels)
        labels.extend(f"x{start + i}" for i in range(n))
        return labels[start:start + n]

    def path(vs):
        edges.extend(zip(vs, vs[1:]))

    for _ in range(4):
        chain = new(rng.randint(20, 60))
        path(chain)
    for _ in range(3):
        ring = new(rng.randint(3, 25))
        path(ring + ring[:1])
    a, b = new(2)
    for _ in range(5):
        run = new(rng.randint(0, 12))
        path([a] + run + [b])
    hub = new(1)[0]
    for _ in range(3):
        loop = new(rng.randint(2, 9))
        path([hub] + loop + [hub])
        edges.append((loop[0], loop[0]))
    spokes = new(6)
    edges.extend((hub, s) for s in spokes)
    path(spokes + new(rng.randint(5, 15)))
    new(3)
    rng.shuffle(labels)
    return labels, edges


@pytest.mark.parametrize("seed", [1, 2])
def test_bfs_over_runs_matches_queue(spark, seed):
    labels, edges = _run_heavy_graph(seed)
    pos, _, nbrs = model.build([(l, i) for i, l in enumerate(labels)], edges)
    positions, graph = _tiny(spark, labels, edges)
    roots = ops.component_roots(positions, graph).where("pos = root_pos").select("pos")
    got = {r.label: (r.root, r.depth, r.parent, r.visit_order)
           for r in ops.bfs_order(positions, ops.bfs_levels(graph, roots)).collect()}
    assert got == model.bfs(pos, nbrs, labels)


def test_bfs_from_one_root_skips_rootless_cycles(spark):
    labels, edges = _run_heavy_graph(3)
    pos, _, nbrs = model.build([(l, i) for i, l in enumerate(labels)], edges)
    positions, graph = _tiny(spark, labels, edges)
    start = labels[len(labels) // 2]
    root = positions.where(F.col("label") == start).select("pos")
    got = {r.label: (r.depth, r.parent, r.visit_order)
           for r in ops.bfs_order(positions, ops.bfs_levels(graph, root)).collect()}
    assert got == {v: (d, p, o) for v, (_, d, p, o) in model.bfs(pos, nbrs, [start]).items()}


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_bfs_from_first_finds_roots_inside_runs_and_rings(spark, seed):
    # Shuffled declaration order puts many component roots on pass-through
    # vertices and on cycles that have no stop at all.
    labels, edges = _run_heavy_graph(seed)
    pos, _, nbrs = model.build([(l, i) for i, l in enumerate(labels)], edges)
    positions, graph = _tiny(spark, labels, edges)
    got = {r.label: (r.root, r.depth, r.parent, r.visit_order)
           for r in ops.bfs_order(positions, ops.bfs_levels_from_first(positions, graph)).collect()}
    assert got == model.bfs(pos, nbrs, labels)


def test_bfs_from_first_on_a_lone_ring_and_a_lone_chain(spark):
    ring = ["r3", "r0", "r4", "r1", "r2"]
    chain = ["c2", "c0", "c3", "c1"]
    labels = ring + chain + ["solo"]
    edges = list(zip(ring, ring[1:] + ring[:1])) + list(zip(chain, chain[1:]))
    pos, _, nbrs = model.build([(l, i) for i, l in enumerate(labels)], edges)
    positions, graph = _tiny(spark, labels, edges)
    got = {r.label: (r.root, r.depth, r.parent, r.visit_order)
           for r in ops.bfs_order(positions, ops.bfs_levels_from_first(positions, graph)).collect()}
    assert got == model.bfs(pos, nbrs, labels)


def test_traversal_job_writes_every_table(spark, case, tmp_out):
    data_dir, _, edges, pos, nbrs = case
    out = f"{tmp_out}/graph-job"
    result = {r.label: (r.root, r.depth, r.parent, r.visit_order)
              for r in plans.graph_traversal_job(spark, data_dir, out).collect()}
    assert result == model.bfs(pos, nbrs, sorted(pos, key=pos.get))
    components = {r.label: r.root for r in spark.read.parquet(f"{out}/components").collect()}
    assert components == model.components(pos, nbrs)
    adjacency = {r.label: list(r.neighbors) for r in spark.read.parquet(f"{out}/adjacency").collect()}
    assert adjacency == {v: [pos[w] for w in ns] for v, ns in nbrs.items()}
    bad = {(r.src, r.dst) for r in spark.read.parquet(f"{out}/invalid_edges").collect()}
    assert bad == {(s, d) for s, d in edges if s not in pos or d not in pos}


def test_walks_reach_the_next_stop_or_come_round(spark, tmp_out):
    # a - b - c - d is a run between two ends; x - y - z - x is a cycle with no stop.
    labels = ["a", "b", "c", "d", "x", "y", "z"]
    positions, graph = _tiny(spark, labels, [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("y", "z"), ("z", "x")])
    at = {r.label: r.pos for r in positions.collect()}
    name = {p: l for l, p in at.items()}
    walks = {(name[r.u], name[r.v]): (r.from_stop, None if r.stop is None else name[r.stop], r.ring, r.length, [name[p] for p in r.seq])
             for r in ops.bfs_walks(graph, None, f"{tmp_out}/walks").collect()}
    assert walks[("a", "b")] == (True, "d", False, 3, ["b", "c", "d"])
    assert walks[("b", "c")] == (False, "d", False, 2, ["c", "d"])
    assert walks[("c", "b")] == (False, "a", False, 2, ["b", "a"])
    assert walks[("d", "c")] == (True, "a", False, 3, ["c", "b", "a"])
    assert walks[("x", "y")] == (False, None, True, 3, ["y", "z", "x"])
    assert walks[("y", "x")] == (False, None, True, 3, ["x", "z", "y"])
    assert len(walks) == 12


def test_traversal_job_rerun_into_the_same_folder(spark, tmp_out):
    vertices = spark.createDataFrame([(c, i) for i, c in enumerate("abcd")], "label string, pos long")
    found = []
    for run, edges in enumerate(([("a", "b"), ("b", "c"), ("c", "d")], [("a", "b")])):
        tables = f"{tmp_out}/{run}"
        vertices.write.parquet(f"{tables}/vertices.parquet")
        spark.createDataFrame(edges, "src string, dst string").write.parquet(f"{tables}/edges.parquet")
        found.append(sorted((r.label, r.root) for r in plans.graph_traversal_job(spark, tables, f"{tmp_out}/out").collect()))
    assert found == [[("a", "a"), ("b", "a"), ("c", "a"), ("d", "a")], [("a", "a"), ("b", "a"), ("c", "c"), ("d", "d")]]
