"""Change feeds over a log of writes to a tree of slash-separated paths.

The log is ``(seq, path, op, data, ts)`` with ``op`` in ``put``/``delete``.
Rows apply in ascending ``seq`` (``ts`` never orders anything). A path starts
absent, exists after a put and is absent after a delete; deleting an absent
path changes nothing and reports nothing.

Whether a path existed before a write depends only on the previous write to
the same path, so both watch feeds are "previous row in the same group"
questions. They are answered with a global sort by ``(path, seq)`` and an
equi-join on the neighbouring ordinal (:mod:`tallyflow.operators.ordering`),
which spreads a hot path over many tasks instead of one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions import parent_path
from tallyflow.operators.ordering import SortedGroups, global_ordinal, with_adjacent

ADDED, UPDATED, REMOVED = "CHILD_ADDED", "CHILD_UPDATED", "CHILD_REMOVED"


def with_previous_write(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_op`` and ``prev_data``: the previous write to the same path.

    ``keep`` names further columns of ``log`` to carry through.
    """
    g = global_ordinal(log.select("seq", "path", "op", "data", "ts", *keep), ["path", "seq"], "_ord")
    return with_adjacent(g, ["path"], "_ord", ["op", "data"], step=-1, prefix="prev_").drop("_ord")


def value_events(prev: DataFrame) -> DataFrame:
    """``(seq, path, data, ts)`` for the effective writes among rows that carry their previous write."""
    return (prev.where((F.col("op") == "put") | (F.col("prev_op") == "put"))
            .select("seq", "path", F.when(F.col("op") == "put", F.col("data")).alias("data"), "ts"))


def child_change_events(prev: DataFrame) -> DataFrame:
    """``(seq, parent, path, event, data, ts)`` for rows that carry their previous write."""
    existed = F.col("prev_op") == "put"
    event = (F.when((F.col("op") == "put") & existed, F.lit(UPDATED))
             .when(F.col("op") == "put", F.lit(ADDED))
             .when(existed, F.lit(REMOVED)))
    return (prev.withColumn("event", event).where(F.col("event").isNotNull())
            .select("seq", parent_path("path").alias("parent"), "path", "event",
                    F.when(F.col("op") == "put", F.col("data")).otherwise(F.col("prev_data")).alias("data"),
                    "ts"))


def value_changes(log: DataFrame, paths: DataFrame | None = None, after_seq: int | None = None) -> DataFrame:
    """What a data watch reports: ``(seq, path, data, ts)`` per effective write.

    Every put reports its value (also an unchanged one); a delete of an
    existing path reports NULL. ``paths`` (column ``path``) limits the
    watched paths; rows at or below ``after_seq`` only build up state.
    """
    out = value_events(with_previous_write(log))
    if after_seq is not None:
        out = out.where(F.col("seq") > F.lit(after_seq))
    if paths is not None:
        out = out.join(paths.select("path").distinct(), "path", "left_semi")
    return out


def child_events(log: DataFrame, parents: DataFrame | None = None) -> DataFrame:
    """What a children watch reports: ``(seq, parent, path, event, data, ts)``.

    A put on an absent path is ``CHILD_ADDED``, on an existing one
    ``CHILD_UPDATED``; a delete of an existing path is ``CHILD_REMOVED`` and
    carries the value the path held. ``parents`` (column ``parent``) limits
    the watched parents.
    """
    out = child_change_events(with_previous_write(log))
    if parents is not None:
        out = out.join(parents.select("parent").distinct(), "parent", "left_semi")
    return out


def path_state(log: DataFrame) -> DataFrame:
    """The tree after the whole log, one row per existing path:
    ``(path, data, created_seq, modified_seq, version, modified_ts)``.

    The puts after a path's last delete are its current life: the first of
    them created it, the last set its data, and the others count as versions.
    Both aggregations combine map-side, so a hot path is reduced before the
    shuffle.
    """
    last_delete = (log.where(F.col("op") == "delete").groupBy("path")
                   .agg(F.max("seq").alias("_last_delete")))
    alive = (log.where(F.col("op") == "put").join(last_delete, "path", "left")
             .where(F.col("_last_delete").isNull() | (F.col("seq") > F.col("_last_delete"))))
    return (alive.groupBy("path")
            .agg(F.max_by("data", "seq").alias("data"), F.min("seq").alias("created_seq"),
                 F.max("seq").alias("modified_seq"), (F.count(F.lit(1)) - 1).alias("version"),
                 F.max_by("ts", "seq").alias("modified_ts")))


def current_children(state: DataFrame) -> DataFrame:
    """``(parent, children, count)``: existing direct children per parent path."""
    return (state.groupBy(parent_path("path").alias("parent"))
            .agg(F.array_sort(F.collect_list("path")).alias("children"))
            .withColumn("count", F.size("children")))


def _prefixes(paths: DataFrame, *keep: str) -> DataFrame:
    """``(prefix, _is_input, *keep)``: each path itself and each of its proper ancestors."""
    parts = F.split(F.col("path"), "/")
    numbered = paths.where(F.col("path").isNotNull()).select(
        *keep, F.explode(F.sequence(F.lit(1), F.size(parts))).alias("_n"), parts.alias("_parts"))
    return numbered.select(
        F.array_join(F.slice("_parts", 1, F.col("_n")), "/").alias("prefix"),
        (F.col("_n") == F.size("_parts")).alias("_is_input"), *keep).where((F.col("prefix") != "") | F.col("_is_input"))


def path_usage(state: DataFrame) -> DataFrame:
    """Room taken at and below every existing path and its ancestors: ``(path, stored, paths, bytes)``.

    ``stored`` marks paths that exist themselves; ``bytes`` adds up the UTF-8
    length of the data. Sums combine map-side, so the top of the tree is no hot spot.
    """
    sized = state.select("path", F.coalesce(F.octet_length("data"), F.lit(0)).alias("_bytes"))
    return (_prefixes(sized, "_bytes").groupBy(F.col("prefix").alias("path"))
            .agg(F.max("_is_input").alias("stored"), F.count(F.lit(1)).alias("paths"), F.sum("_bytes").alias("bytes")))


def with_ancestors(paths: DataFrame) -> DataFrame:
    """Every input path and every proper ancestor: ``(path, depth, parent, logged)``.

    Ancestors are the prefixes ending just before a later ``/`` (the root
    ``/`` excluded); ``logged`` marks input paths. A path need not start with a
    slash; an empty path and ``/`` have depth 0.
    """
    merged = _prefixes(paths.select("path").distinct()).groupBy(F.col("prefix").alias("path")).agg(F.max("_is_input").alias("logged"))
    depth = (F.when(F.col("path").isin("", "/"), 0)
             .otherwise(F.size(F.split(F.col("path"), "/")) - F.col("path").startswith("/").cast("int")))
    parent = F.when(depth > 1, F.regexp_replace("path", "/[^/]*$", ""))
    return merged.select("path", depth.cast("int").alias("depth"), parent.alias("parent"), "logged")


STATE_COLUMNS = ["path", "last_seq", "exists", "data", "created_seq", "modified_seq", "version", "modified_ts"]


def unapplied_writes(writes: DataFrame, state: DataFrame | None) -> DataFrame:
    """The writes above their path's ``last_seq`` in ``state`` (all writes if there is none)."""
    if state is None:
        return writes
    return (writes.join(state.select("path", F.col("last_seq").alias("_applied")), "path", "left")
            .where(F.col("_applied").isNull() | (F.col("seq") > F.col("_applied")))
            .drop("_applied"))


def with_prior_writes(writes: DataFrame, state: DataFrame | None) -> DataFrame:
    """``writes`` with ``prev_op`` and ``prev_data``, where a path's first write
    sees the state the path had before ``writes``.

    Each touched path that has a state enters the log as one seed write at its
    ``last_seq``: a put of its data if it exists, a delete if not. Seeds are
    dropped again once every write carries its previous one.
    """
    rows = writes.select("seq", "path", "op", "data", "ts", F.lit(False).alias("_seed"))
    if state is not None:
        touched = writes.select("path").distinct()
        seeds = (state.join(touched, "path", "left_semi")
                 .select(F.col("last_seq").alias("seq"), "path",
                         F.when(F.col("exists"), F.lit("put")).otherwise(F.lit("delete")).alias("op"),
                         "data", F.col("modified_ts").alias("ts"), F.lit(True).alias("_seed")))
        rows = rows.unionByName(seeds)
    return with_previous_write(rows, keep=["_seed"]).where(~F.col("_seed")).drop("_seed")


def advance_state(writes: DataFrame, state: DataFrame | None) -> DataFrame:
    """The new state of every path written in ``writes``, given its ``state`` before.

    Both tables use :data:`STATE_COLUMNS`; ``writes`` must already be above
    each path's ``last_seq`` (see :func:`unapplied_writes`). The puts after a
    path's last delete in ``writes`` are its current life; without a delete
    they extend the life it had before. All aggregations combine map-side.
    """
    touched = writes.groupBy("path").agg(
        F.max("seq").alias("last_seq"),
        F.max(F.when(F.col("op") == "delete", F.col("seq"))).alias("_last_delete"))
    life = (writes.where(F.col("op") == "put")
            .join(touched.select("path", "_last_delete"), "path")
            .where(F.col("_last_delete").isNull() | (F.col("seq") > F.col("_last_delete")))
            .groupBy("path")
            .agg(F.min("seq").alias("_first_put"), F.max_by("data", "seq").alias("_data"),
                 F.max("seq").alias("_modified"), F.count(F.lit(1)).alias("_puts"),
                 F.max_by("ts", "seq").alias("_ts")))
    merged = touched.join(life, "path", "left")
    if state is not None:
        before = state.select("path", F.col("exists").alias("_was"), F.col("created_seq").alias("_created"),
                              F.col("version").alias("_version"))
        merged = merged.join(before, "path", "left")
    else:
        merged = merged.select("*", F.lit(None).cast("boolean").alias("_was"),
                               F.lit(None).cast("long").alias("_created"),
                               F.lit(None).cast("long").alias("_version"))
    alive = F.col("_puts").isNotNull()
    extends = alive & F.col("_last_delete").isNull() & F.coalesce(F.col("_was"), F.lit(False))
    return merged.select(
        "path", "last_seq", alive.alias("exists"),
        F.col("_data").alias("data"),
        F.when(extends, F.col("_created")).otherwise(F.col("_first_put")).alias("created_seq"),
        F.col("_modified").alias("modified_seq"),
        F.when(extends, F.col("_version") + F.col("_puts"))
        .otherwise(F.col("_puts") - 1).cast("long").alias("version"),
        F.col("_ts").alias("modified_ts"))


def value_periods(writes: DataFrame, holding: DataFrame | None = None) -> DataFrame:
    """``(path, from_seq, to_seq, data, writes)``: each stretch in which a path exists with the same data.

    ``to_seq`` is the write that ended the period, NULL if it still holds, and
    ``writes`` counts its puts. ``holding`` has the periods that held before the
    ``writes``, as this function gives them; they go on until a write ends them.
    Sorted writes carry the last write and the start of the period along, so
    a hot path is spread over many tasks.
    """
    rows = writes.select("path", "seq", "op", "data", (F.col("op") == "put").cast("long").alias("puts"))
    if holding is not None:
        rows = rows.unionByName(holding.select("path", F.col("from_seq").alias("seq"), F.lit("put").alias("op"), "data", F.col("writes").alias("puts")))
    groups = SortedGroups(rows, ["path"], ["seq"])
    known = groups.before(groups.rows.withColumn("_write", F.struct("op", "data")), "_write", "_last")
    existed = F.coalesce(F.col("_last.op") == "put", F.lit(False))
    starts = (F.col("op") == "put") & ~(existed & F.col("_last.data").eqNullSafe(F.col("data")))
    marked = known.withColumns({"_start": F.when(starts, F.col("seq")), "_existed": existed})
    opened = groups.before(marked, "_start", "_open").select("path", "seq", "op", "data", "puts", "_start", "_open", "_existed").checkpoint()
    ends = (opened.where("_existed AND (op = 'delete' OR _start IS NOT NULL)")
            .select("path", F.col("_open").alias("from_seq"), F.col("seq").alias("to_seq")))
    periods = (opened.where("op = 'put'").groupBy("path", F.coalesce("_start", "_open").alias("from_seq"))
               .agg(F.max_by("data", "seq").alias("data"), F.sum("puts").alias("writes")))
    return periods.join(ends, ["path", "from_seq"], "left").select("path", "from_seq", "to_seq", "data", "writes")
