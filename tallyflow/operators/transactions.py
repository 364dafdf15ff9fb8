"""Groups of path operations, each applied as a whole or not at all.

Groups apply in order of ``txn_id``, their operations in order of ``step``, each
seeing what came before. ``check``, ``set`` and ``delete`` need an existing path and,
if ``expected_version`` is given, that version; ``create`` needs an absent path.
``create`` stores version 0, ``set`` adds 1. If one operation fails, its group
changes nothing.

Whether a group is committed depends on earlier groups only, through the paths
they share. So all groups are judged at once, again and again: each round takes
the outcomes of the last one for granted, works out the state of every path
before every group, and judges anew. A group is right at the latest one round
after all groups that it depends on, so the first round that changes nothing has
the outcomes of applying the groups one by one, and no others are stable. Rounds
follow the longest chain of outcomes that overturn each other, not the number of
groups. The state before a group is a running value along the sorted writes to a
path (:class:`~tallyflow.operators.ordering.SortedGroups`), so a path that most
groups name is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.operators.graph import IterationLimitError
from tallyflow.operators.ordering import SortedGroups


def _operations(txns: DataFrame) -> DataFrame:
    """``txns`` without copies, with what the group itself did to the path before each operation.

    ``own_exists`` tells whether the path exists by the group's own last create
    or delete (NULL if there is none), ``own_sets`` counts its sets since.
    """
    earlier = Window.partitionBy("path", "txn_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    sets = F.coalesce(F.sum(F.when(F.col("kind") == "set", 1)).over(earlier), F.lit(0)).cast("long")
    switch = F.when(F.col("kind").isin("create", "delete"), F.struct((F.col("kind") == "create").alias("exists"), F.col("_sets").alias("sets")))
    return (txns.dropDuplicates(["txn_id", "step"]).withColumn("_sets", sets).withColumn("_switch", switch)
            .withColumn("_own", F.last("_switch", ignorenulls=True).over(earlier))
            .select("txn_id", "step", "kind", "path", "expected_version", "data", F.col("_own.exists").alias("own_exists"),
                    (F.col("_sets") - F.coalesce("_own.sets", F.lit(0))).alias("own_sets")))


def _touched(operations: DataFrame, state: DataFrame) -> DataFrame:
    """One row for each group and path: what the group needs of the path, and what it does to it.

    The group fails at step ``wrong`` whatever came before, at ``absent`` if the
    path does not exist, at ``present`` if it does, and at the first of ``versions``
    that the path does not have. If it is committed, it adds ``sets`` to the
    version, or leaves the path as ``left (exists, version)``.
    """
    known, wants = F.col("kind").isin("check", "create", "set", "delete"), F.col("expected_version") - F.col("own_sets")
    create, own = F.col("kind") == "create", F.col("own_exists")
    fits = own.isNull() | F.when(create, ~own).otherwise(own & F.coalesce(wants == 0, F.lit(True)))
    switches, one = F.col("kind").isin("create", "delete"), F.when(F.col("kind") == "set", 1).otherwise(0)
    pairs = operations.groupBy("path", "txn_id").agg(
        F.min(F.when(~known | ~fits, F.col("step"))).alias("wrong"),
        F.min(F.when(own.isNull() & ~create, F.col("step"))).alias("absent"),
        F.min(F.when(own.isNull() & create, F.col("step"))).alias("present"),
        F.collect_list(F.when(own.isNull() & ~create & wants.isNotNull(), F.struct("step", wants.alias("version")))).alias("versions"),
        F.max_by(F.struct(F.coalesce(F.when(switches, create), own).alias("exists"),
                          F.when(switches, 0).otherwise(F.col("own_sets") + one).cast("long").alias("version")), "step").alias("_end"))
    before = state.select("path", F.lit(True).alias("exists"), F.col("version").alias("stored"))
    return (pairs.join(before, "path", "left")
            .select("path", "txn_id", "wrong", "absent", "present", "versions", F.coalesce("exists", F.lit(False)).alias("exists"),
                    F.coalesce("stored", F.lit(0)).cast("long").alias("stored"), F.when(F.col("_end.exists").isNotNull(), F.col("_end")).alias("left"),
                    F.when(F.col("_end.exists").isNull(), F.col("_end.version")).otherwise(0).alias("sets")))


def _judge(groups: SortedGroups, outcomes: DataFrame) -> DataFrame:
    """``(txn_id, failure)``: the first failing ``(step, path)`` of each group, if the ``outcomes`` so far are right."""
    held = groups.rows.join(outcomes.select("txn_id", F.col("failure").isNull().alias("_done")), "txn_id")
    counted = groups.before(held.withColumn("_added", F.when(F.col("_done"), F.col("sets")).otherwise(0)), "_added", "_sum", total=True)
    # versions are kept less the sets up to them, so that later sets add up from there
    last = F.when(F.col("_done") & F.col("left").isNotNull(),
                  F.struct(F.col("left.exists").alias("exists"), (F.col("left.version") - F.col("_sum")).alias("version")))
    known = groups.before(counted.withColumn("_left", last), "_left", "_last")
    exists = F.coalesce("_last.exists", "exists")
    version = F.coalesce("_last.version", "stored") + F.col("_sum")
    other = F.array_min(F.transform(F.filter("versions", lambda v: v.version != F.col("_version")), lambda v: v.step))
    step = F.least("wrong", F.when(F.col("_exists"), F.least("present", other)).otherwise(F.col("absent")))
    return (known.withColumns({"_exists": exists, "_version": version}).withColumn("_step", step)
            .groupBy("txn_id").agg(F.min(F.when(F.col("_step").isNotNull(), F.struct(F.col("_step").alias("step"), "path"))).alias("failure")))


def transaction_outcomes(state: DataFrame, txns: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``(txn_id, committed, failed_step, failed_path)`` for each group of ``txns``, applied to the tree ``state``.

    ``txns`` has ``(txn_id, step, kind, path, expected_version, data)``; rows that
    repeat a group's step are copies. All operations of one group on one path
    are looked at together.
    """
    groups = SortedGroups(_touched(_operations(txns), state), ["path"], ["txn_id"])
    outcomes = _judge(groups, groups.rows.select("txn_id", F.lit(None).alias("failure")).distinct()).checkpoint(eager=True)
    for _ in range(max_rounds):
        new = _judge(groups, outcomes).checkpoint(eager=True)
        changed = new.join(outcomes.withColumnRenamed("failure", "_old"), "txn_id").where(F.col("failure").isNull() != F.col("_old").isNull())
        if changed.isEmpty():
            return new.select("txn_id", F.col("failure").isNull().alias("committed"), F.col("failure.step").alias("failed_step"),
                              F.col("failure.path").alias("failed_path"))
        outcomes = new
    raise IterationLimitError(f"outcomes still changed after {max_rounds} rounds")


def apply_transactions(state: DataFrame, txns: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The tree after the committed groups: ``(path, data, version, txn_id)``.

    ``txn_id`` is the last group that created or set the path, NULL if none did.
    All aggregations combine before the shuffle, so a hot path is no hot spot.
    """
    def at(kinds: Column) -> Column:
        return F.max(F.when(kinds, F.struct("txn_id", "step")))

    writes = (txns.dropDuplicates(["txn_id", "step"]).where(F.col("kind").isin("create", "set", "delete"))
              .join(outcomes.where("committed").select("txn_id"), "txn_id", "left_semi"))
    switches = writes.groupBy("path").agg(at(F.col("kind") == "create").alias("_created"), at(F.col("kind") == "delete").alias("_deleted"))
    alive = (writes.where("kind <> 'delete'").join(switches, "path")
             .where(F.col("_deleted").isNull() | (F.struct("txn_id", "step") > F.col("_deleted"))))
    since = F.col("_created").isNull() | (F.struct("txn_id", "step") > F.col("_created"))
    key = F.struct("txn_id", "step")
    new = alive.groupBy("path").agg(F.count_if((F.col("kind") == "set") & since).alias("_sets"), F.max_by("data", key).alias("_data"), F.max("txn_id").alias("txn_id"))
    before = state.select("path", F.col("data").alias("_stored"), F.col("version").alias("_version"))
    merged = before.join(switches, "path", "full").join(new, "path", "left")
    kept = F.col("txn_id").isNotNull() | (F.col("_version").isNotNull() & F.col("_deleted").isNull())
    base = F.when(F.col("_created").isNull(), F.col("_version")).otherwise(0)
    return merged.where(kept).select("path", F.when(F.col("txn_id").isNull(), F.col("_stored")).otherwise(F.col("_data")).alias("data"),
                                     (base + F.coalesce("_sets", F.lit(0))).cast("long").alias("version"), "txn_id")
