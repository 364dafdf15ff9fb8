"""Order numbers that stay distributed when one group holds much of the data.

``Window.partitionBy(key)`` gathers a whole group into one task; when a key
holds a third of the rows that task becomes the job. These helpers number
rows through a range-partitioned sort instead, which splits a hot group over
many partitions:

1. sort globally (range partitioning, sorted within each partition) and tag
   every row with its partition id and ``monotonically_increasing_id``;
2. checkpoint that, so every later use sees the same partitions;
3. count rows per partition (one row per partition, so the table is bounded
   and safe to broadcast) and turn the counts into offsets;
4. ordinal = partition offset + position inside the partition.

A rank inside a group is the global ordinal minus the group's first ordinal
(a partially aggregated ``min``), and the previous or next row of a group is
an equi-join on ordinal +- 1, a unique key with no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index here
TASK_ROWS = 1_000_000  # short rows that a task sorts or counts at once


def dealt_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has at most ``rows`` rows, dealt out by ``keys`` so that a task gets about ``TASK_ROWS`` of them.

    More rows make more tasks, not larger ones, whatever the number of shuffle partitions is.
    """
    return df.repartition(max(-(-rows // TASK_ROWS), 1), *keys)


def _frozen(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` sorted and checkpointed, with each row's partition ``_pid`` and place ``_local`` in it."""
    checkpoint_root(df.sparkSession)
    return (df.orderBy(*order)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
            .checkpoint(eager=True))


def global_ordinal(df: DataFrame, order: Sequence[Column | str], name: str = "ordinal") -> DataFrame:
    """Add a 1-based ``name`` column numbering all rows in ``order``.

    ``order`` must be a total order for the numbering to be deterministic.
    The result is backed by a reliable checkpoint.
    """
    frozen = _frozen(df, order)
    sizes = frozen.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (frozen.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_pid", "_local", "_offset"))


def ordinal_within(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                   name: str = "rank", keep_global: str | None = None) -> DataFrame:
    """Add a 1-based ``name`` numbering rows inside each ``by`` group.

    Equivalent to ``row_number().over(Window.partitionBy(by).orderBy(order))``
    with a total ``order``, but no task ever holds a whole group.
    ``by`` columns must not be NULL.
    """
    gname = keep_global or "_global"
    g = global_ordinal(df, [*by, *order], gname)
    first = g.groupBy(*by).agg(F.min(gname).alias("_first"))
    out = g.join(first, list(by)).withColumn(name, F.col(gname) - F.col("_first") + 1).drop("_first")
    return out if keep_global else out.drop(gname)


def with_adjacent(g: DataFrame, by: Sequence[str], ordinal: str, cols: Sequence[str],
                  step: int = -1, prefix: str = "prev_") -> DataFrame:
    """Bring the columns of the row ``step`` places away inside the same group.

    ``g`` must carry a global ``ordinal`` in group order (from
    :func:`global_ordinal`). ``step=-1`` gives the previous row (like
    ``lag``), ``step=1`` the next (like ``lead``); outside the group the
    columns are NULL.
    """
    other = g.select((F.col(ordinal) - F.lit(step)).alias(ordinal),
                     *[F.col(b).alias(f"_adj_{b}") for b in by],
                     *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    joined = g.join(other, ordinal, "left")
    same = F.lit(True)
    for b in by:
        same = same & F.col(f"_adj_{b}").eqNullSafe(F.col(b))
    for c in cols:
        joined = joined.withColumn(f"{prefix}{c}", F.when(same, F.col(f"{prefix}{c}")))
    return joined.drop(*[f"_adj_{b}" for b in by])


class SortedGroups:
    """Rows sorted within groups, for running values that need no group in one task.

    A window over ``(group, partition)`` sees the part of a group that lies in
    one sorted partition. What the earlier partitions add to it is carried
    over: only the first and the last group of a partition can go on in
    another one, so the carried table has at most two rows for each partition
    and is safe to broadcast.

    ``rows`` holds the sorted rows; columns may be added to them before
    :meth:`before`, as long as ``_pid`` and ``_local`` stay. ``by`` columns must
    not be NULL, and ``order`` must be total for the result to be deterministic.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], order: Sequence[Column | str]):
        self.by, self.rows = list(by), _frozen(df, [*by, *order])
        ends = self.rows.groupBy("_pid").agg(F.min_by(F.struct(*by), "_local").alias("first"),
                                             F.max_by(F.struct(*by), "_local").alias("last"))
        self.split = ends.select("first.*").join(ends.select("last.*"), self.by, "left_semi").distinct().checkpoint(eager=True)

    def before(self, rows: DataFrame, column: str, name: str, total: bool = False) -> DataFrame:
        """Add ``name``: the last value of ``column`` that is not NULL among the earlier rows of the group.

        With ``total``, the sum of all earlier values instead, 0 if there are none.
        """
        here = Window.partitionBy(*self.by, "_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
        value = F.col(column)
        part = F.sum(value) if total else F.max_by(value, F.when(value.isNotNull(), F.col("_local")))
        parts = rows.join(F.broadcast(self.split), self.by, "left_semi").groupBy(*self.by, "_pid").agg(part.alias("_part"))
        earlier = Window.partitionBy(*self.by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        over = (lambda c, w: F.sum(c).over(w)) if total else (lambda c, w: F.last(c, ignorenulls=True).over(w))
        carried = parts.select(*self.by, "_pid", over("_part", earlier).alias("_carried"))
        joined = rows.withColumn(name, over(column, here)).join(F.broadcast(carried), [*self.by, "_pid"], "left")
        found = (F.coalesce(name, F.lit(0)) + F.coalesce("_carried", F.lit(0))) if total else F.coalesce(name, "_carried")
        return joined.withColumn(name, found).drop("_carried")
