"""Path-log queries over ``path_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import paths as ops
from tallyflow.operators import transactions
from tallyflow.plans import incremental
from tallyflow.plans.tables import table
from tallyflow.session import scratch_path


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "path_log")


def with_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged paths completed with their missing ancestors."""
    return ops.with_ancestors(_log(spark, data_dir))


def value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-watch events for every path."""
    return ops.value_changes(_log(spark, data_dir))


def child_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children-watch events for every parent."""
    return ops.child_events(_log(spark, data_dir))


def path_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The path tree after the whole log."""
    return ops.path_state(_log(spark, data_dir))


def current_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing direct children per parent after the whole log."""
    return ops.current_children(ops.path_state(_log(spark, data_dir)))


def path_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing paths and bytes at and below every path after the whole log."""
    return ops.path_usage(ops.path_state(_log(spark, data_dir)))


def transaction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each group of ``path_txns`` is committed on top of the logged tree, and where it fails if not."""
    state = ops.path_state(_log(spark, data_dir))
    return transactions.transaction_outcomes(state, table(spark, data_dir, "path_txns"))


def path_transactions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply the groups of ``path_txns`` to the logged tree.

    Writes parquet tables ``outcomes`` and ``tree`` to the new folder ``out`` and returns the tree.
    """
    out = (out or scratch_path(spark, "path-transactions")).rstrip("/")
    state, txns = ops.path_state(_log(spark, data_dir)).checkpoint(), table(spark, data_dir, "path_txns")
    transactions.transaction_outcomes(state, txns).write.parquet(f"{out}/outcomes")
    transactions.apply_transactions(state, txns, spark.read.parquet(f"{out}/outcomes")).write.parquet(f"{out}/tree")
    return spark.read.parquet(f"{out}/tree")


def path_history_job(spark: SparkSession, data_dir: str, root: str | None = None, batches: int = 4) -> DataFrame:
    """Every value that each path has held and for how long, from the log applied in ``batches`` to the history stored at ``root``."""
    root, log = root or scratch_path(spark, "path-history"), _log(spark, data_dir)
    low, high = log.agg(F.min("seq"), F.max("seq")).first()
    for i in range(1, batches + 1) if low is not None else ():
        incremental.apply_path_batch(spark, root, log.where(F.col("seq") <= low + (high - low) * i // batches))
    return incremental.read_path_history(spark, root)


# Reference SQL (DuckDB dialect) for the path-log queries.
_PREVIOUS_WRITE = """
WITH p AS (
  SELECT *, lag(op) OVER (PARTITION BY path ORDER BY seq) AS prev_op,
            lag(data) OVER (PARTITION BY path ORDER BY seq) AS prev_data
  FROM path_log
)
"""

VALUE_CHANGES_SQL = _PREVIOUS_WRITE + """
SELECT seq, path, CASE WHEN op = 'put' THEN data END AS data, ts
FROM p WHERE op = 'put' OR prev_op = 'put'
"""

CHILD_EVENTS_SQL = _PREVIOUS_WRITE + """
SELECT seq,
       CASE WHEN regexp_replace(path, '/[^/]*$', '') = '' THEN '/' ELSE regexp_replace(path, '/[^/]*$', '') END
         AS parent,
       path,
       CASE WHEN op = 'put' AND prev_op = 'put' THEN 'CHILD_UPDATED'
            WHEN op = 'put' THEN 'CHILD_ADDED' ELSE 'CHILD_REMOVED' END AS event,
       CASE WHEN op = 'put' THEN data ELSE prev_data END AS data, ts
FROM p WHERE op = 'put' OR prev_op = 'put'
"""

PATH_STATE_SQL = """
WITH d AS (SELECT path, max(seq) AS last_delete FROM path_log WHERE op = 'delete' GROUP BY path)
SELECT l.path, arg_max_null(l.data, l.seq) AS data, min(l.seq) AS created_seq, max(l.seq) AS modified_seq,
       CAST(count(*) - 1 AS BIGINT) AS version, arg_max_null(l.ts, l.seq) AS modified_ts
FROM path_log l LEFT JOIN d USING (path)
WHERE l.op = 'put' AND (d.last_delete IS NULL OR l.seq > d.last_delete)
GROUP BY l.path
"""

PATH_USAGE_SQL = """
WITH p AS (SELECT string_split(path, '/') AS parts, coalesce(strlen(data), 0) AS size FROM (""" + PATH_STATE_SQL + """)),
n AS (SELECT parts, size, unnest(range(1, len(parts) + 1)) AS k FROM p),
x AS (SELECT array_to_string(parts[1:k], '/') AS path, k = len(parts) AS own, size FROM n)
SELECT path, bool_or(own) AS stored, count(*) AS paths, CAST(sum(size) AS BIGINT) AS bytes
FROM x WHERE path <> '' OR own GROUP BY path
"""

CURRENT_CHILDREN_SQL = """
SELECT parent, list_sort(list(path)) AS children, CAST(count(*) AS INTEGER) AS count
FROM (SELECT path,
             CASE WHEN regexp_replace(path, '/[^/]*$', '') = '' THEN '/'
                  ELSE regexp_replace(path, '/[^/]*$', '') END AS parent
      FROM (""" + PATH_STATE_SQL + """))
GROUP BY parent
"""

PATH_HISTORY_SQL = _PREVIOUS_WRITE + """
, b AS (SELECT *, op = 'put' AND (prev_op IS DISTINCT FROM 'put' OR prev_data IS DISTINCT FROM data) AS starts FROM p),
c AS (SELECT path, seq, data, starts, lead(seq) OVER (PARTITION BY path ORDER BY seq) AS to_seq
      FROM b WHERE starts OR (op = 'delete' AND prev_op = 'put'))
SELECT c.path, c.seq AS from_seq, to_seq, c.data, count(*) AS writes
FROM c JOIN path_log l ON l.path = c.path AND l.op = 'put' AND l.seq >= c.seq AND (to_seq IS NULL OR l.seq < to_seq)
WHERE starts GROUP BY ALL
"""
