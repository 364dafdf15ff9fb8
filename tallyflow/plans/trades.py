"""Trade-count queries and jobs over ``user_lines`` and ``trade_lines``.

Both tables hold raw text lines ``(file, line_no, line)``. Queries parse them
with the positional rules of :mod:`tallyflow.sources.records`, dropping
malformed lines unless they are the subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import trades as ops
from tallyflow.plans.tables import table
from tallyflow.session import scratch_path
from tallyflow.sources import records, sinks
from tallyflow.sources.files import files_fingerprint, list_files, path_exists, replace_table

BUCKETS = 10


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.read_users(table(spark, data_dir, "user_lines"), on_malformed="drop")


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.read_trades(table(spark, data_dir, "trade_lines"), on_malformed="drop")


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed registration lines as ``(file, line_no, user_id, reg_date)``."""
    return _users(spark, data_dir)


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed trade lines as typed rows."""
    return _trades(spark, data_dir)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade lines trimmed, blank ones dropped."""
    return records.clean_lines(table(spark, data_dir, "trade_lines"))


def malformed_line_quarantine(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Write every malformed registration or trade line to its own table and return it."""
    dest = dest or scratch_path(spark, "quarantine")
    bad = records.malformed_lines(table(spark, data_dir, "user_lines"), table(spark, data_dir, "trade_lines"))
    bad.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and trades stacked into one stream tagged by origin."""
    return ops.tagged_union(_users(spark, data_dir), _trades(spark, data_dir))


def with_salt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades with a salt bucket taken from the trade id."""
    return ops.with_salt(_trades(spark, data_dir), BUCKETS).select(
        "file", "line_no", "user_id", "trans_id", "salt")


def hashed_salt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades with an evenly spread salt bucket that does not depend on their ids."""
    return ops.with_hashed_salt(_trades(spark, data_dir), BUCKETS).select("file", "line_no", "user_id", "salt")


def user_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade count per user over a full outer match of users and trades."""
    return ops.user_trade_counts(_users(spark, data_dir), _trades(spark, data_dir))


def partial_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-one counts per user and salt bucket."""
    return ops.partial_trade_counts(_users(spark, data_dir), ops.with_salt(_trades(spark, data_dir), BUCKETS))


def merge_trade_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stage two over stored partials: partials are written as text, read back and merged."""
    work = work or scratch_path(spark, "partials")
    sinks.write_partials(partial_trade_counts(spark, data_dir), work)
    return ops.merge_trade_counts(sinks.read_partials(spark, work))


def salted_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade counts through bucketed partials, in one plan."""
    return ops.salted_trade_counts(_users(spark, data_dir), _trades(spark, data_dir), BUCKETS)


def write_counts(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Write the counts as sorted tab-separated files; return them read back with file names."""
    dest = dest or scratch_path(spark, "counts")
    sinks.write_counts(user_trade_counts(spark, data_dir), dest)
    return sinks.read_counts_files(spark, dest)


def bucket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows per salt bucket, and the hottest user's share of each."""
    return ops.bucket_histogram(ops.with_salt(_trades(spark, data_dir), BUCKETS))


def unmatched_trade_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that trade without registering, and registered users without trades."""
    return ops.unmatched_trade_users(_users(spark, data_dir), _trades(spark, data_dir))


def top_trading_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with most trades."""
    return ops.top_trading_users(user_trade_counts(spark, data_dir), k)


def approx_trading_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct trading users."""
    return ops.approx_trading_users(_trades(spark, data_dir))


def cohort_trade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each registration month traded in each month, how often and for how much."""
    return ops.cohort_trades(_users(spark, data_dir), _trades(spark, data_dir))


def trade_count_job(spark: SparkSession, data_dir: str, dest: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Whole job: parse both line sets, set malformed lines aside, count, write.

    Malformed lines go to ``quarantine`` (parquet) with file, line number and
    reason, and the run goes on; the counts replace ``dest`` as tab-separated
    text sorted by ``user_id`` in each file, only after they were computed.
    Returns the rows as read back from ``dest``.
    """
    dest = dest or scratch_path(spark, "trade-counts")
    quarantine = quarantine or scratch_path(spark, "trade-quarantine")
    user_lines = table(spark, data_dir, "user_lines")
    trade_lines = table(spark, data_dir, "trade_lines")
    records.malformed_lines(user_lines, trade_lines).write.mode("overwrite").parquet(quarantine)
    counts = ops.user_trade_counts(records.read_users(user_lines, "drop"),
                                   records.read_trades(trade_lines, "drop"))
    sinks.write_counts(counts, dest)
    return sinks.read_counts(spark, f"{dest.rstrip('/')}/part-*")


def trade_files_job(spark: SparkSession, user_folder: str, trade_folder: str, out: str, num_files: int = 4) -> DataFrame:
    """Count trades per user from two folders of text files.

    Each folder's files are merged into ``num_files`` files under ``out/users``
    and ``out/trades``, every line once. Malformed lines go to
    ``out/malformed`` with file, line number and reason. The counts replace
    ``out/counts`` as tab-separated text, sorted by ``user_id`` in each file, and are
    returned as read back. A missing or empty folder fails the job before it writes anything.
    """
    out, paths = out.rstrip("/"), {"users": list_files(spark, user_folder), "trades": list_files(spark, trade_folder)}
    for name, folder in (("users", user_folder), ("trades", trade_folder)):
        if not paths[name]:
            raise FileNotFoundError(f"no files in {folder}")
    users, trades = (sinks.compact_files(spark, paths[name], f"{out}/{name}", num_files, line_sep=None) for name in ("users", "trades"))
    replace_table(records.malformed_lines(users, trades), f"{out}/malformed")
    sinks.write_counts(ops.user_trade_counts(records.read_users(users, "drop"), records.read_trades(trades, "drop")), f"{out}/counts")
    return sinks.read_counts(spark, f"{out}/counts/part-*")


def trade_statement_job(spark: SparkSession, data_dir: str, dest: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Every user's trades in date order with the balance after each.

    Malformed lines go to ``quarantine`` (parquet) with file, line number and reason. The statements replace
    ``dest`` once they are complete and are returned as written.
    """
    lines = table(spark, data_dir, "trade_lines")
    records.malformed_lines(table(spark, data_dir, "user_lines").limit(0), lines).write.parquet(quarantine or scratch_path(spark, "trade-quarantine"))
    return replace_table(ops.trade_statements(records.read_trades(lines, "drop")), dest or scratch_path(spark, "trade-statements"))


def salted_trade_count_job(spark: SparkSession, data_dir: str, work: str | None = None,
                           dest: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Two-stage job that never holds one user's trades in one task.

    Stage one writes per-(user, bucket) partial counts under ``work``; stage
    two reads only those stored partials and merges them. A rerun with the
    same ``work``, buckets and input files whose stage one finished reuses the
    stored partials instead of recounting. The final counts replace ``dest`` as sorted tab-separated
    text; the rows read back are returned.
    """
    work = (work or scratch_path(spark, "salted-job")).rstrip("/")
    dest = dest or f"{work}/counts"
    inputs = [table(spark, data_dir, name) for name in ("user_lines", "trade_lines")]
    partial_dir = f"{work}/partials-{buckets}-{files_fingerprint(*inputs)}"
    if not path_exists(spark, f"{partial_dir}/_SUCCESS"):
        salted = ops.with_salt(_trades(spark, data_dir), buckets)
        sinks.write_partials(ops.partial_trade_counts(_users(spark, data_dir), salted), partial_dir)
    merged = ops.merge_trade_counts(sinks.read_partials(spark, partial_dir))
    sinks.write_counts(merged, dest)
    return sinks.read_counts(spark, f"{dest.rstrip('/')}/part-*")


def count_lines_by_user(trades: DataFrame) -> DataFrame:
    """Trade lines per user, ``(user_id, trans_count)``."""
    return trades.groupBy("user_id").agg(F.count(F.lit(1)).alias("trans_count"))


# Reference SQL (DuckDB dialect) stating what the trade queries return, over
# the raw line tables registered as views. Used by the tests as an oracle.
PARSED_LINES_SQL = r"""
WITH ut AS (
  SELECT file, line_no, line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM user_lines
), uf AS (
  SELECT *, CASE WHEN t = '' THEN [''] WHEN rtrim(t, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(t, ','), ',') END AS f
  FROM ut WHERE t <> ''
), users AS (
  SELECT file, line_no,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
         CASE WHEN f[2] IN ('', 'null') THEN NULL ELSE f[2] END AS reg_date
  FROM uf
  WHERE len(f) >= 2 AND regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
), tt AS (
  SELECT file, line_no, line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM trade_lines
), tf AS (
  SELECT *, CASE WHEN t = '' THEN [''] WHEN rtrim(t, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(t, ','), ',') END AS f
  FROM tt WHERE t <> ''
), trades AS (
  SELECT file, line_no, f[1] AS trans_id,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
         TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(18,2)) AS amount,
         TRY_CAST(try_strptime(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d') AS DATE)
           AS trans_date,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN CAST(CAST(f[1] AS HUGEINT) % 10 AS INTEGER)
              ELSE 0 END AS salt
  FROM tf
  WHERE len(f) >= 2 AND regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
)
"""

USER_TRADE_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT user_id, max(reg_date) AS reg_date, CAST(count(*) FILTER (WHERE is_trade) AS BIGINT) AS trans_count
FROM (SELECT user_id, reg_date, false AS is_trade FROM users
      UNION ALL SELECT user_id, NULL, true FROM trades)
GROUP BY user_id
"""

READ_USERS_SQL = PARSED_LINES_SQL + "SELECT file, line_no, user_id, reg_date FROM users"

READ_TRADES_SQL = PARSED_LINES_SQL + "SELECT file, line_no, trans_id, user_id, amount, trans_date FROM trades"

CLEAN_LINES_SQL = r"""
SELECT file, line_no, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
FROM trade_lines WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
"""

MALFORMED_LINES_SQL = r"""
WITH l AS (
  SELECT 'user' AS kind, file, line_no, line FROM user_lines
  UNION ALL SELECT 'trade', file, line_no, line FROM trade_lines
), t AS (
  SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM l
), f AS (
  SELECT *, CASE WHEN rtrim(t, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(t, ','), ',') END AS f
  FROM t WHERE t <> ''
)
SELECT kind, file, line_no, line,
       CASE WHEN len(f) < 2 THEN 'too_few_fields' ELSE 'empty_user_id' END AS reason
FROM f
WHERE len(f) < 2
   OR regexp_replace(CASE WHEN kind = 'user' THEN f[1] ELSE f[2] END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = ''
"""

TAGGED_UNION_SQL = PARSED_LINES_SQL + """
SELECT user_id, reg_date AS payload, 0 AS tag, 'USER' AS tag_name FROM users
UNION ALL SELECT user_id, trans_id, 1, 'TRADE' FROM trades
"""

WITH_SALT_SQL = PARSED_LINES_SQL + "SELECT file, line_no, user_id, trans_id, salt FROM trades"

PARTIAL_TRADE_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT user_id, salt, max(reg_date) AS reg_date, CAST(count(*) FILTER (WHERE is_trade) AS BIGINT) AS trans_count
FROM (SELECT user_id, 0 AS salt, reg_date, false AS is_trade FROM users
      UNION ALL SELECT user_id, salt, NULL, true FROM trades)
GROUP BY user_id, salt
"""

BUCKET_HISTOGRAM_SQL = PARSED_LINES_SQL + """
, hot AS (SELECT user_id FROM trades GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT salt AS bucket, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE user_id = (SELECT user_id FROM hot)) AS BIGINT) AS hot_rows
FROM trades GROUP BY salt
"""

UNMATCHED_TRADE_USERS_SQL = PARSED_LINES_SQL + """
, c AS (
  SELECT user_id, count(*) FILTER (WHERE NOT is_trade) AS u, count(*) FILTER (WHERE is_trade) AS t
  FROM (SELECT user_id, false AS is_trade FROM users UNION ALL SELECT user_id, true FROM trades)
  GROUP BY user_id
)
SELECT user_id, CASE WHEN u = 0 THEN 'trade_only' ELSE 'user_only' END AS side,
       CAST(greatest(u, t) AS BIGINT) AS lines
FROM c WHERE u = 0 OR t = 0
"""

TOP_TRADING_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trans_count DESC, user_id) AS INTEGER) AS rank, *
FROM (""" + USER_TRADE_COUNTS_SQL + """) ORDER BY trans_count DESC, user_id LIMIT 10
"""

TRADE_LINE_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT user_id, CAST(count(*) AS BIGINT) AS trans_count FROM trades GROUP BY user_id
"""

COHORT_TRADES_SQL = PARSED_LINES_SQL + """
, r AS (SELECT user_id, max(reg_date) AS reg_date FROM users GROUP BY user_id),
t AS (SELECT DISTINCT user_id, trans_id, amount, trans_date FROM trades)
SELECT CASE WHEN regexp_matches(reg_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(left(reg_date, 10), '%Y-%m-%d') IS NOT NULL THEN left(reg_date, 7) END AS cohort_month,
       strftime(trans_date, '%Y-%m') AS trade_month, count(DISTINCT user_id) AS active_users, count(*) AS trades,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
FROM t LEFT JOIN r USING (user_id) GROUP BY ALL
"""

TRADE_STATEMENTS_SQL = PARSED_LINES_SQL + """
, t AS (SELECT DISTINCT user_id, trans_id, trans_date, amount FROM trades)
SELECT user_id, row_number() OVER entries AS entry, trans_id, trans_date, amount,
       CAST(coalesce(sum(amount) OVER entries, 0) AS DECIMAL(28,2)) AS balance
FROM t WINDOW entries AS (PARTITION BY user_id ORDER BY trans_date NULLS LAST, trans_id NULLS LAST, amount NULLS LAST
                          ROWS UNBOUNDED PRECEDING)
"""
