"""Word-frequency queries and the report job over ``word_lines``.

``word_lines`` holds raw text lines ``(file, line_no, line)`` of many small
files; tokens are comma-separated as described in
:mod:`tallyflow.operators.words`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import words as ops
from tallyflow.plans.tables import table
from tallyflow.session import scratch_path
from tallyflow.sources import sinks
from tallyflow.sources.lines import read_lines

TOP_K = 100


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tokenize(table(spark, data_dir, "word_lines"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token: ``(file, line_no, pos, word)``."""
    return _tokens(spark, data_dir).select("file", "line_no", F.col("pos").cast("int").alias("pos"), "word")


def word_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per file."""
    return ops.word_counts_by_source(_tokens(spark, data_dir), "file")


def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus totals, merged from the per-file partial counts."""
    return ops.merge_word_counts(ops.word_counts_by_source(_tokens(spark, data_dir), "file"))


def top_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent tokens, ranked."""
    return ops.top_words(ops.word_counts(_tokens(spark, data_dir)), k)


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's 10 most typical tokens: frequent there, rare in other files."""
    num_files = table(spark, data_dir, "word_lines").agg(F.count_distinct("file")).first()[0]
    return ops.distinctive_words(word_counts_by_source(spark, data_dir), num_files)


def approx_top_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Heavy hitters from a bounded-memory sketch."""
    return ops.approx_top_words(_tokens(spark, data_dir), k)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size."""
    return ops.approx_distinct_words(_tokens(spark, data_dir))


def write_word_report(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Write the top-100 report and return its lines read back, numbered."""
    dest = dest or scratch_path(spark, "word-report")
    sinks.write_word_report(top_words(spark, data_dir), dest)
    return read_lines(spark, [dest]).select("line_no", "line")


def word_frequency_job(spark: SparkSession, paths: Sequence[str], dest: str, k: int = TOP_K) -> DataFrame:
    """Whole job over text files: count every token, write the ranked report.

    Listed files that do not exist are skipped; a read error fails the job.
    Returns ``(rank, word, count)``.
    """
    lines = read_lines(spark, list(paths), skip_missing=True, numbered=False)
    top = ops.top_words(ops.word_counts(ops.tokenize(lines, keep=("source",))), k)
    top = top.checkpoint(eager=True)
    sinks.write_word_report(top, dest)
    return top


def word_frequency_table_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """The report job over the ``word_lines`` table instead of files."""
    dest = dest or scratch_path(spark, "word-report")
    top = top_words(spark, data_dir).checkpoint(eager=True)
    sinks.write_word_report(top, dest)
    return top


# Reference SQL (DuckDB dialect) for the word queries over ``word_lines``.
TOKENS_SQL = """
WITH tokens AS (
  SELECT file, line_no, CAST(u.pos - 1 AS INTEGER) AS pos, u.word
  FROM (SELECT file, line_no,
               CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ','), ',') END AS f
        FROM word_lines) s,
       LATERAL (SELECT generate_subscripts(s.f, 1) AS pos, unnest(s.f) AS word) u
)
"""

TOKENIZE_SQL = TOKENS_SQL + "SELECT file, line_no, pos, word FROM tokens"

WORD_COUNTS_BY_SOURCE_SQL = TOKENS_SQL + """
SELECT file, word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY file, word
"""

DISTINCTIVE_WORDS_SQL = """
WITH c AS (""" + WORD_COUNTS_BY_SOURCE_SQL + """),
s AS (SELECT word, count(*) AS files FROM c GROUP BY word),
r AS (
  SELECT c.file, c.word, c.count, s.files,
         round(c.count * ln((SELECT count(DISTINCT file) FROM word_lines) / s.files), 6) AS score
  FROM c JOIN s USING (word)
)
SELECT file, CAST(row_number() OVER (PARTITION BY file ORDER BY score DESC, count DESC, word) AS INTEGER) AS rank,
       word, count, files, score
FROM r QUALIFY rank <= 10
"""

WORD_COUNTS_SQL = TOKENS_SQL + "SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY word"

TOP_WORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (""" + WORD_COUNTS_SQL + """) ORDER BY count DESC, word LIMIT 100
"""

WORD_REPORT_SQL = """
SELECT CAST(rank AS BIGINT) AS line_no, word || ':' || CAST(count AS VARCHAR) AS line
FROM (""" + TOP_WORDS_SQL + ")"
