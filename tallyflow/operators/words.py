"""Token frequencies over comma-separated text lines.

Tokens are what Java's ``split(",")`` yields: trailing empty tokens are
dropped (an empty line is one empty token, a line of only commas has none),
leading and inner empty tokens count, and nothing is trimmed or case-folded.

Counting is a hash aggregate with map-side combine, so a very frequent
token reaches the shuffle as one partial row per task; top-k is a
take-ordered step that ships only k rows per task to the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions import java_split


def tokenize(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file", "line_no"),
             sep: str = ",") -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(java_split(F.col(line), sep)).alias("pos", "word"))


def word_counts_by_source(tokens: DataFrame, source: str = "file") -> DataFrame:
    """Partial counts: ``(source, word, count)`` per file and token."""
    return tokens.groupBy(source, "word").agg(F.count(F.lit(1)).alias("count"))


def merge_word_counts(partials: DataFrame) -> DataFrame:
    """Corpus totals ``(word, count)`` from per-file partial counts."""
    return partials.groupBy("word").agg(F.sum("count").cast("long").alias("count"))


def word_counts(tokens: DataFrame) -> DataFrame:
    """Corpus totals ``(word, count)`` straight from tokens."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens: ``(rank, word, count)``.

    Ties go to the token that sorts first by code point; ties at the cut are
    not extended.
    """
    order = [F.desc("count"), F.asc("word")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "count")


def distinctive_words(per_file: DataFrame, num_files: int, k: int = 10) -> DataFrame:
    """The ``k`` words most typical of each file: ``(file, rank, word, count, files, score)``.

    ``per_file`` holds ``(file, word, count)``. The score is the count times
    the natural logarithm of ``num_files`` over the files that hold the word;
    ties go to the larger count, then to the word that sorts first.
    """
    spread = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    scored = per_file.join(spread, "word").withColumn(
        "score", F.round(F.col("count") * F.log(F.lit(float(num_files)) / F.col("files")), 6))
    best = Window.partitionBy("file").orderBy(F.desc("score"), F.desc("count"), F.asc("word"))
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("file", "rank", "word", "count", "files", "score"))


def trending_words(posts: DataFrame, k: int = 10) -> DataFrame:
    """``(week_start, rank, word, authors, rise)``: the ``k`` words that gained most authors since the week before.

    ``posts`` holds ``(user_id, content, created_at)``. Words are runs without white space, weeks start on Monday, and an
    author counts once a week for each word. Ties go to the larger ``authors``, then to the word that sorts first.
    """
    week = F.date_trunc("week", "created_at").cast("date")
    words = (posts.where("user_id IS NOT NULL AND content IS NOT NULL")
             .select("user_id", week.alias("week_start"), F.explode(F.array_distinct(F.split("content", r"(?U)\s+"))).alias("word")).where("word <> ''"))
    weekly = words.distinct().groupBy("week_start", "word").agg(F.count("*").alias("authors"))
    # each count also stands against the next week, so one aggregation brings both weeks together
    both = weekly.select("week_start", "word", "authors", F.lit(0).cast("long").alias("earlier")).union(
        weekly.select(F.date_add("week_start", 7), "word", F.lit(0).cast("long"), "authors"))
    rises = (both.groupBy("week_start", "word").agg(F.sum("authors").alias("authors"), F.sum("earlier").alias("earlier"))
             .withColumn("rise", F.col("authors") - F.col("earlier")).where("rise > 0"))
    best = Window.partitionBy("week_start").orderBy(F.desc("rise"), F.desc("authors"), "word")
    return (rises.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("week_start", "rank", "word", "authors", "rise"))


def approx_top_words(tokens: DataFrame, k: int = 100, max_items: int = 16384) -> DataFrame:
    """Heavy hitters with bounded memory: at most ``k`` rows ``(word, est)``.

    Each task keeps a frequent-items sketch of at most ``max_items`` counters
    and the sketches merge in the final aggregate; an estimate is off by at
    most about ``3.5 / max_items`` of the token count.
    """
    top = tokens.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_items)})").alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").alias("word"),
                                                F.col("count").cast("double").alias("est"))


def approx_distinct_words(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated vocabulary size (HyperLogLog++), as ``words`` double."""
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("words"))
