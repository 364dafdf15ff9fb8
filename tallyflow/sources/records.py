"""Positional parsers for registration, trade and stored-count text lines.

Input is a DataFrame of raw lines ``(file, line_no, line)``; every parser is a
projection plus a filter, so it fuses into the scan's whole-stage code and
Catalyst prunes the fields a caller does not use.

Line rules (shared by users and trades): a line is trimmed of characters up
to U+0020 at both ends and skipped when that leaves nothing; it splits on
commas with trailing empty fields dropped. A user line needs two fields and a
non-empty trimmed field 0; a trade line needs two fields and a non-empty
trimmed field 1. Anything else is malformed, with reason ``too_few_fields``
or ``empty_user_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions import blank_to_null, java_trim

TOO_FEW_FIELDS = "too_few_fields"
EMPTY_USER_ID = "empty_user_id"
ON_MALFORMED = ("fail", "drop")


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_t`` (the trimmed line) and ``_f`` (its comma-separated fields).

    The fields are split once; validity is decided from cheap string
    functions on ``_t`` (see the reasons below), so a filter pushed under
    the projection never repeats the split. Trailing empty fields stay in
    ``_f``: reading them gives an empty string where Java gives nothing, and
    every use below maps both to NULL.
    """
    return (lines.withColumn("_t", java_trim(F.col("line")))
            .withColumn("_f", F.split(F.col("_t"), ",", -1)))


def _has_two_fields(trimmed: Column) -> Column:
    """At least two fields once trailing empty fields are dropped."""
    return F.instr(F.rtrim(trimmed, F.lit(",")), ",") > 0


def _user_reason(trimmed: Column) -> Column:
    return (F.when(~_has_two_fields(trimmed), F.lit(TOO_FEW_FIELDS))
            .when(java_trim(F.substring_index(trimmed, ",", 1)) == "", F.lit(EMPTY_USER_ID)))


def _trade_reason(trimmed: Column) -> Column:
    second = F.substring_index(F.substring_index(trimmed, ",", 2), ",", -1)
    return (F.when(~_has_two_fields(trimmed), F.lit(TOO_FEW_FIELDS))
            .when(java_trim(second) == "", F.lit(EMPTY_USER_ID)))


def _checked(value: Column, reason: Column, kind: str, on_malformed: str) -> Column:
    """Under ``fail`` the value itself raises on a malformed line, so the
    check cannot be pruned away by a projection that drops other columns."""
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}")
    if on_malformed == "drop":
        return value
    message = F.concat(F.lit(f"malformed {kind} line ("), reason, F.lit("): "),
                       F.coalesce(F.col("file"), F.lit("?")), F.lit(":"),
                       F.coalesce(F.col("line_no").cast("string"), F.lit("?")))
    return F.when(reason.isNotNull(), F.raise_error(message)).otherwise(value)


def _keep_rows(parsed: DataFrame, on_malformed: str) -> DataFrame:
    """Drop blank lines, and malformed ones under ``drop``; under ``fail`` the
    malformed rows stay so that evaluating their checked column raises."""
    keep = ~F.col("_blank")
    if on_malformed == "drop":
        keep = keep & F.col("_reason").isNull()
    return parsed.where(keep).drop("_reason", "_blank")


def read_users(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Registration lines to ``(file, line_no, user_id, reg_date)``.

    ``user_id`` is field 0 trimmed, case kept; ``reg_date`` is field 1 as
    written, NULL when empty or ``null``; extra fields are ignored. Blank
    lines give no row; malformed lines fail the read or are dropped.
    """
    fields = F.col("_f")
    staged = _with_fields(lines).withColumn("_reason", _user_reason(F.col("_t")))
    parsed = staged.select(
        "file", "line_no",
        _checked(java_trim(F.get(fields, 0)), F.col("_reason"), "user", on_malformed).alias("user_id"),
        blank_to_null(F.get(fields, 1)).alias("reg_date"),
        "_reason", (F.col("_t") == "").alias("_blank"))
    return _keep_rows(parsed, on_malformed)


def read_trades(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Trade lines to ``(file, line_no, trans_id, user_id, amount, trans_date)``.

    ``trans_id`` is field 0, ``user_id`` field 1 trimmed; ``amount`` is field 2
    trimmed as ``decimal(18,2)`` and ``trans_date`` field 3 trimmed as an ISO
    date, each NULL when absent or unreadable (``n/a``, ``2024-02-31``).
    """
    fields = F.col("_f")
    staged = _with_fields(lines).withColumn("_reason", _trade_reason(F.col("_t")))
    parsed = staged.select(
        "file", "line_no",
        F.get(fields, 0).alias("trans_id"),
        _checked(java_trim(F.get(fields, 1)), F.col("_reason"), "trade", on_malformed).alias("user_id"),
        java_trim(F.get(fields, 2)).try_cast("decimal(18,2)").alias("amount"),
        F.try_to_date(java_trim(F.get(fields, 3)), "yyyy-MM-dd").alias("trans_date"),
        "_reason", (F.col("_t") == "").alias("_blank"))
    return _keep_rows(parsed, on_malformed)


def malformed_lines(user_lines: DataFrame, trade_lines: DataFrame) -> DataFrame:
    """Every malformed registration or trade line, with where and why.

    Columns ``(kind, file, line_no, line, reason)``; ``kind`` is ``user`` or
    ``trade`` and ``line`` the raw line. Blank lines are not malformed.
    """
    def pick(lines: DataFrame, kind: str, reason_of) -> DataFrame:
        return (_with_fields(lines)
                .select(F.lit(kind).alias("kind"), "file", "line_no", "line",
                        F.when(F.col("_t") != "", reason_of(F.col("_t"))).alias("reason"))
                .where(F.col("reason").isNotNull()))
    return pick(user_lines, "user", _user_reason).unionByName(
        pick(trade_lines, "trade", _trade_reason))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Trim each line (characters up to U+0020, both ends) and drop blanks."""
    return (lines.select("file", "line_no", java_trim(F.col("line")).alias("line"))
            .where(F.col("line") != ""))


def parse_counts(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tab-separated ``user_id, reg_date, trans_count`` lines to typed rows.

    Blank lines are skipped; ``user_id`` is trimmed, a ``null`` or empty date
    is NULL and the count is read as a whole number (a bad count fails).
    The count and the date are taken from the right, so a user id that
    itself contains a tab still reads back whole.
    """
    trimmed = java_trim(F.col("line"))
    fields = F.split(F.col("line"), "\t", -1)
    n = F.size(fields)
    return (lines.where(trimmed != "")
            .select(*keep, java_trim(F.array_join(F.slice(fields, F.lit(1), n - 2), "\t")).alias("user_id"),
                    blank_to_null(F.element_at(fields, -2)).alias("reg_date"),
                    java_trim(F.element_at(fields, -1)).cast("long").alias("trans_count")))
