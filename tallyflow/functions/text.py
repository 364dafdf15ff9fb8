"""String expressions with the exact semantics the line formats need.

Java's ``String.trim`` strips every character up to U+0020 from both ends,
while Spark's ``trim`` strips only spaces; Java's ``String.split`` drops
trailing empty fields, while Spark's ``split`` keeps them. These helpers
state the Java behaviour with built-in expressions so the parsers stay inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what Java's String.trim removes.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def java_trim(col: Column | str) -> Column:
    """Strip characters U+0000..U+0020 from both ends, keep everything else."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(CONTROL_AND_SPACE))


def java_split(col: Column | str, sep: str = ",") -> Column:
    """Split on a one-character separator, dropping trailing empty fields.

    An empty string gives ``[""]``, a string of only separators gives ``[]``,
    and leading or inner empty fields are kept, as Java's ``split`` does.
    """
    if len(sep) != 1:
        raise ValueError("java_split takes a one-character separator")
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.rtrim(c, F.lit(sep))
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, re.escape(sep), -1)))


def blank_to_null(col: Column | str) -> Column:
    """NULL for an empty string or the text ``null``, the value otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when((c == "") | (c == "null"), F.lit(None).cast("string")).otherwise(c)


def digits_mod(col: Column | str, buckets: int) -> Column:
    """A digit string read as a whole number, modulo ``buckets``; 0 otherwise.

    Up to 18 digits the string is cast to a long; longer strings are reduced
    digit by digit, which is exact for any length.
    """
    c = F.col(col) if isinstance(col, str) else col
    b = int(buckets)
    if b <= 0:
        raise ValueError("buckets must be positive")
    long_form = F.aggregate(
        F.split(c, ""), F.lit(0).cast("long"),
        lambda acc, d: F.pmod(acc * 10 + d.cast("long"), F.lit(b).cast("long")))
    return (F.when(~c.rlike("^[0-9]+$") | c.isNull(), F.lit(0))
            .when(F.length(c) <= 18, F.pmod(c.cast("long"), F.lit(b)).cast("int"))
            .otherwise(long_form.cast("int")))


def parent_path(col: Column | str, root_as_slash: bool = True) -> Column:
    """The path without its last segment: ``/a/b`` -> ``/a``; ``/a`` -> ``/``.

    With ``root_as_slash=False`` a top-level path has a NULL parent.
    """
    c = F.col(col) if isinstance(col, str) else col
    cut = F.regexp_replace(c, "/[^/]*$", "")
    if root_as_slash:
        return F.when(cut == "", F.lit("/")).otherwise(cut)
    return F.when(cut == "", F.lit(None).cast("string")).otherwise(cut)
