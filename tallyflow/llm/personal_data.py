"""Personal data in texts: fixed formats, and identifiers found by their context.

Four formats are always found, leftmost and without overlap within a kind:
e-mail and IP addresses, card numbers (14 to 19 digits with a valid check
digit) and phone numbers with a country code (10 to 15 digits).

These seeds then teach contexts. A context is the two words before a value.
A value is a word with a digit or ``@``, or a number written in several groups
of digits. All values form a graph with the contexts they stand in,
and both sides are scored in turns: a context by the mean score of its
distinct values, a value by its best context; seeds keep score 1 in their own
kind. A context that keeps ``MIN_SCORE`` and has ``MIN_SEEDS`` distinct seeds
marks the other values behind it as the same kind. Found spans never overlap
the fixed ones.

A NULL text is empty. Rows that repeat an id and text give the same result.
Only DataFrame functions run here, no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
MIN_SCORE = 0.8
MIN_SEEDS = 5
_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive forms of the formats, which start only where a run does: the same matches in linear time.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_WORD = r"(?<!\S)(?=\S*[0-9@])\S++"
# A number in several words: digits with brackets, hyphens and inner dots, but no IP address. Its last word may end in punctuation.
_GROUP = r"(?!\(*+[0-9]++(?:\.[0-9]++){3})[()-]*+[0-9](?:[0-9()-]|\.(?=[0-9]))*+"
_NUMBER = rf"(?<!\S)(?:[()-]*+\+?+{_GROUP}\x20(?:[()-]++\x20)?+(?={_GROUP}[^\p{{L}}\p{{N}}\s@]*+(?!\S)))++\S++"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_CONTEXT_CHARS = 80


def _matches(text: Column, pattern: str) -> Column:
    """``(start, end, value)`` of each match, in code points from 0.

    Splitting gives the stretches between the matches; added up in turns with
    the matches' own lengths they give the positions.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(piece["value"].isNull(), state["spans"])
                        .otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits))
    return F.length(digits).between(10, 15)


def _spans_of(text: Column, kind: str) -> Column:
    valid = F.filter(_matches(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                                 s["end"].alias("end"), s["value"].alias("value")))


def _fixed_spans(text: Column) -> Column:
    """All spans of the four formats, by start and then kind."""
    return F.array_sort(F.concat(*[_spans_of(text, kind) for kind in KINDS]))


def _context(text: Column, start: Column) -> Column:
    """The two words before a position, in lower case; empty if there are fewer."""
    before = F.substring(text, F.greatest(start - _CONTEXT_CHARS + 1, F.lit(1)), F.least(start, F.lit(_CONTEXT_CHARS)))
    return F.lower(F.regexp_extract(before, r"(?:^|\s)(\S+\s+\S+)\s+$", 1))


def _apart(spans: Column, taken: str) -> Column:
    """The spans that overlap none of the column ``taken``."""
    return F.filter(spans, lambda v: ~F.exists(taken, lambda s: (s["start"] < v["end"]) & (v["start"] < s["end"])))


def _scan(docs: DataFrame) -> DataFrame:
    """Fixed spans and other values of each row, each with its context."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    text, some = F.col("text"), F.col("text").rlike("[0-9@]")
    spans = rows.withColumn("fixed", F.when(some, _fixed_spans(text)))
    spans = spans.withColumn("numbers", F.when(some, _apart(_matches(text, _NUMBER), "fixed")))
    words = _apart(_apart(_matches(text, _WORD), "fixed"), "numbers")
    return (spans.withColumn("free", F.when(some, F.concat("numbers", words)))
            .select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                    F.transform("fixed", lambda s: F.struct(*[s[c].alias(c) for c in ("start", "kind", "end", "value")],
                                                            _context(text, s["start"]).alias("context"))).alias("fixed"),
                    F.transform("free", lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "value")],
                                                           _context(text, s["start"]).alias("context"))).alias("free")))


def learn_contexts(scanned: DataFrame, rounds: int = ROUNDS, min_score: float = MIN_SCORE, min_seeds: int = MIN_SEEDS) -> DataFrame:
    """``(context, kind)`` for the contexts that reliably announce a kind of personal data."""
    seeds = scanned.select(F.explode("fixed").alias("s")).select("s.context", "s.value", "s.kind")
    others = scanned.select(F.explode("free").alias("s")).select("s.context", "s.value", F.lit(None).cast("int").alias("kind"))
    edges = seeds.unionByName(others).where("context <> ''").groupBy("context", "value").agg(F.max("kind").alias("seed")).checkpoint()
    sizes = edges.groupBy("context").agg(F.count("*").alias("values"))
    scores = edges.where("seed IS NOT NULL").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    for last in [False] * (rounds - 1) + [True]:
        contexts = (edges.join(scores, "value").groupBy("context", "kind")
                    .agg(F.sum("score").alias("total"), F.count(F.when(F.col("seed") == F.col("kind"), 1)).alias("seeds"))
                    .join(sizes, "context").where(F.col("seeds") >= min_seeds)
                    .select("context", "kind", (F.col("total") / F.col("values")).alias("score")).checkpoint())
        if not last:
            scores = (edges.join(contexts, "context")
                      .select("value", "kind", F.when(F.col("seed") == F.col("kind"), 1.0).when(F.col("seed").isNull(), F.col("score")).alias("score"))
                      .unionByName(scores.where("score = 1.0")).groupBy("value", "kind").agg(F.max("score").alias("score")).where("score > 0"))
    best = contexts.where(F.col("score") >= min_score).groupBy("context")
    return best.agg(F.min_by("kind", F.struct(-F.col("score"), F.col("kind"))).alias("kind"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, fixed, found)`` for each row: arrays of ``(start, kind, end)``, ``kind`` a position in ``KINDS``."""
    scanned = _scan(docs).checkpoint()
    free = scanned.select("row_key", F.explode("free").alias("s")).select("row_key", "s.*").distinct()
    found = (free.join(learn_contexts(scanned), "context").groupBy("row_key")
             .agg(F.collect_list(F.struct("start", "kind", "end")).alias("found")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    plain = F.transform("fixed", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return (scanned.join(found, "row_key", "left")
            .select("doc_id", F.coalesce(plain, none).alias("fixed"), F.coalesce("found", none).alias("found")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span by start and kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of personal data in each of the ``documents``."""
    found = personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(span_text(F.col("fixed")), 256).alias("base_sha256"),
                        span_text(F.concat("fixed", "found")).alias("spans"))
